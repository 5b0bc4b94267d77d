"""Build a training corpus from raw documents, stage by stage.

Each stage gets the documents that the one before kept, read again from Parquet in the
session's shared folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.llm import stages
from lakeward.session import run_dir
from lakeward.sources.tables import load

STAGES = [
    ("quality rules", stages.keep_good_quality),
    ("near-duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_benchmark_texts),
    ("secrets", stages.redact_secrets),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a dataset folder."""
    docs = load(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
