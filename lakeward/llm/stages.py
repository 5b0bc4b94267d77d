"""Steps of a corpus build: each takes documents and returns those that stay, changed or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.decontamination import find_passages
from lakeward.llm.near_duplicates import near_duplicates
from lakeward.llm.quality import fit_quality, judge_quality
from lakeward.llm.secret_scan import redact_spans, scan_secrets
from lakeward.llm.sentence_pieces import decode, encode, vocabulary_path
from lakeward.session import prepare
from lakeward.sources.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the length and repetition rules or hold mostly boilerplate."""
    prepare(spark)
    model = fit_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    return judge_quality(docs, model).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share 80 percent of their five-word shingles, the smallest id stays."""
    prepare(spark)
    found = near_duplicates(spark, docs, shingle_words=5)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a benchmark passage of ten words."""
    prepare(spark)
    return find_passages(spark, docs, load(spark, tables_dir, "benchmark")).where("n_hit = 0").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each secret by its kind in angle brackets; no document goes."""
    prepare(spark)
    clean = redact_spans(F.col("text"), F.col("secrets"), lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">")))
    found = scan_secrets(docs).withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add token ids, and whether they decode to the text."""
    prepare(spark)
    path = vocabulary_path()
    coded = decode(spark, encode(spark, docs, path, keep_words=False), path, keep_words=False)
    return coded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")
