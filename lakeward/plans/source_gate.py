"""One quality report over sources of several kinds: catalog tables, CSV files and JSON files."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import text
from lakeward.operators.quality import numeric_column, validate
from lakeward.operators.shaping import apply_inferred_types, infer_types
from lakeward.plans.landing import feed_files
from lakeward.session import prepare, run_dir
from lakeward.sources import files as filesrc
from lakeward.sources.tables import load, read_table, table_path

REPORT = ["source", "rule_name", "rule_type", "violations", "passed"]


def typed_csv_rows(files: DataFrame) -> DataFrame:
    """The data rows of CSV files under their own headers, which may differ in order, with a type
    inferred for each column from all rows."""
    spark, folder = files.sparkSession, run_dir(files.sparkSession, "csv_rows")
    filesrc.parse_csv_files(files, with_headers=True).write.parquet(folder)
    rows = spark.read.parquet(folder)
    names = [r[0] for r in rows.select(F.explode("header")).distinct().orderBy("col").collect()]
    if not names:
        return spark.createDataFrame([], "path string")
    wide = rows.where("row_number > 0").select(*[
        F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1).alias(name) for name in names])
    types = {r["column_name"]: r["inferred_type"] for r in infer_types(wide).collect()}
    return apply_inferred_types(wide, types)


def json_records(files: DataFrame, members: list[str]) -> DataFrame:
    """Chosen members, as text, of the records in JSON files: an object is one record, an array one
    per element; files that aren't valid JSON give none."""
    document = text.strict_json(text.bytes_as_text("content"))
    kind = text.json_type(F.col("_document"))
    records = F.when(kind == "ARRAY", F.try_variant_get("_document", "$", "array<variant>")).when(kind == "OBJECT", F.array("_document"))
    rows = files.select(document.alias("_document")).select(F.explode(records).alias("_record"))
    return rows.select(*[F.try_variant_get("_record", f"$.{m}", "string").alias(m) for m in members])


def gate_report(sources: dict[str, tuple[DataFrame, list[dict]]]) -> DataFrame:
    """The rules of every source in one report. A source without rows fails its rules."""
    parts = []
    for name, (rows, rules) in sources.items():
        report = validate(rows, rules).withColumn("source", F.lit(name))
        if rows.isEmpty():
            report = report.withColumn("violations", F.lit(None).cast("long"))
        parts.append(report.select(*REPORT))
    return reduce(DataFrame.unionByName, parts)


def source_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endorsements from the catalog, landed policy CSV files and document sidecars, each with its rules."""
    prepare(spark)
    name = f"endorsements_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(name, table_path(tables_dir, "policy_endorsements"), "parquet")
    try:
        sidecars = filesrc.files_only(load(spark, tables_dir, "file_inventory")).where(
            (F.col("bucket") == "knowledge") & F.col("path").endswith("-metadata.json"))
        gross, net = "Gross Written Premium", "Net Written Premium"
        report = gate_report({
            "table": (read_table(spark, name), [
                {"rule_type": "unique", "rule_name": "unique_id", "columns": ["endorsement_id"]},
                {"rule_type": "custom", "rule_name": "created_late",
                 "function": lambda df: F.to_date("created_at") > F.col("effective_date")}]),
            "csv": (typed_csv_rows(feed_files(spark, tables_dir, None)), [
                {"rule_type": "range", "rule_name": "premium_range", "column": gross, "min_value": 0, "max_value": 50000},
                {"rule_type": "range", "rule_name": "rate_range", "column": "Commission Rate", "min_value": 0, "max_value": 1},
                {"rule_type": "custom", "rule_name": "net_above_gross",
                 "function": lambda df: numeric_column(df, net) > numeric_column(df, gross)}]),
            "json": (json_records(sidecars, ["owner", "security"]), [
                {"rule_type": "not_null", "rule_name": "has_owner", "columns": ["owner"]},
                {"rule_type": "custom", "rule_name": "unclassified", "function": lambda df: F.col("security") == "NONE"}]),
        })
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        spark.sql(f"DROP TABLE {name}")
