"""The policy text load for past months, each published only when enough of its records are sound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import documents, quality, shaping
from lakeward.plans.policy_text import EXTRACT_STATUSES, POLICY_RECORD_TEMPLATE, REQUIRED_FIELDS, enriched_policies
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load


def replace_months(rows: DataFrame, folder: str, file_format: str) -> None:
    """Write ``rows`` in one folder per ``run_month``, replacing only the months that they hold."""
    rows.write.mode("overwrite").partitionBy("run_month").option("partitionOverwriteMode", "dynamic") \
        .option("compression", "gzip").format(file_format).save(folder)


def policy_text_backfill(spark: SparkSession, tables_dir: str, first_month: str = "2019-01-01",
                         last_month: str = "2026-12-01", min_valid_percentage: float = 95.0,
                         output_dir: str | None = None) -> DataFrame:
    """Render the policies created in each month from ``first_month`` to ``last_month`` and publish
    the months in which at least ``min_valid_percentage`` of the records are sound.

    All months are rendered by one job. Published records go to ``output_dir/records`` as gzip text in
    creation order, rows without a policy number or company to ``output_dir/errors`` with the reason,
    both in one folder per month; other months' folders stay as they are, so months can be run together,
    alone or again. A month that earlier rows had published keeps those files when it fails later; its
    report row then says that it isn't published. Returns one row per month.
    """
    prepare(spark)
    out = output_dir or run_dir(spark, "policy_text_backfill")
    month = F.trunc("created_date", "month")
    first, last = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    policies = load(spark, tables_dir, "policy_history").where(
        F.col("policy_status").isin(*EXTRACT_STATUSES) & (F.col("created_date") >= first.cast("timestamp"))
        & (F.col("created_date") < F.add_months(last, 1).cast("timestamp"))).withColumn("run_month", month)
    good, bad = shaping.quarantine(policies, list(REQUIRED_FIELDS))

    enriched = enriched_policies(spark, tables_dir, policies=good)
    text = documents.render_template(enriched, POLICY_RECORD_TEMPLATE, values={
        "extracted_at": F.date_format("run_month", "yyyy-MM-dd HH:mm:ss")})
    rendered = enriched.select("run_month", "created_date", "policy_number", text.alias("text"))
    faults = reduce(lambda a, b: a + b, quality.record_faults(F.col("text")).values())
    staged = run_dir(spark, "policy_text_staged")
    rendered.withColumn("valid", faults == 0).write.parquet(staged)
    records = spark.read.parquet(staged)

    replace_months(bad.select("policy_id", "policy_number", "company_name", "created_date", "error_reason", "run_month"),
                   f"{out}/errors", "json")
    counts = records.groupBy("run_month").agg(F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid"))
    refused = bad.groupBy("run_month").agg(F.count(F.lit(1)).alias("quarantined"))
    months = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("run_month"))
    report = months.join(counts, "run_month", "left").join(refused, "run_month", "left").select(
        "run_month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "quarantined", "valid")])
    report = report.withColumn("published", (F.col("records") > 0)
                               & (F.col("valid") * 100.0 >= F.col("records") * F.lit(min_valid_percentage)))
    replace_months(report, f"{out}/months", "parquet")
    report = spark.read.schema(report.schema).parquet(f"{out}/months").where(F.col("run_month").between(first, last)).select(
        "run_month", "records", "quarantined", "valid", "published")

    published = F.broadcast(report.where("published").select("run_month"))  # one row per month
    replace_months(records.join(published, "run_month").hint("rebalance", "run_month")
                   .sortWithinPartitions("run_month", "created_date", "policy_number").select("text", "run_month"),
                   f"{out}/records", "text")
    return report


POLICY_TEXT_BACKFILL_SQL = """
WITH m AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS run_month),
p AS (SELECT date_trunc('month', p.created_date AT TIME ZONE 'UTC')::DATE AS run_month,
             p.policy_number IS NOT NULL AND p.company_name IS NOT NULL AS complete,
             trim(p.policy_number) <> '' AND trim(p.company_name) <> '' AND trim(coalesce(t.policy_type_name, '')) <> ''
             AND NOT coalesce(p.policy_end_date <= p.policy_start_date, false) AS sound
      FROM policy_history p LEFT JOIN policy_types t ON p.policy_type_id = t.policy_type_id
      WHERE p.policy_status IN ('ACTIVE', 'PENDING_RENEWAL', 'EXPIRED')),
c AS (SELECT m.run_month, coalesce(count_if(complete), 0) AS records,
             coalesce(count_if(NOT complete), 0) AS quarantined, coalesce(count_if(complete AND sound), 0) AS valid
      FROM m LEFT JOIN p ON m.run_month = p.run_month GROUP BY m.run_month)
SELECT run_month, records::BIGINT AS records, quarantined::BIGINT AS quarantined, valid::BIGINT AS valid,
       records > 0 AND 100 * valid >= 95 * records AS published
FROM c
"""
