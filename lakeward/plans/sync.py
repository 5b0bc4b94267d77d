"""Scheduled syncs that continue from what their last run stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.timeline import latest_versions
from lakeward.plans.topic_history import RUN_TIMES
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load
from lakeward.sources.versions import Versions

_EXACT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def crm_copy(spark: SparkSession, folder: str) -> Versions:
    """The stored copy; of several rows for a policy number the latest holds."""
    return Versions(spark, folder, {"target": lambda rows: latest_versions(rows, "policy_number", "updated_date")})


def sync_run(copy: Versions, source: DataFrame, version: int, run_time: str) -> None:
    """Bring ``copy`` up to ``run_time``: rows updated since the stored bookmark are reduced to the
    latest per policy number, and those that differ from the copy are written and committed together
    with the next bookmark. A run that was committed before changes nothing."""
    if version <= copy.version:
        return
    since = copy.facts.get("next_bookmark")
    rows = source.where(F.col("policy_number").isNotNull() & (F.col("updated_date") < F.lit(run_time).cast("timestamp")))
    rows = rows.where(F.col("updated_date") >= F.lit(since).cast("timestamp")) if since else rows
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.date_format(F.max("updated_date"), _EXACT).alias("last")).first()
    target = copy.read("target", source.schema).select("policy_number", F.struct(*source.columns).alias("_stored"))
    latest = latest_versions(rows, "policy_number", "updated_date")
    changed = latest.join(target, "policy_number", "left").where(~F.col("_stored").eqNullSafe(F.struct(*[latest[c] for c in source.columns])))

    def facts(written: dict[str, DataFrame]) -> dict:
        counts = written["target"].agg(F.count_if("_new").alias("inserted"), F.count_if(~F.col("_new")).alias("updated")).first()
        return {"run_time": run_time, "since": since, "extracted": seen["n"], "inserted": counts["inserted"], "updated": counts["updated"],
                "target_rows": copy.facts.get("target_rows", 0) + counts["inserted"], "next_bookmark": seen["last"] or since}

    copy.commit(version, {"target": changed.select(*[latest[c] for c in source.columns], F.col("_stored").isNull().alias("_new"))}, facts)


def crm_incremental_sync(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         run_times: tuple[str, ...] = RUN_TIMES) -> DataFrame:
    """Keep a CRM copy of the policies current over scheduled runs; one row per run."""
    prepare(spark)
    source = load(spark, tables_dir, "policy_history")
    copy = crm_copy(spark, output_dir or run_dir(spark, "crm_copy"))
    for version, run_time in enumerate(run_times):
        sync_run(copy, source, version, run_time)
    counts = ["extracted", "inserted", "updated", "target_rows"]
    rows = [tuple(f[c] for c in ("run_time", "since", *counts, "next_bookmark")) for f in copy.history()]
    report = spark.createDataFrame(rows, "run_time string, since string, extracted long, inserted long, updated long, "
                                         "target_rows long, next_bookmark string")
    return report.select(*[F.col(c) if c in counts else F.to_timestamp(c).alias(c) for c in report.columns])
