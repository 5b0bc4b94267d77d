"""Jobs built on caller-supplied functions: a registered row transform, a per-run
computation over the audit trail and batched delivery."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import custom, relational
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load

POLICY_TRANSFORM_SCHEMA = ("policy_id bigint, policy_number string, company_name_clean string, "
                           "premium_ratio double, premium_band string")


@custom.register("normalize_policy")
def normalize_policy(pdf: pd.DataFrame) -> pd.DataFrame:
    """Clean company names (trimmed, inner blanks collapsed) and derive the net to
    gross premium ratio and a premium band."""
    gross = pd.to_numeric(pdf["gross_written_premium"], errors="coerce").astype("float64")
    net = pd.to_numeric(pdf["net_written_premium"], errors="coerce").astype("float64")
    ratio = np.where((gross > 0) & net.notna(), net / gross.where(gross > 0), np.nan)
    band = pd.cut(gross, [-np.inf, 0, 10_000, 100_000, np.inf], labels=["none", "small", "medium", "large"])
    return pd.DataFrame({
        "policy_id": pdf["policy_id"],
        "policy_number": pdf["policy_number"],
        "company_name_clean": pdf["company_name"].str.strip().str.split().str.join(" "),
        "premium_ratio": ratio,
        "premium_band": band.astype("object").where(gross.notna(), None),
    })


def user_row_transform(spark: SparkSession, tables_dir: str, function_name: str = "normalize_policy",
                       schema: str = POLICY_TRANSFORM_SCHEMA) -> DataFrame:
    """Apply a registered function to policy rows in flight."""
    prepare(spark)
    df = load(spark, tables_dir, "policy_history").select(
        "policy_id", "policy_number", "company_name", "gross_written_premium", "net_written_premium")
    return custom.transform_rows(df, function_name, schema)


RUN_STATS_SCHEMA = ("dag_id string, run_id string, tasks bigint, failed_tasks bigint, retries bigint, "
                    "wall_seconds double, finished boolean")


@custom.register("run_statistics", arrow=True)
def run_statistics(events: pa.Table) -> pa.Table:
    """One run's statistics from its audit events (exact repeats counted once)."""
    kinds, tasks = events["event_type"].to_pylist(), events["task_id"].to_pylist()
    retries = events.filter(pc.equal(events["event_type"], "TASK_RETRY"))
    times = pc.min_max(events["timestamp"].cast(pa.int64())).as_py()
    return pa.table({
        "dag_id": events["dag_id"][:1], "run_id": events["run_id"][:1],
        "tasks": [len({t for t in tasks if t is not None})],
        "failed_tasks": [len({t for t, k in zip(tasks, kinds) if k == "TASK_FAILURE" and t is not None})],
        "retries": [retries.group_by(retries.column_names).aggregate([]).num_rows if len(retries) > 1 else len(retries)],
        "wall_seconds": pa.array([None if times["min"] is None else (times["max"] - times["min"]) / 1e6], pa.float64()),
        "finished": [not {"JOB_SUCCESS", "JOB_FAILURE", "JOB_END"}.isdisjoint(kinds)]})


def per_group_compute(spark: SparkSession, tables_dir: str, function_name: str = "run_statistics",
                      schema: str = RUN_STATS_SCHEMA, fail_on_empty: bool = True) -> DataFrame:
    """One computation per pipeline run of the audit trail (runs are bounded groups)."""
    prepare(spark)
    events = load(spark, tables_dir, "audit_events").select("dag_id", "run_id", "task_id", "event_type", "timestamp",
                                                            "duration_seconds", "message")
    return custom.for_each(events, ["dag_id", "run_id"], function_name, schema, fail_on_empty)


def outbox_endpoint(root: str):
    """A delivery endpoint writing each batch as a JSON-lines file under ``root``; missing
    values, policy numbers included, are written as null."""
    def send(number: int, pdf: pd.DataFrame) -> None:
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(root)
        filesystem.create_dir(base, recursive=True)
        records = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
        body = "\n".join(json.dumps(r, default=str) for r in records).encode("utf-8")
        with filesystem.open_output_stream(f"{base}/batch-{number:08d}.jsonl", compression=None) as out:
            out.write(body)
    return send


def ordered_batch_delivery(spark: SparkSession, tables_dir: str, batch_size: int = 1000,
                           output_dir: str | None = None) -> DataFrame:
    """Deliver the ordered policy extract in fixed-size batches; one receipt per batch
    (rows, status, error) is stored, and the totals of processed, successful and
    failed rows are written beside them."""
    prepare(spark)
    df = load(spark, tables_dir, "policy_history").select("policy_id", "policy_number", "created_date", "updated_date",
                                                          "policy_status")
    order = [F.col("created_date").asc(), F.col("policy_number").asc_nulls_first(),
             F.col("policy_id").asc(), F.col("updated_date").asc_nulls_first()]
    batches = relational.ordered_batches(df, order, batch_size).drop("row_number")
    out = output_dir or run_dir(spark, "batch_delivery")
    receipts = custom.send_batches(batches, "batch_number", outbox_endpoint(f"{out}/outbox"))
    receipts.write.mode("overwrite").parquet(f"{out}/receipts")
    stored = spark.read.parquet(f"{out}/receipts")
    custom.delivery_summary(stored).write.mode("overwrite").json(f"{out}/summary")
    return stored

PER_GROUP_COMPUTE_SQL = """
WITH e AS (SELECT DISTINCT dag_id, run_id, task_id, event_type, "timestamp", duration_seconds, message
           FROM audit_events)
SELECT dag_id, run_id, count(DISTINCT task_id) AS tasks,
       count(DISTINCT task_id) FILTER (WHERE event_type = 'TASK_FAILURE') AS failed_tasks,
       count_if(event_type = 'TASK_RETRY') AS retries,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS wall_seconds,
       bool_or(event_type IN ('JOB_SUCCESS', 'JOB_FAILURE', 'JOB_END')) AS finished
FROM e GROUP BY dag_id, run_id
"""

ORDERED_BATCH_DELIVERY_SQL = """
WITH n AS (SELECT ceil(row_number() OVER (ORDER BY created_date, policy_number NULLS FIRST, policy_id,
                                                          updated_date NULLS FIRST) / 1000)::BIGINT AS batch_number
           FROM policy_history)
SELECT batch_number, count(*) AS rows, 'SUCCEEDED' AS status, NULL::VARCHAR AS error
FROM n GROUP BY batch_number
"""

USER_ROW_TRANSFORM_SQL = """
SELECT policy_id, policy_number,
       CASE WHEN company_name IS NULL THEN NULL
            ELSE array_to_string(list_filter(regexp_split_to_array(company_name,
                   '[\\s\\x{0B}\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'),
                   lambda x: x <> ''), ' ') END AS company_name_clean,
       CASE WHEN gross_written_premium > 0 AND net_written_premium IS NOT NULL
            THEN net_written_premium::DOUBLE / gross_written_premium::DOUBLE END AS premium_ratio,
       CASE WHEN gross_written_premium IS NULL THEN NULL WHEN gross_written_premium <= 0 THEN 'none'
            WHEN gross_written_premium <= 10000 THEN 'small' WHEN gross_written_premium <= 100000 THEN 'medium'
            ELSE 'large' END AS premium_band
FROM policy_history
"""
