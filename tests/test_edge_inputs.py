"""Empty, header-only and absent inputs, and results that must not depend on file splits."""

from __future__ import annotations

import datetime as dt
from lakeward.plans import policy_ops

FOLDER = "policy_feed/run_dt=2026-10-29/"


def _inventory(spark, folder, files: dict[str, bytes]) -> str:
    rows = [("landing", FOLDER + name, len(content), dt.datetime(2026, 10, 29), content) for name, content in files.items()]
    spark.createDataFrame(rows, "bucket string, path string, size long, modified timestamp, content binary") \
        .write.parquet(f"{folder}/file_inventory.parquet")
    return str(folder)


def test_sample_does_not_depend_on_file_splits(spark, tmp_path):
    spark.range(20000).selectExpr("id policy_id", "string(id) policy_number", "timestamp_seconds(id) created_date", "'x' policy_status") \
        .coalesce(1).write.option("parquet.block.size", 16384).parquet(f"{tmp_path}/policy_history.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in (before, "20000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append({r["policy_id"] for r in policy_ops.hashed_sample(spark, str(tmp_path)).collect()})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and len(found[0]) == 1000
