"""Jobs over the dataset tables: compared with their reference SQL in DuckDB on the
smallest scale and on the odd tables (nulls, repeated rows and keys), and checked
for their stated properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same, data_root, duck
from lakeward.plans import (audience, custom, history, policy_ops,
                            products, streams, topics)

WITH_SQL = [
    (audience, "audience_hashed_upload", "AUDIENCE_HASHED_UPLOAD_SQL"),
    (audience, "audience_email_delta", "AUDIENCE_EMAIL_DELTA_SQL"),
    (audience, "encryption_statistics", "ENCRYPTION_STATISTICS_SQL"),
    (audience, "sensitive_field_mask", "SENSITIVE_FIELD_MASK_SQL"),
    (policy_ops, "daily_policy_counts", "DAILY_POLICY_COUNTS_SQL"),
    (policy_ops, "policy_version_summary", "POLICY_VERSION_SUMMARY_SQL"),
    (policy_ops, "broker_concentration", "BROKER_CONCENTRATION_SQL"),
    (policy_ops, "condition_filter", "CONDITION_FILTER_SQL"),
    (policy_ops, "exclusive_date_range", "EXCLUSIVE_DATE_RANGE_SQL"),
    (policy_ops, "row_routing", "ROW_ROUTING_SQL"),
    (policy_ops, "endorsement_counts", "ENDORSEMENT_COUNTS_SQL"),
    (policy_ops, "soft_delete_extract", "SOFT_DELETE_EXTRACT_SQL"),
    (policy_ops, "policy_incremental_extract", "POLICY_INCREMENTAL_EXTRACT_SQL"),
    (policy_ops, "export_formatting", "EXPORT_FORMATTING_SQL"),
    (policy_ops, "policy_extract_batches", "POLICY_EXTRACT_BATCHES_SQL"),
    (policy_ops, "delimited_export", "DELIMITED_EXPORT_SQL"),
    (policy_ops, "compressed_export", "COMPRESSED_EXPORT_SQL"),
    (policy_ops, "table_bulk_load", "TABLE_BULK_LOAD_SQL"),
    (products, "asset_payloads", "ASSET_PAYLOADS_SQL"),
    (products, "feed_item_attributes", "FEED_ITEM_ATTRIBUTES_SQL"),
    (topics, "topic_offset_plan", "TOPIC_OFFSET_PLAN_SQL"),
    (topics, "topic_schema_ids", "TOPIC_SCHEMA_IDS_SQL"),
    (topics, "topic_backfill_rounds", "TOPIC_BACKFILL_ROUNDS_SQL"),
    (topics, "topic_schema_usage", "TOPIC_SCHEMA_USAGE_SQL"),
    (topics, "topic_pipe_lines", "TOPIC_PIPE_LINES_SQL"),
    (topics, "topic_decode_messages", "TOPIC_DECODE_MESSAGES_SQL"),
    (topics, "message_consume", "MESSAGE_CONSUME_SQL"),
    (topics, "topic_schema_distribution", "TOPIC_SCHEMA_DISTRIBUTION_SQL"),
    (policy_ops, "audit_run_summary", "AUDIT_RUN_SUMMARY_SQL"),
    (products, "price_offering_assets", "PRICE_OFFERING_ASSETS_SQL"),
    (audience, "column_encryption_roundtrip", "COLUMN_ENCRYPTION_ROUNDTRIP_SQL"),
    (policy_ops, "staged_partition_write", "STAGED_PARTITION_WRITE_SQL"),
    (policy_ops, "reporting_extract_build", "REPORTING_EXTRACT_BUILD_SQL"),
    (policy_ops, "sql_script_run", "SQL_SCRIPT_RUN_SQL"),
    (policy_ops, "table_lifecycle_ops", "TABLE_LIFECYCLE_OPS_SQL"),
    (policy_ops, "crm_policy_upsert", "CRM_POLICY_UPSERT_SQL"),
    (topics, "topic_archive_batch", "TOPIC_ARCHIVE_BATCH_SQL"),
    (streams, "topic_archive_stream", "TOPIC_ARCHIVE_STREAM_SQL"),
    (streams, "message_publish", "MESSAGE_PUBLISH_SQL"),
    (history, "inforce_premium_by_month", "INFORCE_PREMIUM_BY_MONTH_SQL"),
    (history, "policy_change_log", "POLICY_CHANGE_LOG_SQL"),
    (custom, "per_group_compute", "PER_GROUP_COMPUTE_SQL"),
    (custom, "user_row_transform", "USER_ROW_TRANSFORM_SQL"),
    (custom, "ordered_batch_delivery", "ORDERED_BATCH_DELIVERY_SQL"),
]

SCALES = ["sf0.001", "odd"]


def tables(scale: str) -> str:
    path = os.path.join(data_root(), scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,name,sql", WITH_SQL, ids=[w[1] for w in WITH_SQL])
def test_job_matches_reference_sql(spark, scale, module, name, sql):
    folder = tables(scale)
    con = duck(folder)
    query = getattr(module, sql)
    result = getattr(module, name)(spark, folder)
    columns = [d[0] for d in con.execute(query).description]
    assert_same(result, con, query, [c for c in result.columns if c in columns])


def test_encryption_round_trip_restores_everything(spark):
    rows = audience.column_encryption_roundtrip(spark, tables("odd")).collect()
    assert {r["column_name"] for r in rows} == {"email", "phone", "first_name", "last_name"}
    assert all(r["mismatches"] == 0 and r["encrypted_rows"] + r["passthrough_rows"] == r["total_rows"] for r in rows)


def test_upsert_keeps_one_row_per_key(spark):
    con = duck(tables("sf0.001"))
    result = policy_ops.crm_policy_upsert(spark, tables("sf0.001"))
    keys = [r["policy_number"] for r in result.select("policy_number").collect()]
    assert len(keys) == len(set(keys))
    want = con.execute("SELECT count(DISTINCT policy_number) FROM policy_history "
                       "WHERE policy_number IS NOT NULL AND updated_date IS NOT NULL").fetchone()[0]
    assert len(keys) == want


def test_schema_distribution_shares_sum_to_one(spark):
    dist = topics.topic_schema_distribution(spark, tables("odd"), allow_multiple_schemas=True).collect()
    for topic in {r["topic"] for r in dist}:
        part = [r for r in dist if r["topic"] == topic]
        assert sum(r["share"] for r in part) == pytest.approx(1.0)
        assert sum(r["is_dominant"] for r in part) == 1


def test_stream_archive_restarts_without_loss_or_repeat(spark, tmp_path):
    """Message files arrive in three lots between restarts; every offset after the
    bookmarks is archived exactly once."""
    folder = tables("sf0.001")
    log = spark.read.parquet(f"{folder}/topic_messages.parquet")
    bookmarks = spark.read.parquet(f"{folder}/consumer_offsets.parquet")
    landing_dir = str(tmp_path / "arrivals")
    out = str(tmp_path / "archive")
    ordered = log.withColumn("lot", F.ntile(3).over(Window.orderBy("offset")))
    for lot in (1, 2, 3):
        ordered.where(F.col("lot") == lot).drop("lot").write.mode("overwrite").parquet(f"{landing_dir}/lot={lot}")
        streams.run_topic_archive(spark, f"{landing_dir}/*", bookmarks, out)
    # a redelivered lot arrives again after a restart
    ordered.where(F.col("lot") == 2).drop("lot").write.mode("overwrite").parquet(f"{landing_dir}/lot=4")
    result = streams.run_topic_archive(spark, f"{landing_dir}/*", bookmarks, out)
    got = [(r["topic"], r["partition"], r["offset"]) for r in result.collect()]
    marks = {(r["topic"], r["partition"]): r["last_offset"] for r in bookmarks.collect()}
    want = {(r["topic"], r["partition"], r["offset"]) for r in log.select("topic", "partition", "offset").collect()
            if marks.get((r["topic"], r["partition"])) is None or r["offset"] > marks[(r["topic"], r["partition"])]}
    assert len(got) == len(set(got))
    assert set(got) == want


def test_file_arrivals_processed_once_across_restarts(spark, tmp_path):
    folder = tables("sf0.001")
    out = str(tmp_path / "ingest")
    first = streams.run_arrival_ingest(spark, f"{folder}/file_inventory.parquet", out).count()
    again = streams.run_arrival_ingest(spark, f"{folder}/file_inventory.parquet", out)
    assert again.count() == first == again.select("path").distinct().count()


SMOKE = [(policy_ops, "hashed_sample"), (policy_ops, "staged_partition_write"), (policy_ops, "reporting_extract_build"),
         (policy_ops, "sql_script_run"), (policy_ops, "table_lifecycle_ops"), (policy_ops, "audit_run_summary"),
         
         (products, "price_offering_assets"),
         
         
         
         (topics, "topic_pipe_lines"), (topics, "topic_schema_usage"), (topics, "topic_decode_messages"),
         (topics, "topic_archive_batch"), (topics, "message_consume"), (streams, "message_publish"),
         
         
         (custom, "user_row_transform"), (custom, "per_group_compute"),
         (custom, "ordered_batch_delivery")]


@pytest.mark.parametrize("module,name", SMOKE, ids=[s[1] for s in SMOKE])
def test_job_runs_on_odd_tables(spark, module, name):
    getattr(module, name)(spark, tables("odd")).write.format("noop").mode("overwrite").save()


def test_strided_schema_usage_keeps_every_kth(spark):
    full = topics.topic_schema_usage(spark, tables("sf0.001"))
    sampled = topics.topic_schema_usage(spark, tables("sf0.001"), sample_size=10)
    total = full.groupBy("topic", "partition").sum("message_count").collect()
    kept = {(r[0], r[1]): r[2] for r in sampled.groupBy("topic", "partition").sum("message_count").collect()}
    for topic, partition, n in total:
        k = max(1, n // 10)
        assert kept[(topic, partition)] == (n + k - 1) // k


def test_sample_is_bounded_and_reproducible(spark):
    folder = tables("sf0.001")
    a = policy_ops.hashed_sample(spark, folder, percentage=50, max_records=100, seed=7).collect()
    b = policy_ops.hashed_sample(spark, folder, percentage=50, max_records=100, seed=7).collect()
    assert len(a) == 100 and sorted(map(tuple, a)) == sorted(map(tuple, b))
