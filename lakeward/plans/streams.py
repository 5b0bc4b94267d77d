"""Streaming jobs over the dataset folder: the continuous topic archive, the
exactly-once file arrival ingest, and message publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.plans.topics import TOPIC_PIPE_LINES_SQL
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load, stream_parquet, table_path
from lakeward.streaming import arrivals, publish, topics


def run_topic_archive(spark: SparkSession, source: str, bookmarks: DataFrame,
                      output_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the message files that have arrived into the archive (one availableNow
    run) and return everything archived so far; calling it again after a stop resumes
    from the checkpoint."""
    stream = stream_parquet(spark, source, max_files_per_trigger)
    query = topics.archive_stream(stream, bookmarks, f"{output_dir}/archive", f"{output_dir}/state")
    query.awaitTermination()
    return topics.archived_lines(spark, f"{output_dir}/archive")


def topic_archive_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         restarts: int = 1) -> DataFrame:
    """Archive the topics as a checkpointed stream, stopping and restarting it
    ``restarts`` times; the result lists each archived offset once."""
    prepare(spark)
    out = output_dir or run_dir(spark, "topic_archive_stream")
    bookmarks = load(spark, tables_dir, "consumer_offsets")
    result = None
    for _ in range(restarts + 1):
        result = run_topic_archive(spark, table_path(tables_dir, "topic_messages"), bookmarks, out)
    return result


def run_arrival_ingest(spark: SparkSession, source: str, output_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    listing = stream_parquet(spark, source, max_files_per_trigger)
    query = arrivals.ingest_arrivals(listing, f"{output_dir}/ingested", f"{output_dir}/checkpoint")
    query.awaitTermination()
    return arrivals.ingested(spark, f"{output_dir}/ingested")


def file_arrival_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        restarts: int = 1) -> DataFrame:
    """Count the data rows of every landed policy CSV file exactly once as a stream,
    across ``restarts`` stop/start cycles."""
    prepare(spark)
    out = output_dir or run_dir(spark, "file_arrival_ingest")
    result = None
    for _ in range(restarts + 1):
        result = run_arrival_ingest(spark, table_path(tables_dir, "file_inventory"), out)
    return result


def message_publish(spark: SparkSession, tables_dir: str, topic_name: str = "policy.versions",
                    message_attributes: dict[str, str] | None = None, output_dir: str | None = None) -> DataFrame:
    """Every policy version as a JSON message keyed by policy number, delivered to a
    JSON-lines sink (or Kafka when configured through ``publish.deliver``)."""
    prepare(spark)
    attrs = message_attributes or {"source": "policy_history", "content_type": "application/json"}
    messages = publish.as_messages(load(spark, tables_dir, "policy_history"), topic_name, "policy_number", attrs)
    out = output_dir or run_dir(spark, "message_publish")
    publish.deliver(messages, path=out)
    return messages


TOPIC_ARCHIVE_STREAM_SQL = """
WITH lines AS (""" + TOPIC_PIPE_LINES_SQL + """),
b AS (SELECT topic, "partition", max(last_offset) AS last FROM consumer_offsets GROUP BY ALL)
SELECT l.topic, l."partition", l."offset", l.line FROM lines l LEFT JOIN b USING (topic, "partition")
WHERE b.last IS NULL OR l."offset" > b.last
"""

# Each policy column with how it is spelled inside the message JSON.
_MESSAGE_FIELDS = [
    ("policy_id", "{c}::VARCHAR"), ("policy_number", "to_json({c})"), ("company_name", "to_json({c})"),
    ("policy_type_id", "{c}::VARCHAR"), ("broker_id", "{c}::VARCHAR"), ("underwriter_id", "{c}::VARCHAR"),
    ("product_id", "{c}::VARCHAR"), ("coverage_territory", "to_json({c})"), ("coverage_limits", "to_json({c})"),
    ("policy_status", "to_json({c})"), ("policy_start_date", "'\"' || strftime({c}, '%Y-%m-%d') || '\"'"),
    ("policy_end_date", "'\"' || strftime({c}, '%Y-%m-%d') || '\"'"), ("gross_written_premium", "{c}::VARCHAR"),
    ("net_written_premium", "{c}::VARCHAR"), ("deductible_amount", "{c}::VARCHAR"), ("retention_amount", "{c}::VARCHAR"),
    ("created_date", "'\"' || strftime({c}, '%Y-%m-%dT%H:%M:%S.%f') || 'Z\"'"),
    ("updated_date", "'\"' || strftime({c}, '%Y-%m-%dT%H:%M:%S.%f') || 'Z\"'"), ("is_deleted", "{c}::VARCHAR"),
]

MESSAGE_PUBLISH_SQL = """
SELECT 'policy.versions' AS topic, policy_number AS key,
       '{{' || array_to_string(list_filter([{members}], lambda m: m IS NOT NULL), ',') || '}}' AS value,
       MAP {{'source': 'policy_history', 'content_type': 'application/json'}} AS attributes
FROM policy_history
""".format(members=", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE '\"{c}\":' || {spelling.format(c=c)} END" for c, spelling in _MESSAGE_FIELDS))
