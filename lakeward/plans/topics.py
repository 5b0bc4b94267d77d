"""Message topic jobs: read plans, archive lines, schema ids, usage and decoding, the
bounded archive run with bookmark commits, backfill rounds and bounded consumption."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import topics
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load

KNOWN_SCHEMA_IDS = (101, 102, 205, 311, 312)
DEFAULT_RUN_TIME = "2026-12-31 00:00:00"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return load(spark, tables_dir, "topic_messages")


def _bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "consumer_offsets").dropDuplicates(["topic", "partition"])


def topic_offset_plan(spark: SparkSession, tables_dir: str, max_messages: int = 1000) -> DataFrame:
    """Next bounded read of every partition from the bookmarks and the log's marks."""
    return topics.offset_ranges(_log(spark, tables_dir), _bookmarks(spark, tables_dir), max_messages)


def topic_pipe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned pipe-delimited archive line per distinct message."""
    lines = topics.pipe_lines(topics.distinct_messages(_log(spark, tables_dir)))
    return lines.select("topic", "partition", "offset", "line")


def topic_schema_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message's schema id from its wire frame or headers."""
    msgs = topics.with_schema_ids(topics.distinct_messages(_log(spark, tables_dir)))
    return msgs.select("topic", "partition", "offset", "framed", "schema_id")


def topic_schema_usage(spark: SparkSession, tables_dir: str, sample_size: int | None = None) -> DataFrame:
    """Messages and first/last offsets per partition and schema id, optionally strided."""
    return topics.schema_usage(_log(spark, tables_dir), sample_size)


def topic_schema_distribution(spark: SparkSession, tables_dir: str, allow_multiple_schemas: bool = True) -> DataFrame:
    """Schema ids per topic with shares and the dominant id. Without ``allow_multiple_schemas``
    a topic that carries several ids fails the job with ``MixedSchemasError``."""
    dist = topics.schema_distribution(_log(spark, tables_dir))
    if not allow_multiple_schemas:
        mixed = [r["topic"] for r in topics.mixed_topics(dist).collect()]
        if mixed:
            raise topics.MixedSchemasError(f"topics with several schema ids: {', '.join(sorted(mixed))}")
    return dist


def topic_decode_messages(spark: SparkSession, tables_dir: str,
                          known_ids: tuple[int, ...] = KNOWN_SCHEMA_IDS) -> DataFrame:
    """Framed messages decoded by schema id; failures and unframed messages marked."""
    return topics.decode_messages(_log(spark, tables_dir), list(known_ids))


def _planned_lines(log: DataFrame, plan: DataFrame, run_time: str) -> DataFrame:
    """Header and message lines of the planned ranges, with ordering columns."""
    keys = ["topic", "partition"]
    msgs = topics.distinct_messages(log).join(plan.select(*keys, "start_offset", "end_offset"), keys)
    msgs = msgs.where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") <= F.col("end_offset")))
    body = topics.pipe_lines(msgs).select(*keys, F.lit(1).alias("_kind"), "offset", "line")
    heads = topics.batch_headers(plan, F.lit(run_time)).select(*keys, F.lit(0).alias("_kind"),
                                                               F.lit(None).cast("bigint").alias("offset"), "line")
    return heads.unionByName(body)


def _write_archive(lines: DataFrame, path: str, keys: list[str]) -> None:
    """One bzip2 text file per planned partition: header first, then offset order."""
    (lines.repartition(*keys).sortWithinPartitions(*keys, "_kind", "offset")
     .select(*keys, topics.escaped_line(F.col("line")).alias("value"))
     .write.mode("overwrite").partitionBy(*keys).option("compression", "bzip2").text(path))


def archive_run(spark: SparkSession, log: DataFrame, bookmarks: DataFrame, output_dir: str,
                max_messages: int = 1000, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """One bounded archive run: plan, write the files, then store and return the new
    bookmarks. The bookmarks are written only after the files, so a crash in between
    leaves the old bookmarks and the next run rewrites the same ranges."""
    plan = topics.offset_ranges(log, bookmarks, max_messages)
    plan.write.mode("overwrite").parquet(f"{output_dir}/plan")
    plan = spark.read.parquet(f"{output_dir}/plan")
    _write_archive(_planned_lines(log, plan, run_time), f"{output_dir}/files", ["topic", "partition"])
    committed = plan.select("topic", "partition", F.col("end_offset").alias("last_offset"),
                            F.lit("COMMITTED").alias("status"))
    kept = bookmarks.select("topic", "partition", "last_offset", "status") \
        .join(committed.select("topic", "partition"), ["topic", "partition"], "left_anti")
    committed.unionByName(kept).write.mode("overwrite").parquet(f"{output_dir}/bookmarks")
    return spark.read.parquet(f"{output_dir}/bookmarks")


def topic_archive_batch(spark: SparkSession, tables_dir: str, max_messages: int = 1000,
                        run_time: str = DEFAULT_RUN_TIME, output_dir: str | None = None) -> DataFrame:
    """One scheduled archive run over the topics; returns the new bookmark table."""
    out = output_dir or run_dir(spark, "topic_archive_batch")
    return archive_run(spark, _log(spark, tables_dir), _bookmarks(spark, tables_dir), out, max_messages, run_time)


def topic_backfill_rounds(spark: SparkSession, tables_dir: str, max_messages: int = 1000,
                          run_time: str = DEFAULT_RUN_TIME, output_dir: str | None = None) -> DataFrame:
    """Repeated bounded runs until every partition has caught up.

    Run ``r`` of a partition reads ``[s + n(r-1), s + nr - 1]`` (``s`` its first start),
    so all runs are computed in one distributed pass: each message gets its run number,
    files are written per run and partition, and the bookmarks after each run are
    stored per run. Returns runs needed, final bookmark and archived offsets."""
    log = _log(spark, tables_dir)
    bookmarks = _bookmarks(spark, tables_dir)
    out = output_dir or run_dir(spark, "topic_backfill")
    first = topics.offset_ranges(log, bookmarks, 1 << 62)
    marks = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("h"))
    span = F.col("high_offset") - F.col("start_offset")
    rounds = first.select("topic", "partition", "start_offset", "high_offset",
                          F.ceil(span / F.lit(max_messages)).cast("int").alias("rounds"))
    per_round = rounds.select("topic", "partition", "start_offset", "high_offset",
                              F.explode(F.sequence(F.lit(1), F.col("rounds"))).alias("run"))
    plan = per_round.select(
        "topic", "partition", "run",
        (F.col("start_offset") + (F.col("run") - 1) * max_messages).alias("start_offset"),
        F.least(F.col("start_offset") + F.col("run") * max_messages - 1, F.col("high_offset") - 1).alias("end_offset"))
    plan.write.mode("overwrite").parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    msgs = topics.distinct_messages(log).join(rounds.select("topic", "partition", "start_offset"), ["topic", "partition"]) \
        .where(F.col("offset") >= F.col("start_offset")) \
        .withColumn("run", (F.floor((F.col("offset") - F.col("start_offset")) / F.lit(max_messages)) + 1).cast("int"))
    body = topics.pipe_lines(msgs).select("run", "topic", "partition", F.lit(1).alias("_kind"), "offset", "line")
    heads = topics.batch_headers(plan, F.lit(run_time)).select(
        "run", "topic", "partition", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("offset"), "line")
    _write_archive(heads.unionByName(body), f"{out}/files", ["run", "topic", "partition"])
    plan.select("run", "topic", "partition", F.col("end_offset").alias("last_offset"),
                F.lit("COMMITTED").alias("status")).write.mode("overwrite").partitionBy("run").parquet(f"{out}/bookmarks")
    archived = msgs.groupBy("topic", "partition").agg(F.count_distinct("offset").alias("archived"))
    stored = bookmarks.select("topic", "partition", F.col("last_offset").alias("_stored"))
    result = marks.join(rounds.select("topic", "partition", "rounds"), ["topic", "partition"], "left") \
        .join(stored, ["topic", "partition"], "left").join(archived, ["topic", "partition"], "left")
    n_rounds = F.coalesce(F.col("rounds"), F.lit(0)).cast("int")
    return result.select("topic", "partition", n_rounds.alias("rounds"),
                         F.when(n_rounds > 0, F.col("h") - 1).otherwise(F.col("_stored")).alias("final_offset"),
                         F.coalesce(F.col("archived"), F.lit(0)).cast("bigint").alias("archived"))


class MessageRejected(ValueError):
    """A message the processor refuses, with a fixed reason."""


def parse_policy_message(record: dict) -> str:
    """Default message processor: ``event:policy_number`` of a JSON object body (an
    event that is not text is left empty); other messages are rejected with a reason."""
    raw = record["body"]
    if raw is None:
        raise MessageRejected("empty message")
    try:
        body = json.loads(raw)
    except ValueError:
        raise MessageRejected("invalid JSON") from None
    if not isinstance(body, dict):
        raise MessageRejected("not a JSON object")
    number = body.get("policy_number")
    if not isinstance(number, str) or not number:
        raise MessageRejected("no policy number")
    event = body.get("event")
    return f"{event if isinstance(event, str) else ''}:{number}"


def consume(log: DataFrame, bookmarks: DataFrame, message_processor: Callable[[dict], str],
            max_messages: int = 100) -> tuple[DataFrame, DataFrame]:
    """Bounded consumption: the next ``max_messages`` per partition after the bookmarks
    go through the caller's processor in Arrow batches; a failing message becomes an
    error row. Returns the results and the bookmarks to acknowledge afterwards."""
    plan = topics.offset_ranges(log, bookmarks, max_messages)
    msgs = topics.distinct_messages(log).join(plan.select("topic", "partition", "start_offset", "end_offset"),
                                              ["topic", "partition"]) \
        .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") <= F.col("end_offset")))
    from lakeward.functions import text
    inputs = msgs.select("topic", "partition", "offset",
                         text.bytes_as_text(text.frame_body("value")).alias("body"))

    def run(batches):
        for pdf in batches:
            status, result, error = [], [], []
            for rec in pdf.to_dict("records"):
                try:
                    result.append(message_processor(rec))
                    status.append("PROCESSED")
                    error.append(None)
                except Exception as exc:
                    result.append(None)
                    status.append("ERROR")
                    error.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"topic": pdf["topic"], "partition": pdf["partition"], "offset": pdf["offset"],
                                "status": status, "result": result, "error": error})
    results = inputs.mapInPandas(run, "topic string, partition int, offset bigint, status string, result string, error string")
    acks = plan.select("topic", "partition", F.col("end_offset").alias("last_offset"), F.lit("COMMITTED").alias("status"))
    return results, acks


def message_consume(spark: SparkSession, tables_dir: str, max_messages: int = 100,
                    message_processor: Callable[[dict], str] = parse_policy_message,
                    output_dir: str | None = None) -> DataFrame:
    """Consume a bounded batch through a processor; results are written first, then the
    new bookmarks (acknowledgement)."""
    out = output_dir or run_dir(spark, "message_consume")
    results, acks = consume(_log(spark, tables_dir), _bookmarks(spark, tables_dir), message_processor, max_messages)
    results.write.mode("overwrite").parquet(f"{out}/results")
    acks.write.mode("overwrite").parquet(f"{out}/acks")
    return spark.read.parquet(f"{out}/results")


TOPIC_OFFSET_PLAN_SQL = """
WITH m AS (SELECT topic, "partition", min("offset") AS low_offset, max("offset") + 1 AS high_offset
           FROM topic_messages GROUP BY ALL),
b AS (SELECT topic, "partition", max(last_offset) AS last FROM consumer_offsets GROUP BY ALL),
p AS (SELECT m.*, CASE WHEN b.last IS NULL THEN low_offset ELSE greatest(b.last + 1, low_offset) END AS start_offset
      FROM m LEFT JOIN b USING (topic, "partition"))
SELECT topic, "partition", low_offset, high_offset, start_offset,
       least(start_offset + 999, high_offset - 1) AS end_offset
FROM p WHERE start_offset <= least(start_offset + 999, high_offset - 1)
"""

TOPIC_SCHEMA_IDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false) AS framed,
       CASE WHEN coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false)
            THEN ('0x' || substr(hex(value), 3, 8))::BIGINT
            ELSE try_cast(trim(decode(list_filter(headers, lambda h: h.key IN ('schema-id', 'schema_id'))[1].value)) AS BIGINT)
       END AS schema_id
FROM topic_messages
"""

TOPIC_BACKFILL_ROUNDS_SQL = """
WITH m AS (SELECT topic, "partition", min("offset") AS low, max("offset") + 1 AS h FROM topic_messages GROUP BY ALL),
b AS (SELECT topic, "partition", max(last_offset) AS last FROM consumer_offsets GROUP BY ALL),
s AS (SELECT m.*, b.last, CASE WHEN b.last IS NULL THEN low ELSE greatest(b.last + 1, low) END AS s
      FROM m LEFT JOIN b USING (topic, "partition"))
SELECT topic, "partition",
       CASE WHEN s >= h THEN 0 ELSE ceil((h - s) / 1000)::INT END AS rounds,
       CASE WHEN s >= h THEN last ELSE h - 1 END AS final_offset,
       (SELECT count(DISTINCT t."offset") FROM topic_messages t
        WHERE t.topic = s.topic AND t."partition" = s."partition" AND t."offset" >= s.s AND t."offset" <= s.h - 1) AS archived
FROM s
"""

_SCHEMA_ID_CTE = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         CASE WHEN coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false)
              THEN ('0x' || substr(hex(value), 3, 8))::BIGINT
              ELSE try_cast(trim(decode(list_filter(headers, lambda h: h.key IN ('schema-id', 'schema_id'))[1].value)) AS BIGINT)
         END AS schema_id
  FROM topic_messages)
"""

TOPIC_SCHEMA_USAGE_SQL = _SCHEMA_ID_CTE + """
SELECT topic, "partition", schema_id, count(*) AS message_count, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM m GROUP BY topic, "partition", schema_id
"""

TOPIC_SCHEMA_DISTRIBUTION_SQL = _SCHEMA_ID_CTE + """,
p AS (SELECT topic, schema_id, count(*) AS message_count, count(DISTINCT "partition") AS partition_count
      FROM m WHERE schema_id IS NOT NULL GROUP BY topic, schema_id)
SELECT topic, schema_id, message_count, message_count / sum(message_count) OVER (PARTITION BY topic) AS share,
       partition_count,
       row_number() OVER (PARTITION BY topic ORDER BY message_count DESC, schema_id) = 1 AS is_dominant
FROM p
"""

# Cleaning keeps only bytes 0x20-0x7E, tab, LF and CR (every byte of a multi-byte or
# invalid sequence goes), so the reference filters bytes instead of decoding text.
_CLEAN_BYTES = ("replace(array_to_string(list_transform(list_filter(regexp_extract_all(hex({b}), '..'), "
                "lambda h: ('0x' || h)::INT BETWEEN 32 AND 126 OR ('0x' || h)::INT IN (9, 10, 13)), "
                "lambda h: chr(('0x' || h)::INT)), ''), '|', '¦')")

TOPIC_PIPE_LINES_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", value,
         coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false) AS framed,
         CASE WHEN coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false)
              THEN ('0x' || substr(hex(value), 3, 8))::BIGINT
              ELSE try_cast(trim(decode(list_filter(headers, lambda h: h.key IN ('schema-id', 'schema_id'))[1].value)) AS BIGINT)
         END AS schema_id
  FROM topic_messages)
SELECT topic, "partition", "offset",
       concat_ws('|', {topic}, "partition"::VARCHAR, "offset"::VARCHAR,
                 strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%f+00:00'),
                 CASE WHEN "key" IS NULL THEN 'NULL' ELSE {key} END,
                 CASE WHEN value IS NULL THEN 'NULL' WHEN framed THEN {body} ELSE {value} END,
                 schema_id::VARCHAR) AS line
FROM m
""".format(topic=_CLEAN_BYTES.format(b="topic::BLOB"), key=_CLEAN_BYTES.format(b='"key"'),
           body=_CLEAN_BYTES.format(b="unhex(substr(hex(value), 11))"), value=_CLEAN_BYTES.format(b="value"))

TOPIC_DECODE_MESSAGES_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", value,
         coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false) AS framed,
         CASE WHEN coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false)
              THEN ('0x' || substr(hex(value), 3, 8))::BIGINT
              ELSE try_cast(trim(decode(list_filter(headers, lambda h: h.key IN ('schema-id', 'schema_id'))[1].value)) AS BIGINT)
         END AS schema_id
  FROM topic_messages),
b AS (SELECT *, CASE WHEN framed THEN try_cast(try(decode(unhex(substr(hex(value), 11)))) AS JSON) END AS js FROM m),
c AS (SELECT *, framed AND schema_id IN (101, 102, 205, 311, 312) AND js IS NOT NULL AND json_type(js) = 'OBJECT'
                AND coalesce(json_type(js, '$.event') IN ('VARCHAR', 'NULL'), true)
                AND coalesce(json_type(js, '$.policy_number') IN ('VARCHAR', 'NULL'), true)
                AND coalesce(json_type(js, '$.note') IN ('VARCHAR', 'NULL'), true)
                AND coalesce(json_type(js, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AS ok
      FROM b)
SELECT topic, "partition", "offset", "timestamp", "key", schema_id,
       CASE WHEN NOT framed THEN 'UNFRAMED' WHEN ok THEN 'OK' ELSE 'DESERIALIZATION_FAILED' END AS status,
       CASE WHEN ok THEN json_extract_string(js, '$.event') END AS event,
       CASE WHEN ok THEN json_extract_string(js, '$.policy_number') END AS policy_number,
       CASE WHEN ok THEN (js ->> '$.amount')::DOUBLE END AS amount,
       CASE WHEN ok THEN json_extract_string(js, '$.note') END AS note
FROM c
"""

TOPIC_ARCHIVE_BATCH_SQL = """
WITH plan AS (""" + TOPIC_OFFSET_PLAN_SQL + """),
b AS (SELECT DISTINCT ON (topic, "partition") topic, "partition", last_offset, status FROM consumer_offsets)
SELECT topic, "partition", end_offset AS last_offset, 'COMMITTED' AS status FROM plan
UNION ALL
SELECT topic, "partition", last_offset, status FROM b
WHERE (topic, "partition") NOT IN (SELECT (topic, "partition") FROM plan)
"""


MESSAGE_CONSUME_SQL = """
WITH plan AS (""" + TOPIC_OFFSET_PLAN_SQL.replace("start_offset + 999", "start_offset + 99") + """),
m AS (SELECT DISTINCT ON (t.topic, t."partition", t."offset") t.topic, t."partition", t."offset", t.value
      FROM topic_messages t JOIN plan p ON t.topic = p.topic AND t."partition" = p."partition"
      WHERE t."offset" BETWEEN p.start_offset AND p.end_offset),
b AS (SELECT *, CASE WHEN coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false)
                     THEN unhex(substr(hex(value), 11)) ELSE value END AS payload FROM m),
j AS (SELECT *, try_cast(try(decode(payload)) AS JSON) AS js FROM b),
k AS (SELECT *, CASE WHEN value IS NULL THEN 'empty message'
                     WHEN js IS NULL THEN 'invalid JSON'
                     WHEN json_type(js) <> 'OBJECT' THEN 'not a JSON object'
                     WHEN coalesce(json_type(js, '$.policy_number') <> 'VARCHAR', true)
                          OR (js ->> '$.policy_number') = '' THEN 'no policy number' END AS reason
      FROM j)
SELECT topic, "partition", "offset", CASE WHEN reason IS NULL THEN 'PROCESSED' ELSE 'ERROR' END AS status,
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(js, '$.event') = 'VARCHAR' THEN js ->> '$.event' END, '')
                                     || ':' || (js ->> '$.policy_number') END AS result,
       CASE WHEN reason IS NOT NULL THEN 'MessageRejected: ' || reason END AS error
FROM k
"""
