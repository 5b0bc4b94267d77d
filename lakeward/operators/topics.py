"""Message-log operators over Kafka's column layout (topic, partition, offset,
timestamp, key, value, headers): read plans from bookmarks, schema ids from wire
frames or headers, cleaned archive lines, schema usage and decoding.

The same expressions serve a batch DataFrame and a streaming one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions import text

KEY = ["topic", "partition", "offset"]
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


class MixedSchemasError(RuntimeError):
    """A topic carries more than one schema id and that is not allowed."""


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per topic, partition and offset; redeliveries are identical copies."""
    return log.dropDuplicates(KEY)


def offset_ranges(log: DataFrame, state: DataFrame, max_messages_per_partition: int = 1000) -> DataFrame:
    """Next bounded read per partition present in the log:
    ``start = max(last + 1, low)`` (``low`` without a bookmark) and
    ``end = min(start + n - 1, high - 1)``; empty ranges are dropped and bookmarks of
    partitions absent from the log are ignored."""
    marks = log.groupBy("topic", "partition").agg(F.min("offset").alias("low_offset"),
                                                  (F.max("offset") + 1).alias("high_offset"))
    last = state.groupBy("topic", "partition").agg(F.max("last_offset").alias("_last"))
    j = marks.join(last, ["topic", "partition"], "left")
    start = F.when(F.col("_last").isNull(), F.col("low_offset")).otherwise(
        F.greatest(F.col("_last") + 1, F.col("low_offset")))
    plan = j.withColumn("start_offset", start).withColumn(
        "end_offset", F.least(F.col("start_offset") + F.lit(max_messages_per_partition - 1), F.col("high_offset") - 1))
    return plan.where(F.col("start_offset") <= F.col("end_offset")).select(
        "topic", "partition", "low_offset", "high_offset", "start_offset", "end_offset")


def with_schema_ids(log: DataFrame) -> DataFrame:
    """Adds ``framed`` and ``schema_id`` (wire frame first, then the headers)."""
    return log.withColumn("framed", text.framed(F.col("value"))) \
        .withColumn("schema_id", text.schema_id("value", "headers"))


def pipe_lines(log: DataFrame) -> DataFrame:
    """One cleaned, pipe-delimited archive line per message, schema id last."""
    msgs = with_schema_ids(log)
    body = text.bytes_as_text(text.frame_body("value"))
    fields = [F.col("topic"), F.col("partition"), F.col("offset"),
              F.date_format("timestamp", TIMESTAMP_FORMAT), text.bytes_as_text(F.col("key")), body]
    return msgs.withColumn("line", text.pipe_line(fields, F.col("schema_id")))


def escaped_line(line: Column) -> Column:
    """A line for a line-oriented archive file: backslash, CR and LF escaped as
    ``\\``, ``\r`` and ``\n`` so every message stays on one line."""
    out = F.regexp_replace(line, r"\\", r"\\\\")
    out = F.regexp_replace(out, "\r", r"\\r")
    return F.regexp_replace(out, "\n", r"\\n")


def batch_headers(plan: DataFrame, run_time: Column) -> DataFrame:
    """Header line per planned partition: HEADER, topic, partition, start, end, run time
    and ``end - start + 1`` (the offset span, not a message count)."""
    fields = [F.lit("HEADER"), F.col("topic"), F.col("partition"), F.col("start_offset"), F.col("end_offset"),
              run_time.cast("string"), F.col("end_offset") - F.col("start_offset") + 1]
    return plan.withColumn("line", text.pipe_line(fields))


def positions_within(df: DataFrame, group: list[str], order: str, num_partitions: int | None = None) -> DataFrame:
    """0-based ``position`` of each row within its group in ``order`` order, without a
    window over a whole group: rows are range-partitioned on (group, order) and numbered
    inside each task; per task and group counts (a small table) give the offsets. The
    partitioned data is checkpointed first so the sampled range bounds stay fixed."""
    spark = df.sparkSession
    from lakeward.session import shared_dir
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in group] + [F.col(order)]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols) \
        .withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_id", 33).alias("_p")
    counts = ranged.groupBy(*group, part).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = ranged.withColumn("_p", F.shiftright("_id", 33)).join(
        F.broadcast(offsets.select(*group, "_p", "_first", "_before")), [*group, "_p"])
    return numbered.withColumn("position", F.col("_before") + F.col("_id") - F.col("_first")) \
        .drop("_id", "_p", "_first", "_before")


def schema_usage(log: DataFrame, sample_size: int | None = None) -> DataFrame:
    """Message count, first and last offset per topic, partition and schema id (null is
    a group), over all messages or a strided sample of each partition."""
    msgs = with_schema_ids(distinct_messages(log)).select("topic", "partition", "offset", "schema_id")
    if sample_size:
        sizes = msgs.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_n"))
        ranked = positions_within(msgs, ["topic", "partition"], "offset")
        stride = F.greatest(F.lit(1), F.floor(F.col("_n") / F.lit(sample_size)))
        msgs = ranked.join(sizes, ["topic", "partition"]).where(F.col("position") % stride == 0)
    return msgs.groupBy("topic", "partition", "schema_id").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def schema_distribution(log: DataFrame) -> DataFrame:
    """Per topic and schema id: messages, share of the topic, partitions holding the id,
    and the dominant id (highest count, ties to the smallest id)."""
    msgs = with_schema_ids(distinct_messages(log)).where(F.col("schema_id").isNotNull())
    per = msgs.groupBy("topic", "schema_id").agg(F.count(F.lit(1)).alias("message_count"),
                                                 F.count_distinct("partition").alias("partition_count"))
    totals = per.groupBy("topic").agg(F.sum("message_count").alias("_total"),
                                      F.max_by("schema_id", F.struct(F.col("message_count"), -F.col("schema_id"))).alias("_dom"))
    return per.join(totals, "topic").select(
        "topic", "schema_id", "message_count", (F.col("message_count") / F.col("_total")).cast("double").alias("share"),
        "partition_count", (F.col("schema_id") == F.col("_dom")).alias("is_dominant"))


def mixed_topics(distribution: DataFrame) -> DataFrame:
    return distribution.groupBy("topic").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") > 1)


#: Members of a message body and the JSON types that each may have.
MESSAGE_FIELDS = {"event": ("string", ["STRING"]), "policy_number": ("string", ["STRING"]),
                  "amount": ("double", ["BIGINT", "DECIMAL", "DOUBLE"]), "note": ("string", ["STRING"])}


def decode_messages(log: DataFrame, known_ids: list[int]) -> DataFrame:
    """Framed messages with a known schema id decoded from their JSON body into typed
    fields (status OK); framed messages with an unknown id, a body that is not a JSON
    object or a wrongly typed member are DESERIALIZATION_FAILED; the rest UNFRAMED."""
    body = text.bytes_as_text(text.frame_body("value"))
    msgs = with_schema_ids(distinct_messages(log)).withColumn(
        "_body", F.when(F.col("framed") & F.col("schema_id").isin(list(known_ids)), text.strict_json(body)))
    members = {name: F.variant_get("_body", f"$.{name}", "variant") for name in MESSAGE_FIELDS}
    typed = [text.json_type(members[name]).isin([*types, "VOID"]) for name, (_, types) in MESSAGE_FIELDS.items()]
    ok = F.coalesce(reduce(and_, typed, text.json_type(F.col("_body")) == "OBJECT"), F.lit(False))
    status = F.when(~F.col("framed"), "UNFRAMED").when(ok, "OK").otherwise("DESERIALIZATION_FAILED")
    fields = [F.when(F.col("status") == "OK", F.try_variant_get("_body", f"$.{name}", kind)).alias(name)
              for name, (kind, _) in MESSAGE_FIELDS.items()]
    return msgs.withColumn("status", status).select("topic", "partition", "offset", "timestamp", "key", "schema_id", "status", *fields)
