"""Jobs over the change and payment topics in time: the current state of every policy, payments with
the change they refer to, and an archive that knows which offsets it holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import offsets, timeline, topics
from lakeward.plans.topics import KNOWN_SCHEMA_IDS
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load, stream_parquet, table_path
from lakeward.sources.versions import Versions
from lakeward.streaming import state

CHANGES, PAYMENTS = "policy.changes", "policy.payments"
#: A scheduled run at the first of each month, for a year.
RUN_TIMES = tuple(f"{2026 + month // 12}-{month % 12 + 1:02}-01 00:00:00" for month in range(13))


def policy_state_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None, restarts: int = 1) -> DataFrame:
    """The newest state of every policy key, taken from the change topic as a stream that stops and
    starts again ``restarts`` times; the state is stored as a table in ``output_dir``."""
    prepare(spark)
    out = output_dir or run_dir(spark, "policy_state_stream")
    for _ in range(restarts + 1):
        stream = stream_parquet(spark, table_path(tables_dir, "topic_messages")).where(F.col("topic") == CHANGES)
        state.keep_state(stream, out, list(KNOWN_SCHEMA_IDS)).awaitTermination()
    return state.current_state(spark, out)


def payment_state_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment message with the policy change in force when it was made."""
    prepare(spark)
    log = load(spark, tables_dir, "topic_messages").where(F.col("topic").isin(CHANGES, PAYMENTS))
    decoded = topics.decode_messages(log, list(KNOWN_SCHEMA_IDS)).where(F.col("status") == "OK")
    payments = decoded.where(F.col("topic") == PAYMENTS).select("partition", "offset", "key", "timestamp", "amount")
    changes = decoded.where(F.col("topic") == CHANGES).select("key", "timestamp", "partition", "offset", "event")
    matched = timeline.with_latest_before(payments, changes, "key", "timestamp", ["partition", "offset"], "change")
    delay = (F.unix_micros("timestamp") - F.unix_micros("change.timestamp")) / F.lit(1e6)
    return matched.select("partition", "offset", "key", "timestamp", "amount", F.col("change.event").alias("change_event"),
                          F.col("change.partition").alias("change_partition"), F.col("change.offset").alias("change_offset"),
                          delay.alias("delay_seconds"))


def archive_received(archive: Versions, version: int, received: DataFrame, run_time: str) -> None:
    """Add the messages that the archive lacks, and what the run did to each partition."""
    if version <= archive.version:
        return
    known = archive.read("ranges", offsets.RANGES)
    new = offsets.unknown_offsets(received, known)
    lines = topics.pipe_lines(topics.distinct_messages(received).join(new, topics.KEY, "left_semi")).select(*topics.KEY, "line")

    def report(written: dict[str, DataFrame]) -> DataFrame:
        per_partition = lambda rows, name: rows.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias(name))
        holds = offsets.gaps(offsets.merged(known.unionByName(written["ranges"])))
        counts = holds.join(per_partition(received, "received"), ["topic", "partition"], "left").join(
            per_partition(written["lines"], "archived"), ["topic", "partition"], "left")
        return counts.select(F.lit(run_time).cast("timestamp").alias("run_time"), "topic", "partition",
                             F.coalesce("received", F.lit(0)).alias("received"), F.coalesce("archived", F.lit(0)).alias("archived"),
                             "ranges", "missing")

    archive.commit(version, {"lines": lines, "ranges": offsets.ranges_of(received), "report": report})


def topic_archive_index(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        run_times: tuple[str, ...] = RUN_TIMES, redelivered: int = 10) -> DataFrame:
    """Archive the topics run by run. Each run receives the messages since the one before and, once
    more, those of the period before whose offset is divisible by ``redelivered``; stored offset
    ranges tell which of them are archived already."""
    prepare(spark)
    log = load(spark, tables_dir, "topic_messages")
    archive = Versions(spark, output_dir or run_dir(spark, "topic_archive"), {"lines": None, "ranges": offsets.merged, "report": None})
    at = [dt.datetime.min, dt.datetime.min, *map(dt.datetime.fromisoformat, run_times)]
    for version, run_time in enumerate(run_times):
        earlier, since = (F.lit(str(t)).cast("timestamp") if t > dt.datetime.min else None for t in at[version : version + 2])
        seen = log.where(F.col("timestamp") < F.lit(run_time).cast("timestamp"))
        received = seen if since is None else seen.where(F.col("timestamp") >= since)
        if since is not None:
            again = seen.where((F.col("timestamp") < since) & (F.col("offset") % redelivered == 0))
            received = received.unionByName(again if earlier is None else again.where(F.col("timestamp") >= earlier))
        archive_received(archive, version, received, run_time)
    report = archive.read("report", "run_time timestamp, topic string, partition int, received long, archived long, ranges long, missing long")
    return report.select("run_time", "topic", "partition", "received", "archived", (F.col("received") - F.col("archived")).alias("repeated"),
                         "ranges", "missing")
