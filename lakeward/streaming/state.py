"""The newest state per key of a change topic, kept as a stream.

Each micro-batch is summed up per key: its newest message and the number of changes. Such sums can
be merged in any order, so late messages fall into place, and only the keys of a batch are written.
Offsets that were counted before are known from stored ranges. The sums, the ranges and the batch
number are committed together: a batch that is repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.operators import offsets, topics
from lakeward.sources.versions import Versions

STATE = ("key binary, newest struct<timestamp: timestamp, partition: int, offset: long, deleted: boolean, event: string, "
         "amount: double, note: string>, changes long")


def merged_states(states: DataFrame) -> DataFrame:
    return states.groupBy("key").agg(F.max("newest").alias("newest"), F.sum("changes").alias("changes"))


def key_states(messages: DataFrame, known_ids: list[int]) -> DataFrame:
    """Newest message and number of changes per key. A null value deletes its key; messages without a
    key, and values that can't be decoded, take no part."""
    deleted = topics.distinct_messages(messages).where(F.col("value").isNull()).select(*topics.KEY)
    decoded = topics.decode_messages(messages.where(F.col("key").isNotNull()), known_ids)
    rows = decoded.join(deleted.withColumn("deleted", F.lit(True)), topics.KEY, "left").withColumn("deleted", F.coalesce("deleted", F.lit(False)))
    newest = F.struct("timestamp", "partition", "offset", "deleted", "event", "amount", "note")
    return merged_states(rows.where(F.col("deleted") | (F.col("status") == "OK")).select(
        "key", newest.alias("newest"), (~F.col("deleted")).cast("long").alias("changes")))


def state_store(spark: SparkSession, folder: str) -> Versions:
    return Versions(spark, folder, {"states": merged_states, "ranges": offsets.merged})


def add_batch(messages: DataFrame, batch_id: int, folder: str, known_ids: list[int]) -> None:
    """Take a micro-batch into the stored state, once."""
    store = state_store(messages.sparkSession, folder)
    if batch_id <= store.version:
        return
    new = offsets.unknown_offsets(messages, store.read("ranges", offsets.RANGES))
    store.commit(batch_id, {"states": key_states(messages.join(new, topics.KEY, "left_semi"), known_ids), "ranges": offsets.ranges_of(messages)})


def keep_state(stream: DataFrame, folder: str, known_ids: list[int], available_now: bool = True) -> StreamingQuery:
    """Start the query; ``available_now`` takes in what has arrived and stops."""
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(
        lambda batch, batch_id: add_batch(batch, batch_id, f"{folder}/state", known_ids))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key whose newest message is no deletion."""
    return state_store(spark, f"{folder}/state").read("states", STATE).where(~F.col("newest.deleted")).select(
        "key", *[f"newest.{c}" for c in ("event", "amount", "note", "timestamp", "partition", "offset")], "changes")
