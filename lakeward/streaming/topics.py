"""Continuous topic archiving with Structured Streaming.

Messages arrive as a stream with Kafka's columns. Every micro-batch is handled in
``foreachBatch``: redeliveries are dropped, each partition starts after its stored
bookmark, and offsets that an earlier batch archived are left out. Files may arrive in
any order, so an offset below the highest archived one is still kept if it is new.
Lines are written per epoch and partition as bzip2 text, and the progress row of the
epoch is written after them. A replayed epoch (crash after the write, before the
checkpoint commit) overwrites its own folder and looks only at earlier ones, so no
offset is lost or written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.operators import topics

KEY = topics.KEY


def _progress(spark: SparkSession, state_dir: str, before_epoch: int) -> DataFrame | None:
    try:
        progress = spark.read.parquet(f"{state_dir}/progress")
    except AnalysisException:
        return None
    return progress.where(F.col("epoch") < before_epoch).groupBy("topic", "partition") \
        .agg(F.max("last_written").alias("_written"))


def _archived_before(msgs: DataFrame, sink_dir: str, epoch_id: int) -> DataFrame:
    """Offsets that earlier micro-batches archived, within the offset range of ``msgs``.

    Files may arrive in any order, so an offset below the highest archived one can still
    be new; only an offset that is itself archived is a redelivery."""
    spark = msgs.sparkSession
    try:
        archived = spark.read.parquet(f"{sink_dir}/epoch=*/lines")
    except AnalysisException:
        return spark.createDataFrame([], "topic string, partition int, offset bigint")
    low, high = msgs.agg(F.min("offset"), F.max("offset")).first()
    epoch = F.regexp_extract("_metadata.file_path", "/epoch=([0-9]+)/", 1).cast("long")
    return (archived.where(F.col("offset").between(low or 0, high or 0) & (epoch < epoch_id))
            .select("topic", "partition", "offset"))


def archive_batch(batch: DataFrame, epoch_id: int, bookmarks: DataFrame, sink_dir: str, state_dir: str) -> None:
    """Archive one micro-batch idempotently (see the module notes)."""
    spark = batch.sparkSession
    msgs = topics.distinct_messages(batch)
    marks = bookmarks.groupBy("topic", "partition").agg(F.max("last_offset").alias("_last"))
    msgs = msgs.join(F.broadcast(marks), ["topic", "partition"], "left") \
        .where(F.col("_last").isNull() | (F.col("offset") > F.col("_last")))
    msgs = msgs.join(_archived_before(msgs, sink_dir, epoch_id), ["topic", "partition", "offset"], "left_anti")
    lines = topics.pipe_lines(msgs).select("topic", "partition", "offset", "line")
    target = f"{sink_dir}/epoch={epoch_id}"
    lines.write.mode("overwrite").parquet(f"{target}/lines")
    stored = spark.read.parquet(f"{target}/lines")
    # By ranges of offsets: a partition with many messages is compressed by several tasks, each file in order.
    (stored.repartitionByRange("topic", "partition", "offset").sortWithinPartitions("topic", "partition", "offset")
     .select("topic", "partition", topics.escaped_line(F.col("line")).alias("value"))
     .write.mode("overwrite").partitionBy("topic", "partition").option("compression", "bzip2").text(f"{target}/files"))
    progress = stored.groupBy("topic", "partition").agg(F.max("offset").alias("last_written")) \
        .withColumn("epoch", F.lit(epoch_id))
    progress.write.mode("overwrite").parquet(f"{state_dir}/progress/epoch={epoch_id}")


def archive_stream(stream: DataFrame, bookmarks: DataFrame, sink_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start the archive query; ``available_now`` drains what has arrived and stops."""
    writer = stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/query") \
        .foreachBatch(lambda df, epoch: archive_batch(df, epoch, bookmarks, sink_dir, checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def archived_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything archived so far: ``topic, partition, offset, line``."""
    try:
        return spark.read.parquet(f"{sink_dir}/epoch=*/lines")
    except AnalysisException:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, line string")


def last_written(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last written offset per partition."""
    progress = _progress(spark, state_dir, 1 << 62)
    if progress is None:
        return spark.createDataFrame([], "topic string, partition int, last_written bigint")
    return progress.withColumnRenamed("_written", "last_written")
