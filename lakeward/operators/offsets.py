"""Stored offset ranges of a message log: which offsets are known, told without reading messages.

Ranges are unbroken runs of offsets, cut where a block of offsets ends. All comparisons happen
within a block, so a partition with very many messages is spread over its blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Offsets per block.
BLOCK = 1 << 20
PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, block long, first long, last long"


def _in_block(*order) -> WindowSpec:
    return Window.partitionBy(*PARTITION, "block").orderBy(*order)


def ranges_of(messages: DataFrame) -> DataFrame:
    """The ranges of all offsets in ``messages`` (topic, partition, offset); repeated rows count once."""
    single = messages.select(*PARTITION, F.floor(F.col("offset") / BLOCK).alias("block"), F.col("offset").alias("first")).distinct()
    run = F.col("first") - F.row_number().over(_in_block("first"))
    return single.withColumn("run", run).groupBy(*PARTITION, "block", "run").agg(
        F.min("first").alias("first"), F.max("first").alias("last")).drop("run")


def merged(ranges: DataFrame) -> DataFrame:
    """Overlapping and touching ranges of a block as one."""
    in_order = _in_block("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    return apart.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        *PARTITION, "block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def unknown_offsets(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct (topic, partition, offset) of ``messages`` that no range holds.

    Ranges and offsets are walked together in order, with the furthest end of a range so far."""
    asked = messages.select(*PARTITION, F.floor(F.col("offset") / BLOCK).alias("block"), F.col("offset").alias("first")).distinct()
    both = ranges.select(*PARTITION, "block", "first", "last").unionByName(asked.withColumn("last", F.lit(None).cast("long")))
    reached = F.max("last").over(_in_block("first", F.col("last").isNull()).rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("reached", reached).where(
        F.col("last").isNull() & (F.col("reached").isNull() | (F.col("reached") < F.col("first")))).select(
        *PARTITION, F.col("first").alias("offset"))


def gaps(ranges: DataFrame) -> DataFrame:
    """Per partition the number of unbroken ``ranges`` and of offsets ``missing`` between them."""
    before = F.lag("last").over(Window.partitionBy(*PARTITION).orderBy("first"))
    return ranges.withColumn("joined", F.coalesce(F.col("first") == before + 1, F.lit(False)).cast("long")).groupBy(*PARTITION).agg(
        (F.count(F.lit(1)) - F.sum("joined")).alias("ranges"),
        (F.max("last") - F.min("first") + 1 - F.sum(F.col("last") - F.col("first") + 1)).alias("missing"))
