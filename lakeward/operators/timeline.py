"""Operators on rows that follow each other in time: current versions, changes between versions,
totals of open intervals, and the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_versions(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """The row with the greatest ``order_column`` per key, null being the lowest. Of tied rows the
    greatest wins, by its columns in their order. An aggregate, so no key gathers in one task."""
    best = F.max(F.struct(F.col(order_column).alias("_order"), F.struct(*df.columns).alias("_row")))
    return df.groupBy(F.col(key).alias("_key")).agg(best["_row"].alias("_row")).select("_row.*")


def as_plain_text(column: Column, data_type: T.DataType) -> Column:
    """A value as text: timestamps with microseconds, dates as yyyy-MM-dd, other types as Spark casts them."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return column.cast("string")


def version_changes(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """What differs between neighbouring versions of each key, one row per changed column.

    Versions are the distinct rows of a key, ordered by ``order_column`` and then by all columns
    in their order (nulls first), and counted from 1. Null equals null and differs from all else.
    """
    order = [F.col(c).asc_nulls_first() for c in (order_column, *df.columns)]
    by_key = Window.partitionBy(key).orderBy(*order)
    compared = [f for f in df.schema.fields if f.name not in (key, order_column)]
    texts = F.array(*[as_plain_text(F.col(f.name), f.dataType) for f in compared])
    versions = df.dropDuplicates().select(key, order_column, texts.alias("_new"), F.row_number().over(by_key).alias("version"),
                                          F.lag(texts).over(by_key).alias("_old"))
    names = F.array(*[F.lit(f.name) for f in compared])
    values = F.arrays_zip(names.alias("column_name"), F.col("_old").alias("old_value"), F.col("_new").alias("new_value"))
    return versions.where("version > 1").select(key, "version", order_column, F.inline(
        F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))))


def in_force_at_month_ends(df: DataFrame, start: str, end: str, group: str, amount: str,
                           first_month: str, last_month: str) -> DataFrame:
    """Rows in force at each month end, counted per ``group``, and the sum of their ``amount``.

    A row is in force from its ``start`` to its ``end`` day, both included; without an end it stays
    in force, without a start it never is. Each row adds one entry where it begins and one where it
    ends, and running sums give the months between, so the work does not grow with the time that
    rows are in force. Months without such rows are left out; the sum is null when all amounts are.
    """
    month = lambda day: F.year(day) * 12 + F.month(day) - 1
    low, high = month(F.lit(first_month).cast("date")), month(F.lit(last_month).cast("date"))
    ends_early = F.when(F.last_day(end) == F.col(end), 0).otherwise(1)
    spans = df.select(
        F.col(group).alias("name"), F.greatest(month(F.col(start)), low).alias("begin"),
        F.when(F.col(end).isNull(), high).otherwise(F.least(month(F.col(end)) - ends_early, high)).alias("until"),
        F.coalesce(F.col(amount), F.lit(0)).alias("amount"), F.col(amount).isNotNull().cast("long").alias("known"),
    ).where(F.col(start).isNotNull() & (F.col("begin") <= F.col("until")))

    def entry(at: Column, sign: int) -> Column:
        return F.struct(at.alias("month"), F.lit(sign).cast("long").alias("rows"), (F.col("amount") * sign).alias("amount"),
                        (F.col("known") * sign).alias("known"))

    entries = spans.select("name", F.inline(F.array(entry(F.col("begin"), 1), entry(F.col("until") + 1, -1))))
    sums = [F.sum(c).alias(c) for c in ("rows", "amount", "known")]
    steps = entries.groupBy("name", "month").agg(*sums)
    # One entry of zero per month, so that months without a change have a row as well.
    quiet = steps.select("name").distinct().select("name", F.explode(F.sequence(low, high)).alias("month"), *[
        F.lit(0).cast(steps.schema[c].dataType).alias(c) for c in ("rows", "amount", "known")])
    so_far = Window.partitionBy("name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.union(quiet).groupBy("name", "month").agg(*sums).select(
        "name", "month", *[F.sum(c).over(so_far).alias(c) for c in ("rows", "amount", "known")])
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return totals.where((F.col("rows") > 0) & (F.col("month") <= high)).select(
        F.last_day(first_day).alias("month_end"), F.col("name").alias(group), "rows",
        F.when(F.col("known") > 0, F.col("amount")).alias("amount"))


def with_latest_before(left: DataFrame, right: DataFrame, key: str, time: str, ties: list[str], matched: str,
                       step: str = "day") -> DataFrame:
    """``left`` with a struct ``matched``: the latest row of ``right`` with the same key and a
    ``time`` not after the left row's; of equal times the one with the greatest ``ties``. Rows
    without a key or an earlier match keep null.

    Both sides are merged in time order within each key and ``step`` of time, where the last right
    row is carried forward. What a step begins with comes from a table with one row per key and
    step. So a key with very many rows is spread over its steps instead of filling one task.
    """
    others = [c for c in right.columns if c not in (key, time, *ties)]
    found = F.struct(time, *ties, *others)
    left_type, found_type = left.schema.simpleString(), right.select(found.alias("r")).schema["r"].dataType.simpleString()
    events = left.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*left.columns).alias("_left"), F.lit(None).cast(found_type).alias("_right"))
    events = events.unionByName(right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(None).cast(left_type).alias("_left"), found.alias("_right")))
    events = events.withColumn("_step", F.date_trunc(step, "_time"))
    within = Window.partitionBy("_key", "_step").orderBy("_time", F.col("_left").isNotNull(), *[f"_right.{c}" for c in ties])
    before = Window.partitionBy("_key").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("_key", "_step").agg(F.max("_right").alias("_last")).select(
        "_key", "_step", F.last("_last", ignorenulls=True).over(before).alias("_before"))
    near = F.last("_right", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
    merged = events.select("_key", "_step", "_left", near.alias("_near")).where(F.col("_left").isNotNull())
    joined = merged.join(carried, ["_key", "_step"], "left").select("_left.*", F.coalesce("_near", "_before").alias(matched))
    return joined.unionByName(left.where(F.col(key).isNull()).withColumn(matched, F.lit(None).cast(found_type)))
