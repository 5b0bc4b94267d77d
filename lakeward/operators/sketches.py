"""Column profiles that can be stored and merged: row counts with sketches of the distinct values and of
their order. A profile of a new period is added without reading earlier rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Sketch sizes: a relative error of about 1 % for distinct counts, and of 0.3 % of all rows for ranks.
DISTINCT_SIZE, RANK_SIZE = 14, 1000
PROFILES = "month date, column_name string, row_count long, null_count long, distinct binary, ranks binary"


def monthly_profiles(df: DataFrame, time: str) -> DataFrame:
    """A profile of every column for each month of ``time``. Integers and decimals have ranks as well."""

    def profile(field: T.StructField) -> Column:
        column = F.col(f"`{field.name}`")
        ranked = isinstance(field.dataType, (T.IntegralType, T.DecimalType))
        ranks = F.kll_sketch_agg_double(column.cast("double"), RANK_SIZE) if ranked else F.lit(None).cast("binary")
        return F.struct(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(column.isNull()).alias("null_count"),
                        F.hll_sketch_agg(column.cast("string"), DISTINCT_SIZE).alias("distinct"), ranks.alias("ranks"))

    return df.groupBy(F.trunc(time, "month").alias("month")).agg(F.array(*map(profile, df.schema.fields)).alias("columns")).select("month", F.inline("columns"))


def profiles_so_far(profiles: DataFrame) -> DataFrame:
    """For each month end and column, the profile of all months up to then; months without rows repeat
    the one before. A month that was stored in several parts counts as one."""
    profiles = profiles.groupBy("column_name", "month").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("distinct").alias("distinct"),
        F.kll_merge_agg_double("ranks").alias("ranks"), F.max(F.col("ranks").isNotNull()).alias("ranked"))
    in_order = Window.partitionBy("column_name").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    after = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), "month")
    totals = profiles.select(
        "column_name", F.sum("row_count").over(so_far).alias("row_count"), F.sum("null_count").over(so_far).alias("null_count"),
        F.hll_union_agg("distinct").over(so_far).alias("distinct"), F.kll_merge_agg_double("ranks").over(so_far).alias("ranks"),
        "ranked", F.sequence("month", after, F.expr("interval 1 month")).alias("months"))
    median = F.when(F.col("ranked") & (F.col("row_count") > F.col("null_count")), F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    facts = totals.select("column_name", "row_count", "null_count", F.hll_sketch_estimate("distinct").alias("approx_distinct"),
                          median.alias("approx_median"), F.explode("months").alias("month"))
    return facts.select(F.last_day("month").alias("month_end"), "column_name", "row_count", "null_count", "approx_distinct", "approx_median")
