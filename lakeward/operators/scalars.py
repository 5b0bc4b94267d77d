"""Attaching one-row results (totals, bookmarks, verdicts) to other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_one_row_key"


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a frame that holds exactly one row (an aggregate without
    grouping) to every row of ``df``. It is a broadcast equi-join on a constant key, so
    it never becomes a cartesian product and the single row is shipped once per task."""
    left = df.withColumn(_KEY, F.lit(1))
    right = F.broadcast(one_row.withColumn(_KEY, F.lit(1)))
    return left.join(right, _KEY).drop(_KEY)
