"""Caller-supplied functions applied at scale: a named function registry, row
transforms over Arrow batches, per-group computations and batched delivery to an endpoint with per-batch receipts.

These are the only places where arbitrary Python runs on the data, and it always
runs inside Spark tasks (``mapInPandas`` / ``applyInPandas``), never on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_REGISTRY: dict[str, Callable] = {}
_TAKES_ARROW: set[Callable] = set()


class EmptyInputError(RuntimeError):
    """A per-group computation was asked to fail on empty input."""


def register(name: str, function: Callable | None = None, arrow: bool = False):
    """Register a callable under a name (usable as a decorator). With ``arrow`` it is a group
    computation from Arrow table to Arrow table, which costs much less for small groups."""
    def add(f: Callable) -> Callable:
        _REGISTRY[name] = f
        if arrow:
            _TAKES_ARROW.add(f)
        return f
    return add(function) if function is not None else add


def registered(name: str) -> Callable:
    if name not in _REGISTRY:
        raise KeyError(f"no function registered as {name!r}")
    return _REGISTRY[name]


def transform_rows(df: DataFrame, transform_function: Callable[[pd.DataFrame], pd.DataFrame] | str,
                   schema: str) -> DataFrame:
    """Apply a pandas ``DataFrame -> DataFrame`` function to every Arrow batch of rows
    with a declared output schema."""
    fn = registered(transform_function) if isinstance(transform_function, str) else transform_function

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def for_each(df: DataFrame, keys: list[str], function: Callable[[pd.DataFrame], pd.DataFrame] | str,
             schema: str, fail_on_empty: bool = False) -> DataFrame:
    """One computation per key group, on a pandas frame (``applyInPandas``) or, for functions
    registered so, an Arrow table (``applyInArrow``). Groups must be bounded in size (a run,
    a file, a batch), because each group is handed to one task whole."""
    fn = registered(function) if isinstance(function, str) else function
    if fail_on_empty and df.limit(1).count() == 0:
        raise EmptyInputError("no input rows")
    groups = spread(df, *keys).groupBy(*keys)
    return groups.applyInArrow(fn, schema) if fn in _TAKES_ARROW else groups.applyInPandas(fn, schema)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows over ``spark.sql.shuffle.partitions`` tasks before Python
    work. An explicit partition count is not coalesced by adaptive execution, so small
    inputs with costly per-row or per-group Python still use every core; the grouping
    that follows reuses this partitioning instead of shuffling again."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys) if keys else df.repartition(n)


def send_batches(batches: DataFrame, batch_column: str, send: Callable[[int, pd.DataFrame], None],
                 ) -> DataFrame:
    """Deliver rows grouped by an existing batch number; a batch whose ``send`` raises
    fails all of its rows. One receipt per batch: rows, status and error."""
    def deliver(pdf: pd.DataFrame) -> pd.DataFrame:
        number = int(pdf[batch_column].iloc[0])
        try:
            send(number, pdf.drop(columns=[batch_column]))
            status, error = "SUCCEEDED", None
        except Exception as exc:
            status, error = "FAILED", f"{type(exc).__name__}: {exc}"
        return pd.DataFrame({"batch_number": [number], "rows": [len(pdf)], "status": [status], "error": [error]})
    return batches.groupBy(batch_column).applyInPandas(
        deliver, "batch_number bigint, rows bigint, status string, error string")


def delivery_summary(receipts: DataFrame) -> DataFrame:
    """Processed, successful and failed row totals over batch receipts."""
    return receipts.agg(F.sum("rows").alias("processed_rows"),
                        F.sum(F.when(F.col("status") == "SUCCEEDED", F.col("rows")).otherwise(0)).alias("successful_rows"),
                        F.sum(F.when(F.col("status") == "FAILED", F.col("rows")).otherwise(0)).alias("failed_rows"))


