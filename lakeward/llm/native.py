"""Text expressions shared by the operators that run on built-in Spark functions alone.

Positions are counted in Unicode code points, as Spark's ``length`` counts them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: all of ASCII but digits and letters.
BETWEEN_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def blanked(text: Column) -> Column:
    """The text with A-Z in lower case and a blank for each character that is no part of a
    word; a null text is empty. No other character changes."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER + BETWEEN_WORDS, LOWER + " " * len(BETWEEN_WORDS))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(blanked(text), " "), "")


def count_blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row. Spark may copy an expression into a
    lambda that refers to its column, and would then compute it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def match_spans(text: Column, pattern: Column | str, measure: Callable[[Column], Column] = F.length) -> Column:
    """All leftmost non-overlapping matches as an array of (start, end, found).

    Spark returns the matched strings but not their places. The pieces between the
    matches, from ``split`` with the same pattern, give them: a running sum over pieces
    and matches is the position. ``measure`` says what is summed (characters by default).
    """
    rx = F.lit(pattern) if isinstance(pattern, str) else pattern
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")
    found = F.regexp_extract_all(text, rx, F.lit(0))

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + measure(piece["between"])
        end = start + measure(piece["match"])
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(piece["match"].isNull(), so_far["out"]).otherwise(
                            F.concat(so_far["out"], F.array(F.struct(
                                start.alias("start"), end.alias("end"), piece["match"].alias("found"))))).alias("out"))

    pieces = F.arrays_zip(F.split(text, rx, -1).alias("between"), found.alias("match"))
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("out")), step, lambda s: s["out"])
    return F.when(F.size(found) > 0, walked).otherwise(nothing)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back, so that
    a lost executor costs no recomputation and Spark knows the table's true size."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_to_all(table: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """Mark a stored table for broadcast if its files are small; beyond that size the join
    shuffles both sides as usual."""
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(table) if size <= most_bytes else table
