"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import run_dir


def _kept(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b`` of one type): nodes
    share a root exactly if links connect them.

    Each round every node joins the neighbour with the smallest hash, and links are drawn
    anew between the nodes that were joined. A fresh hash per round keeps long chains from
    taking a round per link, so the rounds grow with the logarithm of the graph. Nodes that
    are linked with very many others meet in joins, which adaptive execution splits.
    """
    folder = run_dir(spark, "components")
    both = lambda df: df.union(df.select("b", "a"))
    rest = _kept(spark, both(links.select("a", "b").where("a <> b")).distinct(), f"{folder}/links-0")
    roots = None
    turn = 0
    while not rest.isEmpty():
        turn += 1
        order = lambda name: F.struct(F.xxhash64(name, F.lit(turn)).alias("hash"), F.col(name).alias("node"))
        joined = (rest.groupBy("a").agg(F.min(order("b")).alias("least"))
                  .select("a", F.least("least", order("a"))["node"].alias("to")))
        joined = _kept(spark, joined, f"{folder}/joined-{turn}")
        if roots is None:
            roots = joined.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = joined.select(F.col("a").alias("root"), "to")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = _kept(spark, roots, f"{folder}/roots-{turn}")
        moved_b = joined.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        rest = (rest.join(joined, "a").join(moved_b, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
                .where("a <> b").distinct())
        rest = _kept(spark, rest, f"{folder}/links-{turn}")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root")).where("false")
