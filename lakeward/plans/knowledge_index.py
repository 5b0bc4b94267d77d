"""Stored vector indexes: related entries of every vector, and a knowledge base that is kept up to
date by embedding only what changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import documents, vectors
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load
from lakeward.sources.versions import Versions

CHUNK_COLUMNS = "source string, chunk int, page int, section string, type string, security string, content string"
STORED_CHUNKS = f"{CHUNK_COLUMNS}, embedding array<float>, removed boolean, version int"


def vector_index_search(spark: SparkSession, tables_dir: str, neighbours: int = 10, index_dir: str | None = None) -> DataFrame:
    """The ten most similar others of every stored embedding, found through a stored index."""
    prepare(spark)
    folder = index_dir or run_dir(spark, "vector_index")
    vectors.build_index(spark, load(spark, tables_dir, "embeddings"), folder, neighbours=neighbours)
    return vectors.search_index(spark, folder, neighbours).select(
        F.col("key").alias("vec_id"), "rank", F.col("neighbour").alias("neighbour_id"), "similarity")


def newest_chunks(rows: DataFrame) -> DataFrame:
    """Of several states of a chunk the last one written."""
    others = [c for c in rows.columns if c not in ("source", "chunk")]
    last = F.max_by(F.struct(*others), "version").alias("last")
    return rows.groupBy("source", "chunk").agg(last).select(*[c if c not in others else F.col(f"last.{c}") for c in rows.columns])


def knowledge_index(spark: SparkSession, folder: str) -> Versions:
    """The stored chunks with their vectors; removed chunks stay as marks until they come back."""
    return Versions(spark, folder, {"chunks": newest_chunks})


def indexed_chunks(index: Versions) -> DataFrame:
    """The chunks that the index holds now, with their vectors."""
    return index.read("chunks", STORED_CHUNKS).where("NOT removed").drop("removed", "version")


def refresh_index(spark: SparkSession, index: Versions, chunks: DataFrame,
                  embed: Callable[[DataFrame], DataFrame] = documents.hashing_embedding) -> DataFrame:
    """Bring ``index`` to the state of ``chunks`` (numbered per source), and report per source the
    chunks before and after, those embedded and those removed.

    Only new chunks and those with other content are embedded. A chunk that merely moved to another
    page keeps its vector, and an unchanged one isn't written at all. The changes are committed
    together, so a refresh that stops halfway leaves the index as it was; one that finds no change
    writes nothing.
    """
    columns = [c.split()[0] for c in CHUNK_COLUMNS.split(", ")]
    stored = indexed_chunks(index).select("source", "chunk", F.struct(*columns).alias("old"), F.col("embedding").alias("old_embedding"))
    wanted = chunks.select("source", "chunk", F.struct(*[F.col(c) for c in columns]).alias("new"))
    changes_dir = run_dir(spark, "knowledge_changes")
    wanted.join(stored, ["source", "chunk"], "full").withColumn("step", (
        F.when(F.col("new").isNull(), "remove")
        .when(F.col("old").isNull() | (F.col("old.content") != F.col("new.content")), "embed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "move").otherwise("keep"))) \
        .withColumn("old_embedding", F.when(F.col("step") == "move", F.col("old_embedding"))).write.parquet(changes_dir)
    changes = spark.read.parquet(changes_dir)

    version = index.version + 1
    state = lambda removed: [F.lit(removed).alias("removed"), F.lit(version).alias("version")]
    fresh = embed(changes.where("step = 'embed'").select("new.*")).select(*columns, "embedding", *state(False))
    moved = changes.where("step = 'move'").select("new.*", F.col("old_embedding").alias("embedding"), *state(False))
    gone = changes.where("step = 'remove'").select("old.*", F.lit(None).cast("array<float>").alias("embedding"), *state(True))
    if not changes.where("step <> 'keep'").isEmpty():
        index.commit(version, {"chunks": fresh.unionByName(moved).unionByName(gone)})
    return changes.groupBy("source").agg(
        F.count("old").alias("chunks_before"), F.count("new").alias("chunks_after"),
        F.count_if(F.col("step") == "embed").alias("embedded"), F.count_if(F.col("step") == "remove").alias("removed"))
