"""Centroid clustering of stored vectors in exact integer arithmetic.

Every component x becomes the integer floor(scale * x), so that sums and distances do not
depend on the order in which tasks add them, and a run repeated after a lost executor gives
the same clusters. A round is one pass over the vectors with built-in functions: each is
assigned to the nearest centroid, and one aggregate sums every component per cluster. Only
those sums, one row per cluster, reach the driver, which puts the new centroids into the
next round's plan as constants.

Vectors that are null, have another length, or hold a null, NaN or infinite component take
no part. Equal vectors get equal clusters; every repeated row is returned. Components are
held within a range (for 64 of them, 2**27 after scaling) in which distances fit 64 bits.
Without vectors the result is empty.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.native import stored
from lakeward.sources.tables import load


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, an array of long, of all usable rows."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    most = float(1 << ((62 - (dimensions - 1).bit_length()) // 2 - 1))
    whole = lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), F.lit(float(scale)) * x)))
    values = F.col("embedding").cast("array<double>")
    return (vectors.where((F.size("embedding") == dimensions) & F.forall(values, finite))
            .select("vec_id", F.transform(values, whole).alias("vector")))


def constant(centroids: list[list[int]]) -> Column:
    """The centroids as one literal, an array of arrays."""
    return F.from_json(F.lit(json.dumps(centroids)), "array<array<bigint>>")


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid; of equally near ones the smaller number."""
    squared = lambda centroid: F.aggregate(F.zip_with(vector, centroid, lambda x, y: (x - y) * (x - y)),
                                           F.lit(0).cast("long"), lambda total, x: total + x)
    return F.array_min(F.transform(constant(centroids), lambda centroid, number: F.struct(
        squared(centroid).alias("distance"), number.alias("cluster"))))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest digests; repeated ids are ordered by content."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return [list(r["vector"]) for r in points.orderBy(digest, "vector").limit(clusters).collect()]


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    assigned = points.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
    new = list(centroids)
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        new[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(len(sums))]
    return new


def cluster_vectors(spark: SparkSession, vectors: DataFrame, dimensions: int = 64, clusters: int = 40,
                    rounds: int = 5, scale: int = 256, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (vec_id, embedding). Returns ``vec_id``, ``cluster`` and the squared
    ``distance`` of every usable row, stored in the shared folder, and the final centroids."""
    points = stored(spark, whole_vectors(vectors, dimensions, scale), "vectors")
    centroids = first_centroids(points, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(points, centroids)
    choice = F.element_at(F.transform(F.array("vector"), lambda v: nearest(v, centroids)), 1)
    found = points.select("vec_id", choice.alias("choice"))
    return stored(spark, found.select("vec_id", F.col("choice.cluster").cast("int").alias("cluster"),
                                      F.col("choice.distance").alias("distance")), "clusters"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the inertia and a digest of its centroid."""
    found, centroids = cluster_vectors(spark, load(spark, tables_dir, "embeddings"))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(k, inertia[k], sum(inertia.values()), digests[k]) for k in inertia],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
