"""A stored index of vectors, searched for the most similar ones by angle.

Vectors are grouped into cells around centres, and a search looks into the cells nearest to it.
How many cells it takes is measured when the index is built: sampled vectors are compared with
all others, and as many cells are searched as it takes to find the wanted share of their true
neighbours. Vectors in clusters need few cells, vectors without any structure most of them.

Vectors of equal content form one entry, so a vector stored a million times is compared once.
Cells near to each other are stored together in blocks. A vector is sent once to each block that
holds one of its cells, and is compared with the whole block. Blocks and the searches of a block
are of bounded size, and each task compares one block with one lot of searches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_ROWS = 2000
BLOCKS = 8
BLOCK_VALUES = 1 << 22
ENTRIES = "length int, block int, entry long, members array<long>, unit array<double>"


def unit_vectors(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``key`` and ``unit``, the vector at length one. Vectors that are null or empty, hold a null, NaN
    or infinite component, or only zeros, are left out."""
    values = F.col(column).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(values, lambda x: x != 0)

    def scaled(batches):
        for batch in batches:
            units = []
            for vector in batch["unit"]:
                vector = np.asarray(vector, dtype=np.float64)
                vector = vector / np.abs(vector).max()
                units.append(vector / np.sqrt(vector @ vector) + 0.0)
            yield pd.DataFrame({"key": batch["key"], "unit": units})
    return vectors.where(usable).select(F.col(key).cast("long").alias("key"), values.alias("unit")).mapInPandas(
        scaled, "key long, unit array<double>")


def fitted_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``cells`` groups of similar rows of ``sample``, each of length one."""
    centres = sample[:cells].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0][:, None]
    return centres


def by_length(units: pd.Series):
    """Positions and matrix of the vectors of each length."""
    lengths = units.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, np.stack(units.iloc[at].to_list())


def _top(order_by: list, keep: int, *keys: str):
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) <= keep


def _best(df: DataFrame, keep: int, keys: list[str], order_by: list) -> DataFrame:
    return df.withColumn("_best", _top(order_by, keep, *keys)).where("_best").drop("_best")


def build_index(spark: SparkSession, vectors: DataFrame, folder: str, key: str = "vec_id", column: str = "embedding",
                neighbours: int = 10, wanted_recall: float = 0.97, cell_rows: int = 1000, most_cells: int = 4096,
                sample_rows: int = 32768, measured_rows: int = 256) -> None:
    """Store an index of ``vectors`` in the new folder ``folder``, for searches of up to ``neighbours``
    neighbours. Every vector is indexed; only the centres (``sample_rows`` vectors of each length) and
    the number of cells to search (``measured_rows`` of them) are fitted on a sample."""
    unit_vectors(vectors, key, column).write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    # A search needs no more than one copy beside the wanted neighbours: one may be the vector itself.
    first = _best(units, neighbours + 1, ["unit"], ["key"])
    members = F.sort_array(F.collect_list("key"))
    first.groupBy("unit").agg(members.alias("members")).select(
        F.size("unit").alias("length"), F.col("members")[0].alias("entry"), "members", "unit").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    units.join(distinct.select("unit", "entry"), "unit").select("key", "entry").write.parquet(f"{folder}/keys")

    rows = {r["length"]: r["count"] for r in distinct.groupBy("length").count().collect()}
    drawn = _best(distinct.select("length", "entry", "unit"), sample_rows, ["length"], [F.xxhash64("entry"), "entry"]).toPandas()
    samples = {length: (drawn["entry"].to_numpy()[at], matrix) for length, at, matrix in by_length(drawn["unit"])} if len(drawn) else {}
    centres = {length: fitted_centres(matrix, max(1, min(most_cells, math.ceil(rows[length] / cell_rows), len(matrix) // 8)))
               for length, (_, matrix) in samples.items()}

    @F.pandas_udf("int")
    def cell_of(unit: pd.Series) -> pd.Series:
        cells = np.zeros(len(unit), dtype=np.int32)
        for length, at, matrix in by_length(unit):
            cells[at] = (matrix @ centres[length].T).argmax(axis=1)
        return pd.Series(cells)

    placed = distinct.withColumn("cell", cell_of("unit"))
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    sizes = {(r["length"], r["cell"]): r["count"] for r in placed.groupBy("length", "cell").count().collect()}
    probes = measured_probes(placed, {n: (e[:measured_rows], m[:measured_rows]) for n, (e, m) in samples.items()}, centres,
                             neighbours, wanted_recall)
    held = {length: [sizes.get((length, cell), 0) for cell in range(len(centres[length]))] for length in centres}
    most = {length: block_rows(rows[length], length) for length in centres}
    blocks = {length: cell_blocks(centres[length], held[length], most[length]) for length in centres}
    cells = spark.createDataFrame([(length, cell, [float(x) for x in centre], held[length][cell], probes[length],
                                    len(blocks[length][cell]), blocks[length][cell], most[length])
                                   for length in centres for cell, centre in enumerate(centres[length])],
                                  "length int, cell int, centre array<double>, size long, probes int, parts int, "
                                  "blocks array<int>, block_rows int")
    cells.write.parquet(f"{folder}/cells")
    parts = F.broadcast(cells.select("length", "cell", "parts", "blocks"))
    block = F.get("blocks", F.pmod(F.xxhash64("entry"), "parts").cast("int"))
    placed.join(parts, ["length", "cell"]).select(
        "length", block.alias("block"), "entry", "members", "unit").write.parquet(f"{folder}/entries")


def block_rows(rows: int, length: int) -> int:
    """Entries in a block: a fixed share of all, so that a vector is sent to few blocks in a table of any
    size, as long as a task can hold them."""
    return max(PART_ROWS, min(math.ceil(rows / BLOCKS), BLOCK_VALUES // length))


def cell_blocks(centres: np.ndarray, sizes: list[int], most: int) -> list[list[int]]:
    """The blocks of each cell's parts. Blocks are filled with similar cells, one after the other."""
    regions = (centres @ fitted_centres(centres, min(BLOCKS, len(centres))).T).argmax(axis=1)
    blocks, filled = [[] for _ in sizes], 0
    for cell in np.argsort(regions, kind="stable"):
        blocks[cell] = [(filled + start) // most for start in range(0, sizes[cell], PART_ROWS)]
        filled += sizes[cell]
    return blocks


def measured_probes(placed: DataFrame, asked: dict, centres: dict, neighbours: int, wanted_recall: float) -> dict[int, int]:
    """For each vector length, how many of the nearest cells hold the wanted share of the true
    neighbours of the ``asked`` vectors, which are compared with all."""
    def compared(batches):
        for batch in batches:
            for length, at, matrix in by_length(batch["unit"]):
                entries, queries = asked[length]
                similar = queries @ matrix.T
                similar[entries[:, None] == batch["entry"].to_numpy()[at][None, :]] = -2
                best = np.argsort(-similar, axis=1)[:, :neighbours]
                asking = np.repeat(np.arange(len(queries)), best.shape[1])
                yield pd.DataFrame({"length": length, "asking": asking, "similarity": similar[asking, best.ravel()],
                                    "cell": batch["cell"].to_numpy()[at][best.ravel()]})
    found = placed.select("entry", "cell", "unit").mapInPandas(compared, "length int, asking int, similarity double, cell int")
    found = _best(found.where("similarity > -2"), neighbours, ["length", "asking"], [F.desc("similarity")]).toPandas()
    probes = {length: 1 for length in centres}
    for length, true in found.groupby("length"):
        nearness = np.argsort(np.argsort(-(asked[length][1] @ centres[length].T), axis=1), axis=1)
        needed = np.sort(nearness[true["asking"], true["cell"]])
        probes[length] = int(needed[math.ceil(wanted_recall * len(needed)) - 1]) + 1
    return probes


def most_similar(asked: np.ndarray, held: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``asked`` the ``keep`` most similar rows of ``held``, equal ones by position: row,
    position and similarity. Only what comes near the best found so far is sorted."""
    row, at, best = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    least = np.full(len(asked), -np.inf)
    for start in range(0, len(held), 4000):
        similar = asked @ held[start:start + 4000].T
        if start == 0 and similar.shape[1] > keep:
            least = np.partition(similar, -keep, axis=1)[:, -keep] - 1e-9
        rows, columns = np.nonzero(similar >= least[:, None])
        row, at = np.concatenate([row, rows]), np.concatenate([at, start + columns])
        best = np.concatenate([best, np.round(similar[rows, columns], 12).clip(-1, 1)])
        order = np.lexsort((at, -best, row))
        row, at, best = row[order], at[order], best[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = place == keep - 1
        least[row[last]] = best[last] - 1e-9
        row, at, best = row[place < keep], at[place < keep], best[place < keep]
    return row, at, best


def search_index(spark: SparkSession, folder: str, neighbours: int = 10) -> DataFrame:
    """The most similar others of every vector in the stored index: ``key``, ``rank`` from 1,
    ``neighbour`` and ``similarity`` (the cosine). Equal similarities rank by the smaller neighbour.
    Only vectors of equal length are compared."""
    entries = spark.read.schema(ENTRIES).parquet(f"{folder}/entries")
    cells = spark.read.parquet(f"{folder}/cells")
    known = {}
    for length, c in cells.toPandas().sort_values("cell").groupby("length"):
        holds = np.zeros((len(c), 1 + max(b for blocks in c["blocks"] for b in blocks)), dtype=bool)
        for cell, blocks in enumerate(c["blocks"]):
            holds[cell, blocks] = True
        known[length] = np.stack(c["centre"].to_list()), c["size"].to_numpy(), int(c["probes"].iloc[0]), holds

    @F.pandas_udf("array<int>")
    def blocks_near(unit: pd.Series) -> pd.Series:
        chosen = [None] * len(unit)
        for length, at, matrix in by_length(unit):
            centres, sizes, probes, holds = known[length]
            for start in range(0, len(at), 1000):
                nearest = np.argsort(-(matrix[start:start + 1000] @ centres.T), axis=1)
                # Small cells: go on until enough entries are in reach.
                reached = (np.cumsum(sizes[nearest], axis=1) <= neighbours).sum(axis=1) + 1
                for i, order, least in zip(at[start:start + 1000], nearest, reached):
                    chosen[i] = np.flatnonzero(holds[order[:max(probes, least)]].any(axis=0))
        return pd.Series(chosen)

    asking = entries.select("length", "entry", "unit", F.explode(blocks_near("unit")).alias("block"))
    load = asking.groupBy("length", "block").count().join(cells.select("length", "block_rows").distinct(), "length")
    load = F.broadcast(load.select("length", "block", F.ceil(F.col("count") / F.col("block_rows")).cast("int").alias("lots")))
    asking = asking.join(load, ["length", "block"]).select(
        "length", "block", F.pmod(F.xxhash64("entry"), "lots").cast("int").alias("lot"), "entry", "unit")
    stored = spark.read.schema(ENTRIES).parquet(f"{folder}/entries").join(load, ["length", "block"]).select(
        "length", "block", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), "entry", "members", "unit")

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"entry": [], "members": [], "similarity": []})
        held = held.sort_values("entry")
        units, entries, askers = np.stack(held["unit"].to_list()), held["entry"].to_numpy(), asked["entry"].to_numpy()
        found = []
        for start in range(0, len(asked), 1000):
            row, at, similar = most_similar(np.stack(asked["unit"].iloc[start:start + 1000].to_list()), units, neighbours + 1)
            entry = askers[start + row]
            found.append(pd.DataFrame({"entry": entry, "members": held["members"].to_numpy()[at],
                                       "similarity": np.where(entry == entries[at], 1.0, similar)}))
        return pd.concat(found)

    pair = ["length", "block", "lot"]
    found = asking.groupBy(*pair).cogroup(stored.groupBy(*pair)).applyInPandas(compare, "entry long, members array<long>, similarity double")
    # A vector's own entry counts even if its cell isn't among those searched.
    own = entries.where(F.size("members") > 1).select("entry", "members", F.lit(1.0).alias("similarity"))
    ranked = found.unionByName(own).select("entry", F.explode("members").alias("neighbour"), "similarity").distinct()
    ranked = _best(ranked, neighbours + 1, ["entry"], [F.desc("similarity"), "neighbour"])
    lists = ranked.groupBy("entry").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("similarity")).alias("distance"), "neighbour"))).alias("list"))
    others = F.slice(F.filter("list", lambda n: n["neighbour"] != F.col("key")), 1, neighbours)
    return spark.read.parquet(f"{folder}/keys").join(lists, "entry").select("key", F.posexplode(others).alias("at", "n")).select(
        "key", (F.col("at") + 1).cast("int").alias("rank"), F.col("n.neighbour").alias("neighbour"), (-F.col("n.distance")).alias("similarity"))
