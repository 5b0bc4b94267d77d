"""Near-duplicate documents: MinHash bands propose pairs, a sequential Bayesian test prunes
them, and the full shingle sets confirm the rest.

Documents with equal shingle sets are one class from the start. Of each class one
signature goes into bands; classes that share a band form a bucket. First every class of a
bucket meets one hub, the text that most buckets share, and links join most of the bucket.
Where several components are left in a bucket, its classes are dealt into blocks, and blocks
meet each other except those that lie within the hub's component. So no pair of a bucket in
different components is left out, and no pair becomes a row before it is confirmed.

The pruning compares signatures batch by batch and drops a pair as soon as the posterior
probability that its similarity reaches the threshold falls below ``MISS``.

Null texts and texts without words have no shingles and are linked with nothing. Repeated
rows are exact copies. A text with fewer words than a shingle is one shingle as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import SINGLE_BYTES, Texts, add_columns, mixed, slices
from lakeward.llm.native import stored
from lakeward.operators.graph import connected_components
from lakeward.sources.tables import load

#: A pair of similarity 0.8 shares none of 32 bands of 5 hashes with a probability of 3e-6.
BANDS, ROWS = 32, 5
SIMILAR = 0.8
MISS = 1e-6
#: Texts of a block, and their shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 18
_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, shingle hash), in order of text; a megabyte of text at a time."""
    owners, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in slices(texts, SINGLE_BYTES):
        owner, value = _shingles(texts[a:b], size)
        owners.append(owner + a)
        values.append(value)
    return np.concatenate(owners), np.concatenate(values)


def _shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    split = Texts([t.translate(_LOWER) for t in texts])
    first, value = split.word_windows(size)
    owner, count = split.doc[first], np.bincount(split.doc, minlength=split.n)
    for short in np.flatnonzero((count > 0) & (count < size)):
        words = split.doc == short
        whole = np.uint64(count[short])
        for h in split.hashes(split.starts[words], split.ends[words]):
            whole = mixed(np.array([whole * np.uint64(31) + h]))[0]
        owner, value = np.append(owner, short), np.append(value, whole)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]


def signatures(docs: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``class`` (a digest of the set), ``bands`` and ``signature``."""

    def compute(texts: list[bytes]) -> dict:
        owner, value = shingle_sets(texts, size)
        count = np.bincount(owner, minlength=len(texts))
        full = np.flatnonzero(count)
        at = np.searchsorted(owner, full)
        least = np.zeros((len(texts), len(_SEEDS)), np.uint32)
        digest = np.zeros((len(texts), 2), np.uint64)
        if len(full):
            halves = (value >> np.uint64(32)).astype(np.uint32)
            for k, seed in enumerate(_SEEDS):
                least[full, k] = np.minimum.reduceat(halves * seed + (seed >> np.uint32(7)), at)
            digest[full] = np.column_stack([np.add.reduceat(value, at), np.add.reduceat(mixed(value), at)])
        bands = np.zeros((len(texts), BANDS), np.uint64)
        for k in range(ROWS):
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64) + least[:, k::ROWS].astype(np.uint64))
        short = least.astype(np.uint16)
        return {"n_shingles": count, "class": [d.tobytes() for d in digest], "bands": list(bands.view(np.int64)),
                "signature": [s.tobytes() for s in short]}

    return add_columns(docs, text, "n_shingles long, class binary, bands array<long>, signature binary", compute)


def least_matches(batch: int = 2 * BANDS) -> list[tuple[int, int]]:
    """(hashes compared, matches needed to go on): with fewer, a similarity of ``SIMILAR`` or
    more has a posterior probability below ``MISS`` under a uniform prior."""
    grid = (np.arange(20000) + 0.5) / 20000
    needed = []
    for n in range(batch, len(_SEEDS) + 1, batch // 2):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= SIMILAR].sum() >= MISS * density.sum():
                break
        needed.append((n, m))
    return needed


def _likely(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b, signature_a, signature_b) that survive the sequential test."""
    steps = least_matches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, len(_SEEDS)) for c in ("sa", "sb")]
            alive = np.arange(batch.num_rows)
            for n, m in steps:
                alive = alive[(both[0][alive, :n] == both[1][alive, :n]).sum(1) >= m]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return pairs.mapInArrow(run, "a binary, b binary")


def _confirmed(pairs: DataFrame, size: int) -> DataFrame:
    """Links (a, b): pairs with texts ``ta`` and ``tb`` whose full sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [t.encode() for c in ("ta", "tb") for t in part.column(c).to_pylist()]
                owner, value = shingle_sets(texts, size)
                sets = np.split(value, np.searchsorted(owner, np.arange(1, len(texts))))
                n = part.num_rows
                linked = []
                for k in range(n):
                    common = len(np.intersect1d(sets[k], sets[n + k], assume_unique=True))
                    linked.append(100 * common >= 100 * SIMILAR * (len(sets[k]) + len(sets[n + k]) - common))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(run, "a binary, b binary")


def _links_between(bucket: int, left: list[dict], right: list[dict], size: int, steps: list[tuple[int, int]]) -> list[tuple[bytes, bytes]]:
    """Links (a, b) that join the components of two blocks of one bucket; the same block twice is allowed."""
    known: dict[bytes, int] = {}
    roots = [np.array([known.setdefault(r["root"], len(known)) for r in side]) for side in (left, right)]
    bands = [np.array([r["bands"] for r in side]) for side in (left, right)]
    hashes = [np.frombuffer(b"".join(r["s"] for r in side), np.uint16).reshape(-1, len(_SEEDS)) for side in (left, right)]
    apart = roots[0][:, None] != roots[1]
    for k in range(int(np.flatnonzero(bands[0][0] == bucket)[0])):  # pairs that share an earlier band meet there
        apart &= bands[0][:, k, None] != bands[1][:, k]
    a, b = np.nonzero(apart)
    for n, m in steps:
        alive = np.concatenate([(hashes[0][a[i : i + 50_000], :n] == hashes[1][b[i : i + 50_000], :n]).sum(1) >= m
                                for i in range(0, max(len(a), 1), 50_000)])
        a, b = a[alive], b[alive]
    if not len(a):
        return []
    queries, others = np.unique(a), np.unique(b)
    owner, value = shingle_sets([right[i]["text"].encode() for i in others], size)
    counts = np.bincount(owner, minlength=len(others))
    own, own_value = shingle_sets([left[i]["text"].encode() for i in queries], size)
    found = []
    for query, shingles, partners in zip(queries, np.split(own_value, np.searchsorted(own, np.arange(1, len(queries)))),
                                         np.split(b, np.searchsorted(a, queries[1:])), strict=True):
        partners = partners[roots[1][partners] != roots[0][query]]
        if not len(partners):
            continue
        at = np.minimum(np.searchsorted(shingles, value), len(shingles) - 1)
        common = np.bincount(owner[shingles[at] == value], minlength=len(others))
        near = np.searchsorted(others, partners)
        linked = 100 * common[near] >= 100 * SIMILAR * (len(shingles) + counts[near] - common[near])
        for partner in partners[linked]:
            mine, theirs = roots[0][query], roots[1][partner]
            if mine != theirs:
                found.append((left[query]["class"], right[partner]["class"]))
                for side in roots:
                    side[side == theirs] = mine
    return found


def _block_links(spark: SparkSession, members: DataFrame, roots: DataFrame, details: DataFrame, size: int) -> DataFrame:
    """Links inside the buckets of ``members`` (bucket, class, n_shingles, hub) that hold several components."""
    of = lambda name, root: roots.select(F.col("node").alias(name), F.col("root").alias(root))
    home = members.select("bucket", "hub").distinct().join(of("hub", "home"), "hub", "left").select("bucket", F.coalesce("home", "hub").alias("home"))
    placed = members.where("class <> hub").join(of("class", "root"), "class", "left").select(
        "bucket", "class", "n_shingles", F.coalesce("root", "class").alias("root")).join(home, "bucket").withColumn("at_home", F.expr("root = home"))
    placed = stored(spark, placed.drop("home"), "placed")
    blocks = lambda own: F.ceil(F.greatest(F.count_if(own) / BLOCK_TEXTS, F.sum(F.when(own, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")
    mixed_ = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y"), blocks(F.col("at_home")).alias("n_home"),
                                          blocks(~F.col("at_home")).alias("n_stray")).where("x <> y").drop("x", "y")
    mixed_ = stored(spark, mixed_, "mixed-buckets")
    number = F.expr("if(at_home, pmod(xxhash64(class), n_home), n_home + pmod(xxhash64(class), n_stray))").cast("int")
    dealt = placed.join(mixed_, "bucket").select("bucket", number.alias("block"), "class", "root").join(details, "class")
    dealt = stored(spark, dealt.groupBy("bucket", "block").agg(F.collect_list(F.struct("class", "root", "s", "bands", "text")).alias("texts")), "blocks")
    meetings = mixed_.select("bucket", F.explode(F.expr("sequence(n_home, n_home + n_stray - 1)")).alias("i")).select(
        "bucket", "i", F.explode(F.sequence(F.lit(0), "i")).alias("j"))
    side = lambda number, texts: dealt.select("bucket", F.col("block").alias(number), F.col("texts").alias(texts))
    steps = least_matches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = _links_between(*(batch.column(c)[k].as_py() for c in ("bucket", "left", "right")), size, steps)
                yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], pa.binary()) for n in (0, 1)], names=["a", "b"])

    met = meetings.join(side("i", "left"), ["bucket", "i"]).join(side("j", "right"), ["bucket", "j"]).select("bucket", "left", "right")
    return stored(spark, met.mapInArrow(run, "a binary, b binary"), "block-links")


def _joined(spark: SparkSession, roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) after more ``links``, which are followed between roots only."""
    if links.isEmpty():
        return roots
    at = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"r{c}"))
    between = links.join(at("a"), "a", "left").join(at("b"), "b", "left").select(
        F.coalesce("ra", "a").alias("a"), F.coalesce("rb", "b").alias("b"))
    moved = connected_components(spark, between)
    old = roots.join(moved.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left").select(
        "node", F.coalesce("to", "root").alias("root"))
    return stored(spark, old.union(moved.join(roots, "node", "left_anti").select("node", "root")), "roots")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id linked with it) of each row
    of ``docs`` (doc_id, text)."""
    rows = stored(spark, signatures(docs.select("doc_id", "text"), shingle_words).drop("text"), "signatures")
    classes = rows.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"))
    members = rows.where("n_shingles > 0").select("class", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(spark, members.join(shared, "bucket"), "shared-buckets")
    # The text that others were copied from shares the most buckets; as the hub it finds its copies at once.
    members = members.drop("n").join(members.groupBy("class").agg(F.sum("n").alias("weight")), "class")
    hubs = members.groupBy("bucket").agg(F.max(F.struct("weight", "class")).alias("first"))
    members = stored(spark, members.join(hubs, "bucket").select("bucket", "class", "n_shingles", F.col("first.class").alias("hub")), "buckets")
    signature = rows.join(members.select("class").distinct(), "class", "left_semi").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("s"), F.first("bands").alias("bands"))
    signature = stored(spark, signature, "bucket-signatures")
    texts = stored(spark, docs.select("doc_id", "text").join(signature.select("class", "doc_id"), "doc_id")
                   .select("class", "text"), "bucket-texts")
    pairs = members.where("class <> hub").select(F.col("hub").alias("a"), F.col("class").alias("b")).distinct()
    side = lambda c, s: signature.select(F.col("class").alias(c), F.col("s").alias(s))
    likely = _likely(pairs.join(side("a", "sa"), "a").join(side("b", "sb"), "b"))
    text = lambda c, t: texts.select(F.col("class").alias(c), F.col("text").alias(t))
    found = stored(spark, _confirmed(likely.join(text("a", "ta"), "a").join(text("b", "tb"), "b"), shingle_words), "links")
    roots = connected_components(spark, found)
    details = signature.select("class", "s", "bands").join(texts, "class")
    roots = _joined(spark, roots, _block_links(spark, members, roots, details, shingle_words))
    group = classes.join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "first", F.coalesce("root", "class").alias("root"))
    least = group.groupBy("root").agg(F.min("first").alias("component_id"))
    named = group.join(least, "root").select("class", "component_id")
    return (rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class"))
            .join(named, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among the documents, on two-word shingles; the smallest id stays."""
    found = near_duplicates(spark, load(spark, tables_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
