"""Toxicity: a linear classifier over character n-grams, scaled by log-count ratios.

Each n-gram's presence is weighted by the logarithm of how much more often it occurs in
toxic than in other texts (naive Bayes); a logistic regression is fitted on top. N-grams
are runs of five and of seven characters with A-Z in lower case and white space as one
blank, hashed; a blank stands before and after each text, and none spans two texts.

The classifier is fitted on a bounded sample of labelled rows and scores every text; null
and empty texts get the score of a text without n-grams. Repeated rows score alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import WHITE, add_columns, mixed
from lakeward.llm.native import stored
from lakeward.sources.tables import load

SIZES = (5, 7)
BITS = 22
#: The classifier is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 6000
THRESHOLD = 0.3
#: N-grams count only if their share of toxic texts is off by this many standard deviations.
SIGNIFICANT = 3
_PLAIN = np.arange(128, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[np.flatnonzero(WHITE)] = 32


def ngrams(texts: list[bytes], useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, n-gram hash) pairs, of all n-grams or the ``useful`` ones."""
    chars = [np.frombuffer(f" {t.decode('utf-8', 'replace')} ".encode("utf-32-le"), np.uint32) for t in texts]
    data = np.concatenate([*chars, np.zeros(0, np.uint32)])
    data = np.where(data < 128, _PLAIN[np.minimum(data, 127)], data).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(c) for c in chars])
    pairs = [np.zeros(0, np.int64)]
    for size in SIZES:
        n = max(len(data) - size + 1, 0)
        value = np.full(n, size, np.uint64)
        for k in range(size):
            value = value * np.uint64(0x9E3779B97F4A7C15) + data[k : k + n]
        feature = (mixed(value) >> np.uint64(64 - BITS)).astype(np.int64)
        kept = text[:n] == text[len(text) - n :]
        if useful is not None:
            kept &= useful[feature]
        pairs.append((text[:n][kept] << BITS) | feature[kept])
    found = np.unique(np.concatenate(pairs))
    return found >> BITS, found & ((1 << BITS) - 1)


def marked(names: np.ndarray) -> np.ndarray:
    """A flag for every n-gram hash, set for ``names``."""
    flags = np.zeros(1 << BITS, bool)
    flags[names] = True
    return flags


def log_count_ratios(bad: np.ndarray, fine: np.ndarray, n_bad: int, n_fine: int) -> np.ndarray:
    """Of n-grams found in ``bad`` toxic and ``fine`` other texts; 0 where chance may explain them."""
    share = n_bad / (n_bad + n_fine)
    expected = (bad + fine) * share
    chance = SIGNIFICANT * np.sqrt(expected * (1 - share) + 0.25)
    ratio = np.log((bad + 0.5) / n_bad) - np.log((fine + 0.5) / n_fine)
    return np.where((np.abs(bad - expected) <= chance) | (bad + fine < 5), 0, ratio)


def fit(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, ratio: np.ndarray, rounds: int = 200,
        decay: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights per n-gram and the offset. ``rows`` and ``features`` are the n-grams present."""
    weights = np.zeros(1 << BITS)
    names, features = np.unique(features, return_inverse=True)
    scale, n = ratio[names], len(toxic)
    w, offset = np.zeros(len(names)), np.log(toxic.mean() / (1 - toxic.mean()))
    mean, spread = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for k in range(1, rounds + 1):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(rows, (w * scale)[features], n) + offset, -30, 30)))
        off = (guess - toxic) / n
        slope = np.append(np.bincount(features, off[rows], len(names)) * scale + decay * w / n, off.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        step = 0.02 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
        w, offset = w - step[:-1], offset - step[-1]
    weights[names] = w * scale
    return weights, float(offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on at most ``TRAINING_DOCUMENTS`` rows of ``labels`` (doc_id, toxic). Spark counts the
    n-grams of the sampled texts; only those that tell toxic texts from others reach the driver."""
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    sample = stored(docs.sparkSession, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    n, n_bad = sample.agg(F.count(F.lit(1)), F.count_if(F.col("bad") > 0)).first()
    if not 0 < n_bad < n:
        return np.zeros(1 << BITS), 20.0 if n_bad else -20.0

    def present(names: np.ndarray | None = None) -> DataFrame:
        def compute(texts: list[bytes]) -> dict:
            text, feature = ngrams(texts, None if names is None else marked(names))
            return {"grams": [g.astype(np.int32) for g in np.split(feature, np.searchsorted(text, np.arange(1, len(texts))))]}

        return add_columns(sample, "text", "grams array<int>", compute).select("doc_id", "bad", "grams")

    counts = (present().select("bad", F.explode("grams").alias("gram")).groupBy("gram")
              .agg(F.count_if(F.col("bad") > 0).alias("bad"), F.count_if(F.col("bad") <= 0).alias("fine"))
              .where(F.col("bad") + F.col("fine") >= 5).toArrow())
    ratio = np.zeros(1 << BITS)
    ratio[np.asarray(counts["gram"])] = log_count_ratios(np.asarray(counts["bad"]), np.asarray(counts["fine"]), n_bad, n - n_bad)
    found = present(np.flatnonzero(ratio)).toArrow().sort_by("doc_id")
    grams = found["grams"].combine_chunks()
    lengths = np.asarray(grams.value_lengths())
    return fit(np.repeat(np.arange(len(lengths)), lengths), np.asarray(grams.flatten()).astype(np.int64),
               (np.asarray(found["bad"]) > 0).astype(int), ratio)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic."""
    names = np.flatnonzero(np.abs(model[0]) > 1e-6)
    values, offset = model[0][names], model[1]

    def compute(texts: list[bytes]) -> dict:
        row, feature = ngrams(texts, marked(names))
        total = np.bincount(row, values[np.searchsorted(names, feature)], len(texts)) + offset
        return {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))}

    return add_columns(docs, text, "score double", compute)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the ids, by checksum, is held out: their labels
    are never read."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4) == 2
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
