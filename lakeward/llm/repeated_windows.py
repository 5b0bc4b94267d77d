"""Repeated word windows: drop each word inside a run of 50 words that a document with a smaller id has too.

Tasks hash every window of a document with a rolling hash over its words. The hashes travel to
the bucket they belong to, packed with their document ids, and are counted there: a hash seen in
several documents is a repetition in all but the one with the smallest id. The repeated windows
of a document come back to its text, where they merge into maximal intervals of words.

A window that occurs several times within a few megabytes of text is settled on the spot and
travels once, so a passage that very many documents share is never gathered in one task. What a
task holds is bounded: a slice of texts (or one long text), or one bucket; the number of buckets
grows with the input.

Words are runs without ASCII white space and compare as they are. Null texts have no words; texts
of fewer words than a window lose nothing. Rows without an id lose nothing and count nowhere. Rows
that share an id count as one document, so repeated rows never remove each other. Windows are
equal if their 64-bit hashes are; among n windows one is mistaken with a probability of n / 2**64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import SLICE_BYTES, Texts, rolling_hashes, slices
from lakeward.sources.tables import load

WINDOW = 50
#: Buckets come in multiples of this; the last byte of a hash then follows from its bucket and stays at home.
BUCKETS = 256
#: Input bytes (as stored) per bucket.
BUCKET_BYTES = 4 << 20
_WHITE = re.compile(rb"[ \t-\r]")


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts of a few megabytes, cut at white space."""
    at = 0
    while len(text) - at > SLICE_BYTES and (gap := _WHITE.search(text, at + SLICE_BYTES)):
        yield text[at : gap.start()]
        at = gap.end()
    yield text[at:]


def windows_of(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` words, in order, and the text it lies in."""
    parts = [(i, part) for i, text in enumerate(texts) for part in _parts(text)]
    words, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in slices([part for _, part in parts]):
        split = Texts([part for _, part in parts[a:b]])
        words.append(split.hashes(split.starts, split.ends))
        owners.append(np.array([i for i, _ in parts[a:b]])[split.doc])
    owner = np.concatenate(owners)
    hashes = rolling_hashes(np.concatenate(words), size)
    inside = owner[: len(hashes)] == owner[size - 1 :]
    return hashes[inside], owner[: len(hashes)][inside]


def sort_out(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of one window per hash, in the document with the smallest id, and of those in other documents."""
    order = np.lexsort((ids, hashes))
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
    least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return np.sort(order[new]), order[ids[order] > least]


def pack(hashes: np.ndarray, ids: np.ndarray) -> bytes:
    raw = (hashes >> np.uint64(8)).view(np.uint8).reshape(-1, 8)[:, :7].T.tobytes() + np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(raw)


def unpack(blob: bytes, last_byte: int) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(15, -1)
    whole = np.vstack([np.full(raw.shape[1], last_byte, np.uint8), raw[:7]])
    as_numbers = lambda rows, kind: np.ascontiguousarray(rows.T).view(kind).ravel()
    return as_numbers(whole, np.uint64), np.cumsum(as_numbers(raw[7:], np.int64))


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc`` and ``hashes`` (packed) of windows that a document with a smaller id has too; several rows a document."""
    stored_bytes = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    buckets = BUCKETS * -(-stored_bytes // (BUCKETS * BUCKET_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for a, b in slices(texts):
                known = [i for i in range(a, b) if ids[i] is not None]
                hashes, owner = windows_of([texts[i] for i in known], size)
                if not len(hashes):
                    continue
                doc = np.array([ids[i] for i in known], np.int64)[owner]
                first, settled = sort_out(hashes, doc)
                # Settled windows only pass through: their buckets are negative and as many as the others.
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                out = []
                for rows, sign in ((first, 1), (settled, -1)):
                    rows = rows[np.lexsort((doc[rows], bucket[rows]))]
                    for part in np.split(rows, np.flatnonzero(np.diff(bucket[rows])) + 1):
                        if len(part):
                            own = int(bucket[part[0]])
                            out.append((own if sign > 0 else -1 - own, pack(hashes[part], doc[part])))
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in out], pa.int64()), pa.array([p for _, p in out], pa.binary())],
                                                 names=["bucket", "windows"])

    def count(key: tuple, group: pa.Table) -> pa.Table:
        own = key[0].as_py()
        last_byte = (own if own >= 0 else -1 - own) % 256
        hashes, ids = (np.concatenate(c) for c in zip(*(unpack(blob, last_byte) for blob in group["windows"].to_pylist()), strict=True))
        rows = sort_out(hashes, ids)[1] if own >= 0 else np.arange(len(ids))
        rows = rows[np.argsort(ids[rows], kind="stable")]
        runs = [part for part in np.split(rows, np.flatnonzero(np.diff(ids[rows])) + 1) if len(part)]
        return pa.table({"doc": pa.array([int(ids[part[0]]) for part in runs], pa.int64()),
                         "hashes": pa.array([hashes[part].tobytes() for part in runs], pa.binary())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(send, "bucket long, windows binary")
            .groupBy("bucket").applyInArrow(count, "doc long, hashes binary"))


def intervals(gone: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of true values, as (start, end), end exclusive."""
    edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
    return [{"start": int(a), "end": int(b)} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True)]


def cut_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_words``, the ``removed`` intervals of words, and ``kept``, the
    other words joined by single blanks."""
    gone = repeated_windows(docs, size).groupBy("doc").agg(F.collect_list("hashes").alias("hashes"))
    joined = docs.select("doc_id", "text").join(gone, F.col("doc_id") == F.col("doc"), "left").drop("doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, n_words, removed, kept = batch.slice(at, 1000), [], [], []
                for text, hashes in zip(part.column("text").cast(pa.binary()), part.column("hashes"), strict=True):
                    text = text.as_py() or b""
                    words = text.split()
                    cover = np.zeros(len(words) + 1, np.int32)
                    if hashes.is_valid:
                        found = np.flatnonzero(np.isin(windows_of([text], size)[0], np.frombuffer(b"".join(hashes.as_py()), np.uint64)))
                        cover[found] += 1
                        cover[found + size] -= 1
                    spans = intervals(np.cumsum(cover)[:-1] > 0)
                    for span in reversed(spans):
                        del words[span["start"] : span["end"]]
                    n_words.append(len(cover) - 1)
                    removed.append(spans)
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_words long, removed array<struct<start: long, end: long>>, kept string")


def document_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to others, and a digest of the rest."""
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut_repeats(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", lost.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), F.size("removed").alias("n_intervals"))
