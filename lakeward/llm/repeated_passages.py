"""Repeated passages: remove every byte inside a string of 100 bytes that also starts earlier.

Each window of 100 bytes has an anchor, the 12 bytes in it with the smallest hash, so equal
windows have equal anchors. Neighbouring windows share theirs; they travel together as one
string to the bucket of the anchor. A bucket is handled on its own, a few anchors at a
time: its windows are sorted by content and all but the earliest of equal ones are marked.
Strings that repeat within a few megabytes of text are settled before they travel, so a
passage that very many documents share arrives once per slice, not once per document.

Earlier means a smaller doc_id, then an earlier start. Null texts are empty; texts below 100
bytes lose nothing. Of rows with equal ids and texts one counts as the earliest, and the others
repeat all of it. Ids are integers; rows with one id and different texts should get ids of their
own first, as ranges find their text by its id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import Texts, slices
from lakeward.sources.tables import load

LENGTH, ANCHOR = 100, 12
#: Longer texts are cut into overlapping parts, as positions in a slice have 24 bits.
PART_BYTES = 8 << 20
#: Input bytes (as stored) per bucket.
BUCKET_BYTES = 4 << 20
#: Half of the anchor's hash is enough to bring equal anchors of a bucket together; windows are compared in full.
_FIELDS = [("anchor", np.uint32), ("doc", np.int64), ("start", np.int64), ("windows", np.int32), ("later", np.bool_)]


def anchored(texts: Texts, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of each run of windows with one anchor."""
    n = len(texts.data) - ANCHOR + 1
    at = np.arange(max(n, 0))
    full = texts.hashes(at, at + ANCHOR)
    low = (full & ~np.uint64((1 << 24) - 1)) | at.astype(np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    inside = np.zeros(len(texts.data) + 1, np.int32)
    long = np.flatnonzero(lengths >= LENGTH)
    inside[texts.bounds[long]] += 1
    inside[texts.bounds[long] + lengths[long] - LENGTH + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside)[:-1] > 0)
    anchor = (low[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)])) if len(starts) else starts
    return starts[new], np.diff(np.append(new, len(starts))), full[anchor[new]]


def repeats_of_others(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which keys occur earlier at another place; rows are in order of place, and one place may come twice."""
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(order)]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(keys), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def pack(ids: np.ndarray, texts: list[bytes], offsets: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """The strings of a slice by bucket. ``ids`` ascend; ``offsets`` say where a part begins in its text."""
    split = Texts(texts)
    start, windows, anchor = anchored(split, np.array([len(t) for t in texts]))
    if not len(start):
        return
    owner = np.searchsorted(split.bounds, start, "right") - 1
    doc, begin = ids[owner], start - split.bounds[owner] + offsets[owner]
    later = repeats_of_others(split.hashes(start, start + windows + LENGTH - 1), doc, begin)
    bucket = (anchor % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        sent = rows[~later[rows]]
        columns = [anchor[rows] >> np.uint64(32), doc[rows], begin[rows], windows[rows], later[rows]]
        head = b"".join(c.astype(kind).tobytes() for c, (_, kind) in zip(columns, _FIELDS, strict=True))
        body = _gather(split.data, start[sent], windows[sent] + LENGTH - 1).tobytes()
        yield int(bucket[rows[0]]), len(rows).to_bytes(8, "little") + squeeze(head + body)


def unpack(blobs: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    columns: dict[str, list] = {name: [] for name, _ in _FIELDS}
    bodies = []
    for blob in blobs:
        n, raw, at = int.from_bytes(blob[:8], "little"), zstandard.ZstdDecompressor().decompress(blob[8:]), 0
        for name, kind in _FIELDS:
            columns[name].append(np.frombuffer(raw, kind, n, at))
            at += n * np.dtype(kind).itemsize
        bodies.append(np.frombuffer(raw, np.uint8, offset=at))
    return {name: np.concatenate(parts) for name, parts in columns.items()}, np.concatenate(bodies)


def repeats(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first byte and end of the ranges that repeat something earlier."""
    all_rows, body = unpack(blobs)
    known = all_rows["later"]
    out = [(all_rows["doc"][known], all_rows["start"][known], all_rows["start"][known] + all_rows["windows"][known])]
    rows = {name: values[~known] for name, values in all_rows.items()}
    size = rows["windows"].astype(np.int64) + LENGTH - 1
    place = np.cumsum(size) - size
    _, kind, often = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(often[kind] > 1)
    shared = shared[np.lexsort((rows["start"][shared], rows["doc"][shared], rows["anchor"][shared]))]
    anchor, total = rows["anchor"][shared], np.cumsum(rows["windows"][shared], dtype=np.int64)
    firsts = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] + np.uint32(1))) if len(shared) else shared
    # Whole anchors, about a million windows at a time.
    cuts = firsts[np.flatnonzero(np.diff((total[firsts] if len(firsts) else total) >> 20, prepend=-1))]
    for group in np.split(shared, cuts[1:]) if len(shared) else []:
        text = Texts([_gather(body, place[group], size[group]).tobytes()])
        count = rows["windows"][group].astype(np.int64)
        begin = np.cumsum(size[group]) - size[group]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first = np.repeat(begin, count) + at
        later = repeats_of_others(text.hashes(first, first + LENGTH), np.repeat(rows["doc"][group], count), np.repeat(rows["start"][group], count) + at)
        edge = np.diff(np.concatenate([[0], later.astype(np.int8), [0]]))
        ups, downs = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # A run may pass from one string to the next; it is cut there.
        borders = np.cumsum(count)[:-1]
        inner = borders[later[borders - 1] & later[borders]] if len(borders) else borders
        ups, downs = np.sort(np.concatenate([ups, inner])), np.sort(np.concatenate([downs, inner]))
        row = np.repeat(group, count)[ups]
        out.append((rows["doc"][row], rows["start"][row] + at[ups], rows["start"][row] + at[ups] + downs - ups))
    doc, start, end = (np.concatenate(c) for c in zip(*out, strict=True))
    return doc, start, end + LENGTH - 1


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc, start, end) in bytes; ranges of one document may touch or overlap."""
    stored_bytes = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    buckets = max(64, stored_bytes // BUCKET_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.Table.from_batches([batch]).sort_by("doc_id").combine_chunks()
            parts = [(i, t[at : at + PART_BYTES + LENGTH - 1], at) for i, t in zip(
                batch["doc_id"].to_pylist(), [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()], strict=True)
                if i is not None for at in range(0, max(len(t) - LENGTH + 1, 0), PART_BYTES)]
            for a, b in slices([t for _, t, _ in parts]):
                ids, texts, offsets = zip(*parts[a:b], strict=True)
                for bucket, blob in pack(np.array(ids), list(texts), np.array(offsets), buckets):
                    yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([blob], pa.binary())], names=["bucket", "strings"])

    def settle(group: pa.Table) -> pa.Table:
        doc, start, end = repeats(group["strings"].to_pylist())
        return pa.table({"doc": doc, "start": start, "end": end})

    return docs.select("doc_id", "text").mapInArrow(send, "bucket long, strings binary").groupBy("bucket").applyInArrow(
        settle, "doc long, start long, end long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay."""
    ranges = repeated_ranges(docs).groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    # Rows of one id meet in one task, which then sees which of them are copies.
    joined = docs.select("doc_id", "text").repartition("doc_id").join(ranges, F.col("doc_id") == F.col("doc"), "left").drop("doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, bytes]] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, out = batch.slice(at, 1000), []
                for doc, text, starts, ends in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()),
                                                   part.column("starts"), part.column("ends"), strict=True):
                    text = text.as_py() or b""
                    if doc is not None and len(text) >= LENGTH:
                        known = len(seen)
                        seen.add((doc, hashlib.blake2b(text, digest_size=16).digest()))
                        if len(seen) == known:
                            out.append((len(text), len(text), 1, b""))
                            continue
                    if not starts.is_valid:
                        out.append((len(text), 0, 0, text))
                        continue
                    cover = np.zeros(len(text) + 1, np.int32)
                    np.add.at(cover, np.asarray(starts.values), 1)
                    np.add.at(cover, np.asarray(ends.values), -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    out.append((len(text), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                                np.frombuffer(text, np.uint8)[~gone].tobytes()))
                n_bytes, removed, spans, kept = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to earlier text, and a digest of what stays."""
    return remove_repeats(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
