"""SentencePiece encoding and decoding with a byte-pair model, exact for texts of any length.

A segmentation is a path through the lattice of vocabulary pieces. Two neighbouring pieces
weigh nothing if merging would leave them apart, and minus infinity if merging would join
something across their border; the best path is then the one that greedy merging takes.
Long texts are cut into chunks anywhere. For each chunk a transfer matrix says which piece
over its left cut can lead to which piece over its right cut; the matrices are multiplied
along the text, which settles the piece over every cut, and each chunk is then traced back
on its own. Pieces never continue a word into the next, so words in between are coded once
and remembered.

Null and empty texts have no tokens. Repeated texts are coded alike. Characters outside the
vocabulary become byte tokens. U+2581, which the format uses for a blank, decodes as a blank.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lakeward.llm.native import stored
from lakeward.sources.tables import load

BLANK = "▁"
CHUNK = 1 << 16
#: Words remembered by each worker, and the longest of them.
REMEMBERED, LONGEST_WORD = 250_000, 64
NEVER = 1 << 60

State = tuple[int, int]  # characters that a piece reaches back from a cut, and ahead of it


class Pieces(dict):
    """A vocabulary that also maps words (parts between blanks) to their ids, as bytes."""

    def __init__(self, model: bytes) -> None:
        coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(len(coder)) if not (coder.is_control(i) or coder.is_unknown(i) or coder.is_byte(i))]
        self.ids = {coder.id_to_piece(i): i for i in plain}
        self.order = {coder.id_to_piece(i): -coder.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        #: What pieces begin with: True for whole pieces.
        self.begun = {p[:n]: False for p in self.ids for n in range(1, len(p))} | dict.fromkeys(self.ids, True)
        self.byte = {int(coder.id_to_piece(i)[1:-1], 16): i for i in range(len(coder)) if coder.is_byte(i)}
        text = {i: coder.id_to_piece(i).replace(BLANK, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.byte.items()}
        self.bytes = [text.get(i, b"") for i in range(len(coder))]
        apart = "" if any("\n" in p for p in self.ids) else "\n"
        self.words = re.compile(rf"{BLANK}*[^{BLANK}{apart}]+|{BLANK}+" + "|\n" * bool(apart)).findall
        self.fits = lru_cache(1 << 17)(self._fits)
        self.halves = lru_cache(None)(self._halves)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merging joins last to make ``piece``."""
        parts = list(piece)
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.order.get(parts[i] + parts[i + 1], NEVER))
            if parts[best] + parts[best + 1] not in self.order:
                return None
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _edge(self, piece: str, side: int) -> Iterator[tuple[str, float]]:
        """Pieces that stand at one end while ``piece`` is put together, each with the place in
        the merge order at which it becomes part of a longer one."""
        until = NEVER
        while True:
            yield piece, until
            halves = self.halves(piece)
            if not halves:
                return
            until, piece = self.order[piece], halves[side]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart. Of equal merges the left one is first."""
        return not any(self.order.get(a + b, NEVER) < until_a and self.order.get(a + b, NEVER) <= until_b
                       for a, until_a in self._edge(left, 1) for b, until_b in self._edge(right, 0)
                       if a + b in self.order)

    def paths(self, text: str, start: int = 0, before: str = "") -> list[str | None]:
        """For each end in ``text``, the last piece of the path from ``start`` to it."""
        last: list[str | None] = [None] * (len(text) + 1)
        last[start] = before
        fits, begun = self.fits, self.begun
        for begin in range(start, len(text)):
            left = last[begin]
            if left is None:
                continue
            for end in range(begin + 1, len(text) + 1):
                piece = text[begin:end]
                whole = begun.get(piece)
                if last[end] is None and (whole or end == begin + 1) and (not left or fits(left, piece)):
                    last[end] = piece
                if whole is None:
                    break
        return last

    def search(self, word: str) -> list[str]:
        """The one path through ``word`` without a weight of minus infinity: the longest piece that
        fits goes first, and where none fits the piece before is shortened."""
        found: list[str] = []
        untried: list[list[str]] = []  # for each piece found, the shorter ones that begin there
        at, size, fits, begun = 0, len(word), self.fits, self.begun
        while at < size:
            starts = [word[at]]
            for end in range(at + 2, size + 1):
                piece = word[at:end]
                whole = begun.get(piece)
                if whole:
                    starts.append(piece)
                elif whole is None:
                    break
            while True:
                if not starts:
                    at -= len(found.pop())
                    starts = untried.pop()
                    continue
                piece = starts.pop()
                if not found or fits(found[-1], piece):
                    break
            found.append(piece)
            untried.append(starts)
            at += len(piece)
        return found

    def _ids(self, found: list[str]) -> bytes:
        return array("i", [i for piece in found for i in ([self.ids[piece]] if piece in self.ids else [self.byte[b] for b in piece.encode()])]).tobytes()

    def trace(self, text: str, before: str = "") -> bytes:
        """Ids of the path through ``text`` after the piece ``before``."""
        last, end, found = self.paths(text, 0, before), len(text), []
        while end:
            piece = last[end]
            found.append(piece)
            end -= len(piece)
        return self._ids(found[::-1])

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(self.search(word)) if len(word) <= LONGEST_WORD else self.trace(word)
        if len(word) <= LONGEST_WORD and len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words(BLANK + text.replace(" ", BLANK)))) if text else b""

    def cut_states(self, text: str, cut: int) -> list[State]:
        """Pieces of ``text`` that hold the character before ``cut``."""
        return [(cut - a, b - cut) for a in range(max(0, cut - self.longest), cut)
                for b in range(cut, min(len(text), a + self.longest) + 1) if text[a:b] in self.ids or b - a == 1]

    def transfer(self, text: str, left: int, right: int, last: bool) -> list[tuple[State, State]]:
        """Which state at ``left`` can lead to which state at ``right``."""
        borders, at = [], left
        for word in self.words(text[left:right]):
            borders.append(at)
            at += len(word)
        borders = [b for b in borders[1:] if b <= right]
        entries = self.cut_states(text, left) if left else [(0, 0)]
        stop = right if last else len(text)

        def exits(start: int, before: str) -> list[State]:
            ends = self.paths(text[:stop], start, before)
            return [(right - end + len(ends[end]), end - right) for end in range(max(right, start), stop + 1)
                    if ends[end] and end - len(ends[end]) < right]

        if borders:
            found = exits(borders[-1], "")
            leads = [(back, ahead) for back, ahead in entries if left + ahead <= borders[0] and self.paths(
                text[: borders[0]], left + ahead, text[left - back : left + ahead])[borders[0]] is not None]
            return [(entry, out) for entry in leads for out in found]
        return [(e, out) for e in entries for out in exits(left + e[1], text[left - e[0] : left + e[1]])]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ``ids``."""
        ends = np.concatenate([[0], np.cumsum(counts)])
        get = self.bytes.__getitem__
        return [b"".join(map(get, ids[a:b].tolist()))[1:].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def compose(first: list[tuple[State, State]], second: list[tuple[State, State]]) -> list[tuple[State, State]]:
    """The product of two transfer matrices, given by their finite entries."""
    onward: dict[State, set[State]] = {}
    for state, out in second:
        onward.setdefault(state, set()).add(out)
    return sorted({(a, c) for a, b in first for c in onward.get(b, ())})


def settle(matrices: list[list[tuple[State, State]]]) -> list[tuple[State, State]]:
    """The states at both cuts of each chunk on the one path through all of them."""
    ahead = [matrices[-1]]
    for matrix in matrices[-2::-1]:
        ahead.append(compose(matrix, ahead[-1]))
    state, path = (0, 0), []
    for matrix, rest in zip(matrices, [*ahead[-2::-1], None], strict=True):
        possible = None if rest is None else {a for a, _ in rest}
        state, before = next(b for a, b in matrix if a == state and (possible is None or b in possible)), state
        path.append((before, state))
    return path


def _tokens(ids: list[bytes]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _encode_long(spark: SparkSession, docs: DataFrame, text: str, model, chunk: int) -> DataFrame:
    """Tokens by text digest: chunks, their transfer matrices, the path over the cuts, the traces."""
    margin = 64
    start = F.col("k") * chunk
    marked = docs.select("_digest", F.concat(F.lit(BLANK), F.replace(text, F.lit(" "), F.lit(BLANK))).alias("all")).dropDuplicates(["_digest"])
    parts = marked.select("_digest", "all", F.explode(F.sequence(F.lit(0), F.ceil(F.length("all") / chunk).cast("int") - 1)).alias("k"))
    parts = parts.select("_digest", "k", F.substring("all", F.greatest(start - margin, F.lit(0)) + 1, chunk + F.least(start, F.lit(margin)) + margin).alias("part"),
                         F.least(start, F.lit(margin)).cast("int").alias("left"), (F.length("all") <= start + chunk).alias("last"))
    parts = stored(spark, parts.repartition("_digest", "k"), "text-chunks")

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model.value)
        for batch in batches:
            moves = [known.transfer(r["part"], r["left"], len(r["part"]) if r["last"] else r["left"] + chunk, r["last"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("_digest"), batch.column("k"), pa.array([[[*a, *b] for a, b in m] for m in moves], pa.list_(pa.list_(pa.int32())))],
                                             names=["_digest", "k", "moves"])

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, chain in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                path = settle([[((m[0], m[1]), (m[2], m[3])) for m in c["moves"]] for c in chain])
                yield pa.RecordBatch.from_arrays([pa.array([digest] * len(path)), pa.array(range(len(path)), pa.int32()),
                                                  pa.array([[*a, *b] for a, b in path], pa.list_(pa.int32()))], names=["_digest", "k", "path"])

    def traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model.value)
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                right = len(r["part"]) if r["last"] else r["left"] + chunk
                back, begin, _, beyond = r["path"]
                own = known.words(r["part"][r["left"] + begin : right + beyond])
                before = r["part"][r["left"] - back : r["left"] + begin]
                found.append(known.trace(own[0], before) + b"".join(map(known.__getitem__, own[1:])) if own else b"")
            yield pa.RecordBatch.from_arrays([batch.column("_digest"), batch.column("k"), _tokens(found)], names=["_digest", "k", "tokens"])

    chains = parts.mapInArrow(matrices, "_digest string, k int, moves array<array<int>>").groupBy("_digest").agg(
        F.sort_array(F.collect_list(F.struct("k", "moves"))).alias("chain"))
    path = chains.mapInArrow(paths, "_digest string, k int, path array<int>")
    traced = parts.join(path, ["_digest", "k"]).mapInArrow(traces, "_digest string, k int, tokens array<int>")
    return traced.groupBy("_digest").agg(F.sort_array(F.collect_list(F.struct("k", "tokens"))).alias("all")).select(
        "_digest", F.flatten(F.transform("all", lambda c: c["tokens"])).alias("tokens"))


def encode(spark: SparkSession, docs: DataFrame, model_path: str, text: str = "text", chunk: int = CHUNK,
           keep_words: bool = True) -> DataFrame:
    """Add ``tokens``, the ids of each text. ``model_path`` is read on the driver. With ``keep_words``
    a worker remembers coded words for its next task; without, that memory is free for other work."""
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    docs = docs.drop("tokens")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [known.encode(t or "") for t in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, _tokens(ids)], names=[*part.schema.names, "tokens"])
        if not keep_words:
            pieces.cache_clear()

    fields = StructType([*docs.schema.fields, StructField("tokens", ArrayType(IntegerType()))])
    size = F.coalesce(F.length(text), F.lit(0))
    done = docs.where(size < chunk).mapInArrow(short, fields)
    long = docs.where(size >= chunk).withColumn("_digest", F.sha2(text, 256))
    return done.unionByName(long.join(_encode_long(spark, long, text, model, chunk), "_digest").drop("_digest"))


def decode(spark: SparkSession, docs: DataFrame, model_path: str, keep_words: bool = True) -> DataFrame:
    """Add ``decoded``, the text that ``tokens`` stand for; ``keep_words`` as in ``encode``."""
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    docs = docs.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column("tokens")
                texts = known.decode(np.asarray(ids.flatten()), np.asarray(ids.value_lengths().fill_null(0)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])
        if not keep_words:
            pieces.cache_clear()

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("decoded", StringType())]))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    path = model_path or vocabulary_path()
    coded = decode(spark, encode(spark, load(spark, tables_dir, "documents").select("doc_id", "text"), path), path)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))
