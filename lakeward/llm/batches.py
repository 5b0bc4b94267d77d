"""Vectorised text features for Arrow batches: hashes of words, lines and windows.

Texts are handled as UTF-8 in one byte array per slice of a few megabytes. A polynomial
hash over its prefixes gives the hash of any byte range by one subtraction. Hashes have
64 bits, so that two different strings of one text practically never share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that are handled at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: The same where each text stands for itself: smaller slices then cost nothing and need less memory.
SINGLE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, SINGLE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)


class Texts:
    """Some texts laid end to end, each closed by a line feed.

    ``bounds`` are their limits in ``data``; ``starts``, ``ends`` and ``doc`` describe the
    words (runs without ASCII white space) in order.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.n = len(texts)
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
        white = WHITE[self.data]
        edge = np.diff(np.concatenate([[True], white]).astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.doc = np.searchsorted(self.bounds, self.starts, "right") - 1
        up, self._down = _powers(len(self.data) + 1)
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)]
        self._prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._prefix[ends] - self._prefix[starts]) * self._down[starts])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.bounds])

    def word_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word (index) and hash of each run of ``size`` words inside one text."""
        words = self.hashes(self.starts, self.ends)
        n = len(words) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        value = np.zeros(n, np.uint64)
        for k in range(size):
            value = value * _BASE + words[k : k + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return first, mixed(value[first])


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``size`` neighbouring values, in time that does not depend on ``size``."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(values))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)])
    return mixed((prefix[size:] - prefix[:-size]) * down[:n])


def slices(texts: list[bytes], most: int | None = None) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about ``most`` bytes (``SLICE_BYTES`` by default)."""
    most = most or SLICE_BYTES
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def add_columns(docs: DataFrame, text: str, added: str, compute: Callable[[list[bytes]], dict]) -> DataFrame:
    """``docs`` with the columns of the schema text ``added``, which ``compute`` derives from a
    slice of texts. A column of the same name is replaced; a null text counts as empty."""
    fields = StructType.fromDDL(added)
    kept = docs.drop(*fields.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
            for start, end in slices(texts, SINGLE_BYTES):
                new = compute(texts[start:end])
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(new[name]) for name in fields.names]],
                                                 names=[*part.schema.names, *fields.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields.fields]))
