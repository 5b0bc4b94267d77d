"""Quality rules: counts of words, symbols and repetition, and a line labeller.

A linear-chain conditional random field marks each line of a text as content or
boilerplate; the share of words in content lines decides whether the text stays. It is
fitted on labelled documents, whose label stands for each of their lines.

Null and empty texts have no words and fail the length rule. Repeated rows are judged
alike. Without labelled documents every line counts as content.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import Texts, add_columns
from lakeward.sources.tables import load

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")) | (np.arange(256) >= 0xC0)
CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
MARKS = np.isin(np.arange(256), list(b"!?=_~^{}[]\\/"))
#: Words in a window that counts as a repetition.
WINDOW = 8
#: The field is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 1500
CONTENT_SHARE = 0.5


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them are not the first."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    later, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    often[order] = same | np.concatenate([same[1:], [False]]) if len(keys) else same
    return often, later


class Lines:
    """The lines with a word, their features and the text that each belongs to."""

    def __init__(self, texts: Texts) -> None:
        breaks = np.flatnonzero(texts.data == 0x0A)
        starts = np.concatenate([[0], breaks[:-1] + 1]) if len(breaks) else breaks
        first, last = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, breaks)
        full = last > first
        starts, ends, first, last = starts[full], breaks[full], first[full], last[full]
        self.doc, self.words = texts.doc[first], last - first
        own = texts.doc.astype(np.uint64) << np.uint64(40)
        _, self.later = repeated(texts.hashes(starts, ends) + own[first])
        line_of_word = np.repeat(np.arange(len(starts)), self.words)
        _, again = repeated(texts.hashes(texts.starts, texts.ends) + (line_of_word.astype(np.uint64) << np.uint64(40)))
        share = lambda flags: (lambda t: (t[ends] - t[starts]) / (ends - starts))(np.concatenate([[0], np.cumsum(flags[texts.data])]))
        same = np.bincount(line_of_word, again, len(starts)) / self.words if len(starts) else np.zeros(0)
        letters, symbols, capitals, marks = share(LETTERS), share(SYMBOLS), share(CAPITALS), share(MARKS)
        self.features = np.column_stack([
            np.ones(len(starts)), symbols > 0.02, symbols > 0.1, marks > 0.02, marks > 0.1, capitals > 0.3, capitals > 0.6,
            letters < 0.7, letters < 0.5, same > 0.5, same > 0.8, self.later, self.words <= 3]).astype(float)

    def columns(self) -> list[np.ndarray]:
        """For each position in a text, the lines at that position; texts with more lines first."""
        position = np.arange(len(self.doc)) - np.searchsorted(self.doc, self.doc)
        count = np.bincount(self.doc, minlength=self.doc.max() + 1 if len(self.doc) else 0)
        order = np.lexsort((-count[self.doc], position)) if len(self.doc) else position
        return np.split(order, np.cumsum(np.bincount(position))[:-1]) if len(self.doc) else []


def best_labels(lines: Lines, weights: np.ndarray, bonus: np.ndarray) -> np.ndarray:
    """Viterbi decoding for all texts at once, one line position after the other: 1 marks content.

    ``weights`` score content against boilerplate; ``bonus[a, b]`` scores label b after a."""
    score = np.column_stack([np.zeros(len(lines.doc)), lines.features @ weights])
    columns, came_from = lines.columns(), np.zeros((len(lines.doc), 2), np.int8)
    for before, now in zip(columns, columns[1:], strict=False):
        step = score[before[: len(now)], :, None] + bonus
        came_from[now] = step.argmax(1)
        score[now] += step.max(1)
    label = score.argmax(1)
    for before, now in zip(columns[-2::-1], columns[:0:-1], strict=False):
        label[before[: len(now)]] = came_from[now, label[now]]
    return label


def fit_field(lines: Lines, content: np.ndarray, rounds: int = 150, decay: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by gradient steps; the expectations come from the forward and
    backward recursions. ``content`` is 1 for each line of a good text."""
    weights, bonus = np.zeros(lines.features.shape[1]), np.zeros((2, 2))
    columns, n = lines.columns(), max(len(lines.doc), 1)
    pairs = [(before[: len(now)], now) for before, now in zip(columns, columns[1:], strict=False)]
    seen = np.zeros((2, 2))
    for before, now in pairs:
        np.add.at(seen, (content[before], content[now]), 1)
    add = lambda x, axis: np.logaddexp(*np.moveaxis(x, axis, 0))
    for k in range(rounds):
        own = np.column_stack([np.zeros(len(lines.doc)), lines.features @ weights])
        ahead, back = own.copy(), np.zeros_like(own)
        for before, now in pairs:
            ahead[now] += add(ahead[before, :, None] + bonus, 1)
        for before, now in reversed(pairs):
            back[before] = add(bonus + (own[now] + back[now])[:, None, :], 2)
        total = add(ahead + back, 1)
        expected = np.zeros((2, 2))
        for before, now in pairs:
            joint = ahead[before, :, None] + bonus + (own[now] + back[now])[:, None, :] - total[now, None, None]
            expected += np.exp(joint).sum(0)
        rate = 4.0 / (1 + k / 50)
        weights += rate * (lines.features.T @ (content - np.exp(ahead + back - total[:, None])[:, 1]) / n - decay * weights)
        bonus += rate * ((seen - expected) / n - decay * bonus)
    return weights, bonus


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on at most ``TRAINING_DOCUMENTS`` rows of ``labels`` (doc_id, quality)."""
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    lines = Lines(Texts([(r["text"] or "").encode() for r in rows]))
    good = np.array([r["good"] for r in rows], int)
    return fit_field(lines, good[lines.doc] if len(rows) else np.zeros(0, int))


def judge_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """Add the counts, ``content_share``, ``base_failed`` and ``kept`` to ``docs``."""

    def compute(raw: list[bytes]) -> dict:
        texts = Texts(raw)
        lines = Lines(texts)
        n_words = np.bincount(texts.doc, minlength=texts.n)
        in_word = ((texts.data & 0xC0) != 0x80) & ~np.isin(texts.data, [0x20, *range(0x09, 0x0E)])
        first, windows = texts.word_windows(WINDOW)
        often, _ = repeated(windows + (texts.doc[first].astype(np.uint64) << np.uint64(40)))
        cover = np.zeros(len(texts.doc) + 1, np.int64)
        np.add.at(cover, first[often], 1)
        np.add.at(cover, first[often] + WINDOW, -1)
        n_repeat = np.bincount(texts.doc[np.cumsum(cover)[:-1] > 0], minlength=texts.n)
        content = np.bincount(lines.doc, lines.words * best_labels(lines, *model), texts.n) / np.maximum(n_words, 1)
        failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
        return {"n_words": n_words, "word_chars": texts.per_text(in_word), "n_symbols": texts.per_text(SYMBOLS[texts.data]),
                "n_dup_lines": np.bincount(lines.doc[lines.later], minlength=texts.n), "n_repeat_words": n_repeat,
                "base_failed": failed, "kept": ~failed & (content >= CONTENT_SHARE), "content_share": content}

    return add_columns(docs, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                       "base_failed boolean, kept boolean, content_share double", compute)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, fit_quality(docs, load(spark, tables_dir, "labels"))).drop("text")
