"""Ranked lexical search: the documents that fit each item best, found by scanning the texts.

There is no index of the documents. The terms of all items form one Aho-Corasick automaton, which
goes to every task. Each term is guarded by a blank on both sides, so it is found as a whole term
only. A first scan counts in how many documents each term occurs, a second one scores the documents:
each term found leads to the items that hold it. A task keeps the best documents per item, and Spark
ranks what the tasks kept.

Terms are runs of characters other than ASCII white space, controls and punctuation; A-Z count as
a-z. Items are searched in blocks of bounded size, so that the automaton and its counts fit a task
however many items there are; every block scans all documents.

Null texts have no terms. Rows that share an item_id are one item with the terms of its different
texts. Items without an id or a term, and items that no document matches, give no rows. Every row of
the documents counts in the statistics; a doc_id comes once per item, with its best score, and rows
without one are not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.batches import slices
from lakeward.sources.tables import load

BEST = 20
#: Bytes of item text whose terms are searched for at once.
BLOCK_BYTES = 8 << 20
#: Scores (documents x items) that a task holds at once.
_SCORES = 1 << 21
_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def plain(text: str | bytes | None) -> bytes:
    """UTF-8 with A-Z in lower case and a blank for each character that is no part of a term."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_PLAIN)


class Items:
    """The terms of a block of items, numbered, as an automaton, and for each term the items that hold it."""

    def __init__(self, texts: dict[object, set[str]]) -> None:
        self.ids = list(texts)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        numbers: dict[bytes, int] = {}
        held = [(numbers.setdefault(term, len(numbers)), i) for i, item in enumerate(self.ids)
                for text in texts[item] for term in plain(text).split()]
        for term, number in numbers.items():
            # One character per byte, as texts are searched in the same form.
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        self.n_terms = len(numbers)
        pairs, self.times = np.unique(np.array(held, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        self.item = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(self.n_terms + 1))

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences of all terms found, and the number of terms of each text."""
        found, lengths = [], []
        for i, text in enumerate(texts):
            text = plain(text)
            terms = np.fromiter(map(itemgetter(1), self.automaton.iter(f" {text.decode('latin-1')} ")), np.int64)
            found.append(terms + i * self.n_terms)
            lengths.append(len(text.split()))
        keys, times = np.unique(np.concatenate(found), return_counts=True)
        return keys // self.n_terms, keys % self.n_terms, times, np.array(lengths)


class Best:
    """The best documents per item among those seen so far."""

    def __init__(self, n_items: int, most: int) -> None:
        self.most, self.least = most, np.ones(n_items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item."""
        row, item = np.nonzero(scores >= self.least)
        item, doc, score = (np.concatenate(c) for c in ((self.item, item), (self.doc, docs[row]), (self.score, scores[row, item])))
        order = np.lexsort((-score, doc, item))
        item, doc, score = item[order], doc[order], score[order]
        once = np.concatenate([[True], (item[1:] != item[:-1]) | (doc[1:] != doc[:-1])])[: len(item)]
        item, doc, score = item[once], doc[once], score[once]
        order = np.lexsort((doc, -score, item))
        place = np.arange(len(item)) - np.searchsorted(item[order], item[order])
        kept, last = order[place < self.most], order[place == self.most - 1]
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        self.least[item[last]] = score[last]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()
        for a, b in slices([t or b"" for t in texts]):
            yield ids[a:b], texts[a:b]


def statistics(docs: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the number of documents with each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        total = np.zeros(items.n_terms + 2, np.int64)
        for _, texts in _texts(batches):
            _, term, _, lengths = items.count(texts)
            total += np.append(np.bincount(term, minlength=items.n_terms), [np.count_nonzero(lengths), lengths.sum()])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["what", "n"])

    out = np.zeros(shared.value.n_terms + 2, np.int64)
    for row in docs.mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n").alias("n")).collect():
        out[row["what"]] = row["n"]
    return int(out[-2]), int(out[-1]), out[:-2]


def search_block(spark: SparkSession, docs: DataFrame, texts: dict[object, set[str]], id_type: str, best: int) -> DataFrame:
    """The ``best`` documents of each task for each item."""
    shared = spark.sparkContext.broadcast(Items(texts))
    n_docs, all_terms, with_term = statistics(docs, shared)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in with_term], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        top, step = Best(len(items.ids), best), max(1, _SCORES // len(items.ids))
        for ids, texts in _texts(batches):
            listed = [i for i, doc in enumerate(ids) if doc is not None]
            for at in range(0, len(listed), step):
                part = listed[at : at + step]
                doc, term, times, lengths = items.count([texts[i] for i in part])
                size = 75 + np.array([25 * int(n) * n_docs // max(all_terms, 1) for n in lengths], np.int64)
                value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * size[doc]))
                # From each term found to the items that hold it.
                spread = items.first[term + 1] - items.first[term]
                place = np.arange(spread.sum()) + np.repeat(items.first[term] - np.cumsum(spread) + spread, spread)
                scores = np.zeros(len(part) * len(items.ids), np.int64)
                np.add.at(scores, np.repeat(doc, spread) * len(items.ids) + items.item[place], np.repeat(value, spread) * items.times[place])
                top.add(np.array([ids[i] for i in part], np.int64), scores.reshape(len(part), -1))
        yield pa.RecordBatch.from_arrays([pa.array([items.ids[i] for i in top.item], pa_type), pa.array(top.doc), pa.array(top.score)],
                                         names=["item_id", "doc_id", "score"])

    pa_type = pa.string() if id_type == "string" else pa.int64()
    return docs.mapInArrow(score, f"item_id {id_type}, doc_id long, score long")


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents (doc_id, text) for each
    of ``items`` (item_id, text); equal scores are ranked by ``doc_id``."""
    id_type = "string" if dict(items.dtypes)["item_id"] == "string" else "bigint"
    items = items.select(F.col("item_id").cast(id_type).alias("item_id"), "text").where("item_id is not null and text is not null")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = spark.createDataFrame([], f"item_id {id_type}, doc_id long, score long")
    for block in range(n_blocks):
        texts: dict[object, set[str]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect():
            if plain(row["text"]).strip():
                texts.setdefault(row["item_id"], set()).add(row["text"])
        if texts:
            found = found.unionByName(search_block(spark, docs, texts, id_type, best))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score")).withColumn("rank", place)
            .where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return search(spark, load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
