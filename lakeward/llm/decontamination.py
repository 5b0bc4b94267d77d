"""Benchmark decontamination: find benchmark passages inside documents by a prefix-filtered
set join.

A passage (window) is a run of ``window`` consecutive words of a benchmark item; an item
with fewer words is one window. A document can only hold a window if it holds the window's
rarest word, counted over all documents. So only places of those words are joined; the
word's offset in the window and the document's length bound where the window could lie,
and the words there are then compared one by one.

Null texts have no words. Repeated documents stay repeated, and a document without an id
is judged like any other. Items with equal windows are all reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.native import bound, sent_to_all, stored, words_of
from lakeward.sources.tables import load


def item_windows(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per distinct window: its words, blank-joined, their number, and the items that have it."""
    split = items.select(F.col(item_id).alias("item"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = split.select("item", "words", F.explode(F.sequence(
        F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))).alias("start"))
    cut = starts.select("item", F.slice("words", F.col("start"), F.lit(window)).alias("part"))
    return (cut.select("item", F.array_join("part", " ").alias("passage"), F.size("part").alias("length"))
            .groupBy("passage", "length").agg(F.array_sort(F.collect_set("item")).alias("items")))


def prefix_words(spark: SparkSession, windows: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """Each window with its word that is rarest in ``docs`` and that word's offset. Windows
    with a word that no document has are dropped, as they cannot occur."""
    parts = windows.select("*", F.posexplode(F.split("passage", " ")).alias("offset", "word"))
    known = sent_to_all(stored(spark, parts.select("word").distinct(), "benchmark-words"))
    counts = (docs.select(F.explode(words_of(F.col(text))).alias("word")).join(known, "word", "left_semi")
              .groupBy("word").count())
    counts = sent_to_all(stored(spark, counts, "benchmark-word-counts"))
    rated = parts.join(counts, "word", "left").groupBy("passage", "length", "items").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rarest"))
    return rated.where(F.col("rarest.count") > 0).select(
        F.col("rarest.word").alias("word"), F.col("rarest.offset").alias("offset"), "passage", "length", "items")


def find_passages(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 10,
                  doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to ``docs``: ``n_words``, ``n_hit`` (words inside any passage) and ``hit_items``."""
    windows = stored(spark, item_windows(items, window, item_id, item_text), "benchmark-windows")
    prefixes = sent_to_all(stored(spark, prefix_words(spark, windows, docs, text), "benchmark-prefixes"))
    # The word count is taken before the words are exploded, or each row would carry the whole array.
    places = (docs.select(F.col(doc_id).alias("doc"), F.size(words_of(F.col(text))).alias("n"),
                          words_of(F.col(text)).alias("words"))
              .select("doc", "n", F.posexplode("words").alias("at", "word")))
    start = F.col("at") - F.col("offset")
    possible = (places.join(prefixes, "word")
                .where((start >= 0) & (start + F.col("length") <= F.col("n")))
                .groupBy("doc").agg(F.collect_set(F.struct(start.alias("start"), "length", "passage", "items")).alias("possible"))).toDF("_candidate", "_possible")
    joined = docs.join(possible, docs[doc_id].eqNullSafe(possible["_candidate"]), "left")
    found = F.when(F.col("_possible").isNotNull(), bound(words_of(F.col(text)), lambda words: F.filter(
        "_possible", lambda p: F.array_join(F.slice(words, p["start"] + 1, p["length"]), " ") == p["passage"])))
    hit = F.array_distinct(F.flatten(F.transform("_found", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    return (joined.withColumn("n_words", F.size(words_of(F.col(text))).cast("long"))
            .withColumn("_found", found)
            .withColumn("n_hit", F.coalesce(F.size(hit), F.lit(0)).cast("long"))
            .withColumn("hit_items", F.coalesce(F.array_distinct(F.flatten(F.transform("_found", lambda p: p["items"]))), F.array()))
            .drop("_candidate", "_possible", "_found"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, number of items and a digest of them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(spark, docs, load(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("hit_items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
