"""Lexical search, centroid clusters and repeated word windows against plain Python versions, on rows
made up for the tests: nulls, ties, repeated rows, long texts and clashing column names."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import pytest

from lakeward.llm import centroid_clusters, lexical_search, repeated_windows

DOCS = "doc_id long, text string, doc string, hashes string, score string, item_id string"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return "".join(rnd.choice(["stone", "River", "émile", "the", "of", "x1", "中文", "walks", "Green-light", "don't"])
                   + rnd.choice([" ", "  ", "\n", "\t", ", "]) for _ in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash", "clash") for i, t in rows], DOCS)


def terms(text: str | None) -> list[str]:
    plain = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain)


def ranked(docs: list, items: dict, best: int) -> list[tuple]:
    split = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(1 for _, t in split if t), sum(len(t) for _, t in split)
    df = collections.Counter(w for _, t in split for w in set(t))
    out = []
    for item, text in items.items():
        scores: dict[int, int] = {}
        for doc, found in split:
            size, tf = 75 + 25 * len(found) * n_docs // max(total, 1), collections.Counter(found)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * tf[w] // (1000 * tf[w] + 12 * size)) for w in terms(text) if tf[w])
            if score > 0 and doc is not None:
                scores[doc] = max(score, scores.get(doc, 0))
        out += [(item, rank, doc, score) for rank, (doc, score) in
                enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:best], 1)]
    return sorted(out)


SEARCHED = [*[(i, prose(i, 5 + 7 * i)) for i in range(40)], (50, None), (51, ""), (52, prose(3, 26)), (53, prose(3, 26)),
            (53, prose(3, 26)), (54, "stones xstone stone_x STONE"), (None, "stone river"), (55, "word " * 9000 + "émile")]
ITEMS = {1: "Stone, stone! x1", 2: "xstone", 3: "Émile émile don", 4: "absent words only", 5: "..."}


@pytest.mark.parametrize("block_bytes", [8 << 20, 12])
def test_search_ranks_like_a_plain_version(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    items = spark.createDataFrame([*ITEMS.items(), (2, "xstone"), (None, "stone"), (6, None)], "item_id long, text string")
    got = lexical_search.search(spark, docs_of(spark, SEARCHED), items, best=7)
    assert sorted(map(tuple, got.collect())) == ranked(SEARCHED, ITEMS, 7)


def test_search_takes_text_ids_and_empty_tables(spark):
    items = spark.createDataFrame([("a", "stone"), ("b", "x1 river")], "item_id string, text string")
    assert sorted(map(tuple, lexical_search.search(spark, docs_of(spark, SEARCHED), items).collect())) == ranked(
        SEARCHED, {"a": "stone", "b": "x1 river"}, 20)
    assert lexical_search.search(spark, docs_of(spark, []), items).count() == 0
    assert lexical_search.search(spark, docs_of(spark, SEARCHED), items.where("false")).count() == 0


def test_best_keeps_the_top_over_many_additions():
    import numpy as np
    rnd = np.random.default_rng(4)
    scores, top = rnd.integers(0, 30, (500, 3)), lexical_search.Best(3, 10)
    for at in range(0, 500, 37):
        top.add(np.arange(at, min(at + 37, 500)), scores[at : at + 37])
    want = sorted((k, -scores[d, k], d) for k in range(3) for d in range(500))
    want = [row for k in range(3) for row in [w for w in want if w[0] == k][:10]]
    assert sorted(zip(top.item, -top.score, top.doc, strict=True)) == want


def clustered(rows: list, size: int, k: int, rounds: int) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = collections.defaultdict(list)
        for _, v in kept:
            groups[near(v)[1]].append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)] if groups[n] else c for n, c in enumerate(centroids)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept)


def test_clusters_like_a_plain_version(spark):
    rnd = random.Random(1)
    rows = [(i, [rnd.gauss(i % 4, 0.4) for _ in range(5)]) for i in range(150)]
    same = [(200 + i, [0.5, -0.25, 0.0, 1.0, -1.0]) for i in range(40)]
    odd = [(300, None), (301, []), (302, [1.0] * 4), (303, [1.0] * 6), (304, [1.0, None, 1.0, 1.0, 1.0]),
           (305, [float("nan")] * 5), (306, [float("inf")] + [0.0] * 4), rows[0]]
    table = spark.createDataFrame([(i, v, 7) for i, v in [*rows, *same, *odd]], "vec_id long, embedding array<double>, cluster int")
    found, centroids = centroid_clusters.cluster_vectors(spark, table, dimensions=5, clusters=12, rounds=3)
    assert sorted(map(tuple, found.collect())) == clustered([*rows, *same, *odd], 5, 12, 3)
    assert len(centroids) == 12


def test_clusters_of_few_huge_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found, _ = centroid_clusters.cluster_vectors(spark, table, dimensions=2, clusters=9)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0]
    found, centroids = centroid_clusters.cluster_vectors(spark, table.where("false"), dimensions=2)
    assert found.count() == 0 and centroids == []


def without_repeats(rows: list, size: int) -> list[tuple]:
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    least: dict[tuple, int] = {}
    for i, words in split:
        for k in range(len(words) - size + 1):
            if i is not None:
                least[tuple(words[k : k + size])] = min(i, least.get(tuple(words[k : k + size]), i))
    out = []
    for i, words in split:
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            if i is not None and least[tuple(words[k : k + size])] < i:
                gone[k : k + size] = [True] * size
        runs = [k for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1])]
        out.append((i, len(words), sum(gone), len(runs), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return sorted(out, key=repr)


def test_repeated_windows_like_a_plain_version(spark):
    shared, copy = prose(90, 12), prose(91, 60)
    rows = [*[(i, prose(i, 20) + shared + prose(100 + i, 9)) for i in range(12)], (20, copy), (21, copy), (21, copy), (22, copy.upper()),
            (19, "a " * 400), (23, "a " * 30), (24, shared + " " + shared), (-5, copy[100:] + shared), (30, None), (31, " \n"), (32, "x" * 3000),
            (None, copy), (33, copy), (33, "another text " * 5 + shared)]
    table = docs_of(spark, rows)
    got = [(r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), r["kept"])
           for r in repeated_windows.cut_repeats(table, 8).collect()]
    assert sorted(got, key=repr) == without_repeats(rows, 8)
    assert repeated_windows.cut_repeats(table.where("false")).count() == 0


def test_windows_of_long_texts_do_not_depend_on_parts(monkeypatch):
    texts = [prose(1, 300).encode(), b"", b"x" * 5000 + b" y z " * 40, prose(2, 3).encode()]
    whole = repeated_windows.windows_of(texts, 9)
    monkeypatch.setattr("lakeward.llm.batches.SLICE_BYTES", 100)
    monkeypatch.setattr(repeated_windows, "SLICE_BYTES", 100)
    parts = repeated_windows.windows_of(texts, 9)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all() and len(whole[0]) > 300


def test_packed_windows_come_back():
    import numpy as np
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 50).astype(np.uint64) * np.uint64(512) + np.uint64(77)
    ids = np.sort(np.random.default_rng(3).integers(-(1 << 60), 1 << 60, 50))
    back = repeated_windows.unpack(repeated_windows.pack(hashes, ids), 77)
    assert (back[0] == hashes).all() and (back[1] == ids).all()
