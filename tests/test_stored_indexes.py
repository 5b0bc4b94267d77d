"""Stored vector indexes against brute force, and the monthly text load. All rows are made up for the tests."""

from __future__ import annotations

import gzip
import pathlib
import random

import numpy as np

from lakeward.operators import vectors
from lakeward.plans import knowledge_index, policy_backfill

from conftest import duck, assert_same


def exact_neighbours(rows: list[tuple], neighbours: int) -> dict:
    found = {}
    sound = [(k, np.array(v, float)) for k, v in rows
             if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for key, vector in sound:
        others = [(-round(float(vector @ o / np.linalg.norm(vector) / np.linalg.norm(o)), 9), k)
                  for k, o in sound if k != key and len(o) == len(vector)]
        found[key] = [(k, -s) for s, k in sorted(others)[:neighbours]]
    return found


def search(spark, rows, folder, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors.build_index(spark, df, folder, **options)
    got = {}
    for r in vectors.search_index(spark, folder, options["neighbours"]).orderBy("key", "rank").collect():
        got.setdefault(r["key"], []).append((r["neighbour"], round(r["similarity"], 9)))
        assert r["rank"] == len(got[r["key"]])
    return got


def test_small_indexes_are_exact_with_odd_vectors_and_copies(spark, tmp_path):
    rnd = random.Random(3)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(5)]) for i in range(40)]
    rows += [(100 + i, [1.0, 2.0, -0.0, 0.0, 1.0]) for i in range(25)]
    rows += [(200, [1.0, 0.0]), (201, [0.0, 3.0]), (202, [2.0, 2.0]), (203, [7.0])]
    rows += [(300, None), (301, []), (302, [0.0, 0.0]), (303, [1.0, None]), (304, [float("nan"), 1.0]), (305, [float("inf"), 1.0])]
    got = search(spark, rows, str(tmp_path / "index"), neighbours=4)
    want = exact_neighbours(rows, 4)
    assert got == {k: v for k, v in want.items() if v}


def test_clustered_vectors_are_found_in_few_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "PART_ROWS", 30)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + 0.1 * rng.normal(size=16)).tolist()) for i in range(1200)]
    folder = str(tmp_path / "index")
    got = search(spark, rows, folder, neighbours=10, cell_rows=60)
    cells = spark.read.parquet(f"{folder}/cells").toPandas()
    assert len(cells) == 20 and cells["probes"].max() < 10 and cells["parts"].max() > 1
    want = exact_neighbours(rows, 10)
    assert all(len(got[k]) == 10 for k in want)
    hits = [s >= want[k][-1][1] - 1e-6 for k in want for _, s in got[k]]
    assert np.mean(hits) >= 0.9


def test_an_empty_table_gives_an_empty_index(spark, tmp_path):
    assert search(spark, [], str(tmp_path / "index"), neighbours=10) == {}


def chunk_rows(spark, texts: dict[str, list[str]], page: int = 1):
    rows = [(source, i, page, None, "text", "PUBLIC", text) for source, chunks in texts.items() for i, text in enumerate(chunks, 1)]
    return spark.createDataFrame(rows, knowledge_index.CHUNK_COLUMNS)


def files_by_month(folder: str) -> dict[str, list[str]]:
    """Lines of every month's files."""
    return {month.name: sorted(line for file in month.glob("*.gz") for line in gzip.open(file, "rt").read().split("\n"))
            for month in pathlib.Path(folder).glob("run_month=*")}


def test_months_load_alike_together_alone_and_again(spark, small_dir, tmp_path):
    together, alone = str(tmp_path / "together"), str(tmp_path / "alone")
    report = policy_backfill.policy_text_backfill(spark, small_dir, output_dir=together)
    assert_same(report, duck(small_dir), policy_backfill.POLICY_TEXT_BACKFILL_SQL)
    rows = {str(r["run_month"]): r for r in report.collect()}
    published = {f"run_month={m}" for m, r in rows.items() if r["published"]}
    files = files_by_month(f"{together}/records")
    assert set(files) == published and published
    for month, lines in files.items():
        assert lines.count("POLICY RECORD") == rows[month[10:]]["records"]
    some = sorted(m for m, r in rows.items() if r["records"])[:2]
    for month in [*some, some[0]]:
        one = policy_backfill.policy_text_backfill(spark, small_dir, month, month, output_dir=alone).collect()
        assert one == [rows[month]]
    assert files_by_month(f"{alone}/records") == {k: v for k, v in files.items() if k[10:] in some}


def test_vectors_without_clusters_are_sent_to_few_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "PART_ROWS", 20)
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(800)]
    got = search(spark, rows, str(tmp_path / "index"), neighbours=5, cell_rows=20)
    assert spark.read.parquet(f"{tmp_path}/index/cells").count() == 40
    assert spark.read.parquet(f"{tmp_path}/index/entries").select("block").distinct().count() <= vectors.BLOCKS + 1
    want = exact_neighbours(rows, 5)
    assert np.mean([s >= want[k][-1][1] - 1e-6 for k in want for _, s in got[k]]) >= 0.9


def test_most_similar_rows_take_equal_ones_by_position():
    held = np.array([[1.0, 0.0], [0.0, 1.0]] * 5000)
    row, at, similar = vectors.most_similar(np.array([[0.0, 1.0], [1.0, 0.0]]), held, 3)
    assert row.tolist() == [0, 0, 0, 1, 1, 1] and at.tolist() == [1, 3, 5, 0, 2, 4] and similar.tolist() == [1.0] * 6
