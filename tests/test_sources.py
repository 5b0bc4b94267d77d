"""Readers and writers, round-tripped through fresh folders with rows built here."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from lakeward.sources import tables


def test_csv_keeps_quoted_commas_and_line_breaks(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text('Company,Policy Number,Notes\n"Acme, Inc.",P-1,"two\nlines"\nBeta,P-2,\n', encoding="utf-8")
    rows = tables.read_csv(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("Acme, Inc.", "P-1", "two\nlines"), ("Beta", "P-2", None)]


def test_json_array_and_single_object(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"k": 1}, {"k": 2}]')
    (tmp_path / "b.json").write_text('{"k": 3}')
    assert sorted(r["k"] for r in tables.read_json(spark, str(tmp_path / "a.json")).collect()) == [1, 2]
    assert [r["k"] for r in tables.read_json(spark, str(tmp_path / "b.json")).collect()] == [3]


def test_slices_are_inclusive_and_prune_folders(spark, tmp_path):
    df = spark.createDataFrame([(d, i) for i, d in enumerate(["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-10"])],
                               "run_dt string, v int")
    df.write.partitionBy("run_dt").parquet(str(tmp_path / "ds"))
    got = tables.read_slices(spark, str(tmp_path / "ds"), "run_dt", "2026-01-02", "2026-01-10")
    assert sorted(r["run_dt"] for r in got.collect()) == ["2026-01-02", "2026-01-03", "2026-01-10"]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        got.explain("formatted")
    assert "PartitionFilters: [isnotnull(run_dt" in plan.getvalue()
