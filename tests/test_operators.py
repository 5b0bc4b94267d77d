"""Operators on small frames built here, with violations and odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeward.operators import files, topics


def rule(report, rule_type):
    return next(r for r in report.collect() if r["rule_type"] == rule_type)


def test_offset_plan_boundaries(spark):
    log = spark.createDataFrame([("t", 0, o) for o in range(0, 20)] + [("t", 1, 5), ("t", 2, 7)],
                                "topic string, partition int, offset bigint")
    state = spark.createDataFrame([("t", 0, 4), ("t", 1, 5), ("x", 9, 1)], "topic string, partition int, last_offset bigint")
    plan = {r["partition"]: (r["start_offset"], r["end_offset"]) for r in topics.offset_ranges(log, state, 10).collect()}
    assert plan == {0: (5, 14), 2: (7, 7)}


def test_positions_within_groups(spark):
    df = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(p * 100, p * 100 + 50)],
                               "topic string, partition int, offset bigint")
    got = topics.positions_within(df, ["topic", "partition"], "offset", num_partitions=5)
    assert {(r["partition"], r["offset"] - r["partition"] * 100 - r["position"]) for r in got.collect()} == {(0, 0), (1, 0)}


def test_glob_and_sync_plan(spark):
    assert files.glob_regex("feed/run_dt=YYYY-MM-DD/*.csv") == r"^feed/run_dt=[^/]*\-[^/]*\-[^/]*/[^/]*\.csv$"
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    src = spark.createDataFrame([("a", 1, t0), ("b", 2, t1), ("c", 3, t0), ("d/", 0, t0)], "path string, size bigint, modified timestamp")
    dst = spark.createDataFrame([("a", 1, t0), ("b", 2, t0), ("e", 5, t0)], "path string, size bigint, modified timestamp")
    plan = {r["path"]: r["action"] for r in files.sync_plan(src, dst, delete_extra_files=True).collect()}
    assert plan == {"a": "skip", "b": "copy", "c": "copy", "e": "delete"}
