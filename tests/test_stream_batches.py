"""Many small arrived files are taken in few micro-batches."""

from __future__ import annotations

import datetime as dt
import os

from lakeward.plans import streams

ARRIVED = dt.datetime(2026, 1, 1)


def test_arrivals_in_small_files_share_a_batch(spark, tmp_path):
    for n in range(4):
        row = ("landing", f"policy_feed/run_dt=2026-01-0{n + 1}/a.csv", 6, ARRIVED, bytearray(b"h\n1\n2\n"))
        spark.createDataFrame([row], "bucket string, path string, size long, modified timestamp, content binary") \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "listing"))
    counted = streams.run_arrival_ingest(spark, str(tmp_path / "listing"), str(tmp_path / "out"))
    assert [r["data_rows"] for r in counted.collect()] == [2] * 4
    batches = [f for f in os.listdir(tmp_path / "out/checkpoint/commits") if f.isdigit()]
    assert len(batches) <= 2  # the second may only clean up state


def test_messages_in_small_files_share_a_batch(spark, tmp_path):
    for offset in range(4):
        spark.createDataFrame([("t", 0, offset, ARRIVED, bytearray(b"k"), bytearray(b"{}"), None)],
                              "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, "
                              "headers array<struct<key:string,value:binary>>") \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    marks = spark.createDataFrame([], "topic string, partition int, last_offset long")
    lines = streams.run_topic_archive(spark, str(tmp_path / "log"), marks, str(tmp_path / "out"))
    assert sorted(r["offset"] for r in lines.collect()) == [0, 1, 2, 3]
    assert len(os.listdir(tmp_path / "out/archive")) == 1
