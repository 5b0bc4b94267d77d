"""The topic archive stream keeps every offset once, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt

from lakeward.sources.tables import stream_parquet
from lakeward.streaming.topics import archive_stream, archived_lines

SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
          "headers array<struct<key:string,value:binary>>")


def test_offsets_out_of_order_redelivered_and_after_restart(spark, tmp_path):
    def arrive(name: str, offsets: list[int]) -> None:
        rows = [("t", 0, o, dt.datetime(2026, 1, 1), b"k", b"{}", None) for o in offsets]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "log" / name))

    def drain() -> list[int]:
        stream = stream_parquet(spark, str(tmp_path / "log" / "*"), max_files_per_trigger=1)
        archive_stream(stream, bookmarks, str(tmp_path / "sink"), str(tmp_path / "state")).awaitTermination()
        return sorted(r["offset"] for r in archived_lines(spark, str(tmp_path / "sink")).collect())

    bookmarks = spark.createDataFrame([("t", 0, 9)], "topic string, partition int, last_offset bigint")
    arrive("a", [50, 51, 52])
    arrive("b", [8, 10, 11, 51])
    assert drain() == [10, 11, 50, 51, 52]
    arrive("c", [12, 11, 53])
    assert drain() == [10, 11, 12, 50, 51, 52, 53]
