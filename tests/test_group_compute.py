"""The statistics of one pipeline run, computed on an Arrow table."""

from __future__ import annotations

import pyarrow as pa

from lakeward.operators import custom
from lakeward.plans.custom import RUN_STATS_SCHEMA, run_statistics


def test_run_statistics_take_arrow_groups(spark):
    rows = [("d", "r", "a", "TASK_RETRY", 0, 1.0), ("d", "r", "a", "TASK_RETRY", 0, 1.0), ("d", "r", "a", "TASK_RETRY", 5, None),
            ("d", "r", "b", "TASK_FAILURE", 7, None), ("d", "r", None, "JOB_END", 9, None), ("d", None, None, None, None, None)]
    events = spark.createDataFrame(rows, "dag_id string, run_id string, task_id string, event_type string, s long, duration double") \
        .selectExpr("dag_id", "run_id", "task_id", "event_type", "timestamp_seconds(s) AS timestamp", "duration")
    groups = custom.for_each(events, ["dag_id", "run_id"], "run_statistics", RUN_STATS_SCHEMA)
    assert sorted(map(tuple, groups.collect()), key=str) == [
        ("d", "r", 2, 1, 2, 9.0, True), ("d", None, 0, 0, 0, None, False)]
    assert isinstance(run_statistics(events.where("run_id = 'r'").toArrow()), pa.Table)
