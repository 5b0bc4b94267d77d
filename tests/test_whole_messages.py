"""Failures are told in full."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeward.operators import custom
from lakeward.operators.topics import MixedSchemasError
from lakeward.plans import topics

REASON = "x" * 900


def test_error_texts_are_whole(spark, small_dir, tmp_path):
    def refuse(*_):
        raise ValueError(REASON)

    receipts = custom.send_batches(spark.range(3).withColumn("batch", F.lit(1)), "batch", refuse).collect()
    assert [r["error"] for r in receipts] == [f"ValueError: {REASON}"]
    results = topics.message_consume(spark, small_dir, message_processor=refuse, output_dir=str(tmp_path)).collect()
    assert results and {r["error"] for r in results} == {f"ValueError: {REASON}"}


def test_every_mixed_topic_is_named(spark, monkeypatch):
    names = [f"topic-{i:02d}" for i in range(30)]
    mixed = spark.createDataFrame([(name,) for name in names], "topic string")
    monkeypatch.setattr(topics, "_log", lambda *_: None)
    monkeypatch.setattr(topics.topics, "schema_distribution", lambda _: None)
    monkeypatch.setattr(topics.topics, "mixed_topics", lambda _: mixed)
    with pytest.raises(MixedSchemasError) as failure:
        topics.topic_schema_distribution(spark, "", allow_multiple_schemas=False)
    assert all(name in str(failure.value) for name in names)
