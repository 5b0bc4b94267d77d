"""Batched delivery hands over every row."""

from __future__ import annotations

from lakeward.plans import custom
from lakeward.sources.tables import load


def test_rows_without_policy_number_are_delivered(spark, mid_dir, tmp_path):
    policies = load(spark, mid_dir, "policy_history")
    receipts = custom.ordered_batch_delivery(spark, mid_dir, output_dir=f"file://{tmp_path}")
    assert {r["status"] for r in receipts.collect()} == {"SUCCEEDED"}
    sent = spark.read.schema("policy_id long, policy_number string, updated_date string").json(f"file://{tmp_path}/outbox")
    missing = policies.where("policy_number IS NULL").count()
    assert missing and sent.where("policy_number IS NULL").count() == missing
    assert sent.count() == policies.count() and sent.where("updated_date = 'NaT'").count() == 0
