"""Jobs that continue from stored state, and jobs over events in time, against plain Python versions.
All rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import json
import random
import types

import pytest
from pyspark.sql import functions as F

from lakeward.operators import offsets, sketches, timeline, topics
from lakeward.plans import audience_lists, source_gate, sync, topic_history
from lakeward.sources.tables import stream_parquet
from lakeward.sources.versions import Versions
from lakeward.streaming import state

LOG = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, headers array<struct<key:string,value:binary>>"
DAY = dt.datetime(2026, 1, 1)


def framed(body: str | None, schema_id: int = 101) -> bytes | None:
    return None if body is None else b"\x00" + schema_id.to_bytes(4, "big") + body.encode()


def test_only_sound_messages_are_decoded(spark):
    bodies = {'{"event":"x","meta":{"event":5},"amount":2.5}': "OK", '{"event":null}': "OK", "{}": "OK", '{"event":5}': "DESERIALIZATION_FAILED",
              '{"amount":"NaN"}': "DESERIALIZATION_FAILED", '{"event":"x","amount":5} x}': "DESERIALIZATION_FAILED", "[]": "DESERIALIZATION_FAILED",
              '{"note":{}}': "DESERIALIZATION_FAILED", "": "DESERIALIZATION_FAILED"}
    log = spark.createDataFrame([("t", 0, i, DAY, None, framed(b), None) for i, b in enumerate(bodies)], LOG)
    got = {r["offset"]: r["status"] for r in topics.decode_messages(log, [101]).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())


def change_messages(seed: int, n: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice([b"a", b"b", b"c", b"fleet", b"fleet", None])
        value = rnd.choice([None, framed("{}", 999), *[framed(json.dumps({"event": f"e{i}", "amount": i}))] * 5])
        rows.append(("policy.changes", i % 3, i, DAY + dt.timedelta(hours=rnd.randrange(200)), key, value, None))
    return rows


def test_state_stream_takes_late_repeated_and_deleting_messages(spark, tmp_path):
    rows = change_messages(1, 120)
    folder, out = str(tmp_path / "log"), str(tmp_path / "out")
    lots = [rows[60:] + rows[:5], rows[20:70], rows[:40] + rows[90:]]
    for lot in lots:
        spark.createDataFrame(lot, LOG).coalesce(2).write.mode("append").parquet(folder)
        state.keep_state(stream_parquet(spark, folder, 1), out, [101]).awaitTermination()
    newest, changes = {}, collections.Counter()
    for _, partition, offset, timestamp, key, value, _ in rows:
        if key and value != framed("{}", 999):
            changes[key] += value is not None
            newest[key] = max(newest.get(key, ((dt.datetime.min,),)), ((timestamp, partition, offset), value), key=lambda v: v[0])
    want = sorted((key, json.loads(value[5:])["event"], at[2], changes[key]) for key, (at, value) in newest.items() if value)
    got = state.current_state(spark, out)
    assert sorted((bytes(r["key"]), r["event"], r["offset"], r["changes"]) for r in got.collect()) == want
    state.add_batch(spark.createDataFrame(rows, LOG), 0, f"{out}/state", [101])
    assert sorted(r["changes"] for r in state.current_state(spark, out).collect()) == sorted(w[3] for w in want)


@pytest.mark.parametrize("step", ["hour", "day", "year"])
def test_latest_row_before(spark, step):
    rnd = random.Random(2)
    at = lambda: DAY + dt.timedelta(hours=rnd.randrange(300))
    changes = [(rnd.choice([b"a", b"fleet", b"fleet", None]), at(), rnd.randrange(3), i, f"e{i}") for i in range(80)]
    payments = [(rnd.choice([b"a", b"b", b"fleet", b"fleet", None]), at(), i) for i in range(80)]
    left = spark.createDataFrame(payments, "key binary, timestamp timestamp, id int")
    right = spark.createDataFrame(changes, "key binary, timestamp timestamp, partition int, offset int, event string")
    got = timeline.with_latest_before(left, right, "key", "timestamp", ["partition", "offset"], "change", step)
    for row in got.collect():
        before = [c[1:] for c in changes if row["key"] and c[0] == row["key"] and c[1] <= row["timestamp"]]
        assert (row["change"] and tuple(row["change"])) == max(before, default=None)
    assert got.count() == 80


POLICIES = "policy_number string, policy_id long, policy_status string, updated_date timestamp"


def test_sync_runs_equal_one_upsert_and_survive_a_crash(spark, tmp_path, monkeypatch):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, *"abcdefgh"]), rnd.randrange(3), rnd.choice([None, "ACTIVE", "DRAFT"]),
             rnd.choice([None, DAY + dt.timedelta(days=rnd.randrange(90))])) for _ in range(200)]
    source = spark.createDataFrame([*rows, *rows[:20]], POLICIES)
    times, folder = [f"2026-0{m}-01 00:00:00" for m in (1, 2, 3, 4)], str(tmp_path / "copy")
    for version, run_time in enumerate(times):
        if version == 2:
            with monkeypatch.context() as patch:
                # The run stops after its rows are written, before the commit.
                patch.setattr("lakeward.sources.versions.json", types.SimpleNamespace(loads=json.loads, dumps=lambda _: 1 / 0))
                with pytest.raises(ZeroDivisionError):
                    sync.sync_run(sync.crm_copy(spark, folder), source, version, run_time)
        copy = sync.crm_copy(spark, folder)
        sync.sync_run(copy, source, version, run_time)
        sync.sync_run(copy, source, version, run_time)
    seen = source.where("updated_date < '2026-04-01' and policy_number is not null")
    want = sorted(map(tuple, timeline.latest_versions(seen, "policy_number", "updated_date").collect()))
    copy = sync.crm_copy(spark, folder)
    assert sorted(map(tuple, copy.read("target", source.schema).collect())) == want
    assert len(copy.history()) == 4 and copy.facts["target_rows"] == len(want)
    assert sum(f["inserted"] for f in copy.history()) == len(want)


def test_many_layers_are_merged(spark, tmp_path):
    largest = lambda rows: rows.groupBy("k").agg({"v": "max"}).toDF("k", "v")
    for version in range(7):
        store = Versions(spark, str(tmp_path), {"t": largest, "log": None}, most_layers=3)
        rows = spark.createDataFrame([(version % 2, version)], "k int, v int")
        store.commit(version, {"t": rows, "log": rows})
    store = Versions(spark, str(tmp_path), {"t": largest, "log": None})
    assert sorted(map(tuple, store.read("t", "k int, v int").collect())) == [(0, 6), (1, 5)]
    assert store.read("log", "k int, v int").count() == 7 and len(store._layers("t")) <= 3


def test_offset_ranges(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 10)
    rnd = random.Random(4)
    table = lambda values: spark.createDataFrame([("t", 0, v) for v in values], "topic string, partition int, offset long")
    known = {rnd.randrange(80) for _ in range(50)}
    ranges = offsets.merged(offsets.ranges_of(table([*known, *known])).unionByName(offsets.ranges_of(table(list(known)[:9]))))
    asked = [rnd.randrange(100) for _ in range(60)]
    assert sorted(r["offset"] for r in offsets.unknown_offsets(table(asked), ranges).collect()) == sorted(set(asked) - known)
    row = offsets.gaps(ranges).first()
    assert row["ranges"] == sum(v - 1 not in known for v in known)
    assert row["missing"] == max(known) - min(known) + 1 - len(known)


def test_archive_index_counts_redelivered_messages_once(spark, tmp_path):
    rows = [("t", i % 2, 5 * i, DAY + dt.timedelta(days=i), None, b"{}", None) for i in range(60)]
    spark.createDataFrame([*rows, *rows[:9]], LOG).write.parquet(str(tmp_path / "topic_messages.parquet"))
    times = ("2026-01-15 00:00:00", "2026-02-01 00:00:00", "2026-04-01 00:00:00")
    out = str(tmp_path / "archive")
    first = topic_history.topic_archive_index(spark, str(tmp_path), out, times)
    got = {(str(r["run_time"]), r["partition"]): tuple(r)[3:] for r in first.collect()}
    assert got["2026-01-15 00:00:00", 0] == (12, 7, 5, 7, 54) and got["2026-02-01 00:00:00", 1] == (8, 8, 0, 15, 126)
    assert sum(v[1] for v in got.values()) == 60
    assert topic_history.topic_archive_index(spark, str(tmp_path), out, times).count() == first.count()


def test_households_with_an_address_of_very_many(spark):
    values = [(i, "shared") for i in range(400)] + [(399, "x"), (1000, "x"), (1001, "y"), (1001, None), (1002, None), (1003, "y"), (1003, "y")]
    got = audience_lists.grouped_by_shared_values(spark, spark.createDataFrame(values, "member long, value string"))
    want = {**{i: (0, 401) for i in [*range(400), 1000]}, 1001: (1001, 2), 1003: (1001, 2), 1002: (1002, 1)}
    assert {r["member"]: (r["group"], r["members"]) for r in got.collect()} == want


def test_membership_of_those_who_return(spark, tmp_path):
    stays = {"a@x.org": "1101", " B@x.org": "1010", "c@x.org": "0111", "": "1111", None: "1111"}
    rows = [(i, DAY.date() + dt.timedelta(days=7 * week), email) for i, (email, weeks) in enumerate(stays.items())
            for week, there in enumerate(weeks) if there == "1"]
    spark.createDataFrame([*rows, rows[0]], "contact_id long, snapshot_date date, email string").write.parquet(
        str(tmp_path / "audience_contacts.parquet"))
    got = audience_lists.audience_membership_history(spark, str(tmp_path), str(tmp_path / "list"))
    assert sorted(((r["added"].day, r["removed"] and r["removed"].day, r["snapshots"]) for r in got.collect()), key=repr) == [
        (1, 15, 2), (1, 8, 1), (15, 22, 1), (22, None, 1), (8, None, 3)]
    assert "x.org" not in "".join(r["hashed_email"] for r in got.collect())


def test_changes_replay_to_the_last_version(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("ab"), rnd.randrange(4), rnd.choice([None, "Active", "active "]), rnd.choice([None, DAY + dt.timedelta(days=rnd.randrange(5))]))
            for _ in range(60)]
    table = spark.createDataFrame(rows, POLICIES)
    changes = timeline.version_changes(table, "policy_id", "updated_date").collect()
    for policy in range(4):
        order = lambda v: (v is not None, v) if v is not None else (False,)
        versions = sorted({r for r in rows if r[1] == policy}, key=lambda r: (order(r[3]), order(r[0]), order(r[2])))
        now = {"policy_number": versions[0][0], "policy_status": versions[0][2]}
        for change in sorted((c for c in changes if c["policy_id"] == policy), key=lambda c: c["version"]):
            assert now[change["column_name"]] == change["old_value"] != change["new_value"]
            now[change["column_name"]] = change["new_value"]
        assert list(now.values()) == [versions[-1][0], versions[-1][2]]


def test_source_gate_per_clause(spark):
    csv = spark.createDataFrame([("a.csv", b'Premium,Rate\n10,5%\n-1,\n"",x\n'), ("b.csv", b"Rate,Premium\n7,60\n"), ("c.csv", b"")], "path string, content binary")
    rows = source_gate.typed_csv_rows(csv)
    assert dict(rows.dtypes) == {"Premium": "double", "Rate": "string"} and rows.count() == 4
    documents = [b'{"owner": "x", "security": "NONE"}', b'[{"owner": null}, {"security": "none"}, 5]', b'{"owner": ', b"{} x", None]
    sidecars = spark.createDataFrame([(f"{i}.json", d) for i, d in enumerate(documents)], "path string, content binary")
    records = source_gate.json_records(sidecars, ["owner", "security"])
    in_range = {"rule_type": "range", "min_value": 0, "max_value": 50}
    report = source_gate.gate_report({
        "csv": (rows, [{**in_range, "rule_name": "premium", "column": "Premium"}, {**in_range, "rule_name": "text", "column": "Rate"},
                       {**in_range, "rule_name": "missing", "column": "Other"}]),
        "json": (records, [{"rule_type": "not_null", "rule_name": "owner", "columns": ["owner"]},
                           {"rule_type": "custom", "rule_name": "none", "function": lambda df: df["security"] == "NONE"}]),
        "empty": (records.where("false"), [{"rule_type": "not_null", "rule_name": "owner", "columns": ["owner"]}])})
    assert {(r["source"], r["rule_name"]): (r["violations"], r["passed"]) for r in report.collect()} == {
        ("csv", "premium"): (2, False), ("csv", "text"): (None, False), ("csv", "missing"): (None, False),
        ("json", "owner"): (3, False), ("json", "none"): (1, False), ("empty", "owner"): (None, False)}


def test_stored_profiles_stay_within_their_bounds(spark):
    rnd = random.Random(6)
    rows = [(DAY + dt.timedelta(days=rnd.choice([3, 40, 41, 190])), rnd.choice([None, rnd.randrange(10**6)]), f"t{rnd.randrange(40)}", None)
            for _ in range(5000)]
    table = spark.createDataFrame(rows, "at timestamp, number long, name string, nothing int")
    parts = [sketches.monthly_profiles(table.where(F.col("at") < "2026-02-11"), "at"), sketches.monthly_profiles(table.where(F.col("at") >= "2026-02-11"), "at")]
    found = {(str(r["month_end"]), r["column_name"]): r for r in sketches.profiles_so_far(parts[0].unionByName(parts[1])).collect()}
    assert len(found) == 7 * 4
    for (month_end, name), row in found.items():
        values = [r[["at", "number", "name", "nothing"].index(name)] for r in rows if str(r[0].date()) <= month_end]
        known = sorted(v for v in values if v is not None)
        assert (row["row_count"], row["null_count"]) == (len(values), len(values) - len(known))
        assert abs(row["approx_distinct"] - len(set(known))) <= max(0.05 * len(set(known)), 1)
        if name == "number":
            assert abs(known.index(row["approx_median"]) - (len(known) - 1) / 2) <= max(1, 0.01 * len(known))
        else:
            assert row["approx_median"] is None
