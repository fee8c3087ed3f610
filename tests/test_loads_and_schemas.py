"""Daily loads, late records, column quality and schema versions, against plain-Python walks over the same records."""

from __future__ import annotations

import json
import os
import random
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import records_of
from tests.test_aggregates import MEMBER_SCHEMA
from tests.test_decode import BILL_SCHEMA, ORDER_SCHEMA, POLICY_SCHEMA
from tests.test_reports import _messages
from tributary.operators.changelog import latest_by_key, newest_rows, versioned_rows
from tributary.operators.decode import decode_changes
from tributary.plans import loads, orders, payments, policies, retail
from tributary.plans.changelogs import member_bill_changes
from tributary.sinks.daily_loads import loaded_days
from tributary.sinks.keyed import write_hash
from tributary.tables import ORDER_INFO

TABLES = {("oms-binlog", "shop", "order_info"): ORDER_SCHEMA, ("oms-binlog", "insure", "policy_pay"): POLICY_SCHEMA,
          ("retail-binlog", "shop", "bill_line"): BILL_SCHEMA, ("retail-binlog", "shop", "member_bill"): MEMBER_SCHEMA,
          ("crm-binlog", "crm", "user_info"): [("id", "bigint"), ("name", "string"), ("update_time", "timestamp")]}


def _utc(t):
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t


def _snapshot(spark, folder):
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "policy_snapshot.parquet")).collect()]
    return [{**r, "_op": "+I", "kafka_partition": None, "kafka_offset": -1, "row_index": 0} for r in rows]


def test_daily_changes_equal_folds_of_each_day(spark, odd_dir):
    records = records_of(spark, odd_dir, "oms-binlog")
    day, highest = {}, {}
    for r in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        highest[r["partition"]] = max(highest.get(r["partition"], r["timestamp"].date()), r["timestamp"].date())
        day[r["partition"], r["offset"]] = highest[r["partition"]]
    rows = bf.decode_topic(records, "oms-binlog", True, "insure", "policy_pay", POLICY_SCHEMA)
    names = [c for c, _ in POLICY_SCHEMA]
    fold = lambda until: {r["policy_id"]: tuple(r[c] for c in names) for r in bf.fold_latest(_snapshot(spark, odd_dir) + [
        r for r in rows if until and day[r["kafka_partition"], r["kafka_offset"]] <= until], ["policy_id"])}
    expected, before = set(), fold(None)
    for d in sorted(set(day.values())):
        now = fold(d)
        for k in now.keys() | before.keys():
            if now.get(k) != before.get(k):
                expected.add((d, "insert" if k not in before else "delete" if k not in now else "update", now.get(k, before.get(k))))
        before = now
    got = loads.policy_daily_delta_load(spark, odd_dir).collect()
    assert {(r["load_day"], r["change"], tuple(r[c] for c in names)) for r in got} == expected and len(got) == len(expected)


def test_days_are_loaded_once_and_give_the_current_table(spark, small_dir, scratch_dir):
    folder = f"{scratch_dir}/copy"
    first = loads.load_policy_days(spark, small_dir, folder, until="2026-03-04")
    assert first and max(first) <= "2026-03-04"
    assert loads.load_policy_days(spark, small_dir, folder, until="2026-03-04") == []
    rest = loads.load_policy_days(spark, small_dir, folder)  # starts at the saved positions
    assert rest and min(rest) > max(first) and loads.load_policy_days(spark, small_dir, folder) == []
    assert loaded_days(spark, folder) == first + rest
    snapshot = spark.read.parquet(os.path.join(small_dir, "policy_snapshot.parquet"))
    copy = Counter(map(tuple, loads.policy_copy(spark, snapshot, folder).collect()))
    assert copy == Counter(map(tuple, policies.current_policies(spark, small_dir).collect()))


def _own(spark, folder):
    """(table, record, message) for messages of the captured tables, from their own topics."""
    for r, m in _messages(records_of(spark, folder)):
        key = (r["topic"], m.get("database"), m.get("table"))
        if all(isinstance(k, str) for k in key) and key in TABLES:
            yield key, m


def test_store_takes_batches_twice_and_in_any_order(spark, odd_dir):
    keys = ["id", "mem_name"]
    whole = Counter(map(tuple, retail.member_bill_store_any_order(spark, odd_dir).collect()))
    changes = member_bill_changes(spark, odd_dir).withColumn("_b", F.pmod(F.xxhash64("kafka_offset", "row_index"), F.lit(4))).cache()
    batches = [versioned_rows(changes.where(F.col("_b") == b).drop("_b"), keys) for b in range(4)]
    order = [0, 1, 2, 3, 2, 0]
    random.Random(1).shuffle(order)
    stored = batches[3]
    for b in order:
        stored = newest_rows(stored, batches[b], keys)
    assert Counter(map(tuple, stored.select(*changes.columns[:5], "deleted", "kafka_partition", "kafka_offset", "row_index").collect())) == whole


def test_payments_are_changes_to_paid(spark, odd_dir):
    records = records_of(spark, odd_dir, "oms-binlog")
    rows = bf.decode_topic(records, "oms-binlog", True, "shop", "order_info", ORDER_SCHEMA)
    place = lambda r: (r["kafka_partition"], r["kafka_offset"], r["row_index"])
    before = {place(r): r["status"] for r in rows if r["_op"] == "-U"}
    paid = {}
    for r in sorted(rows, key=place):
        if r["status"] == "PAID" and r["id"] is not None and r["last_modify_time"] is not None and (
                r["_op"] == "+I" or r["_op"] == "+U" and before[place(r)] != "PAID"):
            paid.setdefault((r["id"], r["last_modify_time"]), r)
    levels = defaultdict(list)
    for c in spark.read.parquet(os.path.join(odd_dir, "user_cells.parquet")).where("family = 'ext' and qualifier = 'vip_level'").collect():
        levels[c["rowkey"]].append((c["version"], c["value"]))
    expected = defaultdict(list)
    for (_, at), r in paid.items():
        ms = (at - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        known = [v for v in levels[str(r["user_id"])] if v[0] <= ms]
        expected[at.date(), max(known)[1] if known else None].append(r["amount"])
    total = lambda amounts: sum(known) if (known := [a for a in amounts if a is not None]) else None
    got = {(r["day"], r["vip_level"]): (r["payments"], r["total_amount"]) for r in payments.paid_value_by_vip(spark, odd_dir).collect()}
    assert got == {k: (len(a), total(a)) for k, a in expected.items()}


def test_snapshot_in_chunks_repeats_and_loses_nothing(spark, small_dir):
    records = records_of(spark, small_dir, "oms-binlog")
    names = [c for c, _ in ORDER_SCHEMA]
    start = {}
    for r in records:
        for c in range(10):
            if _utc(r["timestamp"]) >= datetime(2026, 3, 5, c, tzinfo=timezone.utc):
                start[r["partition"], c] = min(start.get((r["partition"], c), r["offset"]), r["offset"])
    rows = [r for r in bf.decode_topic(records, "oms-binlog", True, "shop", "order_info", ORDER_SCHEMA) if r["id"] is not None]
    after = lambda r: r["kafka_offset"] >= start.get((r["kafka_partition"], r["id"] % 10), float("inf"))
    shown = lambda r: (*(r[c] for c in names), r["_op"], r["kafka_partition"], r["kafka_offset"], r["row_index"])
    expected = Counter(map(shown, filter(after, rows)))
    expected += Counter((*(r[c] for c in names), "+I", None, -1, 0) for r in bf.fold_latest([r for r in rows if not after(r)], ["id"]))
    got = orders.order_snapshot_in_chunks(spark, small_dir)
    assert Counter(map(tuple, got.collect())) == expected
    assert Counter(map(tuple, latest_by_key(got, ["id"]).select(*names).collect())) == Counter(map(tuple, orders.current_orders(spark, small_dir).collect()))


def test_replayed_days_leave_the_same_hash(spark, odd_dir, tmp_path):
    """Commands are applied in order of days; a day that is sent twice changes nothing."""
    def writer(batch):
        with open(tmp_path / uuid.uuid4().hex, "w") as f:
            json.dump(batch, f)

    commands = orders.open_orders_hash_sync(spark, odd_dir).cache()
    state, once = {}, {}
    for day in sorted(r["day"] for r in commands.select("day").distinct().collect()):
        for repeat in range(2):
            before = set(os.listdir(tmp_path))
            write_hash(commands.where(F.col("day") == day).drop("day"), "open_orders", writer)
            for name in set(os.listdir(tmp_path)) - before:
                for c in json.loads((tmp_path / name).read_text()):
                    assert c["hash"] == "open_orders"
                    state.pop(c["field"], None) if c["command"] == "hdel" else state.update({c["field"]: c["value"]})
            once = dict(state) if not repeat else once
        assert state == once
    assert state and all(int(v) > 0 for v in state.values())


def _record(spark, *values):
    """Made-up topic records."""
    return spark.createDataFrame([(v, "t", 0, i) for i, v in enumerate(values)], "value string, topic string, partition int, offset long")


def test_strict_decoding_can_skip_alter(spark):
    alter = '{"type": "ALTER", "database": "shop", "table": "order_info", "isDdl": true}'
    insert = '{"type": "INSERT", "database": "shop", "table": "order_info", "es": "%s", "data": [{"id": "1"}]}'
    read = lambda *values, **how: decode_changes(_record(spark, *values), ORDER_INFO, envelope=False, database="shop", table="order_info",
                                                 metadata=["es"], ignore_errors=False, **how)
    assert [r["es"] for r in read(alter, insert % 5, insert.replace('"%s"', "7"), skip_types=("CREATE", "ALTER")).orderBy("kafka_offset").collect()] == [None, 7]
    with pytest.raises(Exception, match="bad_type"):
        read(alter).collect()
