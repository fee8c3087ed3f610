"""States over time and what is built on them, against plain-Python folds of the same changes."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from tests import bruteforce as bf
from tests.conftest import records_of
from tests.test_decode import BILL_SCHEMA, ORDER_SCHEMA
from tests.test_reports import _es, _messages
from tributary.plans import orders, retail

OPEN = ("CREATED", "PAID")
MEMBER_SCHEMA = [("id", "bigint"), ("mem_name", "string"), ("mem_id", "bigint"), ("bill_type", "string"),
                 ("update_time", "timestamp")]


def test_last_hour_of_each_day_equals_the_day_end(spark, odd_dir):
    hourly = orders.open_orders_by_status_hourly(spark, odd_dir).collect()
    assert len({(r["hour"], r["status"]) for r in hourly}) == len(hourly) <= 2 * 168
    last = {(r["hour"].date(), r["status"]): r[2:] for r in hourly if r["hour"].hour == 23}
    days = {(r["day"], r["status"]): r[2:] for r in orders.orders_end_of_day_state(spark, odd_dir).collect()
            if r["status"] in OPEN}
    assert last == days


def test_hourly_state_matches_a_fold_up_to_that_hour(spark, odd_dir):
    recs = records_of(spark, odd_dir, "oms-binlog")
    es = {(r["partition"], r["offset"]): _es(m) for r, m in _messages(recs)}
    rows = bf.decode_topic(recs, "oms-binlog", True, "shop", "order_info", ORDER_SCHEMA)
    hourly = orders.open_orders_by_status_hourly(spark, odd_dir).collect()
    for hour in sorted({r["hour"] for r in hourly})[::40]:
        end = int((hour + timedelta(hours=1)).timestamp() * 1000)
        known = [r for r in rows if (t := es.get((r["kafka_partition"], r["kafka_offset"]))) is not None and t < end]
        expected = Counter(r["status"] for r in bf.fold_latest(known, ["id"]) if r["status"] in OPEN)
        assert {r["status"]: r["live_orders"] for r in hourly if r["hour"] == hour} == expected


def test_hash_commands_lead_to_the_last_day(spark, odd_dir):
    recs = records_of(spark, odd_dir, "oms-binlog")
    es = {(r["partition"], r["offset"]): _es(m) for r, m in _messages(recs)}
    rows = [r for r in bf.decode_topic(recs, "oms-binlog", True, "shop", "order_info", ORDER_SCHEMA)
            if (t := es.get((r["kafka_partition"], r["kafka_offset"]))) is not None and t < 1773014400000]
    expected = Counter(str(r["user_id"]) for r in bf.fold_latest(rows, ["id"])
                       if r["status"] in OPEN and r["user_id"] is not None)
    fields = {}
    for r in sorted(orders.open_orders_hash_sync(spark, odd_dir).collect()):
        if r["command"] == "hdel":
            del fields[r["field"]]
        else:
            assert fields.get(r["field"]) != r["value"]
            fields[r["field"]] = r["value"]
    assert fields == {k: str(n) for k, n in expected.items()}


def test_deleted_bill_lines(spark, odd_dir):
    recs = records_of(spark, odd_dir, "retail-binlog")
    last = {}
    for r in sorted(bf.decode_topic(recs, "retail-binlog", False, "shop", "bill_line", BILL_SCHEMA), key=bf.change_key):
        if r["bill_dtl_id"] is not None and r["bill_id"] is not None:
            last[r["bill_dtl_id"], r["bill_id"]] = r
    expected = {k: r["amount"] for k, r in last.items() if r["_op"] == "-D"}
    got = retail.deleted_bill_lines_orc(spark, odd_dir).collect()
    assert expected and {(r["bill_dtl_id"], r["bill_id"]): r["amount"] for r in got} == expected
    assert len(got) == len(expected)
    assert all(r["dt"] == (r["deleted_at"] and str(r["deleted_at"].date())) for r in got)


def test_stale_member_bills(spark, odd_dir):
    recs = records_of(spark, odd_dir, "retail-binlog")
    rows = bf.decode_topic(recs, "retail-binlog", False, "shop", "member_bill", MEMBER_SCHEMA)
    keys = ["id", "mem_name"]
    live = {(r["id"], r["mem_name"]) for r in bf.fold_latest(rows, keys)}
    store = {(r["id"], r["mem_name"]) for r in bf.fold_latest([r for r in rows if r["_op"] in ("+I", "+U")], keys)}
    ids = {i for i, _ in live}
    expected = {(i, n, "key_changed" if i in ids else "deleted") for i, n in store - live}
    got = retail.stale_member_bills(spark, odd_dir).collect()
    assert expected and {(r["id"], r["mem_name"], r["reason"]) for r in got} == expected and len(got) == len(expected)
