"""Grouped results over decoded changelogs against plain-Python versions of the same rules."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal

from tests import bruteforce as bf
from tests.conftest import records_of
from tests.test_decode import BILL_SCHEMA, ORDER_SCHEMA, POLICY_SCHEMA
from tests.test_reports import _messages
from tributary.plans import orders, policies, records, retail, users

MEMBER_SCHEMA = [("id", "bigint"), ("mem_name", "string"), ("mem_id", "bigint"), ("bill_type", "string"),
                 ("update_time", "timestamp")]


def _policy_log(spark, d):
    snap = [r.asDict() for r in spark.read.parquet(os.path.join(d, "policy_snapshot.parquet")).collect()]
    rows = [dict(r, _op="+I", kafka_partition=None, kafka_offset=-1, row_index=0) for r in snap]
    return rows + bf.decode_topic(records_of(spark, d, "oms-binlog"), "oms-binlog", True, "insure", "policy_pay",
                                  POLICY_SCHEMA)


def _signed(rows, key, value, keep=lambda r: True):
    g = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if not keep(r):
            continue
        s = bf.sign(r["_op"])
        acc = g[key(r)]
        acc[0] += s
        if r[value] is not None:
            acc[1] += s * r[value]
            acc[2] += s
    return g


def test_policy_hash_and_paid_total(spark, odd_dir):
    log = _policy_log(spark, odd_dir)
    g = _signed(log, lambda r: r["pay_type"], "numbers")
    expected = sorted(("test_gender", k, str(v[1])) for k, v in g.items() if k is not None and v[0] != 0 and v[2] != 0)
    got = sorted(tuple(r) for r in policies.policy_numbers_by_pay_type_hash(spark, odd_dir).collect())
    assert got == expected
    paid = _signed(log, lambda r: "aaaa", "numbers",
                   lambda r: r["pay_status"] in ("payYet", "partRefund", "selfAccSucess"))["aaaa"]
    got_total = [tuple(r) for r in policies.paid_insured_total(spark, odd_dir).collect()]
    assert got_total == [("aaaa", paid[1] if paid[2] != 0 else None)]


def test_member_bills_live_by_type(spark, odd_dir):
    rows = bf.decode_topic(records_of(spark, odd_dir, "retail-binlog"), "retail-binlog", False, "shop",
                           "member_bill", MEMBER_SCHEMA)
    live = Counter()
    for r in rows:
        live[r["bill_type"]] += bf.sign(r["_op"])
    expected = sorted(((k, v) for k, v in live.items() if v != 0), key=repr)
    got = sorted((tuple(r) for r in retail.member_bills_live_by_type(spark, odd_dir).collect()), key=repr)
    assert got == expected
    kept = bf.fold_latest([r for r in rows if r["_op"] in ("+I", "+U")], ["id", "mem_name"])
    got_kept = sorted((tuple(r)[:5] for r in retail.member_bill_upsert_ignore_delete(spark, odd_dir).collect()),
                      key=repr)
    assert got_kept == sorted((tuple(r[c] for c, _ in MEMBER_SCHEMA) for r in kept), key=repr)


def test_bill_amount_by_org_day(spark, odd_dir):
    rows = bf.decode_topic(records_of(spark, odd_dir, "retail-binlog"), "retail-binlog", False, "shop",
                           "bill_line", BILL_SCHEMA)
    current = bf.fold_latest(rows, ["bill_dtl_id", "bill_id"])
    g = defaultdict(lambda: [0, None])
    for r in current:
        k = (r["org_code"], None if r["create_time"] is None else r["create_time"].date())
        g[k][0] += 1
        if r["amount"] is not None:
            g[k][1] = r["amount"] if g[k][1] is None else g[k][1] + r["amount"]
    expected = sorted(((*k, v[0], v[1]) for k, v in g.items()), key=repr)
    got = sorted((tuple(r) for r in retail.bill_amount_by_org_day(spark, odd_dir).collect()), key=repr)
    assert got == expected


def test_order_status_transitions(spark, odd_dir):
    rows = bf.decode_topic(records_of(spark, odd_dir, "oms-binlog"), "oms-binlog", True, "shop", "order_info",
                           ORDER_SCHEMA)
    by_pos = defaultdict(dict)
    for r in rows:
        if r["_op"] in ("-U", "+U"):
            by_pos[(r["kafka_partition"], r["kafka_offset"], r["row_index"])][r["_op"]] = r["status"]
    pairs = Counter((p["-U"], p["+U"]) for p in by_pos.values() if p["-U"] != p["+U"])
    expected = sorted(((a, b, n) for (a, b), n in pairs.items()), key=repr)
    got = sorted((tuple(r) for r in orders.order_status_transitions(spark, odd_dir).collect()), key=repr)
    assert got == expected


def test_user_lookup_misses_and_sex_totals(spark, odd_dir):
    facts = bf.decode_topic(records_of(spark, odd_dir, "crm-binlog"), "crm-binlog", False, "crm", "user_info",
                            [("id", "bigint"), ("name", "string"), ("update_time", "timestamp")])
    cells = [r.asDict() for r in spark.read.parquet(os.path.join(odd_dir, "user_cells.parquet")).collect()]
    keys = {c["rowkey"] for c in cells}
    per_id = Counter()
    ids = set()
    for f in facts:
        if f["id"] is not None:
            ids.add(f["id"])
            per_id[f["id"]] += f["_op"] in ("+I", "+U", "-D")
    expected = sorted((i, per_id[i]) for i in ids if str(i) not in keys)
    assert sorted(tuple(r) for r in users.user_lookup_misses(spark, odd_dir).collect()) == expected

    sex = {}
    for c in cells:
        if c["family"] == "info" and c["qualifier"] == "user_sex":
            if c["rowkey"] not in sex or c["version"] > sex[c["rowkey"]][0]:
                sex[c["rowkey"]] = (c["version"], c["value"])
    current = bf.fold_latest(bf.decode_topic(records_of(spark, odd_dir, "oms-binlog"), "oms-binlog", True, "shop",
                                             "order_info", ORDER_SCHEMA), ["id"])
    g = defaultdict(lambda: [0, None])
    for o in current:
        k = sex.get(str(o["user_id"]) if o["user_id"] is not None else None, (0, None))[1]
        g[k][0] += 1
        if o["amount"] is not None:
            g[k][1] = o["amount"] if g[k][1] is None else g[k][1] + o["amount"]
    expected = sorted(((k, v[0], v[1]) for k, v in g.items()), key=repr)
    got = sorted((tuple(r) for r in users.live_order_value_by_user_sex(spark, odd_dir).collect()), key=repr)
    assert got == expected


def test_schema_change_log_and_envelopes(spark, odd_dir):
    expected = []
    for r, m in _messages(records_of(spark, odd_dir)):
        if m.get("type") in ("CREATE", "ALTER"):
            es = m.get("es")
            es_time = datetime.fromtimestamp(es / 1000, tz=timezone.utc) if isinstance(es, int) else None
            expected.append((r["topic"], r["partition"], r["offset"], m.get("table"), m.get("type"), es_time))
    got = [(r["topic"], r["partition"], r["offset"], r["table"], r["type"],
            None if r["es_time"] is None else r["es_time"].astimezone(timezone.utc))
           for r in records.schema_change_log(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    env_expected = []
    for r in bf.once_per_offset(records_of(spark, odd_dir, "oms-binlog")):
        top = bf.parse_json(r["value"].decode("utf-8", errors="replace")) if r["value"] is not None else None
        if isinstance(top, dict):
            ts = top.get("timestamp")
            ts = ts if isinstance(ts, int) and not isinstance(ts, bool) else (
                int(ts.strip()) if isinstance(ts, str) and ts.strip().lstrip("+-").isdigit() else None)
            env_expected.append((r["partition"], r["offset"], top.get("message") if isinstance(
                top.get("message"), str) else None, ts))
    got = [(r["kafka_partition"], r["kafka_offset"], r["message"], r["timestamp"])
           for r in records.json_source_envelopes(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(env_expected, key=repr)


def test_decimal_sums_are_exact(spark, odd_dir):
    got = [r["total_amount"] for r in orders.open_order_value_by_pay_type(spark, odd_dir).collect()]
    assert all(v is None or isinstance(v, Decimal) for v in got)


def test_latency_quantiles_within_rank_tolerance(spark, odd_dir):
    import math

    latencies = defaultdict(list)
    for r, m in _messages(records_of(spark, odd_dir)):
        es = m.get("es")
        if isinstance(es, int) and not isinstance(es, bool) and m.get("table") is not None \
                and m.get("database") is not None:
            ts_ms = int(r["timestamp"].timestamp() * 1000)
            latencies[f"{m['database']}.{m['table']}"].append(ts_ms - es)
    got = {r["db_table"]: r for r in records.capture_latency_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(latencies)
    for table, values in latencies.items():
        s = sorted(values)
        n = len(s)
        assert got[table]["messages"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(s) if v == got[table][col]]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks), (table, q)


def test_distinct_keys_within_five_percent(spark, odd_dir):
    from tributary.plans.changelogs import all_table_changes

    exact = defaultdict(set)
    for r in all_table_changes(spark, odd_dir).collect():
        if r["_op"] in ("+I", "+U", "-D") and r["key_text"] is not None:
            day = None if r["es"] is None else datetime.fromtimestamp(r["es"] / 1000, tz=timezone.utc).date()
            exact[(f"{r['database']}.{r['table']}", day)].add(r["key_text"])
    got = {(r["db_table"], r["day"]): r["keys_approx"]
           for r in records.distinct_changed_keys_approx(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        assert abs(got[k] - len(keys)) <= 0.05 * len(keys), k
