"""Folding and summing changelogs, checked against plain-Python folds of the same rows."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import records_of
from tests.test_decode import ORDER_SCHEMA, POLICY_SCHEMA
from tributary.operators.changelog import latest_by_key, retract_sum_grouped, upserts_ignoring_deletes
from tributary.plans import orders, policies, retail

ORDER_COLS = [c for c, _ in ORDER_SCHEMA]
POLICY_COLS = [c for c, _ in POLICY_SCHEMA]


def _order_rows(spark, d):
    return bf.decode_topic(records_of(spark, d, "oms-binlog"), "oms-binlog", True, "shop", "order_info",
                           ORDER_SCHEMA)


def _policy_log(spark, d):
    snap = [r.asDict() for r in spark.read.parquet(os.path.join(d, "policy_snapshot.parquet")).collect()]
    rows = [dict(r, _op="+I", kafka_partition=None, kafka_offset=-1, row_index=0) for r in snap]
    return rows + bf.decode_topic(records_of(spark, d, "oms-binlog"), "oms-binlog", True, "insure", "policy_pay",
                                  POLICY_SCHEMA)


def test_current_orders_match_plain_fold(spark, odd_dir):
    expected = sorted(tuple(r[c] for c in ORDER_COLS) for r in bf.fold_latest(_order_rows(spark, odd_dir), ["id"]))
    got = sorted(tuple(r) for r in orders.current_orders(spark, odd_dir).collect())
    assert got == expected


def test_open_order_value_matches_plain_sums(spark, odd_dir):
    groups = {}
    for r in _order_rows(spark, odd_dir):
        if r["status"] not in ("CREATED", "PAID"):
            continue
        g = groups.setdefault(r["pay_type"], [0, Decimal(0), 0])
        s = bf.sign(r["_op"])
        g[0] += s
        if r["amount"] is not None:
            g[1] += s * r["amount"]
            g[2] += s
    expected = sorted(((k, v[0], v[1] if v[2] else None) for k, v in groups.items() if v[0] != 0),
                      key=lambda t: (t[0] is None, t[0] or ""))
    got = sorted((tuple(r) for r in orders.open_order_value_by_pay_type(spark, odd_dir).collect()),
                 key=lambda t: (t[0] is None, t[0] or ""))
    assert got == expected


def test_retract_sum_follows_inserts_and_deletes(spark):
    rows = [("g", 5, "+I", 0, 0), ("g", None, "+I", 0, 1)]
    df = spark.createDataFrame(rows, "k string, x int, _op string, kafka_offset bigint, row_index int")
    first = retract_sum_grouped(df, ["k"], "x").collect()
    assert [tuple(r) for r in first] == [("g", 2, 5)]
    df2 = df.unionByName(spark.createDataFrame([("g", 5, "-D", 1, 0)], df.schema))
    assert [tuple(r) for r in retract_sum_grouped(df2, ["k"], "x").collect()] == [("g", 1, None)]
    df3 = df2.unionByName(spark.createDataFrame([("g", None, "-D", 2, 0)], df.schema))
    assert retract_sum_grouped(df3, ["k"], "x").collect() == []


def test_upsert_sinks_with_and_without_deletes(spark):
    cols = "k string, v int, _op string, kafka_partition int, kafka_offset bigint, row_index int"
    rows = [("a", 1, "+I", 0, 0, 0), ("a", 1, "-U", 0, 1, 0), ("a", 2, "+U", 0, 1, 0), ("a", 2, "-D", 0, 2, 0)]
    df = spark.createDataFrame(rows, cols)
    assert latest_by_key(df, ["k"]).collect() == []
    kept = upserts_ignoring_deletes(df, ["k"]).collect()
    assert [(r["k"], r["v"]) for r in kept] == [("a", 2)]


def test_current_policies_match_plain_fold(spark, odd_dir):
    expected = sorted(tuple(r[c] for c in POLICY_COLS)
                      for r in bf.fold_latest(_policy_log(spark, odd_dir), ["policy_id"]))
    got = sorted(tuple(r) for r in policies.current_policies(spark, odd_dir).collect())
    assert got == expected


def test_normalized_policy_changes_law_and_walk(spark, odd_dir):
    log = _policy_log(spark, odd_dir)
    # Plain walk of the documented rules.
    live, expected = {}, []
    for r in sorted(log, key=bf.change_key):
        k = r["policy_id"]
        if k is None:
            continue
        vals = tuple(r[c] for c in POLICY_COLS)
        pos = (r["kafka_partition"], r["kafka_offset"], r["row_index"])
        if r["_op"] in ("+I", "+U"):
            if k not in live:
                expected.append(("+I", *pos, vals))
            elif live[k] != vals:
                expected += [("-U", *pos, live[k]), ("+U", *pos, vals)]
            live[k] = vals
        elif r["_op"] == "-D" and k in live:
            expected.append(("-D", *pos, live.pop(k)))
    for span in (None, 4):
        got = policies.normalize_policy_changes(policies.policy_changelog(spark, odd_dir), bucket_span=span)
        rows = [(r["_op"], r["kafka_partition"], r["kafka_offset"], r["row_index"],
                 tuple(r[c] for c in POLICY_COLS)) for r in got.collect()]
        assert sorted(rows, key=repr) == sorted(expected, key=repr)
    # Law: signed sums over the repaired log equal plain sums over the current table.
    signed = got.agg(F.sum(F.when(F.col("_op").isin("+I", "+U"), 1).otherwise(-1) * F.col("numbers"))).first()[0]
    plain = policies.current_policies(spark, odd_dir).agg(F.sum("numbers")).first()[0]
    assert signed == plain


def test_before_image_check_matches_plain_walk(spark, odd_dir):
    log = [r for r in _policy_log(spark, odd_dir) if r["policy_id"] is not None]
    prev = bf.previous_rows(log, ["policy_id"], bf.change_key)
    expected = []
    for r in log:
        if r["_op"] not in ("-U", "-D"):
            continue
        p = prev[id(r)]
        if p is None or p["_op"] not in ("+I", "+U"):
            expected.append((r["kafka_partition"], r["kafka_offset"], r["row_index"], r["_op"], "no_live_row"))
        elif any(p[c] != r[c] for c in POLICY_COLS):
            expected.append((r["kafka_partition"], r["kafka_offset"], r["row_index"], r["_op"], "mismatch"))
    for span in (None, 3):
        got = policies.check_before_images(policies.policy_changelog(spark, odd_dir), bucket_span=span)
        assert sorted((tuple(r)[1:] for r in got.collect()), key=repr) == sorted(expected, key=repr)


def test_retail_upsert_fits_columns_by_position(spark, odd_dir):
    got = retail.retail_lines_upsert(spark, odd_dir)
    assert got.columns[:3] == ["billdtlid", "billid", "ordercode"]
    assert got.count() == retail.current_bill_lines(spark, odd_dir).count()


def test_all_table_keys_match_per_table_decodes(spark, odd_dir):
    from tributary.plans.changelogs import all_table_changes, table_changes, topic_records
    from tributary.tables import SOURCE_TABLES

    expected = Counter()
    for t in SOURCE_TABLES:
        ch = table_changes(topic_records(spark, odd_dir, t.topic), t, metadata=("es",))
        for r in ch.collect():
            parts = [None if r[k] is None else str(r[k]) for k in t.keys]
            key = None if any(p is None for p in parts) else "|".join(parts)
            expected[(t.database, t.table, key, r["es"], r["_op"], r["kafka_partition"], r["kafka_offset"],
                      r["row_index"])] += 1
    got = Counter(tuple(r) for r in all_table_changes(spark, odd_dir).collect())
    assert got == expected
