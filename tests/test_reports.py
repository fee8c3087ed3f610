"""Record-level reports, day-end state and checkpoint audits against plain-Python versions."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

from tests import bruteforce as bf
from tests.conftest import records_of
from tests.test_decode import ORDER_SCHEMA
from tributary.plans import orders, records
from tributary.sources.checkpoint_logs import checkpoint_offsets


def _messages(recs):
    """(record, parsed message dict) for records whose change message is a JSON object."""
    out = []
    for r in bf.once_per_offset(recs):
        if r["value"] is None:
            continue
        top = bf.parse_json(r["value"].decode("utf-8", errors="replace"))
        if not isinstance(top, dict):
            continue
        if r["topic"] == "oms-binlog":
            m = top.get("message")
            msg = bf.parse_json(m) if isinstance(m, str) else bf.MISSING
        else:
            msg = top
        if isinstance(msg, dict):
            out.append((r, msg))
    return out


def _es(msg):
    es = msg.get("es")
    return int(es) if isinstance(es, (int,)) and not isinstance(es, bool) else None


def test_end_of_day_state_matches_plain_fold(spark, odd_dir):
    recs = records_of(spark, odd_dir, "oms-binlog")
    es_by_pos = {(r["partition"], r["offset"]): _es(m) for r, m in _messages(recs)}
    rows = bf.decode_topic(recs, "oms-binlog", True, "shop", "order_info", ORDER_SCHEMA)
    expected = {}
    day = date(2026, 3, 2)
    while day <= date(2026, 3, 8):
        cutoff = int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp() * 1000) + 86_400_000
        kept = [r for r in rows if (es := es_by_pos.get((r["kafka_partition"], r["kafka_offset"]))) is not None
                and es < cutoff]
        for r in bf.fold_latest(kept, ["id"]):
            n, total = expected.get((day, r["status"]), (0, None))
            if r["amount"] is not None:
                total = r["amount"] if total is None else total + r["amount"]
            expected[(day, r["status"])] = (n + 1, total)
        day += timedelta(days=1)
    got = {(r["day"], r["status"]): (r["live_orders"], r["total_amount"])
           for r in orders.orders_end_of_day_state(spark, odd_dir).collect()}
    assert got == expected


def test_end_of_day_state_takes_late_message_by_offset(spark, tmp_path):
    # Made-up order messages: offset 2 commits on day 1 but arrives after offset 1 (day 2).
    def rec(offset, es_day, status):
        es = int(datetime(2026, 3, es_day, 12, tzinfo=timezone.utc).timestamp() * 1000)
        msg = {"data": [{"id": "1", "status": status, "amount": "1.00"}], "type": "INSERT" if offset == 0 else "UPDATE",
               "old": [{"status": "X"}], "database": "shop", "table": "order_info", "es": es}
        env = {"batch_id": "b", "message": json.dumps(msg)}
        return (None, json.dumps(env).encode(), "oms-binlog", 0, offset, datetime(2026, 3, 9, tzinfo=timezone.utc), 0)

    df = spark.createDataFrame([rec(0, 2, "CREATED"), rec(1, 3, "PAID"), rec(2, 2, "CANCELLED")],
                               "key binary, value binary, topic string, partition int, offset bigint, "
                               "timestamp timestamp, timestampType int")
    folder = str(tmp_path)
    df.write.parquet(os.path.join(folder, "binlog_records.parquet"))
    got = {(str(r["day"]), r["status"]) for r in orders.orders_end_of_day_state(spark, folder).collect()}
    assert ("2026-03-02", "CANCELLED") in got
    assert ("2026-03-03", "CANCELLED") in got and ("2026-03-03", "PAID") not in got


def test_redelivery_report_matches_plain(spark, odd_dir):
    recs = [r for r in bf.once_per_offset(records_of(spark, odd_dir)) if r["value"] is not None]
    groups = defaultdict(list)
    for r in recs:
        groups[(r["topic"], r["partition"], bytes(r["value"]))].append(r["offset"])
    expected = sorted((t, p, o, min(offs), len(offs)) for (t, p, _), offs in groups.items() for o in offs
                      if o > min(offs))
    got = sorted(tuple(r) for r in records.redelivery_report(spark, odd_dir).collect())
    assert got == expected


def test_late_change_report_matches_plain(spark, odd_dir):
    per_partition = defaultdict(list)
    for r, m in _messages(records_of(spark, odd_dir)):
        if _es(m) is not None:
            per_partition[(r["topic"], r["partition"])].append((r["offset"], m))
    stats = defaultdict(lambda: [0, 0, None])
    for (topic, _), msgs in per_partition.items():
        top = None
        for _, m in sorted(msgs, key=lambda x: x[0]):
            es = _es(m)
            db, tb = m.get("database"), m.get("table")
            s = stats[(topic, db, tb)]
            s[0] += 1
            if top is not None and es < top - 5000:
                s[1] += 1
                s[2] = max(s[2] or 0, top - 5000 - es)
            top = es if top is None else max(top, es)
    expected = sorted(((k[0], k[1], k[2], v[0], v[1], v[2]) for k, v in stats.items()), key=repr)
    got = sorted((tuple(r) for r in records.late_change_report(spark, odd_dir).collect()), key=repr)
    assert got == expected


def test_change_volume_matches_plain(spark, odd_dir):
    counts = Counter()
    rows = Counter()
    for r, m in _messages(records_of(spark, odd_dir)):
        es = _es(m)
        hour = None if es is None else datetime.fromtimestamp(es // 3_600_000 * 3600, tz=timezone.utc)
        key = (r["topic"], m.get("database"), m.get("table"), m.get("type"), hour)
        counts[key] += 1
        rows[key] += len(m["data"]) if isinstance(m.get("data"), list) else 0
    expected = sorted(((*k, counts[k], rows[k]) for k in counts), key=repr)
    got = []
    for r in records.change_volume_by_hour(spark, odd_dir).collect():
        hour = None if r["hour"] is None else r["hour"].astimezone(timezone.utc)
        got.append((r["topic"], r["database"], r["table"], r["type"], hour, r["messages"], r["rows"]))
    assert sorted(got, key=repr) == expected


def test_md5_check_matches_plain(spark, odd_dir):
    expected = []
    for r in bf.once_per_offset(records_of(spark, odd_dir, "oms-binlog")):
        top = bf.parse_json(r["value"].decode("utf-8", errors="replace")) if r["value"] is not None else None
        if isinstance(top, dict) and isinstance(top.get("message"), str) and isinstance(top.get("md5"), str):
            computed = hashlib.md5(top["message"].encode("utf-8", errors="surrogatepass")).hexdigest()
            if top["md5"].lower() != computed:
                expected.append((r["partition"], r["offset"], computed))
    got = sorted((r["kafka_partition"], r["kafka_offset"], r["computed_md5"])
                 for r in records.envelope_md5_check(spark, odd_dir).collect())
    assert got == sorted(expected)


def test_checkpoint_audit_picks_newest_committed_complete_batch(spark):
    ok = 'v1\n{"batchWatermarkMs":0}\n{"t":{"0":5,"1":7}}'
    rows = [
        ("c1", "offsets", 0, ok), ("c1", "commits", 0, 'v1\n{"nextBatchWatermarkMs":0}'),
        ("c1", "offsets", 1, 'v1\n{"batchWatermarkMs":0}\n{"t":{"0":9,"1":9}}'),  # no commit
        ("c2", "offsets", 0, 'v1\n{"batchWatermarkMs":0}\n{"t":{"0":1}}'), ("c2", "commits", 0, "v1\n{}"),
        ("c2", "offsets", 1, 'v1\n{"batchWatermarkMs":0,"conf":{"a'),  # cut short
        ("c2", "commits", 1, "v1\n{}"),
        ("c3", "offsets", 0, 'v2\n{}\n{"t":{"0":1}}'), ("c3", "commits", 0, "v1\n{}"),  # wrong version
        ("c4", "offsets", 0, 'v1\n{}\n{"t":{"0":1.5}}'), ("c4", "commits", 0, "v1\n{}"),  # not an integer
    ]
    logs = spark.createDataFrame(rows, "checkpoint string, log string, batch_id bigint, content string")
    got = sorted(tuple(r) for r in checkpoint_offsets(logs).collect())
    assert got == [("c1", 0, "t", 0, 5), ("c1", 0, "t", 1, 7), ("c2", 0, "t", 0, 1)]


def _strict_reason(r, schemas):
    """First reject reason of one record under the strict rules, or None."""
    if r["value"] is None:
        return "tombstone"
    top = bf.parse_json(r["value"].decode("utf-8", errors="replace"))
    if not isinstance(top, dict):
        return "not_json"
    if r["topic"] == "oms-binlog":
        if "message" not in top or top["message"] is None:
            return "no_message"
        m = top["message"]
        msg = bf.parse_json(m) if isinstance(m, str) else m
    else:
        msg = top
    if not isinstance(msg, dict):
        return "not_json"
    db, tb = msg.get("database"), msg.get("table")
    if db is None or tb is None:
        return "no_table"
    schema = schemas.get((db, tb))
    if schema is None:
        return None
    typ = msg.get("type")
    if typ not in ("INSERT", "UPDATE", "DELETE", "CREATE"):
        return "bad_type"
    if typ == "CREATE":
        return None
    data, old = msg.get("data"), msg.get("old")
    if not isinstance(data, list) or not all(isinstance(e, dict) for e in data):
        return "bad_shape"
    if typ == "UPDATE" and (not isinstance(old, list) or not all(isinstance(e, dict) for e in old)
                            or len(old) < len(data)):
        return "bad_shape"
    elements = data + (old if typ == "UPDATE" else [])
    for e in elements:
        for c, t in schema:
            v = e.get(c, bf.MISSING)
            if v is not bf.MISSING and v is not None and bf.type_value(v, t) is None:
                return "bad_value"
    return None
