"""File, catalog and keyed sinks: read-back equals input, replays change nothing."""

from __future__ import annotations

import json
import os
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tests import bruteforce as bf
from tests.conftest import records_of
from tests.test_decode import ORDER_SCHEMA
from tributary.operators.encode import changelog_encode, encode_null_map_keys
from tributary.operators.projections import insert_by_position
from tributary.plans import loads, orders, policies
from tributary.sinks.keyed import delimited_batches, json_batches, upsert_sink

DATA = StructType([StructField("name", StringType()), StructField("message", StringType())])
PARTS = ("dt", "minit")


def _multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_insert_by_position_checks_column_count(spark):
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    with pytest.raises(ValueError):
        insert_by_position(df, StructType([StructField("only", StringType())]))


def test_json_batches_hold_every_row_once(spark, odd_dir):
    current = policies.current_policies(spark, odd_dir)
    batches = json_batches(current, 7, ["policy_id"]).collect()
    assert all(1 <= b["records"] <= 7 for b in batches)
    parsed = [rec for b in batches for rec in json.loads(b["body"])]
    assert sum(b["records"] for b in batches) == len(parsed) == current.count()
    assert Counter(r["policy_id"] for r in parsed) == Counter(r["policy_id"] for r in current.collect())
    assert len({b["batch_no"] for b in batches}) == len(batches)


def test_batch_numbers_do_not_depend_on_session_settings(spark):
    rows = spark.range(500).selectExpr("id k")
    numbered = lambda: {r["batch_no"]: r["body"] for r in json_batches(rows, 7, ["k"], buckets=5).collect()}
    first, usual = numbered(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert numbered() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_emptied_groups_are_deleted_from_a_keyed_store(spark, tmp_path):
    from tributary.streaming.keyed_aggregate import keyed_commands

    out = str(tmp_path)

    def writer(batch):
        for c in batch:
            with open(os.path.join(out, c["row"]["k"]), "w") as f:
                f.write(c["op"])

    changed = spark.createDataFrame([("a", 2), ("b", 0)], "k string, _live long")
    upsert_sink(keyed_commands(changed), ["k"], writer)
    assert {k: open(os.path.join(out, k)).read() for k in os.listdir(out)} == {"a": "upsert", "b": "delete"}


def test_typed_rows_and_delimited_batches(spark, odd_dir):
    typed = loads.typed_bulk_load(spark, odd_dir)
    current = {r["id"]: r for r in orders.current_orders(spark, odd_dir).collect()}
    for r in typed.collect():
        src = current[r["id"]]
        assert r["name"] == src["status"]
        assert r["amount"] == (None if src["amount"] is None else float(src["amount"] * 10))
    blocks = delimited_batches(typed, 5, ["id"]).collect()
    assert sum(len(b["body"].split("\n")) for b in blocks) == typed.count()


def test_encode_round_trip(spark, odd_dir):
    changes = orders.order_changes(spark, odd_dir, info=False)
    cols = [c for c, _ in ORDER_SCHEMA]
    encoded = changelog_encode(changes, cols).collect()
    by_key = {(r["kafka_partition"], r["kafka_offset"], r["row_index"], r["_op"]): r for r in changes.collect()}
    for e in encoded:
        msg = bf.parse_json(e["value"])
        assert set(msg) == {"data", "type"}
        src = by_key[(e["kafka_partition"], e["kafka_offset"], e["row_index"], e["_op"])]
        # The message names no database or table, so decode it without a table filter.
        decoded = bf.decode_record(e["value"].encode(), False, None, None, ORDER_SCHEMA)
        op = "+I" if e["_op"] in ("+I", "+U") else "-D"
        assert decoded == [(op, 0, {c: src[c] for c in cols}, None)]


def test_null_map_keys(spark):
    df = spark.createDataFrame([([("a", 1), (None, 2)],)], "e array<struct<key:string,value:int>>")
    assert df.select(F.to_json(encode_null_map_keys(F.col("e"), "DROP"))).first()[0] == '{"a":1}'
    assert df.select(F.to_json(encode_null_map_keys(F.col("e"), "LITERAL", "n/a"))).first()[0] == '{"a":1,"n/a":2}'
    with pytest.raises(Exception, match="NULL"):
        df.select(encode_null_map_keys(F.col("e"), "FAIL")).collect()


def test_upsert_sink_writes_each_key_once(spark, tmp_path):
    out = tmp_path / "store"
    out.mkdir()

    def writer(batch):
        name = out / f"{os.getpid()}-{id(batch)}-{len(os.listdir(out))}.json"
        name.write_text(json.dumps(batch, default=str))

    cols = "k string, v int, _op string"
    folded = spark.createDataFrame([("a", 1, "+U"), ("b", 2, "-D"), ("c", 3, "+I")], cols)
    upsert_sink(folded, ["k"], writer, batch_size=2)
    commands = [c for f in out.iterdir() for c in json.loads(f.read_text())]
    assert sorted((c["op"], c["row"]["k"]) for c in commands) == [("delete", "b"), ("upsert", "a"), ("upsert", "c")]


def test_records_of_helper_reads_topic(spark, odd_dir):
    assert all(r["topic"] == "crm-binlog" for r in records_of(spark, odd_dir, "crm-binlog"))


def test_quarantine_split_and_topic_shaped_messages(spark, odd_dir):
    from tributary.operators.encode import to_topic_records
    from tributary.operators.validate import split_quarantine
    from tributary.plans.changelogs import topic_records
    from tributary.tables import SOURCE_TABLES

    records = topic_records(spark, odd_dir, spread=False)
    tables = {(t.database, t.table): t.schema for t in SOURCE_TABLES}
    accepted, rejects = split_quarantine(records, envelope=F.col("topic") == "oms-binlog", tables=tables)
    assert accepted.count() + rejects.count() == records.count()
    assert accepted.join(rejects, ["topic", "partition", "offset"]).count() == 0

    changes = orders.order_changes(spark, odd_dir, info=False)
    encoded = changelog_encode(changes, [c for c, _ in ORDER_SCHEMA])
    shaped = to_topic_records(encoded, "orders-plain", key=F.col("kafka_offset"))
    row = shaped.first()
    assert row["topic"] == "orders-plain" and isinstance(row["value"], (bytes, bytearray))
    assert json.loads(bytes(row["value"]).decode())["type"] in ("INSERT", "DELETE")
