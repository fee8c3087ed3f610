"""Decoding change messages: hand-written cases and a comparison with a plain-Python decoder."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tests import bruteforce as bf
from tests.conftest import records_of
from tributary.functions.json_types import coerce
from tributary.operators.decode import decode_changes
from tributary.plans import orders, policies, retail

ID_QTY = StructType([StructField("id", IntegerType()), StructField("qty", IntegerType())])


def _records(spark, messages):
    rows = [(None if m is None else (m if isinstance(m, str) else json.dumps(m)).encode(), 0, i)
            for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint")


def _msg(typ, data, old=None, table="t"):
    m = {"data": data, "type": typ, "database": "db", "table": table}
    if old is not None:
        m["old"] = old
    return m


def _decode(spark, messages, **kw):
    df = decode_changes(_records(spark, messages), ID_QTY, envelope=False, database="db", table="t", **kw)
    return [(r["_op"], r["id"], r["qty"]) for r in df.orderBy("kafka_offset", "row_index",
                                                             F.when(F.col("_op") == "-U", 0).otherwise(1)).collect()]


def test_change_kinds_and_before_images(spark):
    msgs = [
        _msg("INSERT", [{"id": "1", "qty": "5"}, {"id": "2"}]),
        _msg("UPDATE", [{"id": "1", "qty": "7"}], [{"qty": "5"}]),
        _msg("UPDATE", [{"id": "2", "qty": "5"}], [{"qty": None}]),
        _msg("UPDATE", [{"id": "9", "qty": "7"}], [{"id": "1"}]),
        _msg("DELETE", [{"id": "9", "qty": "7"}]),
    ]
    assert _decode(spark, msgs) == [
        ("+I", 1, 5), ("+I", 2, None), ("-U", 1, 5), ("+U", 1, 7), ("-U", 2, 5), ("+U", 2, 5),
        ("-U", 1, 7), ("+U", 9, 7), ("-D", 9, 7)]


def test_explicit_nulls_in_before_image(spark):
    msgs = [_msg("UPDATE", [{"id": "2", "qty": "5"}], [{"qty": None}])]
    assert _decode(spark, msgs, old_nulls="explicit") == [("-U", 2, None), ("+U", 2, 5)]


def test_lenient_drops_unusable_messages(spark):
    msgs = [
        _msg("INSERT", []),
        {"type": "CREATE", "data": None, "database": "db", "table": "t"},
        _msg("ALTER", [{"id": "1"}]),
        _msg("insert", [{"id": "1"}]),
        {"data": [{"id": "1"}], "database": "db", "table": "t"},
        _msg("UPDATE", [{"id": "1"}]),  # no old
        "{broken",
        None,
        _msg("INSERT", [{"id": "1"}], table="other"),
    ]
    assert _decode(spark, msgs) == []


def test_bad_value_is_null_alone_and_short_old_cuts_message(spark):
    msgs = [
        _msg("INSERT", [{"id": "x", "qty": "5"}]),
        _msg("UPDATE", [{"id": "1", "qty": "1"}, {"id": "2", "qty": "2"}], [{"qty": "0"}]),
        _msg("INSERT", [{"id": "3"}, None, {"id": "4"}]),
    ]
    assert _decode(spark, msgs) == [("+I", None, 5), ("-U", 1, 0), ("+U", 1, 1), ("+I", 3, None)]


def test_strict_mode_fails_on_bad_value(spark):
    df = decode_changes(_records(spark, [_msg("INSERT", [{"id": "x"}])]), ID_QTY, envelope=False,
                        database="db", table="t", ignore_errors=False)
    with pytest.raises(Exception, match="bad_value"):
        df.collect()


@pytest.mark.parametrize("use", [lambda df: df.select("_op").collect(), lambda df: df.count(),
                                 lambda df: df.groupBy("_op").count().collect()])
def test_strict_mode_fails_whichever_columns_are_used(spark, use):
    df = decode_changes(_records(spark, [_msg("INSERT", [{"id": "x"}])]), ID_QTY, envelope=False,
                        database="db", table="t", ignore_errors=False)
    with pytest.raises(Exception, match="bad_value"):
        use(df)


@pytest.mark.parametrize("old_nulls", ["unchanged", "explicit"])
def test_bad_old_value_is_null_in_the_before_image(spark, old_nulls):
    msgs = [_msg("UPDATE", [{"id": "1", "qty": "7"}], [{"qty": "292,40"}])]
    df = decode_changes(_records(spark, msgs), ID_QTY, envelope=False, database="db", table="t", old_nulls=old_nulls)
    assert sorted((r["_op"], r["id"], r["qty"]) for r in df.collect()) == [("+U", 1, 7), ("-U", 1, None)]


def test_iso_time_with_zone_but_without_seconds(spark):
    schema = StructType([StructField("at", TimestampType())])
    msgs = [_msg("INSERT", [{"at": "2026-03-02T10:00Z"}, {"at": "2026-03-02T10:00:05Z"}])]
    df = decode_changes(_records(spark, msgs), schema, envelope=False, database="db", table="t", timestamp_format="ISO-8601")
    assert [r[0] for r in df.orderBy("row_index").select(F.date_format("at", "HH:mm:ss")).collect()] == ["10:00:00", "10:00:05"]


def test_encoded_messages_can_be_written_and_decoded_again(spark, scratch_dir):
    from tributary.operators.encode import changelog_encode, encode_null_map_keys, to_topic_records

    msgs = [_msg("UPDATE", [{"id": "1", "qty": "7"}], [{"qty": "5"}]), _msg("INSERT", [{"id": "2"}])]
    changes = decode_changes(_records(spark, msgs), ID_QTY, envelope=False, database="db", table="t")
    encoded = to_topic_records(changelog_encode(changes, ["id", "qty"]), "copy", F.lit("k"))
    encoded.write.parquet(scratch_dir + "/copy")
    back = spark.read.parquet(scratch_dir + "/copy")
    assert back.count() == 3 and back.select("partition", "offset").distinct().count() == 3
    plain = decode_changes(back, ID_QTY, envelope=False)
    assert [(r["_op"], r["id"], r["qty"]) for r in plain.orderBy("kafka_offset").collect()] == [
        ("-D", 1, 5), ("+I", 1, 7), ("+I", 2, None)]
    entries = F.expr("array(struct('null' as key, 1 as value), struct(cast(null as string) as key, 2 as value))")
    assert spark.range(1).select(encode_null_map_keys(entries, "LITERAL")).first()[0] == {"null": 2}


def test_strict_mode_passes_clean_messages(spark):
    df = decode_changes(_records(spark, [_msg("INSERT", [{"id": "1", "qty": "2"}])]), ID_QTY, envelope=False,
                        database="db", table="t", ignore_errors=False)
    assert [(r["id"], r["qty"]) for r in df.collect()] == [(1, 2)]


@pytest.mark.parametrize("dtype,value,expected", [
    (BooleanType(), " TRUE ", True),
    (BooleanType(), "1", False),
    (BooleanType(), "yes", False),
    (IntegerType(), " 7 ", 7),
    (IntegerType(), 1.9, 1),
    (IntegerType(), "1.9", None),
    (IntegerType(), True, None),
    (LongType(), "9223372036854775808", None),
    (DecimalType(38, 6), 12345678901234567890.123456, Decimal("12345678901234567890.123456")),
    (DecimalType(38, 6), " 1.5", None),
    (DecimalType(14, 2), "1.005", Decimal("1.01")),
    (DecimalType(14, 2), "1,459.01", None),
    (StringType(), {"x": 1}, '{"x":1}'),
    (BinaryType(), "aGk=", bytearray(b"hi")),
    (DateType(), "2024-2", None),
    (TimestampNTZType(), "2024-01-01T10:00:00", None),
    (TimestampNTZType(), "2024-01-01", None),
])
def test_value_typing(spark, dtype, value, expected):
    text = json.dumps({"v": value}) if not isinstance(value, float) else '{"v": %r}' % value
    if isinstance(value, float) and value > 1e15:
        text = '{"v": 12345678901234567890.123456}'
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(coerce(F.expr("try_variant_get(try_parse_json(s), '$.v', 'variant')"), dtype).alias("x")) \
            .first()["x"]
    assert got == expected


def test_value_typing_dates_and_times(spark):
    df = spark.createDataFrame([('{"d":"2024-02-29","t":"00:00:01.999","ts":"2024-01-01 10:00:00.5",'
                                 '"z":"2024-01-01 10:00:00Z","o":"2024-01-01 10:00:00+08:00","f":"2026-03-02 10:00:00"}',)],
                               "s string")
    v = F.expr("try_parse_json(s)")

    def get(name, dtype, **kw):
        return coerce(F.try_variant_get(v, f"$.{name}", "variant"), dtype, **kw)

    r = df.select(get("d", DateType()).alias("d"), get("t", IntegerType(), time_as_ms=True).alias("t"),
                  get("ts", TimestampNTZType()).alias("ts"), get("z", TimestampType()).alias("z"),
                  get("o", TimestampType()).alias("o"), get("f", IntegerType(), time_as_ms=True).alias("f")).first()
    assert str(r["d"]) == "2024-02-29"
    assert r["t"] == 1000
    assert r["ts"].isoformat() == "2024-01-01T10:00:00.500000"
    assert r["z"] is not None and r["o"] is None
    assert r["f"] is None


ORDER_SCHEMA = [("id", "bigint"), ("user_id", "bigint"), ("status", "string"), ("amount", "decimal(14,2)"),
                ("pay_type", "string"), ("remark", "string"), ("last_modify_time", "timestamp")]
POLICY_SCHEMA = [("policy_id", "string"), ("pay_status", "string"), ("numbers", "int"), ("pay_type", "string"),
                 ("pay_time", "timestamp"), ("update_time", "timestamp")]
BILL_SCHEMA = [("bill_dtl_id", "string"), ("bill_id", "string"), ("org_code", "string"), ("goods_id", "string"),
               ("goods_name", "string"), ("goods_spec", "string"), ("manufacturer", "string"), ("unit", "int"),
               ("formula", "int"), ("amount", "decimal(14,2)"), ("price", "decimal(14,6)"),
               ("create_time", "timestamp"), ("update_time", "timestamp")]

KEY = ("kafka_partition", "kafka_offset", "row_index", "_op")


def _as_rows(rows, cols):
    return sorted(tuple(r[c] for c in (*KEY, *cols)) for r in rows)


def _spark_rows(df, cols):
    return sorted(tuple(r[c] for c in (*KEY, *cols)) for r in df.collect())


@pytest.mark.parametrize("which", ["odd", "small"])
def test_order_changes_match_plain_decoder(spark, odd_dir, small_dir, which):
    d = odd_dir if which == "odd" else small_dir
    expected = bf.decode_topic(records_of(spark, d, "oms-binlog"), "oms-binlog", True, "shop", "order_info",
                               ORDER_SCHEMA)
    cols = [c for c, _ in ORDER_SCHEMA]
    got = orders.decode_order_changes(spark, d)
    assert _spark_rows(got, cols) == _as_rows(expected, cols)
    info = {(r["kafka_partition"], r["kafka_offset"], r["row_index"], r["_op"]):
            (r["info_batch_id"], r["info_md5"]) for r in got.collect()}
    for r in expected:
        k = (r["kafka_partition"], r["kafka_offset"], r["row_index"], r["_op"])
        want = (r["_env"].get("batch_id"), r["_env"].get("md5")) if r["_op"] == "+I" else (None, None)
        assert info[k] == want


def test_bill_lines_match_plain_decoder(spark, odd_dir):
    expected = bf.decode_topic(records_of(spark, odd_dir, "retail-binlog"), "retail-binlog", False, "shop",
                               "bill_line", BILL_SCHEMA)
    cols = [c for c, _ in BILL_SCHEMA]
    assert _spark_rows(retail.decode_bill_lines_plain(spark, odd_dir), cols) == _as_rows(expected, cols)


def test_policy_explicit_nulls_match_plain_decoder(spark, odd_dir):
    expected = bf.decode_topic(records_of(spark, odd_dir, "oms-binlog"), "oms-binlog", True, "insure",
                               "policy_pay", POLICY_SCHEMA, old_nulls="explicit")
    cols = [c for c, _ in POLICY_SCHEMA]
    assert _spark_rows(policies.policy_changes_explicit_nulls(spark, odd_dir), cols) == _as_rows(expected, cols)


def test_decode_plan_has_no_python_and_no_shuffle_after_dedupe(spark, odd_dir):
    import os

    from tributary.sources.topic import read_topic_archive
    from tributary.tables import ORDER_INFO

    records = read_topic_archive(spark, os.path.join(odd_dir, "binlog_records.parquet"), "oms-binlog")
    plan = decode_changes(records, ORDER_INFO, database="shop", table="order_info")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_once_per_offset_keeps_redeliveries_and_drops_exact_copies(spark):
    from tributary.sources.topic import once_per_offset

    rows = [("t", 0, 1, b"a"), ("t", 0, 1, b"a"), ("t", 0, 2, b"a"), ("t", 1, 1, b"b"), ("u", 0, 1, b"c")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    assert sorted(tuple(r) for r in once_per_offset(df).collect()) == [
        ("t", 0, 1, bytearray(b"a")), ("t", 0, 2, bytearray(b"a")), ("t", 1, 1, bytearray(b"b")), ("u", 0, 1, bytearray(b"c"))]


@pytest.mark.parametrize("most", [500_000, 0])
def test_without_copies_keeps_one_row_of_each_position(spark, tmp_path, monkeypatch, most):
    """Copies in one file and in several, and positions without a partition; ``most=0`` takes the way with a shuffle."""
    from tributary.sources import topic

    rows = [("t", 0, 1, b"a"), ("t", 0, 1, b"a"), ("t", 0, 2, b"a"), ("t", None, 1, b"b"), ("t", None, 1, b"b"), ("u", 0, 1, b"c")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").coalesce(1)
    for _ in range(2):
        df.write.mode("append").parquet(str(tmp_path / "copies"))
    df.dropDuplicates().write.parquet(str(tmp_path / "once"))
    monkeypatch.setattr(topic, "MOST_REPEATED", most)
    for folder in ("copies", "once"):
        kept = topic.without_copies(spark.read.parquet(str(tmp_path / folder)))
        assert kept.columns == df.columns
        assert Counter((r[0], r[1], r[2], bytes(r[3])) for r in kept.collect()) == Counter(set(rows))


def test_changes_of_a_table_are_decoded_without_shuffling_records(spark, odd_dir):
    from tributary.plans.changelogs import order_changes

    plan = order_changes(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti" in plan and "Deduplicate" not in plan and "kafka_offset" in plan
