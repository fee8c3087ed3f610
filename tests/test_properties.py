"""Property checks on random changelogs, and the decoder's nested and ISO-8601 typing."""

from __future__ import annotations

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tributary.operators.changelog import latest_by_key, retract_sum_grouped
from tributary.operators.decode import decode_changes

SCHEMA = StructType([StructField("id", LongType()), StructField("grp", StringType()),
                     StructField("amount", DecimalType(14, 2))])

# One step of a made-up table history: (key, kind, group, amount in cents).
step = st.tuples(st.integers(0, 4), st.sampled_from(["upsert", "delete"]), st.sampled_from(["a", "b", None]),
                 st.one_of(st.none(), st.integers(-10_000, 10_000)))


def _messages(steps):
    """Change messages that replay ``steps`` against an initially empty table."""
    live, out = {}, []
    for key, kind, grp, cents in steps:
        row = {"id": str(key), "grp": grp, "amount": None if cents is None else f"{Decimal(cents) / 100:.2f}"}
        if kind == "upsert":
            if key in live:
                out.append({"type": "UPDATE", "data": [row], "old": [live[key]]})
            else:
                out.append({"type": "INSERT", "data": [row]})
            live[key] = row
        elif key in live:
            out.append({"type": "DELETE", "data": [live.pop(key)]})
    return out, live


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(steps=st.lists(step, min_size=1, max_size=25), partitions=st.integers(1, 5))
def test_signed_sums_equal_sums_of_folded_table(spark, steps, partitions):
    messages, live = _messages(steps)
    if not messages:
        return
    rows = [(json.dumps({**m, "database": "d", "table": "t"}).encode(), 0, i) for i, m in enumerate(messages)]
    records = spark.createDataFrame(rows, "value binary, partition int, offset bigint").repartition(partitions)
    # The messages carry full before-images, NULLs included, so the before-image rule is
    # "explicit": under the default rule a NULL in old means "unchanged", and a change from
    # NULL to a value would be retracted under the new value.
    changes = decode_changes(records, SCHEMA, envelope=False, database="d", table="t", old_nulls="explicit")
    # The fold gives back the final table.
    folded = {r["id"]: (r["grp"], r["amount"]) for r in latest_by_key(changes, ["id"]).collect()}
    expected = {int(r["id"]): (r["grp"], None if r["amount"] is None else Decimal(r["amount"])) for r in live.values()}
    assert folded == expected
    # Signed sums over the changelog equal plain sums over the final table.
    sums = {r["grp"]: (r["live"], r["total"]) for r in retract_sum_grouped(changes, ["grp"], "amount").collect()}
    plain = {}
    for grp, amount in expected.values():
        n, total = plain.get(grp, (0, None))
        plain[grp] = (n + 1, total if amount is None else (amount if total is None else total + amount))
    assert sums == plain


def test_nested_and_iso_typing(spark):
    schema = StructType([
        StructField("tags", ArrayType(IntegerType())),
        StructField("attrs", MapType(StringType(), LongType())),
        StructField("inner", StructType([StructField("n", IntegerType()), StructField("s", StringType())])),
        StructField("at", TimestampNTZType()),
    ])
    msg = {"type": "INSERT", "database": "d", "table": "t", "data": [
        {"tags": ["1", "x", 3], "attrs": {"a": "5", "b": "y"}, "inner": {"n": " 7 ", "s": 8},
         "at": "2024-01-01T10:00"}]}
    df = spark.createDataFrame([(json.dumps(msg).encode(), 0, 0)], "value binary, partition int, offset bigint")
    r = decode_changes(df, schema, envelope=False, database="d", table="t", timestamp_format="ISO-8601").first()
    assert r["tags"] == [1, None, 3]
    assert r["attrs"] == {"a": 5, "b": None}
    assert (r["inner"]["n"], r["inner"]["s"]) == (7, "8")
    assert str(r["at"]) == "2024-01-01 10:00:00"
    sql_style = decode_changes(df, schema, envelope=False, database="d", table="t").first()
    assert sql_style["at"] is None
    assert decode_changes(df, schema, envelope=False, database="d", table="t").select(
        F.col("tags")).schema["tags"].dataType == ArrayType(IntegerType())


def test_default_before_image_rule_misses_null_to_value_changes(spark):
    messages = [{"type": "INSERT", "data": [{"id": "0", "grp": None, "amount": "1.00"}]},
                {"type": "UPDATE", "data": [{"id": "0", "grp": "a", "amount": "1.00"}],
                 "old": [{"grp": None}]}]
    rows = [(json.dumps({**m, "database": "d", "table": "t"}).encode(), 0, i) for i, m in enumerate(messages)]
    records = spark.createDataFrame(rows, "value binary, partition int, offset bigint")
    default = decode_changes(records, SCHEMA, envelope=False, database="d", table="t")
    assert [r["grp"] for r in default.where("_op = '-U'").collect()] == ["a"]
    explicit = decode_changes(records, SCHEMA, envelope=False, database="d", table="t", old_nulls="explicit")
    assert [r["grp"] for r in explicit.where("_op = '-U'").collect()] == [None]
