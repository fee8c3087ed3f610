"""Per-key sequences stay exact when one key holds a third of all rows, and spread it out."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tributary.operators.sequence import offset_bucket, previous_row, running_count


def _rows(n=3000, seed=7):
    # Made-up changelog positions: key "hot" gets about a third of all rows.
    rnd = random.Random(seed)
    rows = []
    for offset in range(n):
        key = "hot" if rnd.random() < 1 / 3 else f"k{rnd.randrange(200)}"
        rows.append((key, 0, offset, rnd.randrange(1000)))
    return rows


def test_hot_key_lag_and_running_count_are_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, kafka_partition int, kafka_offset bigint, v int")
    bucket = offset_bucket(span=64)
    order = F.col("kafka_offset")
    prev = previous_row(df, ["k"], order, bucket, F.struct("v"))
    together = previous_row(df, ["k"], order, None, F.struct("v"))
    assert sorted(map(str, together.collect())) == sorted(map(str, prev.collect()))
    counted = running_count(df, ["k"], order, bucket)

    last, seen, want_prev, want_count = {}, {}, {}, {}
    for k, _, offset, v in rows:
        want_prev[offset] = last.get(k)
        seen[k] = seen.get(k, 0) + 1
        want_count[offset] = seen[k]
        last[k] = v
    got_prev = {r["kafka_offset"]: (None if r["_prev"] is None else r["_prev"]["v"]) for r in prev.collect()}
    got_count = {r["kafka_offset"]: r["running_count"] for r in counted.collect()}
    assert got_prev == want_prev
    assert got_count == want_count

    # The hot key's rows are split over many (key, bucket) groups, none larger than a span.
    groups = df.where(F.col("k") == "hot").groupBy(bucket.alias("b")).count().collect()
    assert len(groups) >= 40 and max(r["count"] for r in groups) <= 64
