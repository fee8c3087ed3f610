"""Topic start positions and the changelog fan-out stream."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from tributary.sources.topic import start_position
from tributary.streaming.normalize import normalize_stream
from tributary.streaming.temporal import temporal_join_stream
from tributary.streaming.word_count import running_word_count_stream


def _recs(spark):
    rows = [("t", 0, o, datetime(2026, 3, 1, 0, o, tzinfo=timezone.utc)) for o in range(5)] + \
           [("t", 1, o, datetime(2026, 3, 1, 0, 0, tzinfo=timezone.utc)) for o in range(3)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")


def test_start_positions(spark):
    df = _recs(spark)
    assert start_position(df, "earliest").count() == 8
    assert start_position(df, "latest").count() == 0
    got = sorted((r["partition"], r["offset"]) for r in start_position(df, "group-offsets", offsets={("t", 0): 3})
                 .collect())
    assert got == [(0, 3), (0, 4), (1, 0), (1, 1), (1, 2)]
    start_ms = int(datetime(2026, 3, 1, 0, 2, tzinfo=timezone.utc).timestamp() * 1000)
    got = sorted((r["partition"], r["offset"]) for r in start_position(df, "timestamp", start_ms=start_ms).collect())
    assert got == [(0, 2), (0, 3), (0, 4)]


def test_changed_groups_reach_a_store_and_a_folder(spark, tmp_path):
    """Made-up changes in three steps, each read by a restarted stream; the store refuses lower sequence numbers."""
    import json
    import os
    import uuid

    from tributary.streaming.keyed_aggregate import send_changed_groups, write_all_groups

    sent, incoming = str(tmp_path / "sent"), str(tmp_path / "in")
    os.makedirs(sent)

    def writer(batch):
        with open(f"{sent}/{uuid.uuid4().hex}", "w") as f:
            json.dump([{**c, "row": {k: str(v) if k == "_total" else v for k, v in c["row"].items()}} for c in batch], f)

    steps = [[("+I", "a", 5), ("+I", "b", 7), ("+I", None, None)], [("-D", "a", 5), ("+I", "c", 1), ("-U", "b", 7), ("+U", "b", 9)],
             [("-D", "c", 1), ("+I", "a", 2), ("-D", None, None)]]
    expected = [{"b": "7", "a": "5", None: "None"}, {"b": "9", "c": "1", None: "None"}, {"b": "9", "a": "2"}]
    for step, want in zip(steps, expected):
        spark.createDataFrame(step, "_op string, k string, v int").selectExpr("_op", "k", "cast(v as decimal(10,0)) v").coalesce(1).write.mode("append").parquet(incoming)
        changes = spark.readStream.schema("_op string, k string, v decimal(10,0)").parquet(incoming)
        send_changed_groups(changes, ["k"], "v", writer, str(tmp_path / "c1")).awaitTermination()
        write_all_groups(changes, ["k"], "v", str(tmp_path / "all"), str(tmp_path / "c2")).awaitTermination()
        assert {r["k"]: str(r["_total"]) for r in spark.read.parquet(str(tmp_path / "all")).collect()} == want
        store = {}
        for name in sorted(os.listdir(sent)) * 2:  # batches in any order, and twice
            with open(f"{sent}/{name}") as f:
                for c in json.load(f):
                    if c["row"]["_sequence"] >= store.get(c["row"]["k"], c)["row"]["_sequence"]:
                        store[c["row"]["k"]] = c
        assert {k: c["row"]["_total"] for k, c in store.items() if c["op"] == "upsert"} == want


def _state_rows(stream, path):
    query = (stream.writeStream.format("parquet").option("path", f"{path}/out").option("checkpointLocation", f"{path}/ckpt")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)


def test_normalizer_keys_share_state_entries(spark, tmp_path):
    change = "id long, v string, _op string, kafka_partition int, kafka_offset long, row_index int"
    rows = [(i % 200, "ab"[i // 200 % 2], "+U", 0, i, 0) for i in range(600)] + [(7, None, "-D", 0, 700, 0), (8, "a", "+U", 0, 701, 0)]
    spark.createDataFrame(rows, change).write.parquet(f"{tmp_path}/in")
    stream = normalize_stream(spark.readStream.schema(change).parquet(f"{tmp_path}/in"), ["id"], ["id", "v"], buckets=8)
    assert _state_rows(stream, tmp_path) <= 8
    got = Counter(r["_op"] for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == {"+I": 200, "-U": 400, "+U": 400, "-D": 1}


def test_words_share_state_entries(spark, tmp_path):
    """Counts go on after a restart, for a frequent word, empty tokens, lines without tokens and a line id given twice."""
    shape = "line_id long, value string"
    steps = [[(i, f"hot,w{i % 50},,hot") for i in range(100)] + [(100, None), (101, ""), (102, ",,")],
             [(i, f"w{i % 50},hot") for i in range(200, 260)] + [(259, "hot")]]
    seen, want = Counter(), Counter()
    for step in steps:
        spark.createDataFrame(step[::-1], shape).write.mode("append").parquet(f"{tmp_path}/in")
        stream = running_word_count_stream(spark.readStream.schema(shape).parquet(f"{tmp_path}/in"), buckets=8)
        assert _state_rows(stream, tmp_path) <= 8
        for *_, word in sorted((i, n, w) for i, v in step if v is not None and v != ",," for n, w in enumerate(v.split(","))):
            seen[word] += 1
            want[word, seen[word]] += 1
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert Counter((r["word"], r["running_count"]) for r in rows) == want
    hot = sorted((r["line_id"], r["token_index"], r["running_count"]) for r in rows if r["word"] == "hot" and r["line_id"] < 259)
    assert [n for *_, n in hot] == list(range(1, len(hot) + 1))


def test_as_of_join_keys_share_state_entries(spark, tmp_path):
    at = lambda minute: datetime(2026, 3, 1, 0, minute, tzinfo=timezone.utc)
    facts = [(f"u{i}", at(m), i * 100 + m) for i in range(100) for m in (1, 5)]
    versions = [(f"u{i}", at(m), f"{i}-{m}") for i in range(100) for m in (3, 4)]
    for name, rows, shape in (("f", facts, "key string, at timestamp, n long"), ("v", versions, "key string, at timestamp, value string")):
        spark.createDataFrame(rows + [("end", at(59), rows[0][2])], shape).write.parquet(f"{tmp_path}/{name}")
    read = lambda name, shape: spark.readStream.schema(shape).parquet(f"{tmp_path}/{name}")
    joined = temporal_join_stream(read("f", "key string, at timestamp, n long"), read("v", "key string, at timestamp, value string"),
                                  "level", spread=2, buckets=4)
    assert _state_rows(joined, tmp_path) <= 8
    got = {(r["n"], r["level"]) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {(i * 100 + m, f"{i}-4" if m == 5 else None) for i in range(100) for m in (1, 5)}
