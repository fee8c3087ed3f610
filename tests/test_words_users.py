"""Word jobs and user-store joins against plain-Python versions."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.conftest import records_of
from tributary.functions.text import split_tokens
from tributary.operators.joins import temporal_join
from tributary.plans import users, words

USER_SCHEMA = [("id", "bigint"), ("name", "string"), ("update_time", "timestamp")]


def _lines(spark, d):
    return [(r["line_id"], r["value"]) for r in spark.read.parquet(os.path.join(d, "word_lines.parquet")).collect()]


def test_split_tokens_edge_cases(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",), ("",), (None,), ("x, Y",)], "s string")
    got = [r[0] for r in df.select(split_tokens(F.col("s"))).collect()]
    assert got == [["a", "", "b"], [], [""], [], ["x", " Y"]]


def test_running_counts_match_plain(spark, odd_dir):
    expected = sorted(bf.running_counts(_lines(spark, odd_dir)))
    got = sorted(tuple(r) for r in words.word_count_running(spark, odd_dir).collect())
    assert got == expected


def test_running_counts_across_small_buckets(spark, odd_dir):
    expected = sorted(bf.running_counts(_lines(spark, odd_dir)))
    toks = words.tokens(words.read_lines(spark, odd_dir))
    got = sorted(tuple(r) for r in words.running_word_counts(toks, line_bucket=3).collect())
    assert got == expected


def test_running_count_fixture(spark):
    df = spark.createDataFrame([(1, "red,blue"), (2, "red,green")], "line_id bigint, value string")
    got = [tuple(r) for r in words.running_word_counts(words.tokens(df)).orderBy("line_id", "token_index").collect()]
    assert got == [(1, 0, "red", 1), (1, 1, "blue", 1), (2, 0, "red", 2), (2, 1, "green", 1)]


def test_top_words_match_plain(spark, odd_dir):
    counts = Counter(w for _, v in _lines(spark, odd_dir) for w in bf.split_tokens(v) if w != "")
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    expected = [(i + 1, w, n) for i, (w, n) in enumerate(best)]
    assert [tuple(r) for r in words.top_words(spark, odd_dir).orderBy("rank").collect()] == expected


def _inactivity_plain(lines_with_time, gap=60):
    per_word = {}
    for t, value in lines_with_time:
        for w in bf.split_tokens(value):
            per_word.setdefault(w, Counter())[t] += 1
    out = []
    for w, times in per_word.items():
        ts = sorted(times)
        total = 0
        for i, t in enumerate(ts):
            total += times[t]
            nxt = ts[i + 1] if i + 1 < len(ts) else None
            if nxt is None or (nxt - t) > timedelta(seconds=gap):
                out.append((w, total, t + timedelta(seconds=gap)))
    return sorted(out)


def test_inactivity_counts_match_plain(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "word_lines.parquet")).collect()
    expected = _inactivity_plain([(r["sent_at"], r["value"]) for r in rows])
    for bucket in (None, 60_000):
        toks = words.tokens(words.read_lines(spark, odd_dir))
        df = words.inactivity_counts(toks) if bucket is None else words.inactivity_counts(toks, time_bucket_ms=bucket)
        assert sorted(tuple(r) for r in df.collect()) == expected


def test_inactivity_fixture(spark):
    from datetime import datetime, timezone

    def at(s):
        return datetime.fromtimestamp(s, tz=timezone.utc)

    lines = [(1, at(1000), "a"), (2, at(1030), "a"), (3, at(1300), "a"), (4, at(1000), "b"), (5, at(1060), "b")]
    df = spark.createDataFrame(lines, "line_id bigint, sent_at timestamp, value string")
    got = sorted((r["word"], r["count"]) for r in words.inactivity_counts(words.tokens(df)).collect())
    assert got == [("a", 2), ("a", 3), ("b", 2)]


def test_inactivity_counts_shuffle_spans_twice(spark, odd_dir):
    """Besides the spans, only the small rows per word and time bucket are shuffled."""
    plan = words.word_inactivity_counts(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") <= 5


def test_inactivity_counts_of_odd_lines(spark):
    """Gaps of just 60 seconds, at and across full minutes, empty tokens, a line given twice, and a line without a time."""
    from datetime import datetime

    seconds = [0, 59.999, 60, 119.999, 180, 240.001, 240.001, 300.001, 360.002, -30, -90.001]
    lines = [(i, datetime(2026, 3, 1) + timedelta(seconds=s), v)
             for i, s in enumerate(seconds) for v in ("hot,,hot", f"w{i % 3}", ",,", "", None)]
    lines += lines[:5]
    expected = _inactivity_plain([(t, v) for _, t, v in lines])
    shape = "line_id bigint, sent_at timestamp, value string"
    toks = words.tokens(spark.createDataFrame(lines, shape))
    for bucket in (1000, 90_000, 3_600_000):
        assert sorted(tuple(r) for r in words.inactivity_counts(toks, time_bucket_ms=bucket).collect()) == expected

    without_time = words.tokens(spark.createDataFrame([(100, None, "hot")], shape))
    got = [tuple(r) for r in words.inactivity_counts(toks.unionByName(without_time)).where("word = 'hot'").collect()]
    assert Counter(got) == Counter([(w, n + 1, at) for w, n, at in expected if w == "hot"] + [("hot", None, None)])


def test_temporal_join_fixture(spark):
    versions = spark.createDataFrame([("k", 10, "A"), ("k", 20, None), ("k", 30, "C")], "rowkey string, t bigint, v string")
    # A NULL version value means the version clears the column.
    versions = versions.withColumn("v", F.coalesce("v", F.lit("\u0000")))
    facts = spark.createDataFrame([(1, "k", 5), (2, "k", 10), (3, "k", 25), (4, "k", 30)], "n int, k string, t bigint")
    out = temporal_join(facts, F.col("k"), F.col("t"), versions, "rowkey", "t", ["v"], bucket_ms=7)
    got = {r["n"]: (None if r["v"] in (None, "\u0000") else r["v"]) for r in out.collect()}
    assert got == {1: None, 2: "A", 3: None, 4: "C"}


def test_temporal_enrich_matches_plain(spark, odd_dir):
    facts = bf.decode_topic(records_of(spark, odd_dir, "crm-binlog"), "crm-binlog", False, "crm", "user_info",
                            USER_SCHEMA)
    cells = [r.asDict() for r in spark.read.parquet(os.path.join(odd_dir, "user_cells.parquet"))
             .where("family = 'info'").collect()]
    from datetime import timezone

    expected = []
    for f in facts:
        key = None if f["id"] is None else str(f["id"])
        t = None if f["update_time"] is None else int(f["update_time"].replace(tzinfo=timezone.utc).timestamp() * 1000)
        best = {}
        matched = None
        if key is not None and t is not None:
            for c in cells:
                if c["rowkey"] == key and c["version"] <= t:
                    matched = key
                    q = c["qualifier"]
                    if q not in best or c["version"] > best[q][0]:
                        best[q] = (c["version"], c["value"])
        expected.append((matched, f["id"], best.get("user_sex", (0, None))[1], best.get("user_age", (0, None))[1],
                         f["name"], f["_op"], f["kafka_partition"], f["kafka_offset"], f["row_index"]))
    got = [tuple(r) for r in users.user_changes_temporal_enrich(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_name_history_matches_plain(spark, odd_dir):
    facts = bf.decode_topic(records_of(spark, odd_dir, "crm-binlog"), "crm-binlog", False, "crm", "user_info",
                            USER_SCHEMA)
    per_id = {}
    for r in sorted(facts, key=bf.change_key):
        if r["id"] is not None:
            per_id.setdefault(r["id"], []).append(r)
    expected = []
    for uid, rows in per_id.items():
        versions, current = [], None
        for r in rows:
            if r["_op"] in ("+I", "+U"):
                if current is not None and (current["name"], current["valid_from"]) == (r["name"], r["update_time"]):
                    continue
                if current is not None:
                    current["valid_to"] = r["update_time"]
                current = {"name": r["name"], "valid_from": r["update_time"], "valid_to": None, "deleted": False}
                versions.append(current)
            elif r["_op"] == "-D" and current is not None:
                current["valid_to"] = r["update_time"]
                current["deleted"] = True
                current = None
        for i, v in enumerate(versions):
            expected.append((uid, i + 1, v["name"], v["valid_from"], v["valid_to"], v["deleted"]))
    for span in (1 << 20, 2):
        got = [tuple(r) for r in users.name_history(users.user_changes(spark, odd_dir), bucket_span=span).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_wide_column_scan_newest_values(spark):
    cells = spark.createDataFrame([
        ("1", "info", "user_sex", "M", 1), ("1", "info", "user_sex", "F", 2), ("1", "info", "user_sex", "F", 2),
        ("2", "ext", "vip_level", "3", 5), ("3", "info", "other", "x", 1)],
        "rowkey string, family string, qualifier string, value string, version bigint")
    from tributary.sources.wide_column import wide_column_scan

    got = {r["rowkey"]: r for r in wide_column_scan(cells, {"info": ("user_id", "user_sex"),
                                                            "ext": ("vip_level",)}).collect()}
    assert got["1"]["info"]["user_sex"] == "F" and got["1"]["ext"] is None
    assert got["2"]["info"] is None and got["2"]["ext"]["vip_level"] == "3"
    assert got["3"]["info"] is None and got["3"]["ext"] is None
