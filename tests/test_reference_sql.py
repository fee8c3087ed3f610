"""Jobs compared with their reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from datetime import timezone

import duckdb
import pytest

from tributary.plans import offsets, users, words

CASES = [
    ("word_count_running", words.word_count_running, words.RUNNING_WORD_COUNT_SQL),
    ("top_words", words.top_words, words.TOP_WORDS_SQL),
    ("word_view_query", words.word_view_query, words.WORD_VIEW_SQL),
    ("word_inactivity_counts", words.word_inactivity_counts, words.WORD_INACTIVITY_SQL),
    ("wide_column_user_scan", users.wide_column_user_scan, users.WIDE_COLUMN_SCAN_SQL),
]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if getattr(v, "tzinfo", None) is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("word_lines", "user_cells"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return [tuple(_norm(x) for x in row) for row in con.sql(sql).fetchall()]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_job_matches_reference_sql(spark, odd_dir, small_dir, which, name, job, sql):
    folder = odd_dir if which == "odd" else small_dir
    got = [tuple(_norm(x) for x in r) for r in job(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(_duck(folder, sql), key=repr)


def _duck_records(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(folder, "binlog_records.parquet")
    con.execute(f"CREATE VIEW binlog_records AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(x) for x in row) for row in con.sql(sql).fetchall()]


OFFSET_CASES = [
    ("checkpoint_offset_audit", offsets.checkpoint_offset_audit, offsets.CHECKPOINT_OFFSET_AUDIT_SQL),
    ("consumer_lag_by_partition", offsets.consumer_lag_by_partition, offsets.CONSUMER_LAG_SQL),
]


@pytest.mark.parametrize("name,job,sql", OFFSET_CASES, ids=[c[0] for c in OFFSET_CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_offset_audit_matches_reference_sql(spark, odd_dir, small_dir, which, name, job, sql):
    folder = odd_dir if which == "odd" else small_dir
    con = duckdb.connect()
    for table in ("offset_logs", "binlog_records"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table + '.parquet')}')")
    want = [tuple(row) for row in con.sql(sql).fetchall()]
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
