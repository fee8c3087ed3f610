"""Audits of streaming checkpoints that read the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.plans.changelogs import RECORDS
from tributary.session import configure, table_path
from tributary.sources.checkpoint_logs import checkpoint_offsets, consumer_lag
from tributary.sources.topic import read_topic_archive

LOGS = "offset_logs"

# Reference SQL (DuckDB, over views named offset_logs and binlog_records); tests compare with it.
_AUDIT_CTES = """
WITH split AS (
  SELECT checkpoint, batch_id, string_split(content, chr(10)) AS l0
  FROM offset_logs WHERE log = 'offsets'),
offsets AS (
  SELECT checkpoint, batch_id, CASE WHEN l0[len(l0)] = '' THEN l0[1:len(l0) - 1] ELSE l0 END AS l
  FROM split),
source_lines AS (
  SELECT checkpoint, batch_id, l, unnest(l[3:]) AS src FROM offsets WHERE len(l) >= 3),
checked AS (
  SELECT checkpoint, batch_id, l, src, try_cast(src AS JSON) AS j FROM source_lines),
valid_lines AS (
  SELECT checkpoint, batch_id, l, j,
         coalesce(json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0 AND list_bool_and(list_transform(json_keys(j),
           lambda k: json_type(j, '$."' || k || '"') = 'OBJECT' AND coalesce(list_bool_and(list_transform(
             json_keys(json_extract(j, '$."' || k || '"')),
             lambda p: regexp_matches(p, '^[0-9]+$')
                  AND json_type(json_extract(j, '$."' || k || '"'), '$."' || p || '"') IN ('UBIGINT', 'BIGINT'))), true))),
           false) AS ok
  FROM checked),
complete AS (
  SELECT checkpoint, batch_id FROM valid_lines
  GROUP BY checkpoint, batch_id, l
  HAVING bool_and(ok) AND any_value(l[1]) = 'v1' AND coalesce(json_type(try_cast(any_value(l[2]) AS JSON)) = 'OBJECT', false)),
usable AS (
  SELECT c.checkpoint, max(c.batch_id) AS batch_id FROM complete c
  JOIN (SELECT DISTINCT checkpoint, batch_id FROM offset_logs WHERE log = 'commits') m
    ON c.checkpoint = m.checkpoint AND c.batch_id = m.batch_id
  GROUP BY c.checkpoint),
positions AS (
  SELECT v.checkpoint, v.batch_id, unnest(json_keys(v.j)) AS topic, v.j
  FROM valid_lines v JOIN usable u ON v.checkpoint = u.checkpoint AND v.batch_id = u.batch_id),
per_partition AS (
  SELECT checkpoint, batch_id, topic, j, unnest(json_keys(json_extract(j, '$."' || topic || '"'))) AS p
  FROM positions),
audit AS (
  SELECT checkpoint, batch_id, topic, CAST(p AS INTEGER) AS partition,
         max(CAST(json_extract(j, '$."' || topic || '"."' || p || '"') AS BIGINT)) AS next_offset
  FROM per_partition
  GROUP BY ALL)"""

CHECKPOINT_OFFSET_AUDIT_SQL = _AUDIT_CTES + """
SELECT checkpoint, batch_id, topic, partition, next_offset FROM audit
"""

CONSUMER_LAG_SQL = _AUDIT_CTES + """
SELECT a.checkpoint, a.topic, a.partition, a.next_offset, e.end_offset, e.end_offset - a.next_offset AS lag
FROM audit a
LEFT JOIN (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM binlog_records GROUP BY ALL) e
  ON a.topic = e.topic AND a.partition = e."partition"
"""


def checkpoint_offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved topic, partition and offset positions of many checkpoints, as one table."""
    configure(spark)
    return checkpoint_offsets(spark.read.parquet(table_path(sf_dir, LOGS)))


def consumer_lag_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records left between each checkpoint's saved position and the end of its topic partition."""
    positions = checkpoint_offset_audit(spark, sf_dir)
    records = read_topic_archive(spark, table_path(sf_dir, RECORDS)).select("topic", "partition", "offset")
    return consumer_lag(positions, records)
