"""Reports over raw topic records: redeliveries, envelope checks, volumes, latency, lateness.

These read every record once per (topic, partition, offset) and look at the change
message without typing its rows: on the enveloped topic the message is the
envelope's ``message`` text, elsewhere the record value itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.json_types import json_number, kind
from tributary.operators.decode import value_text
from tributary.operators.projections import keep_rows
from tributary.operators.sequence import offset_bucket, running_max_before, top_k_per_group
from tributary.plans.changelogs import all_table_changes, topic_records
from tributary.session import configure
from tributary.tables import ENVELOPED_TOPIC

WATERMARK_DELAY_MS = 5000

# Reference SQL (DuckDB, over a view named binlog_records) for the record reports; tests
# compare the jobs with it.  MESSAGES_SQL keeps one record per position and exposes the
# change message (the envelope's message on the enveloped topic) when it is a JSON object.
MESSAGES_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value,
         try_cast(try(decode(value)) AS JSON) AS top
  FROM binlog_records),
msgs AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN topic = 'oms-binlog' THEN
                CASE WHEN json_type(top, '$.message') = 'VARCHAR'
                     THEN try_cast(json_extract_string(top, '$.message') AS JSON) END
              ELSE top END AS m
  FROM recs WHERE json_type(top) = 'OBJECT'),
messages AS (
  SELECT topic, "partition", "offset", "timestamp", m,
         CASE json_type(m, '$.database') WHEN 'VARCHAR' THEN json_extract_string(m, '$.database')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(m, '$.database') AS VARCHAR) END AS database,
         CASE json_type(m, '$.table') WHEN 'VARCHAR' THEN json_extract_string(m, '$.table')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(m, '$.table') AS VARCHAR) END AS "table",
         CASE json_type(m, '$.type') WHEN 'VARCHAR' THEN json_extract_string(m, '$.type')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(m, '$.type') AS VARCHAR) END AS type,
         CASE WHEN json_type(m, '$.es') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(m, '$.es') AS BIGINT) END AS es
  FROM msgs WHERE json_type(m) = 'OBJECT')
"""

CHANGE_VOLUME_BY_HOUR_SQL = MESSAGES_SQL + """
SELECT topic, database, "table", type, to_timestamp(es // 3600000 * 3600) AS hour, count(*) AS messages,
       sum(CASE WHEN json_type(m, '$.data') = 'ARRAY' THEN json_array_length(m, '$.data') ELSE 0 END) AS rows
FROM messages
GROUP BY ALL
"""

SCHEMA_CHANGE_LOG_SQL = MESSAGES_SQL + """
SELECT topic, "partition" AS partition, "offset" AS offset, database, "table", type,
       CASE json_type(m, '$.sql') WHEN 'VARCHAR' THEN json_extract_string(m, '$.sql')
            WHEN 'NULL' THEN NULL ELSE CAST(json_extract(m, '$.sql') AS VARCHAR) END AS sql,
       to_timestamp(es / 1000) AS es_time,
       CASE WHEN json_type(m, '$.isDdl') = 'BOOLEAN' THEN CAST(json_extract(m, '$.isDdl') AS BOOLEAN) END AS is_ddl
FROM messages
WHERE json_type(m, '$.type') = 'VARCHAR' AND type IN ('CREATE', 'ALTER')
"""

LATE_CHANGE_REPORT_SQL = MESSAGES_SQL + """, scored AS (
  SELECT topic, database, "table", es,
         max(es) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM messages WHERE es IS NOT NULL)
SELECT topic, database, "table", count(*) AS messages, count(*) FILTER (WHERE es < wm) AS late,
       max(wm - es) FILTER (WHERE es < wm) AS max_lateness_ms
FROM scored
GROUP BY ALL
"""

REDELIVERY_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM binlog_records WHERE value IS NOT NULL),
g AS (
  SELECT topic, "partition", value, min("offset") AS first_offset, count(*) AS copies
  FROM r GROUP BY ALL HAVING count(*) > 1)
SELECT r.topic, r."partition" AS partition, r."offset" AS offset, g.first_offset, g.copies
FROM r JOIN g ON r.topic = g.topic AND r."partition" = g."partition" AND r.value = g.value
WHERE r."offset" > g.first_offset
"""

ENVELOPES_SQL = """
WITH recs AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", try_cast(try(decode(value)) AS JSON) AS top
  FROM binlog_records WHERE topic = 'oms-binlog'),
envelopes AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, top,
         CASE json_type(top, '$.batch_id') WHEN 'VARCHAR' THEN json_extract_string(top, '$.batch_id')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(top, '$.batch_id') AS VARCHAR) END AS batch_id,
         CASE json_type(top, '$.time') WHEN 'VARCHAR' THEN json_extract_string(top, '$.time')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(top, '$.time') AS VARCHAR) END AS time,
         CASE json_type(top, '$.message') WHEN 'VARCHAR' THEN json_extract_string(top, '$.message')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(top, '$.message') AS VARCHAR) END AS message,
         CASE json_type(top, '$.md5') WHEN 'VARCHAR' THEN json_extract_string(top, '$.md5')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(top, '$.md5') AS VARCHAR) END AS md5,
         CASE WHEN json_type(top, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(top, '$.timestamp') AS BIGINT)
              WHEN json_type(top, '$.timestamp') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(top, '$.timestamp'), '^\\s*[+-]?[0-9]+\\s*$')
                THEN TRY_CAST(trim(json_extract_string(top, '$.timestamp')) AS BIGINT) END AS timestamp
  FROM recs WHERE json_type(top) = 'OBJECT')
"""

JSON_SOURCE_ENVELOPES_SQL = ENVELOPES_SQL + """
SELECT kafka_partition, kafka_offset, batch_id, time, message, md5, timestamp FROM envelopes
"""

ENVELOPE_MD5_CHECK_SQL = ENVELOPES_SQL + """
SELECT kafka_partition, kafka_offset, batch_id, md5, md5(message) AS computed_md5
FROM envelopes
WHERE json_type(top, '$.message') = 'VARCHAR' AND json_type(top, '$.md5') = 'VARCHAR'
  AND lower(md5) <> md5(message)
"""


def with_messages(records: DataFrame, enveloped_topic: str = ENVELOPED_TOPIC) -> DataFrame:
    """Records whose change message is a JSON object, with ``_msg`` the parsed message."""
    parsed = F.try_parse_json(value_text(records))
    inner = F.try_parse_json(F.try_variant_get(parsed, "$.message", "string"))
    msg = F.when(F.col("topic") == enveloped_topic, inner).otherwise(parsed)
    out = records.withColumn("_msg", msg)
    return keep_rows(out, F.coalesce(kind(F.col("_msg")).startswith("OBJECT"), F.lit(False)))


def _field(name: str, spark_type: str = "string") -> Column:
    return F.try_variant_get(F.col("_msg"), f"$.{name}", spark_type)


def _numeric_es() -> Column:
    return json_number(F.try_variant_get(F.col("_msg"), "$.es", "variant"))


def _string_field(name: str) -> Column:
    v = F.try_variant_get(F.col("_msg"), f"$.{name}", "variant")
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string")) \
            .when(~F.is_variant_null(v), F.to_json(v))


def redelivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records whose value repeats, byte for byte, one at a lower offset of the same topic partition.

    Values are compared by SHA-256 digest, so only 32 bytes per record cross the
    network.  Per (topic, partition, digest) a partial aggregate yields the first
    offset and the number of copies; records are then matched to it (adaptive
    execution splits a hot digest group across tasks).
    """
    records = topic_records(spark, sf_dir).where(F.col("value").isNotNull())
    digests = records.select("topic", "partition", "offset", F.sha2(F.col("value"), 256).alias("_d"))
    groups = digests.groupBy("topic", "partition", "_d").agg(
        F.min("offset").alias("first_offset"), F.count("*").cast("bigint").alias("copies")) \
        .where(F.col("copies") > 1)
    joined = digests.join(groups, ["topic", "partition", "_d"], "inner")
    return joined.where(F.col("offset") > F.col("first_offset")).select(
        "topic", "partition", "offset", "first_offset", "copies")


def envelope_md5_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Envelopes whose md5 field is not the MD5 of their message text."""
    records = topic_records(spark, sf_dir, ENVELOPED_TOPIC)
    env = records.withColumn("_env", F.try_parse_json(value_text(records)))
    msg_v = F.try_variant_get(F.col("_env"), "$.message", "variant")
    md5_v = F.try_variant_get(F.col("_env"), "$.md5", "variant")
    batch_v = F.try_variant_get(F.col("_env"), "$.batch_id", "variant")
    rows = keep_rows(env, (kind(msg_v) == "STRING") & (kind(md5_v) == "STRING")).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.when(kind(batch_v) == "STRING", F.try_variant_get(batch_v, "$", "string"))
         .when(~F.is_variant_null(batch_v), F.to_json(batch_v)).alias("batch_id"),
        F.try_variant_get(md5_v, "$", "string").alias("md5"),
        F.md5(F.encode(F.try_variant_get(msg_v, "$", "string"), "UTF-8")).alias("computed_md5"))
    return keep_rows(rows, F.lower(F.col("md5")) != F.col("computed_md5"))


def change_volume_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages and changed rows per topic, source table, change type and commit hour."""
    msgs = with_messages(topic_records(spark, sf_dir))
    data = F.try_variant_get(F.col("_msg"), "$.data", "array<variant>")
    rows = msgs.select(
        "topic", _string_field("database").alias("database"), _string_field("table").alias("table"),
        _string_field("type").alias("type"),
        F.date_trunc("hour", F.timestamp_millis(_numeric_es())).alias("hour"),
        F.coalesce(F.size(data), F.lit(0)).alias("_rows"))
    rows = rows.withColumn("_rows", F.when(F.col("_rows") < 0, 0).otherwise(F.col("_rows")))
    return rows.groupBy("topic", "database", "table", "type", "hour").agg(
        F.count("*").cast("bigint").alias("messages"), F.sum("_rows").cast("bigint").alias("rows"))


def capture_latency_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of broker time minus commit time, per source table.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the count), so a table with billions of messages still fits.
    """
    msgs = with_messages(topic_records(spark, sf_dir))
    es = _numeric_es()
    rows = msgs.select(F.concat(_string_field("database"), F.lit("."), _string_field("table")).alias("db_table"),
                       (F.unix_millis("timestamp") - es).alias("latency_ms"),
                       _string_field("table").alias("_t"), es.alias("_es"))
    rows = keep_rows(rows, F.col("_es").isNotNull() & F.col("_t").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("db_table").agg(F.count("*").cast("bigint").alias("messages"), q.alias("_q"))
    return agg.select("db_table", "messages", *[F.col("_q")[i].cast("bigint").alias(n)
                                                 for i, n in enumerate(("p50_ms", "p95_ms", "p99_ms"))])


def late_change_report(spark: SparkSession, sf_dir: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per topic and source table, messages that arrive behind the event-time watermark.

    Within a topic partition, in offset order, the watermark before a message is the
    greatest earlier commit time less the delay; the running maximum is computed in
    offset buckets so one busy partition is spread over many tasks.
    """
    msgs = with_messages(topic_records(spark, sf_dir))
    rows = msgs.select("topic", "partition", "offset", _string_field("database").alias("database"),
                       _string_field("table").alias("table"), _numeric_es().alias("es"))
    rows = keep_rows(rows, F.col("es").isNotNull())
    rows = running_max_before(rows, ["topic", "partition"], F.col("offset"),
                              offset_bucket("partition", "offset"), F.col("es"), name="_prior")
    wm = F.col("_prior") - F.lit(delay_ms)
    late = F.col("_prior").isNotNull() & (F.col("es") < wm)
    return rows.groupBy("topic", "database", "table").agg(
        F.count("*").cast("bigint").alias("messages"),
        F.sum(late.cast("int")).cast("bigint").alias("late"),
        F.max(F.when(late, wm - F.col("es"))).cast("bigint").alias("max_lateness_ms"))


def schema_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schema-change messages (CREATE and ALTER) for review by table owners."""
    msgs = with_messages(topic_records(spark, sf_dir))
    rows = keep_rows(msgs, _field("type").isin("CREATE", "ALTER") & (kind(F.try_variant_get(
        F.col("_msg"), "$.type", "variant")) == "STRING"))
    return rows.select("topic", "partition", "offset", _string_field("database").alias("database"),
                       _string_field("table").alias("table"), _field("type").alias("type"),
                       _string_field("sql").alias("sql"),
                       F.timestamp_millis(_numeric_es()).alias("es_time"),
                       F.try_variant_get(F.col("_msg"), "$.isDdl", "boolean").alias("is_ddl"))


def json_source_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The enveloped topic read as plain JSON records with declared fields.

    A NULL or non-object value gives no row; a missing field, or one whose JSON value
    does not fit its type, is NULL.
    """
    from tributary.sources.json_records import json_source

    records = topic_records(spark, sf_dir, ENVELOPED_TOPIC)
    schema = "batch_id string, time string, message string, md5 string, timestamp bigint"
    rows = json_source(records, schema)
    return rows.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                       "batch_id", "time", "message", "md5", "timestamp")


def changelog_fanout_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changelog row counts per source table and change kind, all five tables decoded."""
    changes = all_table_changes(spark, sf_dir, metadata=())
    return changes.groupBy("database", "table", "_op").agg(F.count("*").cast("bigint").alias("rows"))


def hot_keys_top10(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Per source table, the ``k`` primary keys with the most inserts, after-images and deletes."""
    changes = all_table_changes(spark, sf_dir, metadata=())
    counted = changes.where(F.col("_op").isin("+I", "+U", "-D") & F.col("key_text").isNotNull()) \
        .groupBy(F.concat_ws(".", "database", "table").alias("db_table"), "key_text") \
        .agg(F.count("*").cast("bigint").alias("changes"))
    ranked = top_k_per_group(counted, ["db_table"], [F.col("changes").desc(), F.col("key_text").asc()], k,
                             spread_key=F.xxhash64("key_text"))
    return ranked.select("db_table", "rank", "key_text", "changes")


def distinct_changed_keys_approx(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct primary keys changed per source table and commit day (HyperLogLog++)."""
    configure(spark)
    changes = all_table_changes(spark, sf_dir, metadata=("es",))
    rows = changes.where(F.col("_op").isin("+I", "+U", "-D") & F.col("key_text").isNotNull())
    return rows.groupBy(F.concat_ws(".", "database", "table").alias("db_table"),
                        F.to_date(F.timestamp_millis("es")).alias("day")) \
        .agg(F.approx_count_distinct("key_text", rsd).cast("bigint").alias("keys_approx"))
