"""Saved source positions read out of streaming checkpoints.

A streaming checkpoint keeps one ``offsets/<batch>`` file per micro-batch (``v1``, a
metadata JSON line, then one JSON line per source mapping topic to
``{partition: next_offset}``) and one ``commits/<batch>`` file per finished batch.
Given these files as rows ``(checkpoint, log, batch_id, content)`` — from
``spark.read.text(..., wholetext=True)`` over many checkpoints, or an export — the
audit finds each checkpoint's newest usable batch and explodes its positions.
Everything is one pass of grouped aggregates and a join; no file is read on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.json_types import kind
from tributary.operators.projections import keep_rows

_INTEGRAL_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def read_checkpoint_logs(spark: SparkSession, checkpoint_glob: str) -> DataFrame:
    """Rows ``(checkpoint, log, batch_id, content)`` from checkpoint folders matching a glob."""
    files = spark.read.option("wholetext", True).text(f"{checkpoint_glob}/{{offsets,commits}}/[0-9]*") \
        .withColumn("_path", F.input_file_name())
    parts = F.regexp_extract("_path", r"^(.*)/(offsets|commits)/([0-9]+)$", 0)
    return files.where(parts != "").select(
        F.regexp_extract("_path", r"^(.*)/(offsets|commits)/([0-9]+)$", 1).alias("checkpoint"),
        F.regexp_extract("_path", r"^(.*)/(offsets|commits)/([0-9]+)$", 2).alias("log"),
        F.regexp_extract("_path", r"^(.*)/(offsets|commits)/([0-9]+)$", 3).cast("bigint").alias("batch_id"),
        F.col("value").alias("content"))


def _source_lines(content: F.Column) -> F.Column:
    lines = F.split(content, "\n", -1)
    # A final newline leaves one empty trailing element, which is not a line.
    return F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)


def _valid_position_line(line: F.Column) -> F.Column:
    v = F.try_parse_json(line)
    m = F.try_variant_get(v, "$", "map<string,map<string,variant>>")
    return (F.coalesce(kind(v).startswith("OBJECT"), F.lit(False)) & m.isNotNull() & (F.size(m) > 0)
            & F.forall(F.map_values(m), lambda inner: inner.isNotNull() & F.forall(
                F.map_entries(inner),
                lambda e: e["key"].rlike("^[0-9]+$") & F.coalesce(kind(e["value"]).rlike(_INTEGRAL_KIND),
                                                                 F.lit(False)))))


def checkpoint_offsets(logs: DataFrame) -> DataFrame:
    """Per checkpoint, the positions of its newest batch that is committed and complete.

    An offsets file is complete when its first line is exactly ``v1``, its second a
    JSON object, and it has at least one further line, each a JSON object of topic to
    partition to integer offset.  Output: ``checkpoint, batch_id, topic, partition,
    next_offset``.
    """
    offsets = logs.where(F.col("log") == "offsets").withColumn("_lines", _source_lines(F.col("content")))
    meta_ok = F.coalesce(kind(F.try_parse_json(F.element_at("_lines", 2))).startswith("OBJECT"), F.lit(False))
    sources = F.slice("_lines", 3, F.greatest(F.size("_lines") - 2, F.lit(0)))
    complete = keep_rows(offsets, (F.size("_lines") >= 3) & (F.element_at("_lines", 1) == "v1") & meta_ok
                         & F.forall(sources, _valid_position_line)) \
        .select("checkpoint", "batch_id", sources.alias("_sources"))
    commits = logs.where(F.col("log") == "commits").select("checkpoint", "batch_id").distinct()
    usable = complete.join(commits, ["checkpoint", "batch_id"], "inner")
    newest = usable.groupBy("checkpoint").agg(F.max_by(F.struct("batch_id", "_sources"), "batch_id").alias("_b"))
    per_line = newest.select("checkpoint", F.col("_b.batch_id").alias("batch_id"),
                             F.explode("_b._sources").alias("_line"))
    per_topic = per_line.select("checkpoint", "batch_id", F.explode(
        F.try_variant_get(F.try_parse_json("_line"), "$", "map<string,map<string,bigint>>")).alias("topic", "_p"))
    rows = per_topic.select("checkpoint", "batch_id", "topic",
                            F.explode("_p").alias("partition", "next_offset"))
    return rows.groupBy("checkpoint", "batch_id", "topic", F.col("partition").cast("int").alias("partition")) \
               .agg(F.max("next_offset").cast("bigint").alias("next_offset"))


def topic_end_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: the greatest offset plus one (a partial aggregate)."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).cast("bigint").alias("end_offset"))


def consumer_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Saved positions joined to the topic's end offsets; lag is end minus saved position.

    The end-offset side has one row per topic partition, a size bounded by the number
    of partitions, so it is broadcast.
    """
    ends = topic_end_offsets(records)
    joined = positions.join(F.broadcast(ends), ["topic", "partition"], "left")
    return joined.select("checkpoint", "topic", "partition", "next_offset", "end_offset",
                         (F.col("end_offset") - F.col("next_offset")).alias("lag"))
