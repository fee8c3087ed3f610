"""Encoding changelogs back into plain change messages, and exporting maps with NULL keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_MODES = ("FAIL", "DROP", "LITERAL")


def changelog_encode(changes: DataFrame, columns: Sequence[str], timestamp_format: str = "SQL") -> DataFrame:
    """One plain change message per changelog row, as JSON text in column ``value``.

    The message holds ``data`` (a one-element array with every column, NULLs written
    as null) and ``type``: ``INSERT`` for ``+I``/``+U`` and ``DELETE`` for ``-U``/``-D``.
    No envelope is written.  Timestamps are ``yyyy-MM-dd HH:mm:ss`` (SQL) or ISO-8601
    text; decimals are exact JSON numbers.  The position columns are kept.
    """
    if timestamp_format == "SQL":
        ts_fmt = "yyyy-MM-dd HH:mm:ss"
    elif timestamp_format == "ISO-8601":
        ts_fmt = "yyyy-MM-dd'T'HH:mm:ss"
    else:
        raise ValueError("timestamp_format must be 'SQL' or 'ISO-8601'")
    type_col = F.when(F.col("_op").isin("+I", "+U"), F.lit("INSERT")).otherwise(F.lit("DELETE"))
    message = F.struct(F.array(F.struct(*[F.col(c) for c in columns])).alias("data"), type_col.alias("type"))
    value = F.to_json(message, {"ignoreNullFields": "false", "timestampNTZFormat": ts_fmt,
                                "timestampFormat": ts_fmt + "XXX"})
    keep = [c for c in ("kafka_partition", "kafka_offset", "row_index", "_op") if c in changes.columns]
    return changes.select(*keep, value.alias("value"))


def to_topic_records(messages: DataFrame, topic: str, key: Column | None = None) -> DataFrame:
    """Shape encoded messages as topic records: binary key and value, topic, partition and offset.

    A message keeps the partition of the change it came from.  Offsets leave room for all
    rows of one source message, so they are unique and keep the order of the changes.
    """
    after = F.when(F.col("_op") == "-U", 0).otherwise(1)
    return messages.select(
        (key.cast("string").cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"),
        F.coalesce("kafka_partition", F.lit(0)).alias("partition"),
        (F.col("kafka_offset") * (1 << 21) + F.col("row_index") * 2 + after).alias("offset"))


def encode_null_map_keys(entries: Column, mode: str = "FAIL", literal: str = "null") -> Column:
    """A map built from an array of ``struct(key, value)`` entries whose keys may be NULL.

    Spark maps cannot hold a NULL key, so the export decides first: ``FAIL`` raises an
    error naming the problem, ``DROP`` leaves those entries out, ``LITERAL`` writes the
    key as ``literal`` (of entries that then share a key, the last one counts).
    """
    mode = mode.upper()
    if mode not in NULL_KEY_MODES:
        raise ValueError(f"mode must be one of {NULL_KEY_MODES}")
    if mode == "DROP":
        return F.map_from_entries(F.filter(entries, lambda e: e["key"].isNotNull()))
    if mode == "LITERAL":
        named = F.transform(entries, lambda e: F.struct(
            F.coalesce(e["key"].cast("string"), F.lit(literal)).alias("key"), e["value"].alias("value")))
        later = lambda e, i: F.exists(F.slice(named, i + 2, F.size(named)), lambda x: x["key"] == e["key"])
        return F.map_from_entries(F.filter(named, lambda e, i: ~later(e, i)))
    has_null = F.exists(entries, lambda e: e["key"].isNull())
    return F.when(has_null, F.raise_error(F.lit("map key is NULL; choose DROP or LITERAL for NULL keys"))) \
            .otherwise(F.map_from_entries(entries))
