"""A table presented as its snapshot followed by its later changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.changelog import latest_by_key

SNAPSHOT_OFFSET = -1


def snapshot_as_changes(snapshot: DataFrame, columns: Sequence[str], like: DataFrame | None = None) -> DataFrame:
    """Snapshot rows as ``+I`` changes placed before every topic position.

    They carry ``kafka_partition`` NULL, ``kafka_offset`` -1 and ``row_index`` 0, which
    sort ahead of all log rows in change order.  Values are cast to the changelog's
    types when ``like`` is given.
    """
    types = {f.name: f.dataType for f in like.schema.fields} if like is not None else {}
    cols = [F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns]
    return snapshot.select(
        *cols,
        F.lit("+I").alias("_op"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(SNAPSHOT_OFFSET).cast("bigint").alias("kafka_offset"),
        F.lit(0).cast("int").alias("row_index"),
    )


def snapshot_then_log(snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union of the snapshot (as inserts) and the changelog, ordered by change position.

    ``changes`` must hold ``columns`` plus ``_op`` and the position columns.  A stream
    stages the snapshot as its first input; in batch the position columns order it.
    """
    return snapshot_as_changes(snapshot, columns, changes).unionByName(
        changes.select(*columns, "_op", "kafka_partition", "kafka_offset", "row_index"))


def chunk_starts(records: DataFrame, read_at: Sequence[datetime]) -> DataFrame:
    """``partition, starts``: for each chunk, the first offset that its reading does not cover any more.

    ``read_at[c]`` (UTC) is when chunk ``c`` was read.  The start is the lowest offset whose broker
    time is not before it; without one (NULL), all records came before.  Save these rows with
    the chunks: they say where the log takes over.
    """
    firsts = [F.min(F.when(F.col("timestamp") >= F.timestamp_millis(F.lit(int(t.replace(tzinfo=timezone.utc).timestamp() * 1000))), F.col("offset")))
              for t in read_at]
    return records.groupBy("partition").agg(F.array(*firsts).alias("starts"))


def snapshot_in_chunks(changes: DataFrame, starts: DataFrame, keys: Sequence[str], chunk: Column) -> DataFrame:
    """A changelog that begins in mid-stream: the table as each chunk was read, then the log from there on.

    ``chunk`` numbers the chunk that a row belongs to, from 0.  Changes before their chunk's
    start are folded into ``+I`` rows placed before the log; later ones follow unchanged, so
    nothing is missing and nothing comes twice.  Rows with a NULL key are left out.
    """
    keyed = changes.where(" and ".join(f"{k} is not null" for k in keys))
    small = F.broadcast(starts.withColumnRenamed("partition", "kafka_partition"))  # one row per topic partition
    start = F.element_at("starts", chunk.cast("int") + 1)
    placed = keyed.join(small, "kafka_partition", "left").withColumn("_covered", F.coalesce(F.col("kafka_offset") < start, F.lit(True)))
    columns = [c for c in changes.columns if c not in ("_op", "kafka_partition", "kafka_offset", "row_index")]
    covered = latest_by_key(placed.where("_covered").select(*changes.columns), keys)
    return snapshot_then_log(covered.select(*columns), placed.where("not _covered"), columns)
