"""Retracting sums of a changelog stream, kept in step in a keyed store or a folder.

Spark's streaming state holds the signed sums per group, so they survive a restart and
each change counts once.  After every micro-batch the changed groups go on:

* to a store with keys, as upserts and deletes that carry the micro-batch's number
  (:func:`send_changed_groups`);
* or, where groups are few, to a folder that always holds the whole result
  (:func:`write_all_groups`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.changelog import signed_aggregates
from tributary.sinks.keyed import Writer, upsert_sink

SEQUENCE = "_sequence"


def retracting_sums(changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Streaming signed count and sums per group."""
    live, total, live_values = signed_aggregates(value)
    return changes.groupBy(*keys).agg(live, total, live_values)


def keyed_commands(batch: DataFrame) -> DataFrame:
    """Changed groups marked for a keyed store: emptied ones are deletes, all others upserts."""
    return batch.withColumn("_op", F.when(F.col("_live") == 0, "-D").otherwise("+U"))


def _start(sums: DataFrame, mode: str, sink, checkpoint: str, trigger_seconds: float | None):
    writer = sums.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)
    return writer.start()


def send_changed_groups(changes: DataFrame, keys: Sequence[str], value: str, writer: Writer, checkpoint: str,
                        trigger_seconds: float | None = None):
    """Start a stream that sends each micro-batch's changed groups to a keyed store.

    Rows carry ``_sequence``, the number of the micro-batch.  A store that keeps it, for deleted
    keys too, and refuses lower numbers is right even if batches come twice or late.
    Without ``trigger_seconds`` the stream stops when it has read what there is.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_sink(keyed_commands(batch).withColumn(SEQUENCE, F.lit(batch_id).cast("long")), keys, writer)

    return _start(retracting_sums(changes, keys, value), "update", sink, checkpoint, trigger_seconds)


def write_all_groups(changes: DataFrame, keys: Sequence[str], value: str, path: str, checkpoint: str,
                     trigger_seconds: float | None = None):
    """Start a stream that writes all live groups to ``path`` after each micro-batch; for results of few groups."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("_live") != 0).coalesce(1).write.mode("overwrite").parquet(path)

    return _start(retracting_sums(changes, keys, value), "complete", sink, checkpoint, trigger_seconds)


def open_value_rows(sums: DataFrame, keys: Sequence[str], count_name: str, sum_name: str,
                    sum_type: str) -> DataFrame:
    """Present stored sums as the report: NULL sum when only NULL values are live."""
    return sums.select(*keys, F.col("_live").cast("bigint").alias(count_name),
                       F.when(F.col("_live_values") != 0, F.col("_total")).cast(sum_type).alias(sum_name))
