"""Decode every topic record once and write one typed changelog per captured table.

A checkpointed stream reads the topics; each micro-batch is cached once, decoded
for every captured table, and written to ``<path>/<database>.<table>/batch=<id>``
with dynamic partition overwrite, so a replay after a stop rewrites the same
folders and every record is decoded into the tables exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.plans.changelogs import table_changes
from tributary.sinks.files import BATCH_COLUMN, batch_label
from tributary.streaming.sources import once_per_offset_stream
from tributary.tables import SOURCE_TABLES


def write_changelogs(batch: DataFrame, batch_id: int, path: str) -> None:
    """Decode one micro-batch of records into each table's changelog folder."""
    batch.persist()
    try:
        for t in SOURCE_TABLES:
            ch = table_changes(batch, t).withColumn(BATCH_COLUMN, F.lit(batch_label(batch_id)))
            (ch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_COLUMN).parquet(f"{path}/{t.name}"))
    finally:
        batch.unpersist()


def start_fanout(records: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 trigger_seconds: float = 1.0):
    """Run the fan-out stream: one changelog folder per captured table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changelogs(batch, batch_id, path)

    writer = once_per_offset_stream(records).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
