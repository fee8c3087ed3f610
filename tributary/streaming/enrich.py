"""Processing-time lookup enrichment of a change stream.

Each micro-batch of decoded user changes is joined with the user store *as it is
when the batch runs*: the dimension is re-read inside ``foreachBatch``, so later
changes to the store are seen by later batches while earlier output is never
revised.  A miss gives NULL dimension columns.  Output goes to an idempotent
per-batch folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.joins import lookup_join
from tributary.sinks.files import BATCH_COLUMN, batch_label


def start_lookup_enrich(changes: DataFrame, read_dimension: Callable[[], DataFrame], fact_key: str,
                        output_path: str, checkpoint: str, available_now: bool = True, trigger_seconds: float = 1.0):
    """Enrich each micro-batch with the dimension read at that moment; stamp ``proc_time``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        dim = read_dimension()
        out = lookup_join(batch, F.col(fact_key).cast("string"), dim).withColumn("proc_time", F.current_timestamp())
        (out.withColumn(BATCH_COLUMN, F.lit(batch_label(batch_id))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(output_path))

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
