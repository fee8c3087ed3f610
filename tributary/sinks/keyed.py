"""Keyed and bulk-load sinks: Spark shapes and batches rows, a caller's writer stores them.

The target stores (key-value hashes, column stores with primary keys, bulk-load
endpoints) are reached through a *writer*: a picklable callable that receives one
batch (a list of dicts, or text) and raises on failure.  Each Spark task writes its
own partition's batches, so the load is spread over the cluster and never passes
through the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

Writer = Callable[[list], None]


def kv_hash_rows(groups: DataFrame, hash_name: str, field: Column, value: Column) -> DataFrame:
    """Rows ``(hash, field, value)`` of one named key-value hash, all as text."""
    return groups.select(F.lit(hash_name).alias("hash"), field.cast("string").alias("field"),
                         value.cast("string").alias("value"))


def write_hash(commands: DataFrame, hash_name: str, writer: Writer, batch_size: int = 1000) -> None:
    """Send ``field, command, value`` rows (``hset`` or ``hdel``) to one named hash.

    Both commands can be repeated without harm, so a replayed day leaves the same hash.
    A field may occur once in ``commands``: send days one after the other.
    """
    write_partitions(commands.select(F.lit(hash_name).alias("hash"), "command", "field", "value"), writer, batch_size)


def _write_with_retries(writer: Writer, batch: list, max_retries: int) -> None:
    attempt = 0
    while True:
        try:
            writer(batch)
            return
        except Exception:
            attempt += 1
            if attempt > max_retries:
                raise
            time.sleep(min(1.0 * attempt, 5.0))


def batched_rows(rows: Iterable, batch_size: int, flush_interval: float) -> Iterable[list]:
    """Group an iterator of rows into batches of at most ``batch_size``, cut also by age."""
    batch: list = []
    started = time.monotonic()
    for row in rows:
        batch.append(row)
        if len(batch) >= batch_size or time.monotonic() - started >= flush_interval:
            yield batch
            batch = []
            started = time.monotonic()
    if batch:
        yield batch


def write_partitions(df: DataFrame, writer: Writer, batch_size: int = 1000, flush_interval: float = 1.0,
                     max_retries: int = 3) -> None:
    """Send every row, as a dict, to ``writer`` in batches from each task."""
    def run(rows):
        for batch in batched_rows((r.asDict(recursive=True) for r in rows), batch_size, flush_interval):
            _write_with_retries(writer, batch, max_retries)

    df.foreachPartition(run)


def upsert_sink(changes: DataFrame, keys: Sequence[str], writer: Writer, batch_size: int = 1000,
                flush_interval: float = 1.0, max_retries: int = 3) -> None:
    """Mirror a folded changelog into a keyed store.

    ``changes`` holds one deciding row per key (see ``latest_by_key(keep_deleted=True)``).
    Rows are clustered by key so that every key is written by exactly one task, and
    each row goes out as ``{"op": "upsert" | "delete", "row": {...}}``.
    """
    clustered = changes.repartition(*keys)

    def as_command(r):
        d = r.asDict(recursive=True)
        op = d.pop("_op", "+I")
        return {"op": "upsert" if op in ("+I", "+U") else "delete", "row": d}

    def run(rows):
        for batch in batched_rows((as_command(r) for r in rows), batch_size, flush_interval):
            _write_with_retries(writer, batch, max_retries)

    clustered.foreachPartition(run)


def json_batches(df: DataFrame, batch_size: int, order_keys: Sequence[str],
                 timestamp_format: str = "yyyy-MM-dd HH:mm:ss", buckets: int = 200) -> DataFrame:
    """Cut rows into JSON-array batches of at most ``batch_size`` records.

    Assignment is deterministic (hash bucket of the key, then rank inside the bucket),
    so a retried batch has the same ``batch_no`` and the same body and a loader can
    refuse a batch number it already stored.  Numbers depend on ``buckets`` and
    ``batch_size``, never on session settings: keep both for a retry, and raise
    ``buckets`` for large tables, since one task numbers the rows of a bucket.
    """
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                       {"ignoreNullFields": "false", "timestampNTZFormat": timestamp_format,
                        "timestampFormat": timestamp_format})
    keyed = df.select(F.pmod(F.xxhash64(*order_keys), F.lit(buckets)).alias("_bucket"),
                      F.struct(*[F.col(k) for k in order_keys]).alias("_k"), record.alias("_json"))
    ranked = keyed.withColumn(
        "_chunk", F.floor((F.row_number().over(Window.partitionBy("_bucket").orderBy("_k")) - 1) / batch_size))
    grouped = ranked.groupBy("_bucket", "_chunk").agg(
        F.count("*").cast("int").alias("records"),
        F.concat(F.lit("["), F.array_join(F.collect_list("_json"), ","), F.lit("]")).alias("body"))
    return grouped.select((F.col("_bucket") * F.lit(1 << 32) + F.col("_chunk")).cast("bigint").alias("batch_no"),
                          "records", "body")


def delimited_batches(df: DataFrame, batch_size: int, order_keys: Sequence[str], sep: str = "\t",
                      buckets: int = 200) -> DataFrame:
    """Like :func:`json_batches`, with each batch a block of delimited text lines."""
    line = F.to_csv(F.struct(*[F.col(c) for c in df.columns]), {"sep": sep})
    keyed = df.select(F.pmod(F.xxhash64(*order_keys), F.lit(buckets)).alias("_bucket"),
                      F.struct(*[F.col(k) for k in order_keys]).alias("_k"), line.alias("_line"))
    ranked = keyed.withColumn(
        "_chunk", F.floor((F.row_number().over(Window.partitionBy("_bucket").orderBy("_k")) - 1) / batch_size))
    grouped = ranked.groupBy("_bucket", "_chunk").agg(
        F.count("*").cast("int").alias("records"), F.array_join(F.collect_list("_line"), "\n").alias("body"))
    return grouped.select((F.col("_bucket") * F.lit(1 << 32) + F.col("_chunk")).cast("bigint").alias("batch_no"),
                          "records", "body")
