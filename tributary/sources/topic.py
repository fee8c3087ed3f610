"""Topic records as DataFrames.

Records carry Kafka's columns: ``key`` and ``value`` (binary), ``topic``,
``partition``, ``offset``, ``timestamp`` and ``timestampType``.  Live jobs read them
with ``spark.readStream.format("kafka")``; archived topics are Parquet exports with
the same columns, read here in batch or as a file stream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ("topic", "partition", "offset")
MOST_REPEATED = 500_000  # positions in one broadcast table: some 50 MB

START_MODES = ("earliest", "latest", "group-offsets", "timestamp")


def read_topic_archive(spark: SparkSession, path: str, topics: str | tuple[str, ...] | None = None) -> DataFrame:
    """Read an archived topic export; ``topics`` filters in the scan (pushed to Parquet)."""
    df = spark.read.parquet(path)
    if topics is not None:
        names = (topics,) if isinstance(topics, str) else tuple(topics)
        df = df.where(F.col("topic").isin(*names))
    return df


def spread_over_cores(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its input scan yields fewer splits.

    Decoding is CPU-bound JSON work; a small export stored in a few row groups would
    otherwise run on a few cores.  Large inputs already have one split per 128 MB and
    are returned unchanged (no shuffle).  The split count is taken from ``scan`` (the
    bare file scan under ``df``), which only plans file splits and runs nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    source = scan if scan is not None else df
    return df.repartition(cores) if source.rdd.getNumPartitions() < cores else df


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Read live topics as a stream, values cast to text by the decoder downstream."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def once_per_offset(records: DataFrame) -> DataFrame:
    """Keep one record per (topic, partition, offset).

    Exact copies of a whole record (the same position delivered twice) count once;
    copies of a message at *other* offsets are real redeliveries and are kept.  Records
    are shuffled on their position with the columns that the query still needs;
    :func:`without_copies` spares archives that.
    """
    return records.dropDuplicates(list(RECORD_KEY))


def without_copies(archive: DataFrame) -> DataFrame:
    """:func:`once_per_offset` for a Parquet archive, without shuffling its records.

    Positions are counted first, from their three columns and a hash of each row's place in
    the files.  Where some occur several times, a broadcast table of these takes out all rows
    but one.  With more than ``MOST_REPEATED`` of them, records are shuffled instead.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    repeated = (archive.select(*RECORD_KEY, place.alias("_place")).groupBy(*RECORD_KEY)
                .agg(F.min("_place").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    many = repeated.limit(MOST_REPEATED + 1).count()
    if many == 0:
        return archive
    if many > MOST_REPEATED:
        return once_per_offset(archive)
    placed, kept = archive.withColumn("_place", place), repeated.alias("kept")
    copy = F.col("_place") != F.col("kept._kept")
    for key in RECORD_KEY:
        copy = copy & F.col(f"placed.{key}").eqNullSafe(F.col(f"kept.{key}"))
    return placed.alias("placed").join(F.broadcast(kept), copy, "left_anti").drop("_place")


def start_position(records: DataFrame, mode: str = "earliest", start_ms: int | None = None,
                   offsets: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Keep the records a consumer reads when it starts at ``mode``.

    ``earliest`` reads everything; ``latest`` reads nothing that is already in the
    archive; ``group-offsets`` starts each (topic, partition) at a saved offset
    (partitions without one start at the earliest record); ``timestamp`` starts each
    partition at its lowest offset whose broker timestamp is at or after
    ``start_ms`` and takes every later offset whatever its timestamp; a partition
    with no such record gives nothing.
    """
    if mode == "earliest":
        return records
    if mode == "latest":
        return records.limit(0)
    if mode == "group-offsets":
        if not offsets:
            return records
        spark = records.sparkSession
        saved = spark.createDataFrame(
            [(t, int(p), int(o)) for (t, p), o in offsets.items()],
            "topic string, partition int, start_offset bigint")
        # The saved positions are one row per topic partition: a bounded, small side.
        joined = records.join(F.broadcast(saved), ["topic", "partition"], "left")
        return joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))) \
                     .drop("start_offset")
    if mode == "timestamp":
        if start_ms is None:
            raise ValueError("mode 'timestamp' needs start_ms")
        start = F.timestamp_millis(F.lit(int(start_ms)))
        # One row per topic partition (map-side partial min, so no record crosses the
        # network for it); the result is bounded by the partition count and broadcast.
        starts = (records.where(F.col("timestamp") >= start)
                  .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
        return (records.join(F.broadcast(starts), ["topic", "partition"], "inner")
                .where(F.col("offset") >= F.col("_start"))
                .drop("_start"))
    raise ValueError(f"mode must be one of {START_MODES}, got {mode!r}")
