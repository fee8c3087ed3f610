"""Small helpers shared by the corpus operators: tables, scratch folders, ranks and connected components."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import CHECKPOINT_CONF, table_path

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TEXTS_AT_ONCE = 1 << 22  # bytes of texts that a Python worker gets at once where it makes much larger arrays of them
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a fresh temporary one only for a local session that names none."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tributary-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back: later steps survive lost executors.

    Spark deletes the shuffle files of this job as soon as the table is written.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    with setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fewer_tasks(df: DataFrame) -> DataFrame:
    """For small results of large inputs: their last step runs in an eighth of the usual tasks and writes as few files.

    Each file costs more than its rows: on local disks, Hadoop starts processes to set its permissions.
    """
    spark = df.sparkSession
    return df.coalesce(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the jobs that run inside this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def small_batches(spark: SparkSession, size: int = 1 << 25):
    """Python workers get rows in portions of about ``size`` bytes; for jobs that run inside this block."""
    return setting(spark, BATCH_BYTES_CONF, str(size))


def replace_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns that an operator is about to add under the same name (case-insensitive)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def ranked(df: DataFrame, cells: list[str], within: list[str], order: list) -> DataFrame:
    """Add ``rank``: each row's place from 1, counted through the cells of its group in order.

    ``within`` columns name the group and ``cells`` split it into ordered pieces, so that
    no task sorts a whole group: rows are ranked inside a cell, and a small table of cell
    counts gives each cell's start.  Neither set of columns may hold nulls.
    """
    keys = [*within, *cells]
    before = Window.partitionBy(*within).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (inside.join(starts, keys)
            .withColumn("rank", F.col("_start") + F.col("_place")).drop("_start", "_place"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the undirected ``edges(a, b)``; component is the smallest node.

    Alternating stars: every node's larger neighbours are linked to its smallest one, then
    its smaller ones, until each component is one star.  Each step is a grouped minimum
    and a join, so a node with very many links is combined before the shuffle; only a row
    count and a checksum of the edges reach the driver.  Every step is checkpointed.
    """
    shared_folder(edges.sparkSession)
    now = fewer_tasks(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct()).checkpoint()
    mark = _checksum(now)
    while mark[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(root, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(root.select("a", "m")).distinct())
        now = fewer_tasks(small).checkpoint()
        last, mark = mark, _checksum(now)
        if mark == last:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
