"""A warehouse copy that is loaded day by day, each day once.

Every day is one batch, labelled with its date::

    folder/load_day=2026-03-02/rows         the day's net changes
    folder/load_day=2026-03-02/positions    where the next day begins in each topic partition

A batch appears by one rename, so a day is loaded whole or not at all, and a label that is
there is refused.  The next run reads only records from the saved positions on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.sinks.files import hadoop_path, list_partitions, rename

LABEL = "load_day"


def loaded_days(spark: SparkSession, folder: str) -> list[str]:
    return sorted(p[LABEL] for p in list_partitions(spark, folder, [LABEL]))


def read_loaded(spark: SparkSession, folder: str, name: str, schema: str, days: list[str]) -> DataFrame:
    """``rows`` or ``positions`` of the given days, with the day as a date column."""
    if not days:
        return spark.createDataFrame([], f"{schema}, {LABEL} date")
    paths = [f"{folder}/{LABEL}={d}/{name}" for d in days]
    return spark.read.schema(f"{schema}, {LABEL} date").option("basePath", folder).parquet(*paths)


def unread(records: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Records from the positions on that the last loaded day has saved; all of them before the first load."""
    days = loaded_days(spark, folder)
    if not days:
        return records
    saved = read_loaded(spark, folder, "positions", "partition int, next_offset long", days[-1:]).drop(LABEL)
    return records.join(F.broadcast(saved), "partition", "left").where(  # one row per topic partition
        F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")


def day_starts(records: DataFrame) -> DataFrame:
    """``partition, load_day, start``: from which offset on a partition's records belong to a day or a later one.

    A record's day is the latest broker date up to its offset, so a record that is dated
    back belongs to the day that has already begun.
    """
    firsts = records.groupBy("partition", F.to_date("timestamp").alias(LABEL)).agg(F.min("offset").alias("start"))
    later = Window.partitionBy("partition").orderBy(F.desc(LABEL)).rowsBetween(Window.unboundedPreceding, 0)
    return firsts.select("partition", LABEL, F.min("start").over(later).alias("start"))


def with_load_day(changes: DataFrame, starts: DataFrame) -> DataFrame:
    """Add ``load_day`` to changes by their position."""
    listed = starts.groupBy(F.col("partition").alias("kafka_partition")).agg(F.collect_list(F.struct(LABEL, "start")).alias("_days"))
    begun = F.filter("_days", lambda d: d["start"] <= F.col("kafka_offset"))
    return changes.join(F.broadcast(listed), "kafka_partition", "left").withColumn(  # one row per topic partition
        LABEL, F.array_max(F.transform(begun, lambda d: d[LABEL]))).drop("_days")


def next_positions(records: DataFrame, starts: DataFrame) -> DataFrame:
    """``load_day, partition, next_offset``: where reading goes on after each day, in every partition."""
    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    days = starts.select(LABEL).distinct()
    after = starts.select("partition", F.col(LABEL).alias("_day"), "start")
    grid = days.join(F.broadcast(ends))  # days times topic partitions
    return grid.join(after, (grid["partition"] == after["partition"]) & (F.col("_day") > F.col(LABEL)), "left").groupBy(
        LABEL, grid["partition"]).agg(F.coalesce(F.min("start"), F.first("end")).alias("next_offset"))


def load_days(spark: SparkSession, folder: str, rows: DataFrame, positions: DataFrame, until: str | None = None) -> list[str]:
    """Load each day of ``positions`` as one batch, oldest first; returns the days that were new.

    ``rows`` and ``positions`` carry ``load_day``.  All days are written by one job.  Days
    after ``until`` and days that are loaded already are left alone.
    """
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    wanted = F.col(LABEL) <= F.lit(until).cast("date") if until else F.lit(True)
    for name, df in (("rows", rows), ("positions", positions)):
        df.where(wanted).repartition(LABEL, F.pmod(F.xxhash64(*df.columns), F.lit(8))).write.partitionBy(LABEL).parquet(f"{staging}/{name}")
    loaded, new = set(loaded_days(spark, folder)), []
    for day in (p[LABEL] for p in sorted(list_partitions(spark, f"{staging}/positions", [LABEL]), key=lambda p: p[LABEL])):
        if day in loaded:
            continue
        batch = f"{staging}/{day}"
        for name in ("rows", "positions"):
            source, target = f"{staging}/{name}/{LABEL}={day}", f"{batch}/{name}"
            fs, path = hadoop_path(spark, source)
            if fs.exists(path):
                hadoop_path(spark, batch)[0].mkdirs(hadoop_path(spark, batch)[1])
                rename(spark, source, target)
            else:  # a day without changes
                rows.where("false").drop(LABEL).write.parquet(target)
        rename(spark, batch, f"{folder}/{LABEL}={day}")
        new.append(day)
    return new
