"""Per-key sequential operators that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(position)`` sends every row of a key to one
task; a key holding a third of all rows would then be a third of the job in one
task.  These operators split each key's sequence into *buckets* of consecutive
positions, work inside each (key, bucket) group, and carry state across bucket
borders through a small table with one row per (key, bucket):

* :func:`previous_row` — the row before each row of its key (a distributed ``lag``);
* :func:`running_count` — how many rows of its key come before each row, plus one.

The bucket must be monotone in the order (a later bucket never holds an earlier
position).  The big side is shuffled once, on (key, bucket); the window and the join
with the carry table share that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_SPAN = 1 << 20


def offset_bucket(partition: str = "kafka_partition", offset: str = "kafka_offset",
                  span: int = DEFAULT_BUCKET_SPAN) -> Column:
    """Bucket of consecutive offsets within a topic partition (NULL partition sorts first)."""
    return F.struct(F.coalesce(F.col(partition), F.lit(-1)).alias("p"),
                    F.floor(F.col(offset) / F.lit(span)).alias("b"))


def previous_row(df: DataFrame, keys: Sequence[str], order: Column, bucket: Column | None, value: Column,
                 name: str = "_prev") -> DataFrame:
    """Add column ``name``: ``value`` of the previous row of the same key in ``order``.

    NULL for the first row of a key.  ``value`` should be a struct so that a present
    previous row is never confused with a missing one.  Where no key can have many rows,
    ``bucket`` may be None: a key's rows then meet in one task, without a join.
    """
    if bucket is None:
        return df.withColumn(name, F.lag(value).over(Window.partitionBy(*keys).orderBy(order)))
    base = df.withColumn("_b", bucket).withColumn("_o", order).withColumn("_v", value)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_o")
    keyed = base.withColumn("_lag", F.lag("_v").over(in_bucket)) \
                .withColumn("_first", F.row_number().over(in_bucket) == 1)
    # One row per (key, bucket): its last value, partially aggregated before the shuffle.
    last = base.groupBy(*keys, "_b").agg(F.max_by("_v", "_o").alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b"))) \
                .select(*keys, "_b", "_carry")
    joined = keyed.join(carry, [*keys, "_b"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))
    return joined.withColumn(name, prev).drop("_b", "_o", "_v", "_lag", "_first", "_carry")


def running_count(df: DataFrame, keys: Sequence[str], order: Column, bucket: Column,
                  name: str = "running_count") -> DataFrame:
    """Add column ``name``: the number of rows of the same key up to and including this one."""
    base = df.withColumn("_b", bucket).withColumn("_o", order)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_o")
    keyed = base.withColumn("_n", F.row_number().over(in_bucket))
    sizes = base.groupBy(*keys, "_b").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.withColumn("_carry", F.coalesce(F.sum("_size").over(before), F.lit(0))) \
                 .select(*keys, "_b", "_carry")
    joined = keyed.join(carry, [*keys, "_b"], "left")
    return joined.withColumn(name, (F.col("_carry") + F.col("_n")).cast("bigint")) \
                 .drop("_b", "_o", "_n", "_carry")


def running_max_before(df: DataFrame, keys: Sequence[str], order: Column, bucket: Column, value: Column,
                       name: str = "_max_before") -> DataFrame:
    """Add column ``name``: the greatest ``value`` among earlier rows of the same key (NULL if none)."""
    base = df.withColumn("_b", bucket).withColumn("_o", order).withColumn("_v", value)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    keyed = base.withColumn("_in", F.max("_v").over(in_bucket))
    per_bucket = base.groupBy(*keys, "_b").agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", F.max("_bmax").over(earlier).alias("_carry"))
    joined = keyed.join(carry, [*keys, "_b"], "left")
    return joined.withColumn(name, F.greatest("_in", "_carry")).drop("_b", "_o", "_v", "_in", "_carry")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", spread: int = 64, spread_key: Column | None = None) -> DataFrame:
    """Rows ranked 1..k per group by ``order``, in two rounds so no task holds a whole group.

    First each (group, hash slice) keeps its own best ``k``; then the group ranks the
    at most ``k * spread`` survivors.  ``order`` must make ranks unique.
    """
    slice_key = spread_key if spread_key is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    sliced = df.withColumn("_slice", F.pmod(slice_key, F.lit(spread)))
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_slice")
    ranked = survivors.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))
