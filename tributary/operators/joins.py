"""Dimension joins for changelogs: processing-time lookup and event-time (as-of) join.

The dimension is a wide-column user store exported as versioned cells
``(rowkey, family, qualifier, value, version)``.

* :func:`lookup_join` adds the dimension row current when the job runs: newest
  version of each column, one row per row key, left-joined on the key.
* :func:`temporal_join` adds, for each fact, the newest version of each column at or
  before the fact's time.  Facts and versions are unioned and sorted by (key, time,
  versions first); the value carried forward is the last non-NULL version.  The sort
  is split into time buckets so that a hot key spreads over many tasks, and the value
  at each bucket's start comes from a small per-(key, bucket) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def newest_cells(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per row key of ``family``: the newest value of each qualifier (NULL if none).

    ``max_by`` is a partial aggregate, so a row key with very many versions is reduced
    inside each task before the shuffle.
    """
    fam = cells.where(F.col("family") == family)
    aggs = [F.max_by(F.when(F.col("qualifier") == q, F.col("value")),
                     F.when(F.col("qualifier") == q, F.col("version"))).alias(q) for q in qualifiers]
    return fam.groupBy("rowkey").agg(*aggs)


def lookup_join(facts: DataFrame, fact_key: Column, dimension: DataFrame, dim_key: str = "rowkey") -> DataFrame:
    """Left-join each fact to the dimension row current now; a miss gives NULLs.

    Spark picks the join strategy from the dimension's measured size (adaptive
    execution turns it into a broadcast when small); nothing here assumes it fits in
    memory.
    """
    keyed = facts.withColumn("_jk", fact_key)
    return keyed.join(dimension, keyed["_jk"] == dimension[dim_key], "left").drop("_jk")


def temporal_join(facts: DataFrame, fact_key: Column, fact_time_ms: Column, versions: DataFrame,
                  version_key: str, version_time_ms: str, value_columns: Sequence[str],
                  bucket_ms: int = 3_600_000, matched_name: str = "_matched_key") -> DataFrame:
    """As-of left join: each fact gets, per value column, its newest version at or before the fact.

    ``versions`` has ``version_key``, ``version_time_ms`` and ``value_columns`` (NULL where a
    version row does not set that column).  Adds ``value_columns`` and ``matched_name`` (the
    version key when any version qualifies) to ``facts``.  Facts with a NULL key or time
    match nothing.
    """
    fact_cols = facts.columns
    f = facts.select(*[F.col(c) for c in fact_cols], fact_key.alias("_k"), fact_time_ms.alias("_t"),
                     F.lit(1).alias("_kind"),
                     *[F.lit(None).cast("string").alias(f"_v_{c}") for c in value_columns],
                     F.lit(None).cast("string").alias("_v__key"))
    v = versions.select(*[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols],
                        F.col(version_key).alias("_k"), F.col(version_time_ms).alias("_t"),
                        F.lit(0).alias("_kind"),
                        *[F.col(c).cast("string").alias(f"_v_{c}") for c in value_columns],
                        F.col(version_key).alias("_v__key"))
    unmatched = f.where(F.col("_k").isNull() | F.col("_t").isNull())
    rows = f.where(F.col("_k").isNotNull() & F.col("_t").isNotNull()).unionByName(v)
    filled_cols = [*value_columns, "_key"]
    order = F.struct(F.col("_t").alias("t"), F.col("_kind").alias("kind"))
    rows = rows.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_ms))).withColumn("_o", order)
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.select("*", *[F.last(f"_v_{c}", ignorenulls=True).over(in_bucket).alias(f"_in_{c}")
                                for c in filled_cols])
    # Newest version per (key, bucket) and column, over every bucket that holds facts or
    # versions, then carried forward from earlier buckets.
    per_bucket = rows.groupBy("_k", "_b").agg(
        *[F.max_by(F.col(f"_v_{c}"), F.when(F.col(f"_v_{c}").isNotNull(), F.col("_o"))).alias(f"_last_{c}")
          for c in filled_cols])
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_k", "_b", *[F.last(f"_last_{c}", ignorenulls=True).over(earlier)
                                            .alias(f"_carry_{c}") for c in filled_cols])
    joined = filled.where(F.col("_kind") == 1).join(carry, ["_k", "_b"], "left")
    out = joined.select(*fact_cols, *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c)
                                      for c in value_columns],
                        F.coalesce(F.col("_in__key"), F.col("_carry__key")).alias(matched_name))
    misses = unmatched.select(*fact_cols, *[F.lit(None).cast("string").alias(c) for c in value_columns],
                              F.lit(None).cast("string").alias(matched_name))
    return out.unionByName(misses)
