"""Operators over changelogs: retracting sums, folding into current tables.

A changelog carries ``_op`` (``+I``, ``-U``, ``+U``, ``-D``) and its position
columns.  Sums follow updates and deletes by adding each row with its sign, so
they combine in any order: Spark computes them with ordinary partial (map-side)
and final aggregation, and a hot group costs one partial row per task.

Folding a changelog into the current table keeps, per primary key, the last row in
change order; ``max_by`` over the order struct runs as a partial aggregate too, so
a key with a third of all changes is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.operators.decode import change_order, sign


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def signed_aggregates(value: str, op_col: str = "_op") -> tuple[Column, Column, Column]:
    """(signed row count, signed sum of non-null values, signed count of non-null values)."""
    s = sign(F.col(op_col))
    return (
        F.sum(s).alias("_live"),
        F.sum(F.when(F.col(value).isNotNull(), s * F.col(value))).alias("_total"),
        F.sum(F.when(F.col(value).isNotNull(), s)).alias("_live_values"),
    )


def retract_sum_grouped(changes: DataFrame, keys: Sequence[str], value: str,
                        count_name: str = "live", sum_name: str = "total",
                        sum_type: str | None = None) -> DataFrame:
    """Per group: the signed row count and the signed sum of ``value``.

    A group whose signed count is zero has no rows left and is dropped.  The sum
    is NULL when the signed count of non-null values is zero (only NULLs are live).
    NULL group keys form their own group.
    """
    live, total, live_values = signed_aggregates(value)
    agg = changes.groupBy(*keys).agg(live, total, live_values)
    total_col = F.when(F.col("_live_values") != 0, F.col("_total"))
    if sum_type:
        total_col = total_col.cast(sum_type)
    return agg.where(F.col("_live") != 0).select(
        *keys, F.col("_live").cast("bigint").alias(count_name), total_col.alias(sum_name))


def retract_sum_global(changes: DataFrame, value: str, label_name: str, label: str,
                       sum_name: str = "total") -> DataFrame:
    """One running total over the whole changelog under a constant label.

    Always exactly one row; the total is NULL when no non-null values are live.
    Integer values are summed as bigint.
    """
    live, total, live_values = signed_aggregates(value)
    agg = changes.agg(total, live_values)
    return agg.select(
        F.lit(label).alias(label_name),
        F.when(F.col("_live_values") != 0, F.col("_total")).cast("bigint").alias(sum_name))


def latest_by_key(changes: DataFrame, keys: Sequence[str], order: Column | None = None,
                  keep_deleted: bool = False) -> DataFrame:
    """Fold a changelog into the current table a primary-key sink holds.

    Per key (rows with a NULL key part are ignored) the last row in ``order``
    decides: the key is live with that row's values after ``+I`` or ``+U`` and
    absent after ``-U`` or ``-D``; a ``-U`` therefore removes its key, which covers
    updates that change the key.  ``keep_deleted=True`` keeps the deciding row of
    absent keys too (with its ``_op``), as a sink that applies deletes needs.
    """
    order = order if order is not None else change_order()
    cols = [c for c in changes.columns]
    latest = (changes.where(_keys_present(keys))
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_last")))
    out = latest.select("_last.*")
    if not keep_deleted:
        out = out.where(F.col("_op").isin("+I", "+U"))
    return out


def upserts_ignoring_deletes(changes: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    """Fold for a keyed store that ignores deletes.

    ``-U`` and ``-D`` rows are dropped *before* folding, so a deleted row keeps its
    last values and an update that changes the key leaves the old key's row too.
    """
    kept = changes.where(F.col("_op").isin("+I", "+U"))
    return latest_by_key(kept, keys, order)


def filter_images(changes: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep changelog rows whose ``column`` is one of ``values``.

    Each image is tested alone, so an update can move a row into or out of the
    result: its ``-U`` may pass while its ``+U`` does not.
    """
    return changes.where(F.col(column).isin(*values))


def versioned_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key ever seen, with ``deleted`` and the position of the change that decided it.

    A deleted key keeps its position and loses its values.  Stores that hold such rows can
    take batches twice and in any order, see :func:`newest_rows`.
    """
    gone = ~F.col("_op").isin("+I", "+U")
    last = latest_by_key(changes, keys, keep_deleted=True)
    position = ("kafka_partition", "kafka_offset", "row_index")
    values = [c for c in changes.columns if c not in (*keys, *position, "_op")]
    return last.select(*keys, *[F.when(~gone, F.col(c)).alias(c) for c in values], gone.alias("deleted"), *position)


def newest_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The store's rows after a batch of :func:`versioned_rows`: a change older than the stored one is refused.

    Only the newest position of a key counts, so it does not matter in which order batches
    come, or how often.
    """
    order = F.struct("kafka_partition", "kafka_offset", "row_index", ~F.col("deleted"))  # an update takes its key away, then sets it
    both = stored.unionByName(batch)
    return both.groupBy(*keys).agg(F.max_by(F.struct(*both.columns), order).alias("_row")).select("_row.*")


def net_changes(changes: DataFrame, keys: Sequence[str], columns: Sequence[str], period: str) -> DataFrame:
    """What each period changes in the table as a whole: ``period, change, *columns`` with insert, update or delete.

    Changes are folded per key and period first; a key's state after a period is its last
    change so far.  Rows with a null ``period`` are the table to begin with.  A key that ends
    a period as it began gives no row; a deleted one is given with its last values.
    """
    values = F.struct("_op", *columns)
    latest = (changes.where(_keys_present(keys)).groupBy(*[F.col(k).alias(f"_{k}") for k in keys], period)
              .agg(F.max(F.struct(change_order().alias("o"), values.alias("v"))).alias("_last")))
    periods = Window.partitionBy(*[f"_{k}" for k in keys]).orderBy(F.asc_nulls_first(period))
    states = latest.select(period, F.max("_last").over(periods.rowsBetween(Window.unboundedPreceding, 0)).getField("v").alias("now"),
                           F.max("_last").over(periods.rowsBetween(Window.unboundedPreceding, -1)).getField("v").alias("was"))
    live = lambda state: F.coalesce(F.col(f"{state}._op").isin("+I", "+U"), F.lit(False))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"was.{c}"))
    change = (F.when(live("now") & ~live("was"), "insert").when(~live("now") & live("was"), "delete")
              .when(live("now") & live("was") & ~same, "update"))
    return states.where(F.col(period).isNotNull()).withColumn("change", change).where("change is not null").select(
        period, "change", *[F.when(F.col("change") == "delete", F.col(f"was.{c}")).otherwise(F.col(f"now.{c}")).alias(c) for c in columns])
