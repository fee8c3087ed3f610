"""Jobs over the order table's changelog (``shop.order_info`` on the enveloped topic)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.operators.changelog import filter_images, latest_by_key, retract_sum_grouped
from tributary.operators.decode import change_order, decode_changes
from tributary.plans.changelogs import order_changes, topic_records
from tributary.sources.snapshot import chunk_starts, snapshot_in_chunks
from tributary.tables import ENVELOPED_TOPIC, ORDER_INFO

ORDER_COLUMNS = [f.name for f in ORDER_INFO.fields]
POSITION = ["_op", "kafka_partition", "kafka_offset", "row_index"]
OPEN_STATUSES = ("CREATED", "PAID")
HOUR_MS, DAY_MS = 3_600_000, 86_400_000


def decode_order_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed changelog of the order table, envelope batch_id and md5 attached to inserts."""
    return order_changes(spark, sf_dir, info=True, info_on="insert")


def envelope_info_all_ops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order changelog with the envelope's batch_id and md5 on every row."""
    return order_changes(spark, sf_dir, info=True, info_on="all")


def current_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order table as a primary-key sink holds it after the whole changelog."""
    changes = order_changes(spark, sf_dir, info=False)
    return latest_by_key(changes, ["id"]).select(*ORDER_COLUMNS)


def open_order_value_by_pay_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live count and value of open (CREATED or PAID) orders per pay type.

    Each image is tested alone, so an update that changes the status moves the order
    out of (or into) the sum; signed sums then stay right through updates and deletes.
    """
    changes = order_changes(spark, sf_dir, info=False)
    open_images = filter_images(changes, "status", OPEN_STATUSES)
    return retract_sum_grouped(open_images, ["pay_type"], "amount", count_name="live_orders",
                               sum_name="total_amount", sum_type="decimal(24,2)")


def order_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count (from, to) status pairs of update elements whose statuses differ.

    The before- and after-image of one update element share a position; the pair is
    rebuilt with one aggregate on that position (no hot keys), then counted.
    """
    changes = order_changes(spark, sf_dir, info=False).where(F.col("_op").isin("-U", "+U"))
    pairs = changes.groupBy("kafka_partition", "kafka_offset", "row_index").agg(
        F.max_by(F.struct(F.col("status").alias("s")), F.col("_op") == "-U").alias("from_"),
        F.max_by(F.struct(F.col("status").alias("s")), F.col("_op") == "+U").alias("to_"),
        F.count("*").alias("_n"),
    ).where(F.col("_n") == 2)
    diff = pairs.where(~F.col("from_.s").eqNullSafe(F.col("to_.s")))
    return diff.groupBy(F.col("from_.s").alias("from_status"), F.col("to_.s").alias("to_status")) \
               .agg(F.count("*").cast("bigint").alias("changes"))


def states_over_time(changes: DataFrame, unit_ms: int, first: int, last: int) -> DataFrame:
    """Live orders as ``_state, _from, _to``: which state holds at the end of which periods, by commit time.

    Periods of ``unit_ms`` are numbered from 1970.  Each order's changes are folded per
    period (one partial aggregate).  The state after a period is the latest change, in
    change order, among all periods up to it, since a late message committed earlier can
    still be the latest change.  An order has at most one row per period in the windows.
    """
    changes = changes.where(F.col("id").isNotNull() & F.col("es").isNotNull())
    latest = (changes.withColumn("_period", F.expr(f"es div {unit_ms}")).groupBy("id", "_period")
              .agg(F.max(F.struct(change_order().alias("o"), F.struct("_op", "user_id", "status", "amount").alias("v")))
                   .alias("_last")))
    by_period = Window.partitionBy("id").orderBy("_period")
    upto = by_period.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return latest.select(
        F.max("_last").over(upto).getField("v").alias("_state"),
        F.greatest("_period", F.lit(first)).alias("_from"),
        F.least(F.coalesce(F.lead("_period").over(by_period) - 1, F.lit(last)), F.lit(last)).alias("_to"),
    ).where(F.col("_state._op").isin("+I", "+U") & (F.col("_from") <= F.col("_to")))


def running_totals(spans: DataFrame, key: str) -> DataFrame:
    """``key, _at, live_orders, total_amount, _before, _next``: totals per key from each period in which they move.

    Every span adds at its start and takes away after its end, so a span costs two rows
    however long it is, and a key has at most one row per period.
    """
    step = F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("sign")),
                             F.struct((F.col("_to") + 1).alias("at"), F.lit(-1).alias("sign")))).alias("_step")
    moves = spans.select(F.col(f"_state.{key}").alias(key), F.col("_state.amount").alias("_amount"), step)
    sign = F.col("_step.sign")
    moved = moves.groupBy(key, F.col("_step.at").alias("_at")).agg(
        F.sum(sign).alias("_n"), F.sum(sign * F.col("_amount")).alias("_total"),
        F.sum(F.when(F.col("_amount").isNotNull(), sign)).alias("_values"))
    order = Window.partitionBy(key).orderBy("_at")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moved.select(
        key, "_at", F.sum("_n").over(upto).alias("live_orders"),
        F.when(F.sum("_values").over(upto) > 0, F.sum("_total").over(upto)).cast("decimal(24,2)").alias("total_amount"),
        (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), F.lead("_at").over(order).alias("_next"))


def _period_number(day: str, unit_ms: int) -> int:
    return int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp() * 1000) // unit_ms


def _state_by_status(spans: DataFrame, last: int) -> DataFrame:
    """Live orders and value per status for each period, also those without changes."""
    until = F.coalesce(F.col("_next"), F.lit(last + 1)) - 1
    totals = running_totals(spans, "status").where((F.col("live_orders") > 0) & (F.col("_at") <= last))
    return totals.select(F.explode(F.sequence("_at", until)).alias("_period"), "status", "live_orders", "total_amount")


def _end_of_day(period: str) -> F.Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.col(period).cast("int"))


def orders_end_of_day_state(spark: SparkSession, sf_dir: str, first_day: str = "2026-03-02",
                            last_day: str = "2026-03-08") -> DataFrame:
    """Live orders and value per status at the end of each day, by commit time."""
    first, last = _period_number(first_day, DAY_MS), _period_number(last_day, DAY_MS)
    spans = states_over_time(order_changes(spark, sf_dir, info=False, metadata=("es",)), DAY_MS, first, last)
    return _state_by_status(spans, last).select(_end_of_day("_period").alias("day"), "status", "live_orders", "total_amount")


def open_orders_by_status_hourly(spark: SparkSession, sf_dir: str, first_day: str = "2026-03-02",
                                 last_day: str = "2026-03-08") -> DataFrame:
    """Open orders and their value per status at the end of each commit hour, to watch drift within a day."""
    first, last = _period_number(first_day, HOUR_MS), _period_number(last_day, HOUR_MS) + 23
    spans = states_over_time(order_changes(spark, sf_dir, info=False, metadata=("es",)), HOUR_MS, first, last)
    return _state_by_status(spans.where(F.col("_state.status").isin(*OPEN_STATUSES)), last).select(
        F.timestamp_millis(F.col("_period") * HOUR_MS).alias("hour"), "status", "live_orders", "total_amount")


def open_orders_hash_sync(spark: SparkSession, sf_dir: str, first_day: str = "2026-03-02",
                          last_day: str = "2026-03-08") -> DataFrame:
    """Each day's commands that keep a hash of open orders per user in step with the source.

    ``hset`` writes a new or changed count, ``hdel`` removes the field of a user without
    open orders.  :func:`tributary.sinks.keyed.write_hash` sends a day's commands to a store.
    """
    first, last = _period_number(first_day, DAY_MS), _period_number(last_day, DAY_MS)
    spans = states_over_time(order_changes(spark, sf_dir, info=False, metadata=("es",)), DAY_MS, first, last)
    spans = spans.where(F.col("_state.status").isin(*OPEN_STATUSES) & F.col("_state.user_id").isNotNull())
    moved = running_totals(spans, "user_id").where((F.col("live_orders") != F.col("_before")) & (F.col("_at") <= last))
    left = F.col("live_orders") > 0
    return moved.select(_end_of_day("_at").alias("day"), F.col("user_id").cast("string").alias("field"),
                        F.when(left, "hset").otherwise("hdel").alias("command"),
                        F.when(left, F.col("live_orders").cast("string")).alias("value"))


def order_snapshot_in_chunks(spark: SparkSession, sf_dir: str, first_read: str = "2026-03-05", chunks: int = 10) -> DataFrame:
    """An order changelog that starts in mid-stream: one chunk of the table is read every hour, then the log goes on."""
    records = topic_records(spark, sf_dir, ENVELOPED_TOPIC, dedupe=False, spread=False)
    read_at = [datetime.fromisoformat(first_read) + timedelta(hours=c) for c in range(chunks)]
    changes = order_changes(spark, sf_dir, info=False).select(*ORDER_COLUMNS, *POSITION)
    return snapshot_in_chunks(changes, chunk_starts(records, read_at), ["id"], F.pmod("id", F.lit(chunks)))


def order_changes_console(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The print job: each change rendered as ``<op>[last_modify_time, id, info]``.

    The declared schema reads last_modify_time as text, so its JSON text prints as is;
    info is the envelope's batch_id and md5, present on inserts.  NULLs print ``null``.
    """
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("last_modify_time", StringType()), StructField("id", LongType())])
    records = topic_records(spark, sf_dir, ENVELOPED_TOPIC)
    changes = decode_changes(records, schema, envelope=True, database="shop", table="order_info",
                             info=("batch_id", "md5"), info_on="insert")
    return changes.select("kafka_partition", "kafka_offset", "row_index", "_op",
                          render_change_line(changes).alias("line"))


def _printed(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def render_change_line(changes: DataFrame) -> F.Column:
    # The info row exists on inserts only; elsewhere it is NULL and prints as null.
    info = F.when(F.col("_op") == "+I", F.concat(
        F.lit("+I["), _printed(F.col("info_batch_id")), F.lit(", "), _printed(F.col("info_md5")), F.lit("]"))
    ).otherwise(F.lit("null"))
    return F.concat(F.col("_op"), F.lit("["), _printed(F.col("last_modify_time")), F.lit(", "),
                    _printed(F.col("id")), F.lit(", "), info, F.lit("]"))
