"""Order payments, and the VIP level that each user had when paying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import decode_changes
from tributary.operators.joins import temporal_join
from tributary.plans.changelogs import topic_records
from tributary.session import table_path
from tributary.streaming.temporal import temporal_join_stream
from tributary.tables import source_table

PAID = "PAID"
USER_CELLS = "user_cells"


def payments(records: DataFrame) -> DataFrame:
    """Orders that become paid, from a batch or a stream of topic records: an insert as paid, or an update to it."""
    t = source_table("shop.order_info")
    changes = decode_changes(records.where(F.col("topic") == t.topic), t.schema, database=t.database, table=t.table, earlier=["status"])
    became = (F.col("_op") == "+I") | ((F.col("_op") == "+U") & ~F.col("before_status").eqNullSafe(PAID))
    return changes.where((F.col("status") == PAID) & became & F.col("id").isNotNull() & F.col("last_modify_time").isNotNull()).select(
        "id", "user_id", "amount", "last_modify_time", "kafka_partition", "kafka_offset", "row_index")


def vip_levels(cells: DataFrame) -> DataFrame:
    """``key, at, value``: versions of each user's VIP level, verbatim."""
    return cells.where("family = 'ext' and qualifier = 'vip_level'").select(
        F.col("rowkey").alias("key"), F.timestamp_millis("version").alias("at"), "value")


def payments_with_vip_level(records: DataFrame, cells: DataFrame, **options) -> DataFrame:
    """Streaming payments with the ``vip_level`` of their user as of the payment; see the streaming as-of join for ``options``."""
    paid = payments(records)
    keyed = paid.select(F.col("user_id").cast("string").alias("key"), F.col("last_modify_time").cast("timestamp").alias("at"),
                        *[c for c in paid.columns if c != "user_id"])
    return temporal_join_stream(keyed, vip_levels(cells), "vip_level", **options)


def paid_value_by_level(paid: DataFrame) -> DataFrame:
    """Payments and their value per day and VIP level; of repeated messages of one payment, the first counts."""
    order = F.struct("kafka_partition", "kafka_offset", "row_index")
    once = paid.groupBy("id", "last_modify_time").agg(F.min(F.struct(order.alias("o"), "amount", "vip_level")).alias("p"))
    return once.groupBy(F.to_date("last_modify_time").alias("day"), F.col("p.vip_level").alias("vip_level")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("p.amount").cast("decimal(24,2)").alias("total_amount"))


def paid_value_by_vip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily paid order value by the VIP level at payment, from the whole history in one batch."""
    cells = vip_levels(spark.read.parquet(table_path(sf_dir, USER_CELLS)))
    paid = payments(topic_records(spark, sf_dir, source_table("shop.order_info").topic, dedupe=False))
    versions = cells.select("key", F.unix_millis("at").alias("ms"), F.col("value").alias("vip_level"))
    time = F.unix_millis(F.col("last_modify_time").cast("timestamp"))
    return paid_value_by_level(temporal_join(paid, F.col("user_id").cast("string"), time, versions, "key", "ms", ["vip_level"]))
