"""Jobs over the retail topic: bill lines (``shop.bill_line``) and member bills (``shop.member_bill``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tributary.operators.changelog import latest_by_key, upserts_ignoring_deletes, versioned_rows
from tributary.operators.decode import decode_changes, sign
from tributary.operators.projections import insert_by_position
from tributary.plans.changelogs import bill_line_changes, member_bill_changes, topic_records
from tributary.session import scratch_path
from tributary.sinks.files import read_archive, write_batch
from tributary.sources.topic import start_position
from tributary.tables import BILL_LINE, MEMBER_BILL, RETAIL_TOPIC

BILL_COLUMNS = [f.name for f in BILL_LINE.fields]
BILL_KEYS = ["bill_dtl_id", "bill_id"]
MEMBER_COLUMNS = [f.name for f in MEMBER_BILL.fields]
POSITION = ["_op", "kafka_partition", "kafka_offset", "row_index"]

# Columns of the keyed retail store, filled by position from the selected bill-line columns.
RETAIL_SINK = StructType([
    StructField("billdtlid", StringType()), StructField("billid", StringType()),
    StructField("ordercode", StringType()), StructField("goodsid", StringType()),
    StructField("goodsname", StringType()), StructField("goodsspec", StringType()),
    StructField("manufacturer", StringType()), StructField("unit", IntegerType()),
    StructField("formula", IntegerType()), StructField("amount", BILL_LINE["amount"].dataType),
    StructField("price", BILL_LINE["price"].dataType),
])
RETAIL_SELECTED = ["bill_dtl_id", "bill_id", "org_code", "goods_id", "goods_name", "goods_spec",
                   "manufacturer", "unit", "formula", "amount", "price"]


def decode_bill_lines_plain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed changelog of bill lines from plain (non-enveloped) change messages."""
    return bill_line_changes(spark, sf_dir).select(*BILL_COLUMNS, "_op", "kafka_partition", "kafka_offset",
                                                   "row_index")


def bill_line_ids_time_of_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bill-line ids with creation time declared as time of day (milliseconds of the day).

    Only ``HH:mm:ss[.fraction]`` text is a time; a full date and time is a parse error
    and so NULL in this lenient job.
    """
    schema = StructType([StructField("bill_dtl_id", StringType()), StructField("bill_id", StringType()),
                         StructField("create_time", IntegerType())])
    records = topic_records(spark, sf_dir, RETAIL_TOPIC)
    ch = decode_changes(records, schema, envelope=False, database="shop", table="bill_line",
                        time_columns=("create_time",))
    return ch.select("bill_dtl_id", "bill_id", F.col("create_time").alias("create_time_ms"),
                     "_op", "kafka_partition", "kafka_offset", "row_index")


def bill_lines_from_timestamp(spark: SparkSession, sf_dir: str, start_ms: int = 1772668800000) -> DataFrame:
    """Bill-line changes read from a broker timestamp on, per topic partition."""
    records = start_position(topic_records(spark, sf_dir, RETAIL_TOPIC), "timestamp", start_ms=start_ms)
    return bill_line_changes(spark, sf_dir, records=records).select(
        *BILL_COLUMNS, "_op", "kafka_partition", "kafka_offset", "row_index")


def current_bill_lines(spark: SparkSession, sf_dir: str, start_ms: int | None = None) -> DataFrame:
    records = topic_records(spark, sf_dir, RETAIL_TOPIC)
    if start_ms is not None:
        records = start_position(records, "timestamp", start_ms=start_ms)
    return latest_by_key(bill_line_changes(spark, sf_dir, records=records), BILL_KEYS)


def retail_lines_upsert(spark: SparkSession, sf_dir: str, start_ms: int = 1631635200000) -> DataFrame:
    """Final rows of the keyed retail store that mirrors the bill-line changelog, deletes included.

    The selected columns land in the store's columns by position (``org_code`` in
    ``ordercode``); the column count is checked first.
    """
    current = current_bill_lines(spark, sf_dir, start_ms)
    return insert_by_position(current.select(*RETAIL_SELECTED), RETAIL_SINK)


def bill_amount_by_org_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current bill-line count and amount per store and creation day."""
    current = current_bill_lines(spark, sf_dir)
    return (current.groupBy("org_code", F.to_date("create_time").alias("day"))
            .agg(F.count("*").cast("bigint").alias("lines"),
                 F.sum("amount").cast("decimal(24,2)").alias("amount")))


def member_bill_upsert_ignore_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of a keyed member-bill store that ignores deletes; ``ts`` is the write time."""
    kept = upserts_ignoring_deletes(member_bill_changes(spark, sf_dir), ["id", "mem_name"])
    return kept.select(*MEMBER_COLUMNS, F.current_timestamp().alias("ts"))


def member_bills_live_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signed count of live member bills per bill type; emptied types disappear."""
    ch = member_bill_changes(spark, sf_dir)
    agg = ch.groupBy("bill_type").agg(F.sum(sign(F.col("_op"))).cast("bigint").alias("live_bills"))
    return agg.where(F.col("live_bills") != 0)


def stale_member_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Member bills that the store which ignores deletes still holds, though the source has no such key.

    ``reason`` is ``key_changed`` if another live row has the same id, else ``deleted``.
    """
    changes = member_bill_changes(spark, sf_dir)
    store = upserts_ignoring_deletes(changes, ["id", "mem_name"])
    live = latest_by_key(changes, ["id", "mem_name"]).select("id", "mem_name")
    ids = live.select("id").distinct().withColumn("_live", F.lit(True))
    return (store.join(live, ["id", "mem_name"], "left_anti").join(ids, "id", "left")
            .select(*MEMBER_COLUMNS, F.when(F.col("_live"), "key_changed").otherwise("deleted").alias("reason")))


def deleted_bill_lines_orc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deleted bill lines with their last values, archived as ORC files by day of deletion.

    A wrong delete can be undone from them.  Lines inserted again, or gone only because an
    update changed their key, are not among them.
    """
    last = latest_by_key(bill_line_changes(spark, sf_dir, metadata=("es",)), BILL_KEYS, keep_deleted=True)
    deleted = last.where("_op = '-D'").select(*BILL_COLUMNS, F.timestamp_millis("es").alias("deleted_at"))
    deleted = deleted.withColumn("dt", F.date_format("deleted_at", "yyyy-MM-dd"))
    path = scratch_path(spark, "deleted-bill-lines")
    write_batch(deleted.hint("rebalance", F.col("dt")), path, 0, ["dt"], fmt="orc")
    return read_archive(spark, path, deleted.drop("dt").schema, ["dt"], fmt="orc")


def member_bill_store_any_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Member bills as a store holds them that takes batches twice or out of order: deleted keys stay, with their position."""
    return versioned_rows(member_bill_changes(spark, sf_dir), ["id", "mem_name"])
