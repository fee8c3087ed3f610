"""Jobs joining user changes (``crm.user_info``) with the wide-column user store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.decode import change_order
from tributary.operators.joins import lookup_join, newest_cells, temporal_join
from tributary.operators.sequence import offset_bucket, previous_row, running_count
from tributary.plans.changelogs import user_changes
from tributary.plans.orders import current_orders
from tributary.session import configure, table_path
from tributary.sources.wide_column import wide_column_scan

CELLS = "user_cells"
POSITION = ["_op", "kafka_partition", "kafka_offset", "row_index"]
INFO_QUALIFIERS = ("user_id", "user_age", "user_sex")
EXT_QUALIFIERS = ("vip_level", "tags")

# Reference SQL (DuckDB, over a view named user_cells) for the wide-column scan; tests compare with it.
WIDE_COLUMN_SCAN_SQL = """
SELECT rowkey,
  CASE WHEN bool_or(family = 'info' AND qualifier IN ('user_id', 'user_age', 'user_sex')) THEN {
    'user_id': arg_max(value, version) FILTER (WHERE family = 'info' AND qualifier = 'user_id'),
    'user_age': arg_max(value, version) FILTER (WHERE family = 'info' AND qualifier = 'user_age'),
    'user_sex': arg_max(value, version) FILTER (WHERE family = 'info' AND qualifier = 'user_sex')} END AS info,
  CASE WHEN bool_or(family = 'ext' AND qualifier IN ('vip_level', 'tags')) THEN {
    'vip_level': arg_max(value, version) FILTER (WHERE family = 'ext' AND qualifier = 'vip_level'),
    'tags': arg_max(value, version) FILTER (WHERE family = 'ext' AND qualifier = 'tags')} END AS ext
FROM user_cells
GROUP BY rowkey
"""


def read_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(sf_dir, CELLS))


def _utc_millis(ts_ntz: str) -> F.Column:
    """Milliseconds since the epoch of a timestamp without zone, read as UTC."""
    return F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts_ntz})")


def wide_column_user_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The user store as a row key plus one struct per column family (newest values)."""
    return wide_column_scan(read_cells(spark, sf_dir), {"info": INFO_QUALIFIERS, "ext": EXT_QUALIFIERS})


def user_changes_temporal_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User changes with the store's info attributes as they were at each change's update time."""
    facts = user_changes(spark, sf_dir)
    cells = read_cells(spark, sf_dir).where(F.col("family") == "info")
    versions = cells.select(
        "rowkey", "version",
        F.when(F.col("qualifier") == "user_sex", F.col("value")).alias("sex"),
        F.when(F.col("qualifier") == "user_age", F.col("value")).alias("age"))
    joined = temporal_join(facts, F.col("id").cast("string"), _utc_millis("update_time"), versions,
                           "rowkey", "version", ["sex", "age"], matched_name="rowkey")
    return joined.select("rowkey", "id", "sex", "age", "name", *POSITION)


def user_changes_lookup_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User changes with the store row current when the job runs (processing-time lookup)."""
    facts = user_changes(spark, sf_dir)
    dim = newest_cells(read_cells(spark, sf_dir), "info", ("user_sex", "user_age"))
    joined = lookup_join(facts, F.col("id").cast("string"), dim)
    return joined.select("rowkey", "id", F.col("user_sex").alias("sex"), F.col("user_age").alias("age"),
                         "name", *POSITION, F.current_timestamp().alias("proc_time"))


def live_order_value_by_user_sex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current orders and their value grouped by the ordering user's sex in the store."""
    orders = current_orders(spark, sf_dir)
    sex = newest_cells(read_cells(spark, sf_dir), "info", ("user_sex",))
    joined = lookup_join(orders, F.col("user_id").cast("string"), sex)
    return (joined.groupBy(F.col("user_sex").alias("sex"))
            .agg(F.count("*").cast("bigint").alias("orders"),
                 F.sum("amount").cast("decimal(24,2)").alias("total_amount")))


def user_lookup_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changed user ids with no row at all in the user store, with their change counts."""
    changes = user_changes(spark, sf_dir).where(F.col("id").isNotNull())
    per_id = changes.groupBy("id").agg(
        F.sum(F.when(F.col("_op").isin("+I", "+U", "-D"), 1).otherwise(0)).cast("bigint").alias("changes"))
    keys = read_cells(spark, sf_dir).select("rowkey").distinct()
    return per_id.join(keys, F.col("id").cast("string") == F.col("rowkey"), "left_anti")


def _reverse_order() -> F.Column:
    return F.struct(
        (-F.coalesce(F.col("kafka_partition"), F.lit(-1))).alias("p"), (-F.col("kafka_offset")).alias("o"),
        (-F.col("row_index")).alias("r"), F.when(F.col("_op") == "-U", 1).otherwise(0).alias("i"))


def _reverse_bucket(span: int) -> F.Column:
    return F.struct((-F.coalesce(F.col("kafka_partition"), F.lit(-1))).alias("p"),
                    (-F.floor(F.col("kafka_offset") / F.lit(span))).alias("b"))


def name_history(changes: DataFrame, bucket_span: int = 1 << 20) -> DataFrame:
    """Versioned history of user names from a user changelog.

    An insert or after-image opens a version unless its name and update time equal the
    open version's; a delete closes the open version; before-images are ignored.  Each
    version is valid from its update time to the next version's (or the closing
    delete's) update time.  Three distributed passes, each split by offset bucket so a
    hot user never lands in a single task: previous row (is this a new version?),
    next event (where does it end?), and the version number.
    """
    rows = changes.where(F.col("id").isNotNull() & F.col("_op").isin("+I", "+U", "-D"))
    rows = previous_row(rows, ["id"], change_order(), offset_bucket(span=bucket_span),
                        F.struct(F.col("_op").alias("op"), "name", "update_time"))
    prev_open = F.col("_prev").isNotNull() & F.col("_prev.op").isin("+I", "+U")
    same = prev_open & F.col("_prev.name").eqNullSafe(F.col("name")) & \
        F.col("_prev.update_time").eqNullSafe(F.col("update_time"))
    upsert = F.col("_op").isin("+I", "+U")
    events = rows.withColumn("_starts", upsert & ~same).where(
        F.col("_starts") | ((F.col("_op") == "-D") & prev_open)).drop("_prev")
    events = previous_row(events, ["id"], _reverse_order(), _reverse_bucket(bucket_span),
                          F.struct(F.col("_op").alias("op"), "update_time"), name="_next")
    versions = events.where("_starts")
    versions = running_count(versions, ["id"], change_order(), offset_bucket(span=bucket_span), name="version")
    return versions.select(
        "id", F.col("version").cast("int").alias("version"), "name",
        F.col("update_time").alias("valid_from"), F.col("_next.update_time").alias("valid_to"),
        F.coalesce(F.col("_next.op") == "-D", F.lit(False)).alias("ended_by_delete"))


def user_name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per version of each user's name, with validity bounds."""
    return name_history(user_changes(spark, sf_dir))
