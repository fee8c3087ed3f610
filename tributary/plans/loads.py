"""Bulk loads: current tables cut into batches for a bulk-load target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.changelog import latest_by_key, net_changes
from tributary.plans.changelogs import table_changes, topic_records
from tributary.plans.orders import current_orders
from tributary.plans.policies import POLICY_COLUMNS, POSITION, SNAPSHOT, current_policies
from tributary.session import scratch_path, table_path
from tributary.sinks.daily_loads import LABEL, day_starts, load_days, loaded_days, next_positions, read_loaded, unread, with_load_day
from tributary.sinks.keyed import json_batches
from tributary.sources.snapshot import snapshot_as_changes
from tributary.tables import POLICY_PAY, source_table

DAY_ROWS = "change string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POLICY_PAY.fields)


def json_bulk_load(spark: SparkSession, sf_dir: str, batch_size: int = 1000) -> DataFrame:
    """Current policies as JSON-array batches of at most ``batch_size`` records."""
    return json_batches(current_policies(spark, sf_dir), batch_size, ["policy_id"])


def typed_rows(orders: DataFrame) -> DataFrame:
    """Orders mapped to the load target's schema: id, name (the status), amount times ten."""
    return orders.select(F.col("id").cast("bigint").alias("id"), F.col("status").alias("name"),
                         (F.col("amount") * F.lit(10)).cast("double").alias("amount"))


def typed_bulk_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the typed bulk load (one per current order)."""
    return typed_rows(current_orders(spark, sf_dir))


def policy_copy(spark: SparkSession, snapshot: DataFrame, folder: str) -> DataFrame:
    """The warehouse copy of the policy table: the snapshot with all loaded days applied in order."""
    days = read_loaded(spark, folder, "rows", DAY_ROWS, loaded_days(spark, folder))
    applied = days.select(*POLICY_COLUMNS, F.when(F.col("change") == "delete", "-D").otherwise("+U").alias("_op"),
                          F.lit(None).cast("int").alias("kafka_partition"), F.unix_date(LABEL).cast("long").alias("kafka_offset"),
                          F.lit(0).alias("row_index"))
    return latest_by_key(snapshot_as_changes(snapshot, POLICY_COLUMNS, applied).unionByName(applied), ["policy_id"]).select(*POLICY_COLUMNS)


def load_policy_days(spark: SparkSession, sf_dir: str, folder: str, until: str | None = None) -> list[str]:
    """Load the net policy changes of each day that is not in ``folder`` yet; returns the days loaded.

    The first run starts from the snapshot, later ones from the copy and the saved positions.
    """
    table = source_table("insure.policy_pay")
    records = unread(topic_records(spark, sf_dir, table.topic, dedupe=False, spread=False), spark, folder)
    starts = day_starts(records)
    changes = with_load_day(table_changes(records, table).select(*POLICY_COLUMNS, *POSITION), starts)
    before = policy_copy(spark, spark.read.parquet(table_path(sf_dir, SNAPSHOT)), folder)
    base = snapshot_as_changes(before, POLICY_COLUMNS, changes).withColumn(LABEL, F.lit(None).cast("date"))
    net = net_changes(base.unionByName(changes), ["policy_id"], POLICY_COLUMNS, LABEL)
    return load_days(spark, folder, net, next_positions(records, starts), until)


def policy_daily_delta_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net policy changes of each day, loaded into a new warehouse copy as one labelled batch a day."""
    folder = scratch_path(spark, "policy-loads")
    load_policy_days(spark, sf_dir, folder)
    return read_loaded(spark, folder, "rows", DAY_ROWS, loaded_days(spark, folder)).select(LABEL, "policy_id", "change", *POLICY_COLUMNS[1:])
