"""Jobs over the policy table (``insure.policy_pay``): snapshot plus changes.

The table existed before the captured window, so its history is the snapshot
(read as inserts, ahead of everything else) followed by the topic's changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.changelog import filter_images, latest_by_key, retract_sum_global
from tributary.operators.decode import change_order
from tributary.operators.sequence import offset_bucket, previous_row
from tributary.plans.changelogs import policy_changes
from tributary.session import table_path
from tributary.sinks.keyed import kv_hash_rows
from tributary.sources.snapshot import snapshot_then_log
from tributary.tables import POLICY_PAY

POLICY_COLUMNS = [f.name for f in POLICY_PAY.fields]
POSITION = ["_op", "kafka_partition", "kafka_offset", "row_index"]
PAID_STATUSES = ("payYet", "partRefund", "selfAccSucess")
SNAPSHOT = "policy_snapshot"


def policy_changes_with_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Policy changelog with each message's database, table, SQL types, key names and capture time."""
    ch = policy_changes(spark, sf_dir,
                        metadata=("database", "table", "sql_type", "pk_names", "ingestion_ts"))
    return ch.select(*POLICY_COLUMNS, "database", "table", "sql_type", "pk_names", "ingestion_ts", *POSITION)


def policy_changes_explicit_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Policy changelog where a JSON null in an update's before-image means NULL, not unchanged."""
    return policy_changes(spark, sf_dir, old_nulls="explicit").select(*POLICY_COLUMNS, *POSITION)


def policy_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot rows as inserts (position NULL, -1, 0), then the topic's policy changelog."""
    snapshot = spark.read.parquet(table_path(sf_dir, SNAPSHOT))
    changes = policy_changes(spark, sf_dir).select(*POLICY_COLUMNS, *POSITION)
    return snapshot_then_log(snapshot, changes, POLICY_COLUMNS)


def policy_changelog_with_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The policy table as one changelog: snapshot inserts first, then every later change."""
    return policy_changelog(spark, sf_dir)


def current_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current policy table: snapshot plus changelog folded per policy_id."""
    return latest_by_key(policy_changelog(spark, sf_dir), ["policy_id"]).select(*POLICY_COLUMNS)


def policy_numbers_by_pay_type_hash(spark: SparkSession, sf_dir: str, hash_name: str = "test_gender") -> DataFrame:
    """Signed sum of insured persons per pay type, as the fields of one key-value hash.

    A group with no live rows, a NULL pay type, or only NULL numbers has no field.
    """
    changes = policy_changelog(spark, sf_dir)
    from tributary.operators.changelog import signed_aggregates

    live, total, live_values = signed_aggregates("numbers")
    sums = changes.groupBy("pay_type").agg(live, total, live_values)
    groups = sums.where((F.col("_live") != 0) & (F.col("_live_values") != 0) & F.col("pay_type").isNotNull())
    return kv_hash_rows(groups, hash_name, field=F.col("pay_type"), value=F.col("_total").cast("bigint"))


def paid_insured_total(spark: SparkSession, sf_dir: str, label: str = "aaaa") -> DataFrame:
    """One running total of insured persons over paid policies, under a constant label."""
    paid = filter_images(policy_changelog(spark, sf_dir), "pay_status", PAID_STATUSES)
    return retract_sum_global(paid, "numbers", "PAY_DATE", label, sum_name="insurance_person_cn")


def _with_previous(changes: DataFrame, keep_ops: tuple[str, ...] | None = None,
                   bucket_span: int | None = None) -> DataFrame:
    """Attach ``_prev``: the previous changelog row of the same policy (op plus values)."""
    rows = changes.where(F.col("policy_id").isNotNull())
    if keep_ops is not None:
        rows = rows.where(F.col("_op").isin(*keep_ops))
    value = F.struct(F.col("_op").alias("op"), *[F.col(c) for c in POLICY_COLUMNS])
    bucket = offset_bucket(span=bucket_span) if bucket_span else offset_bucket()
    return previous_row(rows, ["policy_id"], change_order(), bucket, value)


def _same_values(prefix: str) -> F.Column:
    cond = F.lit(True)
    for c in POLICY_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}.{c}"))
    return cond


def normalize_policy_changes(changes: DataFrame, bucket_span: int | None = None) -> DataFrame:
    """Repair a policy changelog so that signed sums count every change once.

    Walking each key in change order with its live row: an insert or after-image
    becomes ``+I`` when nothing is live, nothing when equal to the live row, else a
    ``-U`` of the live row and a ``+U`` of the new one; a delete retracts the live row
    (nothing when none is live); before-images are ignored.  The live row before a
    row is the previous non-``-U`` row of its key when that one is not a delete, so
    this is one distributed ``lag`` (see :mod:`tributary.operators.sequence`).
    """
    rows = _with_previous(changes, keep_ops=("+I", "+U", "-D"), bucket_span=bucket_span)
    prev_live = F.col("_prev").isNotNull() & F.col("_prev.op").isin("+I", "+U")
    upsert = F.col("_op").isin("+I", "+U")
    emitted = (
        F.when(upsert & ~prev_live, F.array(F.struct(F.lit("+I").alias("op"), F.lit(False).alias("old"))))
        .when(upsert & prev_live & _same_values("_prev"), F.array())
        .when(upsert, F.array(F.struct(F.lit("-U").alias("op"), F.lit(True).alias("old")),
                              F.struct(F.lit("+U").alias("op"), F.lit(False).alias("old"))))
        .when(prev_live, F.array(F.struct(F.lit("-D").alias("op"), F.lit(True).alias("old"))))
        .otherwise(F.array())
    )
    out = rows.select("*", F.explode(emitted).alias("_e"))
    values = [F.when(F.col("_e.old"), F.col(f"_prev.{c}")).otherwise(F.col(c)).alias(c) for c in POLICY_COLUMNS]
    return out.select(*values, F.col("_e.op").alias("_op"), "kafka_partition", "kafka_offset", "row_index")


def normalized_policy_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot plus changes of the policy table, repaired so signed sums never double count."""
    return normalize_policy_changes(policy_changelog(spark, sf_dir))


def check_before_images(changes: DataFrame, bucket_span: int | None = None) -> DataFrame:
    """Flag each ``-U``/``-D`` whose image differs from the key's live row just before it.

    The live row before a row is the previous row of its key when that one is an
    insert or after-image; after a before-image or a delete nothing is live.
    """
    rows = _with_previous(changes, bucket_span=bucket_span)
    prev_live = F.col("_prev").isNotNull() & F.col("_prev.op").isin("+I", "+U")
    problem = (F.when(~prev_live, F.lit("no_live_row"))
               .when(~_same_values("_prev"), F.lit("mismatch")))
    return rows.where(F.col("_op").isin("-U", "-D")).select(
        "policy_id", "kafka_partition", "kafka_offset", "row_index", "_op", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def policy_before_image_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Before-images of the policy changelog that do not match the row they claim to replace."""
    return check_before_images(policy_changelog(spark, sf_dir))
