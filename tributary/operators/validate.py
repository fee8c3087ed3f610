"""Strict decoding: find every record a strict decode would reject, with the reason.

Reasons, first that applies: ``tombstone`` (NULL value); ``not_json`` (value, or the
envelope's message, is not a JSON object); ``no_message`` (envelope without
message); ``no_table`` (message lacks database or table); ``bad_type`` (type not
exactly INSERT, UPDATE, DELETE or CREATE); ``bad_shape`` (data missing, a null or
non-object element, or an UPDATE whose old is missing or shorter than data);
``bad_value`` (a declared column whose value breaks the typing rules).  Messages of
tables that are not declared are skipped before any check.  All checks are column
expressions over the parsed variant: one narrow pass, no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.functions.json_types import get_field, is_bad, kind, typed_columns
from tributary.operators.decode import message_field, value_text

REASONS = ("tombstone", "not_json", "no_message", "no_table", "bad_type", "bad_shape", "bad_value")


def _is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def reject_reasons(records: DataFrame, *, envelope: bool | Column, tables: Mapping[tuple[str, str], StructType],
                   time_columns: Sequence[str] = (), timestamp_format: str = "SQL",
                   skip_types: Sequence[str] = ("CREATE",)) -> DataFrame:
    """Rejected records only: ``topic, partition, offset, reason``.

    ``envelope`` is a bool or a boolean column (per record, for mixed topics).
    ``tables`` maps (database, table) to the declared schema.  Messages of ``skip_types``
    hold no rows and are passed over.  Record-level reasons
    are flat column expressions.  Records that pass them have their elements
    exploded in the same generator that carries the record itself (conditions sit
    inside the ``explode``, so no pushed-down filter re-parses anything), every declared
    field is typed in staged projections, and only rejected rows are deduplicated: the
    records are scanned and parsed once.
    """
    env_col = envelope if isinstance(envelope, Column) else F.lit(bool(envelope))
    parsed = F.try_parse_json(value_text(records))
    topic = F.col("topic") if "topic" in records.columns else F.lit(None).cast("string").alias("topic")
    df = records.select(topic, "partition", "offset", "value", parsed.alias("_top"))
    msg_v = F.try_variant_get(F.col("_top"), "$.message", "variant")
    inner = F.try_parse_json(F.when(kind(msg_v) == "STRING", F.try_variant_get(msg_v, "$", "string"))
                             .when(msg_v.isNotNull() & ~F.is_variant_null(msg_v), F.to_json(msg_v)))
    df = df.select("*", (msg_v.isNotNull() & ~F.coalesce(F.is_variant_null(msg_v), F.lit(False)))
                   .alias("_has_message"), F.when(env_col, inner).otherwise(F.col("_top")).alias("_msg"))
    database = message_field("database")
    table = message_field("table")
    type_col = message_field("type")
    data = message_field("data", "array<variant>")
    old = message_field("old", "array<variant>")

    names = list(tables)
    table_id = None
    for i, (db, tb) in enumerate(names):
        this = (database == db) & (table == tb)
        table_id = F.when(this, F.lit(i)) if table_id is None else table_id.when(this, F.lit(i))

    def all_objects(arr: Column) -> Column:
        return F.coalesce(F.forall(arr, lambda e: _is_object(e)), F.lit(False))

    change = type_col.isin("INSERT", "UPDATE", "DELETE")
    bad_shape = change & (data.isNull() | ~all_objects(data) |
                          ((type_col == "UPDATE") & (old.isNull() | ~all_objects(old) |
                                                     (F.size(old) < F.size(data)))))
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~_is_object(F.col("_top")), F.lit("not_json"))
        .when(env_col & ~F.col("_has_message"), F.lit("no_message"))
        .when(~_is_object(F.col("_msg")), F.lit("not_json"))
        .when(database.isNull() | table.isNull(), F.lit("no_table"))
        .when(F.col("_table_id").isNull(), F.lit(None))
        .when(~(type_col.isin("INSERT", "UPDATE", "DELETE", *skip_types)) | type_col.isNull(), F.lit("bad_type"))
        .when(bad_shape, F.lit("bad_shape"))
    )
    staged = df.withColumn("_table_id", table_id).withColumn("reason", reason) \
        .select("topic", "partition", "offset", "_msg", "_table_id", "reason")
    to_check = F.when(F.col("reason").isNull() & F.col("_table_id").isNotNull() & change, F.concat(
        data, F.when(type_col == "UPDATE", old).otherwise(F.array().cast("array<variant>"))))
    # One generator pass: position 0 carries the record (and its record-level reason), the
    # following positions carry the elements whose values are checked.
    rows = staged.select("topic", "partition", "offset", "_table_id", "reason", F.posexplode(
        F.concat(F.array(F.lit(None).cast("variant")), F.coalesce(to_check, F.array().cast("array<variant>")))
    ).alias("_pos", "_e"))

    sources = {}
    for i, (db, tb) in enumerate(names):
        for j, f in enumerate(tables[(db, tb)].fields):
            sources[f"t{i}f{j}"] = (F.when(F.col("_table_id") == i, get_field(F.col("_e"), f.name)), f.dataType,
                                    f.name in time_columns)
    typed = typed_columns(rows, sources, ["topic", "partition", "offset", "reason", "_pos"], timestamp_format)
    bad = F.lit(False)
    for n in sources:
        bad = bad | F.coalesce(is_bad(F.col(f"_v_{n}"), F.col(n)), F.lit(False))
    found = F.when(F.col("_pos") == 0, F.col("reason")).when(bad, F.lit("bad_value"))
    # Record-level and value rejects are disjoint per record; only rejected rows are deduplicated.
    rejects = typed.select("topic", "partition", "offset", F.explode(
        F.when(found.isNotNull(), F.array(found))).alias("reason"))
    return rejects.distinct()


def fail_on_rejects(records: DataFrame, *, envelope: bool, tables: Mapping[tuple[str, str], StructType] | None,
                    schema: StructType, time_columns: Sequence[str] = (), timestamp_format: str = "SQL",
                    skip_types: Sequence[str] = ("CREATE",)) -> DataFrame:
    """Rows that make the job fail when any record would be rejected by a strict decode.

    Returns a DataFrame with ``schema``'s columns that is empty when every record is
    accepted; evaluating it raises an error naming the first reject it meets.  A
    strict decode unions it with its output, so the check runs with the job.
    """
    if not tables:
        raise ValueError("strict decoding needs database and table to be set")
    rejects = reject_reasons(records, envelope=envelope, tables=tables, time_columns=time_columns,
                             timestamp_format=timestamp_format, skip_types=skip_types)
    position = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    message = F.concat(F.lit("strict decode rejected record "), position, F.lit(": "), F.col("reason"))
    # The error sits in a filter: unlike a column, it is evaluated whichever columns a query keeps.
    return rejects.where(F.raise_error(message).cast("boolean")).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def split_quarantine(records: DataFrame, *, envelope: bool | Column,
                     tables: Mapping[tuple[str, str], StructType]) -> tuple[DataFrame, DataFrame]:
    """(accepted records, rejects with reason): write the rejects to a quarantine table and
    decode the accepted ones.  Rejects are few; the accepted side is an anti-join on the
    record position, with the rejects broadcast by Spark when its size estimate allows."""
    rejects = reject_reasons(records, envelope=envelope, tables=tables)
    accepted = records.join(rejects.select("topic", "partition", "offset"), ["topic", "partition", "offset"],
                            "left_anti")
    return accepted, rejects
