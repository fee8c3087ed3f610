"""Decoding of change messages into a typed changelog.

A change message (one per database transaction batch) looks like::

    {"data": [{...row...}, ...], "old": [{...changed columns before...}, ...],
     "type": "INSERT" | "UPDATE" | "DELETE" | "CREATE" | ...,
     "database": "...", "table": "...", "pkNames": [...], "sqlType": {...},
     "es": <commit ms>, "ts": <capture ms>, ...}

On an *enveloped* topic each record instead holds
``{"batch_id", "time", "message": "<change message as JSON text>", "md5", "timestamp"}``.

:func:`decode_changes` turns a DataFrame of such records into a changelog: one row
per row image, with the declared columns typed by :mod:`tributary.functions.json_types`
and four bookkeeping columns:

``_op``
    ``+I`` insert, ``-U`` before-image of an update, ``+U`` after-image, ``-D`` delete.
``kafka_partition``, ``kafka_offset``, ``row_index``
    where the image came from; together with ``_op`` they order all changes of one key,
    since every change of a row stays in one topic partition.

The whole decode is one narrow Spark stage: JSON is parsed once into a variant,
the message is filtered and cut before a single ``explode``, and every column is a
built-in expression.  There is no shuffle and no Python worker.

Lenient rules (``ignore_errors=True``): tombstones, unparsable JSON, envelopes
without ``message``, other tables and types other than exactly ``INSERT``,
``UPDATE``, ``DELETE`` give no rows.  A null element, a non-object element, or (for
an update) a missing ``old[i]`` ends the message at that index; earlier elements
stay.  A bad value is NULL on its own.  Strict mode (``ignore_errors=False``) fails
the job on the first record :mod:`tributary.operators.validate` would reject.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.functions.json_types import get_field, is_json_null, json_number, kind, typed_columns

CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")
OPS = ("+I", "-U", "+U", "-D")
METADATA_KEYS = ("database", "table", "sql_type", "pk_names", "ingestion_ts", "es")
POSITION_COLUMNS = ("kafka_partition", "kafka_offset", "row_index")


def value_text(records: DataFrame) -> Column:
    """The record value as UTF-8 text (NULL for a tombstone)."""
    value_type = records.schema["value"].dataType.simpleString()
    return F.col("value").cast("string") if value_type == "binary" else F.col("value")


def parse_records(records: DataFrame, envelope: bool) -> DataFrame:
    """Add ``_env`` (parsed envelope or NULL) and ``_msg`` (parsed change message).

    Both are variants; a value that is not JSON gives NULL.  The envelope's
    ``message`` is JSON text inside a JSON string, so it is parsed a second time.
    """
    parsed = F.try_parse_json(value_text(records))
    if envelope:
        out = records.withColumn("_env", parsed)
        message = F.try_variant_get(F.col("_env"), "$.message", "string")
        return out.withColumn("_msg", F.try_parse_json(message))
    return records.withColumn("_env", F.lit(None).cast("variant")).withColumn("_msg", parsed)


def message_field(name: str, spark_type: str = "string") -> Column:
    """A top-level field of the parsed change message, NULL when absent or mistyped."""
    return F.try_variant_get(F.col("_msg"), f"$.{name}", spark_type)


def _first_bad(elements: Column) -> Column:
    """Number of leading elements that are JSON objects."""
    pos = F.array_position(F.transform(elements, lambda e: ~F.coalesce(kind(e).startswith("OBJECT"),
                                                                       F.lit(False))), True)
    return F.when(pos == 0, F.size(elements)).otherwise(pos - 1)


def _image_rows(type_col: Column, data: Column, old: Column, paired: bool = False) -> Column:
    """Array of (row_index, _op, after, before) structs, one per emitted image, in order.

    After-images of updates have ``before`` only when ``paired``.
    """
    ops = (F.when(type_col == "INSERT", F.array(F.lit("+I")))
           .when(type_col == "DELETE", F.array(F.lit("-D")))
           .when(type_col == "UPDATE", F.array(F.lit("-U"), F.lit("+U"))))
    n_data = _first_bad(data)
    n_old = F.coalesce(_first_bad(old), F.lit(0))
    n = F.when(type_col == "UPDATE", F.least(n_data, n_old)).otherwise(n_data)
    kept = F.slice(data, 1, n)
    per_element = F.transform(
        kept,
        lambda e, i: F.transform(
            ops,
            lambda op: F.struct(
                i.alias("row_index"),
                op.alias("_op"),
                e.alias("after"),
                F.when(op.isin("-U", "+U") if paired else op == "-U", F.try_element_at(old, i + 1)).alias("before"),
            ),
        ),
    )
    return F.flatten(per_element)


def _typed_images(exploded: DataFrame, schema: StructType, old_nulls: str, timestamp_format: str,
                  time_columns: Sequence[str], keep: list[str], earlier: Sequence[str] = ()) -> DataFrame:
    """Type the after- and before-image of every exploded row, then pick the image by ``_op``."""
    if old_nulls not in ("unchanged", "explicit"):
        raise ValueError("old_nulls must be 'unchanged' or 'explicit'")
    sources = {}
    for i, f in enumerate(schema.fields):
        is_time = f.name in time_columns
        sources[f"a{i}"] = (get_field(F.col("_r.after"), f.name), f.dataType, is_time)
        sources[f"b{i}"] = (get_field(F.col("_r.before"), f.name), f.dataType, is_time)
    typed = typed_columns(exploded, sources, [*keep, "_r"], timestamp_format)
    cols = []
    for i, f in enumerate(schema.fields):
        after, before = F.col(f"a{i}"), F.col(f"b{i}")
        if old_nulls == "unchanged":
            before_image = F.when(is_json_null(F.col(f"_v_b{i}")), after).otherwise(before)
        else:
            before_image = F.when(F.col(f"_v_b{i}").isNotNull(), before).otherwise(after)
        cols.append(F.when(F.col("_r._op") == "-U", before_image).otherwise(after).alias(f.name))
        if f.name in earlier:
            cols.append(F.when(F.col("_r._op") == "+U", before_image).alias(f"before_{f.name}"))
    return typed.select(*keep, "_r", *cols)


def _metadata_column(key: str) -> Column:
    if key == "database":
        return message_field("database").alias("database")
    if key == "table":
        return message_field("table").alias("table")
    if key == "sql_type":
        return message_field("sqlType", "map<string,int>").alias("sql_type")
    if key == "pk_names":
        return message_field("pkNames", "array<string>").alias("pk_names")
    if key == "ingestion_ts":
        return F.timestamp_millis(message_field("ts", "bigint")).alias("ingestion_ts")
    if key == "es":
        return json_number(message_field("es", "variant")).alias("es")
    raise ValueError(f"unknown metadata key {key!r}; known keys: {', '.join(METADATA_KEYS)}")


def decode_changes(
    records: DataFrame,
    schema: StructType,
    *,
    envelope: bool = True,
    database: str | None = None,
    table: str | None = None,
    info: Iterable[str] = (),
    info_on: str = "insert",
    metadata: Iterable[str] = (),
    ignore_errors: bool = True,
    old_nulls: str = "unchanged",
    timestamp_format: str = "SQL",
    time_columns: Sequence[str] = (),
    earlier: Sequence[str] = (),
    skip_types: Sequence[str] = ("CREATE",),
) -> DataFrame:
    """Decode topic records into a typed changelog.

    ``records`` has Kafka's columns (at least ``value``, ``partition``, ``offset``).
    ``schema`` declares the row columns; nothing is inferred.  ``database`` and
    ``table`` keep only messages naming exactly that database and table, before any
    row is typed.  ``info`` names envelope fields (such as ``batch_id``, ``md5``) to
    attach as ``info_<name>`` columns, on ``+I`` rows only (``info_on='insert'``) or
    on every row (``info_on='all'``).  ``metadata`` appends message fields in the order
    asked (see :data:`METADATA_KEYS`).  ``old_nulls='explicit'`` makes a JSON null in
    an update's ``old`` mean NULL instead of "unchanged".  ``earlier`` names columns whose
    value before the update is added to ``+U`` rows as ``before_<name>``, so that a stream
    can see a change without joining the two images.  ``skip_types`` are schema changes that
    a strict decode passes over, such as ``ALTER``; any other type fails it.
    """
    info = list(info)
    metadata = list(metadata)
    if info and not envelope:
        raise ValueError("envelope fields need envelope=True")
    if info_on not in ("insert", "all"):
        raise ValueError("info_on must be 'insert' or 'all'")
    meta_cols = [_metadata_column(k) for k in metadata]

    parsed = parse_records(records, envelope)
    type_col = message_field("type")
    wanted = type_col.isin(*CHANGE_TYPES)
    if database is not None:
        wanted = wanted & (message_field("database") == F.lit(database))
    if table is not None:
        wanted = wanted & (message_field("table") == F.lit(table))
    data = message_field("data", "array<variant>")
    old = message_field("old", "array<variant>")
    rows = F.when(wanted, _image_rows(type_col, data, old, bool(earlier)))

    info_cols = [F.try_variant_get(F.col("_env"), f"$.{name}", "string").alias(f"info_{name}")
                 for name in info]
    exploded = parsed.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        *info_cols,
        *meta_cols,
        F.explode(rows).alias("_r"),
    )
    keep = ["kafka_partition", "kafka_offset", *[f"info_{n}" for n in info], *metadata]
    typed = _typed_images(exploded, schema, old_nulls, timestamp_format, time_columns, keep, earlier)
    if info_on == "insert":
        info_out = [F.when(F.col("_r._op") == "+I", F.col(f"info_{n}")).alias(f"info_{n}") for n in info]
    else:
        info_out = [F.col(f"info_{n}") for n in info]
    out = typed.select(
        *[f.name for f in schema.fields],
        *info_out,
        *[F.col(k) for k in metadata],
        *[F.col(f"before_{c}") for c in earlier],
        F.col("_r._op").alias("_op"),
        "kafka_partition",
        "kafka_offset",
        F.col("_r.row_index").alias("row_index"),
    )
    if ignore_errors:
        return out
    from tributary.operators.validate import fail_on_rejects

    tables = {(database, table): schema} if database and table else None
    failures = fail_on_rejects(records, envelope=envelope, tables=tables, schema=schema,
                               time_columns=time_columns, timestamp_format=timestamp_format, skip_types=skip_types)
    filler = [F.lit(None).cast(out.schema[c].dataType).alias(c) for c in out.columns[len(schema.fields):]]
    return out.unionByName(failures.select(*failures.columns, *filler))


def once_per_change(changes: DataFrame) -> DataFrame:
    """Drop changes that come from copies of one record; ``changes`` must stem from one topic."""
    return changes.dropDuplicates(["kafka_partition", "kafka_offset", "row_index", "_op"])


def image_rank(op: Column) -> Column:
    """0 for a before-image (``-U``), 1 otherwise: orders ``-U`` ahead of its ``+U``."""
    return F.when(op == "-U", F.lit(0)).otherwise(F.lit(1))


def change_order(partition: str = "kafka_partition", offset: str = "kafka_offset",
                 row_index: str = "row_index", op: str = "_op") -> Column:
    """Sort key of changelog rows: position in the topic, then -U before +U."""
    return F.struct(
        F.col(partition).alias("p"),
        F.col(offset).alias("o"),
        F.col(row_index).alias("r"),
        image_rank(F.col(op)).alias("i"),
    )


def sign(op: Column) -> Column:
    """+1 for ``+I`` and ``+U``, -1 for ``-U`` and ``-D``."""
    return F.when(op.isin("+I", "+U"), F.lit(1)).otherwise(F.lit(-1))


def decode_keys(records: DataFrame, tables: Sequence, envelope: bool, metadata: Iterable[str] = ()) -> DataFrame:
    """Changelog rows of several tables from one pass over a topic, with their primary keys.

    ``tables`` are objects with ``database``, ``table``, ``schema`` and ``keys``.  Each
    record is parsed once; images are emitted for whichever listed table its message
    names, under the same lenient rules as :func:`decode_changes`, and only the key
    columns are typed.  Output: ``database, table, key_text`` (key values as text joined
    by ``|``, NULL when a part is NULL), the requested metadata, ``_op`` and positions.
    """
    metadata = list(metadata)
    meta_cols = [_metadata_column(k) for k in metadata]
    parsed = parse_records(records, envelope)
    type_col = message_field("type")
    db_col, tb_col = message_field("database"), message_field("table")
    table_id = None
    for i, t in enumerate(tables):
        this = (db_col == t.database) & (tb_col == t.table)
        table_id = F.when(this, F.lit(i)) if table_id is None else table_id.when(this, F.lit(i))
    wanted = type_col.isin(*CHANGE_TYPES) & table_id.isNotNull()
    data = message_field("data", "array<variant>")
    old = message_field("old", "array<variant>")
    exploded = parsed.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        table_id.alias("_table_id"), *meta_cols,
        F.explode(F.when(wanted, _image_rows(type_col, data, old))).alias("_r"))
    sources = {}
    for i, t in enumerate(tables):
        for j, k in enumerate(t.keys):
            field = t.schema[k]
            pick = F.col("_table_id") == i
            sources[f"a{i}_{j}"] = (F.when(pick, get_field(F.col("_r.after"), k)), field.dataType, False)
            sources[f"b{i}_{j}"] = (F.when(pick, get_field(F.col("_r.before"), k)), field.dataType, False)
    keep = ["kafka_partition", "kafka_offset", "_table_id", *metadata]
    typed = typed_columns(exploded, sources, [*keep, "_r"])
    key_text, database, table = None, None, None
    for i, t in enumerate(tables):
        parts = []
        for j, _ in enumerate(t.keys):
            after, before = F.col(f"a{i}_{j}"), F.col(f"b{i}_{j}")
            parts.append(F.when(F.col("_r._op") == "-U", 
                                F.when(is_json_null(F.col(f"_v_b{i}_{j}")), after).otherwise(before))
                         .otherwise(after).cast("string"))
        any_null = F.lit(False)
        for p in parts:
            any_null = any_null | p.isNull()
        text = F.when(~any_null, F.concat_ws("|", *parts))
        pick = F.col("_table_id") == i
        key_text = F.when(pick, text) if key_text is None else key_text.when(pick, text)
        database = F.when(pick, F.lit(t.database)) if database is None else database.when(pick, F.lit(t.database))
        table = F.when(pick, F.lit(t.table)) if table is None else table.when(pick, F.lit(t.table))
    return typed.select(database.alias("database"), table.alias("table"), key_text.alias("key_text"),
                        *metadata, F.col("_r._op").alias("_op"), "kafka_partition", "kafka_offset",
                        F.col("_r.row_index").alias("row_index"))
