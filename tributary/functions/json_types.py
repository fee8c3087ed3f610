"""Typing of JSON values held as Spark variants.

A change message carries its row values as JSON, usually quoted (``"id":"7"``),
sometimes bare (``"amount":12.5``).  These functions turn one variant value into a
column of a declared Spark type, following fixed rules per type:

=========================  ==========================================================
declared type              accepted JSON
=========================  ==========================================================
boolean                    JSON boolean; text equal to ``true`` after trimming, any case
                           (all other values are false)
tinyint, smallint          trimmed integer text or an integral number; fraction or
                           overflow is bad
int, bigint                an in-range number (truncated toward zero), or trimmed
                           integer text
float, double              a number, or trimmed numeric text
decimal(p, s)              a number, or untrimmed exact decimal text; rounded half-up,
                           bad on overflow
string                     string text verbatim; other scalars, objects and arrays as
                           compact JSON
binary                     base64 text
date                       ``yyyy-MM-dd``
time (int ms of day)       ``HH:mm:ss[.fraction]``; the fraction is dropped
timestamp_ntz              ``yyyy-MM-dd HH:mm:ss[.fraction]`` (SQL style) or
                           ``yyyy-MM-ddTHH:mm[:ss[.fraction]]`` (ISO style)
timestamp (UTC instant)    as timestamp_ntz followed by ``Z``
array, map, struct         element by element, recursively
=========================  ==========================================================

A bad value becomes NULL on its own; strict callers detect bad values with
:func:`is_bad` and reject the record.  All expressions are built-in Spark SQL
functions, so they run inside the JVM with no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

# Characters removed by trimming: every code point up to and including the space.
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_INTEGER_TEXT = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_TEXT = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?\z"
_SQL_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
_ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_INTEGRAL_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))\z"

TIMESTAMP_FORMATS = ("SQL", "ISO-8601")


def field_path(name: str) -> str:
    """JSON path of a top-level object field, quoting names that need it."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return f"$.{name}"
    return "$['" + name.replace("'", "\\'") + "']"


def get_field(v: Column, name: str) -> Column:
    """The variant value of field ``name``: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, field_path(name), "variant")


def kind(v: Column) -> Column:
    """Type name of a variant value, such as ``STRING``, ``BIGINT`` or ``OBJECT<...>``."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True for an absent value or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def json_number(v: Column, spark_type: str = "bigint") -> Column:
    """The value of a JSON number; NULL for text, booleans and anything else."""
    return F.when(F.coalesce(kind(v).rlike(_NUMBER_KIND), F.lit(False)), F.try_variant_get(v, "$", spark_type))


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _trim(s: Column) -> Column:
    return F.regexp_replace(s, _TRIM, "")


def _try_cast(c: Column, spark_type: str) -> Column:
    return c.try_cast(spark_type)


def time_of_day_ms(text: Column) -> Column:
    """Milliseconds of the day for ``HH:mm:ss[.fraction]`` text; NULL for anything else."""
    h = F.regexp_extract(text, _TIME_TEXT, 1).try_cast("int")
    m = F.regexp_extract(text, _TIME_TEXT, 2).try_cast("int")
    s = F.regexp_extract(text, _TIME_TEXT, 3).try_cast("int")
    ok = text.rlike(_TIME_TEXT) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600000 + m * 60000 + s * 1000)


def _timestamp_ntz_from_text(text: Column, timestamp_format: str) -> Column:
    if timestamp_format == "SQL":
        return F.when(text.rlike(_SQL_TIMESTAMP_TEXT), _try_cast(text, "timestamp_ntz"))
    if timestamp_format == "ISO-8601":
        padded = F.when(F.length(text) == 16, F.concat(text, F.lit(":00"))).otherwise(text)
        return F.when(text.rlike(_ISO_TIMESTAMP_TEXT),
                      _try_cast(F.regexp_replace(padded, "T", " "), "timestamp_ntz"))
    raise ValueError(f"timestamp_format must be one of {TIMESTAMP_FORMATS}, got {timestamp_format!r}")


def coerce(v: Column, dtype: DataType, timestamp_format: str = "SQL", time_as_ms: bool = False) -> Column:
    """Type one variant value ``v`` as ``dtype``; a bad value gives NULL.

    ``time_as_ms`` marks an ``int`` column declared as TIME: it takes ``HH:mm:ss``
    text and holds milliseconds of the day.
    """
    return coerce_parts(v, kind(v), _text(v), dtype, timestamp_format, time_as_ms)


def coerce_parts(v: Column, k: Column, text: Column, dtype: DataType, timestamp_format: str = "SQL",
                 time_as_ms: bool = False) -> Column:
    """:func:`coerce` given the value's kind (``schema_of_variant``) and text, computed once upstream.

    Jobs that type many columns project ``kind`` and ``text`` first, so each is
    evaluated once per value instead of once per rule that looks at it.
    """
    is_string = k == F.lit("STRING")
    is_number = k.rlike(_NUMBER_KIND)
    absent = v.isNull() | (k == F.lit("VOID"))
    if isinstance(dtype, NullType):
        return F.lit(None)
    if isinstance(dtype, BooleanType):
        return (F.when(absent, F.lit(None).cast("boolean"))
                .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
                .when(is_string, F.lower(_trim(text)) == F.lit("true"))
                .otherwise(F.lit(False)))
    if isinstance(dtype, IntegerType) and time_as_ms:
        return F.when(is_string, time_of_day_ms(text))
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        spark_type = {ByteType: "tinyint", ShortType: "smallint", IntegerType: "int", LongType: "bigint"}[type(dtype)]
        from_text = F.when(text.rlike(_INTEGER_TEXT), _try_cast(_trim(text), spark_type))
        if isinstance(dtype, (IntegerType, LongType)):
            return F.when(is_string, from_text).when(is_number, F.try_variant_get(v, "$", spark_type))
        return F.when(is_string, from_text).when(k.rlike(_INTEGRAL_KIND), _try_cast(text, spark_type))
    if isinstance(dtype, (FloatType, DoubleType)):
        spark_type = "float" if isinstance(dtype, FloatType) else "double"
        return (F.when(is_string, _try_cast(_trim(text), spark_type))
                .when(is_number, F.try_variant_get(v, "$", spark_type)))
    if isinstance(dtype, DecimalType):
        t = f"decimal({dtype.precision},{dtype.scale})"
        return (F.when(is_string, F.when(text.rlike(_DECIMAL_TEXT), _try_cast(text, t)))
                .when(is_number, F.try_variant_get(v, "$", t)))
    if isinstance(dtype, StringType):
        return (F.when(absent, F.lit(None).cast("string"))
                .when(is_string, text)
                .otherwise(F.to_json(v)))
    if isinstance(dtype, BinaryType):
        return F.when(is_string, F.try_to_binary(text, F.lit("base64")))
    if isinstance(dtype, DateType):
        return F.when(is_string & text.rlike(_DATE_TEXT), _try_cast(text, "date"))
    if isinstance(dtype, TimestampNTZType):
        return F.when(is_string, _timestamp_ntz_from_text(text, timestamp_format))
    if isinstance(dtype, TimestampType):
        local = F.regexp_replace(text, r"Z\z", "")
        shape = _SQL_TIMESTAMP_TEXT if timestamp_format == "SQL" else _ISO_TIMESTAMP_TEXT
        return F.when(is_string & text.endswith("Z") & local.rlike(shape),
                      _try_cast(F.concat(F.regexp_replace(F.regexp_replace(local, "T", " "), r"( [0-9]{2}:[0-9]{2})\z", "$1:00"),
                                         F.lit("Z")), "timestamp"))
    if isinstance(dtype, YearMonthIntervalType):
        months = coerce_parts(v, k, text, IntegerType())
        return F.make_ym_interval(F.lit(0), months)
    if isinstance(dtype, DayTimeIntervalType):
        ms = coerce_parts(v, k, text, LongType())
        return F.make_dt_interval(secs=(ms / F.lit(1000)).cast("decimal(18,6)"))
    if isinstance(dtype, ArrayType):
        elements = F.try_variant_get(v, "$", "array<variant>")
        return F.transform(elements, lambda e: coerce(e, dtype.elementType, timestamp_format))
    if isinstance(dtype, MapType):
        if not isinstance(dtype.keyType, StringType):
            raise ValueError(f"map keys must be strings, got {dtype.keyType.simpleString()}")
        entries = F.try_variant_get(v, "$", "map<string,variant>")
        return F.transform_values(entries, lambda _k, e: coerce(e, dtype.valueType, timestamp_format))
    if isinstance(dtype, StructType):
        fields = [coerce(get_field(v, f.name), f.dataType, timestamp_format).alias(f.name)
                  for f in dtype.fields]
        return F.when(k.startswith("OBJECT"), F.struct(*fields))
    raise ValueError(f"unsupported declared type {dtype.simpleString()}")


def typed_columns(df: DataFrame, sources: dict[str, tuple[Column, DataType, bool]],
                  keep: list[str], timestamp_format: str = "SQL") -> DataFrame:
    """Project typed columns in three steps: field values, their kinds and texts, typed values.

    ``sources`` maps an output name to (variant value, declared type, time_as_ms).
    Each step is its own projection, so values reused by several rules are computed
    once per row inside whole-stage code generation.
    """
    names = list(sources)
    step1 = df.select(*keep, *[sources[n][0].alias(f"_v_{n}") for n in names])
    step2 = step1.select(*keep, *[F.col(f"_v_{n}") for n in names],
                         *[kind(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in names],
                         *[_text(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names])
    return step2.select(*keep, *[F.col(f"_v_{n}") for n in names], *[
        coerce_parts(F.col(f"_v_{n}"), F.col(f"_k_{n}"), F.col(f"_t_{n}"), sources[n][1], timestamp_format,
                     sources[n][2]).cast(sources[n][1]).alias(n) for n in names])


def is_bad(v: Column, typed: Column) -> Column:
    """True where a present, non-null JSON value failed to type (strict decoding rejects these)."""
    return ~is_json_null(v) & typed.isNull()
