"""Projections that carry the changelog columns along.

All of these are plain ``select``/``withColumns`` calls, so Catalyst prunes unused
columns down to the scan and keeps the work inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHANGELOG_COLUMNS = ("_op", "kafka_partition", "kafka_offset", "row_index")


def _carried(df: DataFrame) -> list[str]:
    return [c for c in CHANGELOG_COLUMNS if c in df.columns]


def project_columns(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """Select, rename and add constant columns; changelog columns are kept."""
    return df.select(*exprs, *_carried(df))


def project_nested(df: DataFrame, *paths: str) -> DataFrame:
    """Read fields out of structs (``info.user_id``), named after their last part."""
    return df.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths], *_carried(df))


def computed_columns(df: DataFrame, expressions: Mapping[str, str | Column]) -> DataFrame:
    """Add columns declared as SQL expressions (or Columns) on a source."""
    return df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in expressions.items()})


def insert_by_position(df: DataFrame, target: StructType) -> DataFrame:
    """Fit ``df`` to a sink's columns by position, casting to the sink's types.

    Raises when the column counts differ, before anything is written.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(f"query has {len(df.columns)} columns, target has {len(target.fields)}: "
                         f"{df.columns} vs {[f.name for f in target.fields]}")
    return df.select(*[F.col(src).cast(f.dataType).alias(f.name)
                       for src, f in zip(df.columns, target.fields)])


def stream_to_view(spark: SparkSession, df: DataFrame, name: str, columns: Sequence[str]) -> str:
    """Name a (streaming or batch) DataFrame's columns and register it as a temporary view."""
    df.toDF(*columns).createOrReplaceTempView(name)
    return name


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated after ``df``'s projections.

    A plain ``where`` is pushed below projections by the optimizer, which substitutes
    every computed column it mentions; for columns derived from parsed JSON that would
    parse the same text again inside the filter.  Exploding a one-element array that
    is empty when the condition fails keeps rows without that rewrite.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_row")).select("_row.*")
