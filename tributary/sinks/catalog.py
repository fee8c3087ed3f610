"""Catalog tables: create partitioned tables, append by position, address tables by name.

Works with Spark's session catalog; with Hive support enabled the same statements
go to the Hive metastore.  Appends use ``insertInto``, which matches columns by
position, after a column-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def ensure_partitioned_table(spark: SparkSession, table: str, columns_ddl: str, partition_by: Sequence[str],
                             location: str | None = None, fmt: str = "parquet",
                             properties: dict[str, str] | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the given columns, partition columns and properties."""
    db = table.split(".")[0] if "." in table else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING {fmt} "
              f"PARTITIONED BY ({', '.join(partition_by)}){loc}{props}")


def append_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` matching columns by position; the counts must agree."""
    target = df.sparkSession.table(table).columns
    if len(df.columns) != len(target):
        raise ValueError(f"{len(df.columns)} columns for {table}, which has {len(target)}: {target}")
    df.write.insertInto(table)


def register_named_table(spark: SparkSession, database: str, table: str, local_name: str) -> DataFrame:
    """Make an existing catalog table ``database.table`` readable as ``local_name``.

    Fails when the named table does not exist.
    """
    full = f"{database}.{table}"
    if not spark.catalog.tableExists(full):
        raise ValueError(f"table {full} does not exist")
    spark.table(full).createOrReplaceTempView(local_name)
    return spark.table(local_name)


class NamedTable:
    """An existing catalog table used under a local name: reads and appends go to the target."""

    def __init__(self, spark: SparkSession, database: str, table: str, local_name: str):
        self.spark = spark
        self.full_name = f"{database}.{table}"
        self.local_name = local_name
        register_named_table(spark, database, table, local_name)

    def append(self, df: DataFrame) -> None:
        append_by_position(df, self.full_name)
        self.spark.catalog.refreshTable(self.full_name)
        self.spark.table(self.full_name).createOrReplaceTempView(self.local_name)

    def read(self) -> DataFrame:
        return self.spark.table(self.local_name)
