"""Typed changelogs of the captured tables, decoded from the archived topics.

Each function takes the folder that holds the archived topic (``binlog_records``)
and returns a changelog DataFrame; the query modules build on these.  Records are
read once per (topic, partition, offset): an exact copy of a record counts once,
a redelivery at another offset counts again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.operators.decode import decode_changes, decode_keys, once_per_change
from tributary.session import configure, table_path
from tributary.sources.topic import read_topic_archive, spread_over_cores, without_copies
from tributary.tables import SOURCE_TABLES, SourceTable, source_table

RECORDS = "binlog_records"


def topic_records(spark: SparkSession, sf_dir: str, topics: str | tuple[str, ...] | None = None,
                  dedupe: bool = True, spread: bool = True) -> DataFrame:
    """Records of the archived topics, once per position, spread over all cores when small."""
    configure(spark)
    scan = read_topic_archive(spark, table_path(sf_dir, RECORDS), topics)
    records = without_copies(scan) if dedupe else scan
    return spread_over_cores(records, scan) if spread else records


def table_changes(records: DataFrame, table: SourceTable, *, info: Iterable[str] = (),
                  info_on: str = "insert", metadata: Iterable[str] = (),
                  old_nulls: str = "unchanged", columns: Iterable[str] | None = None,
                  copies: bool = True) -> DataFrame:
    """Lenient changelog of one captured table from its own topic's records.

    ``columns`` limits the typed columns; the rows are the same whatever is declared,
    since a bad value never drops a row.  ``copies`` says whether the records can hold exact
    copies of one another; they are then dropped after decoding, with a shuffle.
    """
    own = records.where(F.col("topic") == table.topic)
    schema = table.schema if columns is None else StructType([table.schema[c] for c in columns])
    changes = decode_changes(own, schema, envelope=table.enveloped, database=table.database, table=table.table,
                             info=info, info_on=info_on, metadata=metadata, old_nulls=old_nulls)
    return once_per_change(changes) if copies else changes


def order_changes(spark: SparkSession, sf_dir: str, info: bool = True, info_on: str = "insert",
                  metadata: Iterable[str] = ()) -> DataFrame:
    t = source_table("shop.order_info")
    return table_changes(topic_records(spark, sf_dir, t.topic), t, copies=False,
                         info=("batch_id", "md5") if info else (), info_on=info_on, metadata=metadata)


def policy_changes(spark: SparkSession, sf_dir: str, metadata: Iterable[str] = (),
                   old_nulls: str = "unchanged") -> DataFrame:
    t = source_table("insure.policy_pay")
    return table_changes(topic_records(spark, sf_dir, t.topic), t, copies=False, metadata=metadata, old_nulls=old_nulls)


def bill_line_changes(spark: SparkSession, sf_dir: str, records: DataFrame | None = None,
                      metadata: Iterable[str] = ()) -> DataFrame:
    """Bill-line changes; ``records``, if given, hold each position once."""
    t = source_table("shop.bill_line")
    recs = records if records is not None else topic_records(spark, sf_dir, t.topic)
    return table_changes(recs, t, metadata=metadata, copies=False)


def member_bill_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = source_table("shop.member_bill")
    return table_changes(topic_records(spark, sf_dir, t.topic), t, copies=False)


def user_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = source_table("crm.user_info")
    return table_changes(topic_records(spark, sf_dir, t.topic), t, copies=False)


def all_table_changes(spark: SparkSession, sf_dir: str, metadata: Iterable[str] = ("es",)) -> DataFrame:
    """The changelogs of all captured tables as one DataFrame of key text and change kind.

    Columns: ``database``, ``table``, ``key_text`` (primary key values as text in key
    order, joined by ``|``; NULL when a part is NULL), the requested metadata, and the
    position columns.  Each topic is read and parsed once for all tables it carries; these
    few columns are cheap to shuffle, so copies of records are dropped after decoding.
    """
    metadata = list(metadata)
    parts = []
    for topic in dict.fromkeys(t.topic for t in SOURCE_TABLES):
        tables = [t for t in SOURCE_TABLES if t.topic == topic]
        records = topic_records(spark, sf_dir, topic, dedupe=False)
        parts.append(once_per_change(decode_keys(records, tables, envelope=tables[0].enveloped, metadata=metadata)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
