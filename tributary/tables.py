"""Declared schemas of the captured source tables and the topics that carry them.

Schemas are declared, never inferred: a change message's row objects are typed
field by field against these.  ``keys`` is the primary key in the order the source
database lists it (its ``pkNames``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ENVELOPED_TOPIC = "oms-binlog"
RETAIL_TOPIC = "retail-binlog"
CRM_TOPIC = "crm-binlog"
TOPICS = (ENVELOPED_TOPIC, RETAIL_TOPIC, CRM_TOPIC)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_INFO = _schema(
    ("id", LongType()), ("user_id", LongType()), ("status", StringType()),
    ("amount", DecimalType(14, 2)), ("pay_type", StringType()), ("remark", StringType()),
    ("last_modify_time", TimestampNTZType()),
)
POLICY_PAY = _schema(
    ("policy_id", StringType()), ("pay_status", StringType()), ("numbers", IntegerType()),
    ("pay_type", StringType()), ("pay_time", TimestampNTZType()), ("update_time", TimestampNTZType()),
)
BILL_LINE = _schema(
    ("bill_dtl_id", StringType()), ("bill_id", StringType()), ("org_code", StringType()),
    ("goods_id", StringType()), ("goods_name", StringType()), ("goods_spec", StringType()),
    ("manufacturer", StringType()), ("unit", IntegerType()), ("formula", IntegerType()),
    ("amount", DecimalType(14, 2)), ("price", DecimalType(14, 6)),
    ("create_time", TimestampNTZType()), ("update_time", TimestampNTZType()),
)
MEMBER_BILL = _schema(
    ("id", LongType()), ("mem_name", StringType()), ("mem_id", LongType()),
    ("bill_type", StringType()), ("update_time", TimestampNTZType()),
)
USER_INFO = _schema(("id", LongType()), ("name", StringType()), ("update_time", TimestampNTZType()))


@dataclass(frozen=True)
class SourceTable:
    database: str
    table: str
    schema: StructType
    keys: tuple[str, ...]
    topic: str

    @property
    def enveloped(self) -> bool:
        return self.topic == ENVELOPED_TOPIC

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"


SOURCE_TABLES = (
    SourceTable("shop", "order_info", ORDER_INFO, ("id",), ENVELOPED_TOPIC),
    SourceTable("insure", "policy_pay", POLICY_PAY, ("policy_id",), ENVELOPED_TOPIC),
    SourceTable("shop", "bill_line", BILL_LINE, ("bill_dtl_id", "bill_id"), RETAIL_TOPIC),
    SourceTable("shop", "member_bill", MEMBER_BILL, ("id", "mem_name"), RETAIL_TOPIC),
    SourceTable("crm", "user_info", USER_INFO, ("id",), CRM_TOPIC),
)


def source_table(name: str) -> SourceTable:
    for t in SOURCE_TABLES:
        if t.name == name:
            return t
    raise KeyError(name)
