"""Wide-column store scans over exported cells ``(rowkey, family, qualifier, value, version)``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide_column_scan(cells: DataFrame, families: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per row key, one struct column per family holding each qualifier's newest value.

    Every row key appears.  A family with no cells of the listed qualifiers for a row
    key is a NULL struct; other qualifiers are ignored.  One grouped aggregate with partial aggregation, so
    a row key with very many cells is reduced inside each task first.
    """
    aggs = []
    for fam, quals in families.items():
        listed = (F.col("family") == fam) & F.col("qualifier").isin(*quals)
        for q in quals:
            hit = (F.col("family") == fam) & (F.col("qualifier") == q)
            aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version"))).alias(f"{fam}__{q}"))
        aggs.append(F.max(listed.cast("int")).alias(f"{fam}__present"))
    # Every row key appears, even one whose cells are all of other qualifiers.
    grouped = cells.groupBy("rowkey").agg(*aggs)
    out = [F.col("rowkey")]
    for fam, quals in families.items():
        out.append(F.when(F.col(f"{fam}__present") == 1,
                          F.struct(*[F.col(f"{fam}__{q}").alias(q) for q in quals])).alias(fam))
    return grouped.select(*out)
