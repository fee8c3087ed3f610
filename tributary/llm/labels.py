"""Labelled rows for training classifiers: which ones may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 60_000


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for rows that are only scored, never learned from: crc32 of the key as text leaves ``fold``."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % folds) == fold


def training_sample(labels: DataFrame, label: str, key: str, folds: int, fold: int, most: int = MOST_LABELLED) -> DataFrame:
    """At most ``most`` rows ``(key, label 0/1, tune)`` to learn from, chosen by a hash of the key.

    The bound makes the sample safe to broadcast, so that texts are never shuffled to find
    their labels.  ``tune`` marks a fifth of it, for settings that must not see counted rows.
    Rows without key or label, and repeated keys, are left out.
    """
    mixed = F.xxhash64(F.lit("sample"), F.col(key))
    rows = labels.where(~held_out(key, folds, fold) & F.col(label).isin(0, 1)).groupBy(key).agg(
        F.min(label).alias("label"), F.max(label).alias("_other")).where("label = _other").drop("_other")
    return (rows.orderBy(mixed, key).limit(most)
            .select(key, F.col("label").cast("int").alias("label"), (F.pmod(mixed, F.lit(5)) == 0).alias("tune")))
