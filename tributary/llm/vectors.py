"""What the vector operators share: which vectors count, and packing many of them into one row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or NaN components (an empty one is not usable)."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good) & (F.size(vector) > 0), F.lit(False))


def padded(vector: Column, size: int) -> Column:
    """The vector with zeros added up to ``size`` components."""
    return F.concat(vector, F.array_repeat(F.lit(0).cast("double"), F.lit(size) - F.size(vector)))


def sampled(df: DataFrame, key: str, vector: str, most: int) -> np.ndarray:
    """At most ``most`` vectors, chosen by a hash of the key; always the same ones."""
    rows = df.orderBy(F.xxhash64(F.lit("sample"), key), key).limit(most).select(vector).collect()
    return np.array([r[0] for r in rows], dtype=np.float64)
