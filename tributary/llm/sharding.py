"""Shards for training runs: a seeded permutation of row numbers says where each document goes.

A Feistel network permutes the numbers 0 to N-1.  Position p of the permuted order is
slot p // shards of shard p % shards, so shard sizes differ by one row at most, and
shard and slot of a row can be worked out (or inverted) without looking at other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import ranked, read_table, replace_columns

SHARDS = 24
ROUNDS = 4


def permuted(number: Column, total: int, seed: int) -> Column:
    """The place of ``number`` (0 to total-1) in a seeded permutation of all ``total`` numbers.

    A number is a pair of digits in a grid of ``side`` by ``rows`` cells, a little larger
    than ``total``.  Each Feistel round adds a hash of one digit to the other.  Results
    outside 0 to total-1 are permuted again until they fall inside (cycle walking).  The
    number of walks allowed is the proven longest cycle part outside, or, where that is
    long, so many that a longer walk has a chance below 2^-100; the query fails if it happens.
    """
    total = max(total, 1)
    side = math.isqrt(total - 1) + 1
    rows = -(-total // side)
    outside = side * rows - total

    def once(x: Column) -> Column:
        high, low = F.floor(x / side), x % side
        for i in range(ROUNDS):
            if i % 2 == 0:
                low = (low + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), high), F.lit(side))) % side
            else:
                high = (high + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), low), F.lit(rows))) % rows
        return high * side + low

    if not outside:
        return once(number)
    unlikely = math.ceil((70 + math.log(total + 1)) / math.log(side * rows / outside))
    walks = F.array(*[F.lit(i) for i in range(min(outside, unlikely))])
    place = F.aggregate(walks, once(number), lambda x, _: F.when(x < total, x).otherwise(once(x)))
    return F.when(place < total, place).otherwise(F.raise_error(F.lit("permutation left its range")).cast("long"))


def assign_shards(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = 0, pieces: int = 4096) -> DataFrame:
    """Add ``shard`` and ``slot``; existing columns of these names are replaced.

    Rows are numbered in the order of a hash of the ``order`` columns, which should tell
    rows apart: rows equal in all of them (nulls included) take neighbouring numbers in
    any order.  The same rows, shard count and seed always give the same shards, however
    the input is partitioned.  An empty table gives an empty result.
    """
    df = replace_columns(df, ["shard", "slot"])
    total = df.count()
    code = F.xxhash64(*order)
    rows = df.select(F.struct(*df.columns).alias("_row"), code.alias("_code"),
                     F.pmod(code, F.lit(pieces)).alias("_piece"))
    numbered = ranked(rows, ["_piece"], [], ["_code", *[F.col(f"_row.`{c}`") for c in order]])
    place = permuted(F.col("rank") - 1, total, seed)
    return (numbered.withColumn("_place", place)
            .select("_row.*", (F.col("_place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with size, text checksum, shard and slot; texts themselves are not shuffled.

    ``law`` names what holds between shards: their row counts differ by one at most, so
    no shard is derived from a key and ``grown_shard`` is null.  A null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
