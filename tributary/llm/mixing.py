"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  A document's expected number of copies is
its source's target over the source's size.  Expected copies are summed along the
source, one random offset is added, and a document is taken once for every whole number
that its stretch of the sum crosses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import WORD, ranked, read_table, replace_columns

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)


def word_count(text: str = "text"):
    """Words of a text (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``target`` words for each row of ``sizes(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the sum of
    all sizes.  No target exceeds ``most`` times its source's size: sources are taken in
    order of size per weight, which is the order in which they reach that limit, and what
    is left is shared by weight among the rest.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    limited = limited.withColumn("limit", F.lit(most) * F.col("source_size"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(upto), F.lit(0)))
             / F.sum("weight").over(onward))
    full = limited.withColumn("share", share).withColumn("full", F.col("share") * F.col("weight") >= F.col("limit"))
    level = F.max(F.when(~F.col("full"), F.col("share"))).over(everything)
    return full.withColumn("level", level).select(
        "source", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).cast("double").alias("target"))


def copies(df: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (0 to 3) to rows with ``text`` or ``size``, and ``source``.

    Rows of a source stand in order of size, in steps of about 6%, so that long and short
    documents are both taken at the source's rate and its taken words come near the target.
    Large sources are split by size step and key, never sorted in one task.  Reruns agree;
    rows that are equal in key and size may swap places.  Empty texts have size 0 and may
    be taken.  Columns of the added names are replaced, except a given ``size``.
    """
    if "size" not in df.columns:
        df = df.withColumn("size", word_count())
    df = replace_columns(df, ["source_size", "target", "copies"])
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes).withColumn("_source", _never_null("source")).drop("source")
    rows = df.select(F.struct(*df.columns).alias("_row"), _never_null("source").alias("_source"),
                     F.floor(F.log2(F.col("size") + 1) * 12).cast("int").alias("_step"),
                     F.pmod(F.xxhash64(F.lit(seed), key), F.lit(16)).alias("_piece"))
    placed = ranked(rows, ["_step", "_piece"], ["_source"],
                    [F.col("_row.size"), F.xxhash64(F.lit(seed), F.col(f"_row.{key}")), F.col(f"_row.{key}")])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(offset + F.col("rank") * rate) - F.floor(offset + (F.col("rank") - 1) * rate)
    return (placed.join(targets, "_source")
            .select("_row.*", "source_size", "target", crossed.cast("int").alias("copies")))


def mixed(docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document as often as :func:`copies` takes it."""
    own = docs.columns
    taken = copies(docs.select(F.struct(*own).alias("_doc"), key, "source", word_count().alias("size")), key, seed)
    return taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def _never_null(name: str):
    return F.when(F.col(name).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(name).cast("string")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes; texts are counted where they are read, not shuffled."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return copies(docs).select("doc_id", "size", "source_size", "target",
                               (F.col("size") * F.col("copies")).alias("taken"))
