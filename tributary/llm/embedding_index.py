"""Near-duplicate embeddings through a pivot-permutation index.

A bounded sample of vectors serves as reference points.  Each vector is described by its
nearest ones, in order.  Similar vectors have most of these in common, so vectors are
listed under each pair of their nearest reference points; those that share a list are
compared exactly.  The number of reference points grows with the square root of the
table, which keeps lists short.  They are kept apart, so that a large group holds few of
them and its members agree on their nearest ones.  A list that one dense group fills is cut into tiles
that are compared pair by pair, and each tile reports sums per vector, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import connected_components, read_table, replace_columns, written
from tributary.llm.vectors import padded, sampled, usable

SIMILARITY = 0.95
NEAREST = 5
MOST_REFERENCES = 4096
TILE = 256


def kept_apart(references: np.ndarray, similarity: float) -> np.ndarray:
    """Unit vectors without those within twice the link angle of an earlier one."""
    near, kept = 2 * similarity ** 2 - 1, []
    while len(references):
        kept.append(references[0])
        references = references[1:][references[1:] @ references[0] < near]
    return np.array(kept)


def nearest_references(unit: np.ndarray, references: np.ndarray, many: int = NEAREST) -> np.ndarray:
    """Numbers of the ``many`` most similar reference points of each unit vector, in order of similarity."""
    near = -(unit @ references.T)
    first = np.argpartition(near, min(many, near.shape[1] - 1), axis=1)[:, :many]
    return np.take_along_axis(first, np.take_along_axis(near, first, 1).argsort(axis=1, kind="stable"), 1)


def compare(a: dict, b: dict, pair: tuple[int, int], same: bool, similarity: float) -> list[tuple]:
    """Links between two tiles of the list ``pair``: ``(id, links, smallest id reached)`` for linked vectors.

    Vectors that share more than two reference points meet in several lists; they are
    counted in the list of their two lowest common ones.
    """
    linked = a["unit"] @ b["unit"].T >= similarity
    if same:
        linked = np.triu(linked, 1)
    i, j = np.nonzero(linked)
    if not len(i):
        return []
    lower = lambda refs: np.where((refs < pair[1]) & (refs != pair[0]), refs, -1)
    ra, rb = lower(a["near"])[i], lower(b["near"])[j]
    common = np.zeros(len(i), dtype=bool)
    for k in range(ra.shape[1]):
        common |= ((ra[:, k:k + 1] == rb) & (rb >= 0)).any(axis=1)
    i, j = i[~common], j[~common]
    ids = np.concatenate([a["id"], b["id"]])
    i, j = i, j + len(a["id"])
    if same:
        ids, j = a["id"], j - len(a["id"])
    weight = a["n"] if same else np.concatenate([a["n"], b["n"]])
    links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
    label = ids.copy()
    while len(i):  # the smallest id within reach, so that one edge per vector keeps groups together
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        if (new == label).all():
            break
        label = new
    at = np.flatnonzero(links)
    return list(zip(ids[at].tolist(), links[at].astype(np.int64).tolist(), label[at].tolist()))


def link_near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                         similarity: float = SIMILARITY, nearest: int = NEAREST) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``(key)``: links are pairs of cosine ``similarity`` or more.

    Equal vectors are compared once and counted as often as they occur.  Vectors that are
    null, empty or zero, or hold null, infinite or NaN components, link with nothing and
    form their own component.  Rows without a key take no part: no links and no component.
    Shorter vectors count as filled up with zeros.
    """
    rows = df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    good = rows.where(F.col("id").isNotNull() & usable(F.col("v")) & F.exists("v", lambda x: x != 0))
    distinct = written(good.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "vectors")
    total, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    distinct = distinct.withColumn("full", padded(F.col("v"), size or 0))
    references = sampled(distinct, "id", "full", max(nearest + 1, min(MOST_REFERENCES, math.isqrt(total))))
    if len(references):
        references = references / np.abs(references).max(axis=1, keepdims=True)
        references = kept_apart(references / np.linalg.norm(references, axis=1, keepdims=True), similarity)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["full"].to_numpy())
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            near = nearest_references(x, references, nearest)
            lists = [[a * MOST_REFERENCES * 2 + b for a, b in combinations(sorted(r), 2)] or [0] for r in near.tolist()]
            yield pd.DataFrame({"id": batch["id"], "n": batch["n"], "unit": list(x), "near": list(near), "lists": lists})

    index = distinct.select("id", "n", "full").mapInPandas(
        describe, "id long, n long, unit array<double>, near array<int>, lists array<long>")
    entries = index.withColumn("list", F.explode("lists")).drop("lists")
    long = index.select(F.explode("lists").alias("list")).groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"), F.count(F.lit(1)).alias("size")).where("size > 1")
    tiles = (entries.join(long, "list").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
             .groupBy("list", "tiles", "tile").agg(*[F.collect_list(c).alias(c) for c in ("id", "n")],
                                                   *[F.flatten(F.collect_list(c)).alias(c) for c in ("unit", "near")]))
    packed = written(tiles, "tiles")
    own = F.struct("tile", "id", "n", "unit", "near")
    several = packed.where("tiles > 1")
    others = several.select("list", own.alias("b")).join(several.select("list", own.alias("a")), "list").where("a.tile < b.tile")
    nothing = F.lit(None).cast(packed.select(own.alias("b")).schema["b"].dataType)
    pairs = packed.select("list", own.alias("a"), nothing.alias("b")).unionByName(others.select("list", "a", "b"))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def opened(tile: dict) -> dict:
            many = len(tile["id"])
            return {"id": np.asarray(tile["id"]), "n": np.asarray(tile["n"]),
                    "unit": np.asarray(tile["unit"]).reshape(many, -1), "near": np.asarray(tile["near"]).reshape(many, -1)}

        for batch in batches:
            found = []
            for name, a, b in zip(batch["list"], batch["a"], batch["b"]):
                a, other = opened(a), b is not None and not (isinstance(b, float) and math.isnan(b))
                found += compare(a, opened(b) if other else a, divmod(name, MOST_REFERENCES * 2), not other, similarity)
            yield pd.DataFrame(found, columns=["id", "links", "least"])

    links = written(pairs.mapInPandas(meet, "id long, links long, least long"), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.select("v", "id", "n").join(counts, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("v", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = rows.withColumn("_own", F.when(F.col("id").isNotNull(), F.col("v"))).join(
        classes.withColumnRenamed("v", "_own"), "_own", "left")
    return linked.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "id").alias("component_id"))


def deduplicated_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their number of near-duplicates, their group, and whether they stand for it."""
    vectors = replace_columns(read_table(spark, folder, "embeddings"), ["n_links", "component_id"])
    return link_near_duplicates(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
