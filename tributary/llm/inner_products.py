"""Exact search for the largest inner products, longest vectors first.

Vectors are packed into blocks in order of falling length.  The block of the longest
gives each query a first bound on its k-th best score.  Other blocks are skipped for
queries whose length times the block's longest vector stays below that bound.  Inside a
block, vectors are rotated so that the first coordinates hold most of the length (SVD of
a bounded sample); the inner product over these, plus the product of the remaining
lengths (Cauchy-Schwarz), rules out most vectors before exact scores are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import ranked, read_table, written
from tributary.llm.vectors import padded, sampled, usable

BEST = 5
BLOCK, QUERIES = 2048, 512
SAMPLE = 10_000


class BlockSearch:
    """Scores one block of queries against one block of vectors."""

    def __init__(self, turn: np.ndarray, best: int):
        self.turn, self.best, self.head = turn, best, max(1, turn.shape[0] // 4)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
               ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows ``(query, vector, score)`` with at most ``best`` vectors a query; ``least``: scores that do not count below.

        Bounds carry a small allowance for rounding; scores are exact integers.
        """
        q, c = queries.astype(np.float64), vectors.astype(np.float64)
        long_q, long_c = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
        slack = 1e-9 * (1 + long_q * long_c.max(initial=0))
        open_ = np.flatnonzero(long_q * long_c.max(initial=0) + slack >= least)
        out = []
        tq, tc, h = q[open_] @ self.turn, c @ self.turn, self.head
        rest = np.linalg.norm(tq[:, h:], axis=1)[:, None] * np.linalg.norm(tc[:, h:], axis=1)
        bound = tq[:, :h] @ tc[:, :h].T + rest + slack[open_, None]
        for row, n in enumerate(open_):
            at = np.flatnonzero((bound[row] >= least[n]) & (ids != query_ids[n]))
            score = vectors[at] @ queries[n]
            first = np.lexsort((ids[at], -score))[:self.best]
            out.append((np.full(len(first), query_ids[n]), ids[at][first], score[first]))
        return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, dtype=np.int64),) * 3


def top_inner_products(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``best`` inner products of each query with other ids' vectors.

    Both inputs are ``(id, v array<long>)`` without nulls in ``v``; shorter vectors count as
    filled up with zeros.  Rows without an id take no part.  Equal scores go to the smaller
    id.  Fewer vectors give fewer rows.
    Queries and vectors meet in blocks of bounded size.
    """
    vectors, queries = vectors.where("id is not null"), queries.where("id is not null")
    size = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    full = padded(F.col("v").cast("array<double>"), size).cast("array<long>")
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    shaped = written(vectors.select("id", full.alias("v")).withColumn("length", F.sqrt(length)), "vectors")
    sample = sampled(shaped, "id", "v", SAMPLE)
    turn = np.linalg.svd(sample, full_matrices=True)[2].T if 0 < len(sample) <= size else \
        np.linalg.eigh(sample.T @ sample)[1][:, ::-1] if len(sample) else np.eye(size)
    search = BlockSearch(np.ascontiguousarray(turn), best)

    steps = shaped.select("id", "v", "length", (-F.floor(F.log2(F.col("length") + 1) * 64)).alias("_step"),
                          F.pmod(F.xxhash64("id"), F.lit(16)).alias("_piece"))
    order = ranked(steps, ["_step", "_piece"], [], [F.desc("length"), "id"])
    pack = lambda df, block: df.groupBy(block.alias("block")).agg(
        F.collect_list("id").alias("ids"), F.flatten(F.collect_list("v")).alias("v"))
    blocks = written(pack(order, F.floor((F.col("rank") - 1) / BLOCK)), "blocks")
    asked = queries.select("id", full.alias("v"))
    parts = max(1, -(-asked.count() // QUERIES))
    asked = pack(asked, F.pmod(F.xxhash64("id"), F.lit(parts))).select(
        F.col("block").alias("part"), F.col("ids").alias("query_ids"), F.col("v").alias("q"))

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, query_ids, q, ids, v in zip(*[batch[c] for c in ("part", "query_ids", "q", "ids", "v")]):
                least = np.full(len(query_ids), -np.inf)
                found, _, score = search.search(query_ids, q.reshape(-1, size), least, ids, v.reshape(-1, size))
                scores = pd.DataFrame({"q": found, "s": score}).groupby("q")["s"].agg(["min", "size"])
                known = scores["min"].where(scores["size"] == best, -np.inf).reindex(query_ids).fillna(-np.inf)
                yield pd.DataFrame({"part": [part], "query_ids": [query_ids], "q": [q], "least": [known.to_numpy(dtype=float)]})

    longest = F.broadcast(blocks.where("block = 0").select("ids", "v"))  # one block
    ready = written(asked.join(longest, F.lit(True)).mapInPandas(
        bounded, "part long, query_ids array<long>, q array<long>, least array<double>"), "queries")

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_ids, q, least, ids, v in zip(*[batch[c] for c in ("query_ids", "q", "least", "ids", "v")]):
                found = search.search(query_ids, q.reshape(-1, size), least, ids, v.reshape(-1, size))
                yield pd.DataFrame(dict(zip(("query_id", "id", "score"), found)))

    met = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))).join(ready, "part")
    rows = met.select("query_ids", "q", "least", "ids", "v").mapInPandas(scored, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= best).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The best inner products of every 50th embedding with all others, over components in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    found = top_inner_products(rows, rows.where(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
