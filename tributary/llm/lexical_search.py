"""Ranked search for words, over posting lists cut into blocks of similar documents.

Each document is filed once, in the posting list of the queried term that weighs most in
it.  A list is cut into blocks: documents go to the most similar of a few that represent
the list.  A block keeps, for every term, the greatest part that one of its documents
could add to a score (the coordinatewise maximum).  The product of this summary with a
query bounds the scores of the whole block from above, so a block is skipped only when no
document in it can reach the query's best ones.  Results are therefore exact.

The blocks with the best bound give each query a first threshold; then all blocks are
visited where they are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import read_table, small_batches, written

BEST = 10
BLOCK = 256            # documents of a block at most
MOST_TERMS = 1 << 20   # terms of queries that are searched for at once; more are searched in turns
QUERIES = 1024         # queries that a block is multiplied with at once
HELD = 200_000         # scores that a task keeps before it drops all but the best
# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def query_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """``(item, term)``, each once; items that repeat an id are one item."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, t.decode("utf-8", "surrogatepass")) for i, text in zip(batch["item"], batch["text"]) for t in set(terms_of(text))]
            if rows:
                yield pd.DataFrame(rows, columns=["item", "term"])

    named = items.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("item"), F.col(text).alias("text"))
    return written(named.mapInPandas(split, "item long, term string").distinct(), "query-terms")


def count_terms(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, tf)``: all terms of a text counted in ``n``; the queried ones listed by number."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, tf = [], [], []
            for body in batch["text"]:
                words = terms_of(body)
                found = np.fromiter((x for x in map(number, words) if x is not None), dtype=np.int32)
                kinds, times = np.unique(found, return_counts=True)
                sizes.append(len(words))
                terms.append(kinds)
                tf.append(times)
            if sizes:
                yield pd.DataFrame({"id": batch["id"], "n": sizes, "terms": terms, "tf": tf})

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(
        count, "id long, n long, terms array<int>, tf array<long>")


def term_weights(counted: DataFrame, many: int) -> tuple[np.ndarray, int, int]:
    """Weight of each queried term, the number of documents with terms, and the number of all terms."""
    filled, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(many, dtype=np.int64)
    rows = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toPandas()
    holding[rows["term"].to_numpy(dtype=np.int64)] = rows["df"].to_numpy(dtype=np.int64)
    return np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64), filled, length or 1


def _ranges(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + many[i] - 1`` for all i in a row."""
    return np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)


def blocks_of(terms: list[np.ndarray], parts: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Rows of one posting list in blocks of at most ``size`` similar documents."""
    many = len(terms)
    if many <= size:
        return [np.arange(many)]
    kinds, at = np.unique(np.concatenate(terms), return_inverse=True)
    starts = np.cumsum([0, *map(len, terms[:-1])])
    leaders = np.arange(0, many, size)
    table = np.zeros((len(kinds), len(leaders)), dtype=np.float32)
    for k, row in enumerate(leaders):
        table[at[starts[row]:starts[row] + len(terms[row])], k] = parts[row] / np.linalg.norm(parts[row].astype(float))
    near = np.concatenate([  # a portion of documents at a time
        np.add.reduceat(table[at[starts[i]:starts[j - 1] + len(terms[j - 1])]] * np.concatenate(parts[i:j])[:, None],
                        starts[i:j] - starts[i]).argmax(axis=1)
        for i, j in ((i, min(many, i + 1024)) for i in range(0, many, 1024))])
    order = np.argsort(near, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(near[order])) + 1)
    return [g[i:i + size] for g in groups for i in range(0, len(g), size)]


def file_documents(counted: DataFrame, weights: np.ndarray, filled: int, length: int, size: int = BLOCK) -> DataFrame:
    """Blocks ``(block, ids, sizes, terms, parts, kinds, most)``: documents row by row, then the block's summary.

    ``parts`` is what a term adds to a score, before its weight; ``most`` is the greatest one
    in the block for each of its ``kinds`` of terms.
    """
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def score_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, n, terms, tf in zip(batch["id"], batch["n"], batch["terms"], batch["tf"]):
                part = 1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * int(n) * filled // length))
                heavy = np.argsort(-(part * shared.value[terms]), kind="stable")[:2]
                rows.append((terms[heavy[0]], terms[heavy[-1]], name, terms, part))
            if rows:
                yield pd.DataFrame(rows, columns=["list", "next", "id", "terms", "parts"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            cuts = np.flatnonzero(np.diff(batch["list"], prepend=-1))
            for start, stop in zip(cuts, [*cuts[1:], len(batch)]):
                terms, parts = list(batch["terms"].iloc[start:stop]), list(batch["parts"].iloc[start:stop])
                for block in blocks_of(terms, parts, size):
                    flat, part = np.concatenate([terms[i] for i in block]), np.concatenate([parts[i] for i in block])
                    kinds, at = np.unique(flat, return_inverse=True)
                    most = np.zeros(len(kinds), dtype=np.int64)
                    np.maximum.at(most, at, part)
                    rows.append((batch["id"].to_numpy()[start + block], np.array([len(terms[i]) for i in block]), flat, part, kinds, most))
            if rows:
                yield pd.DataFrame(rows, columns=["ids", "sizes", "terms", "parts", "kinds", "most"])

    filed = counted.where("id is not null and size(terms) > 0").mapInPandas(
        score_parts, "list int, next int, id long, terms array<int>, parts array<long>")
    order = ["list", "next", "id"]
    return filed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        pack, "ids array<long>, sizes array<int>, terms array<int>, parts array<long>, kinds array<int>, most array<long>").withColumn(
        "block", F.monotonically_increasing_id())


class Queries:
    """Term weights of all queries, by term, in portions of queries."""

    def __init__(self, query: np.ndarray, term: np.ndarray, weights: np.ndarray, terms: int):
        self.many, self.portions = int(query.max(initial=-1)) + 1, []
        for first in range(0, self.many, QUERIES):
            rows = np.flatnonzero((query >= first) & (query < first + QUERIES))
            rows = rows[np.argsort(term[rows], kind="stable")]
            counts = np.bincount(term[rows], minlength=terms)
            self.portions.append((first, min(QUERIES, self.many - first), np.cumsum(counts) - counts, counts,
                                  query[rows] - first, weights[term[rows]].astype(float)))

    def tables(self, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Number of the first query, and weights by term (row) and query (column)."""
        for first, many, starts, counts, query, weight in self.portions:
            table = np.zeros((len(terms), many))
            at = _ranges(starts[terms], counts[terms])
            table[np.repeat(np.arange(len(terms)), counts[terms]), query[at]] = weight[at]
            yield first, table


def best_of(query: np.ndarray, ids: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Rows of each query's highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
    return order[place < best]


def visit(blocks: DataFrame, queries, least: np.ndarray, best: int) -> DataFrame:
    """``(query, id, score)``: the best documents of each task, from blocks whose bound reaches ``least``.

    All numbers are whole and far below 2**53, so products of doubles are exact.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor, held, count = least.copy(), [np.zeros((3, 0), dtype=np.int64)], 0

        def shrink() -> np.ndarray:
            rows = np.concatenate(held, axis=1)
            rows = rows[:, best_of(*rows, best)]
            full = np.flatnonzero(np.bincount(rows[0], minlength=len(floor)) == best)
            last = np.searchsorted(rows[0], full, side="right") - 1
            floor[full] = np.maximum(floor[full], rows[2][last])
            return rows

        for batch in batches:
            for ids, sizes, terms, parts, kinds, most in zip(*[batch[c] for c in ("ids", "sizes", "terms", "parts", "kinds", "most")]):
                table = None
                for first, weights in queries.value.tables(kinds):
                    bound = most @ weights
                    open_ = np.flatnonzero((bound > 0) & (bound >= floor[first:first + len(bound)]))
                    if not len(open_):
                        continue
                    if table is None:
                        table = np.zeros((len(ids), len(kinds)))
                        table[np.repeat(np.arange(len(ids)), sizes), np.searchsorted(kinds, terms)] = parts
                    scores = table @ weights[:, open_]
                    doc, query = np.nonzero((scores > 0) & (scores >= floor[first + open_]))
                    held.append(np.stack([first + open_[query], ids[doc], scores[doc, query].astype(np.int64)]))
                    count += len(doc)
                if count > HELD:
                    held, count = [shrink()], 0
        rows = shrink()
        yield pd.DataFrame({"query": rows[0], "id": rows[1], "score": rows[2]})

    return blocks.select("ids", "sizes", "terms", "parts", "kinds", "most").mapInPandas(search, "query long, id long, score long")


def first_thresholds(blocks: DataFrame, queries, many: int, best: int) -> np.ndarray:
    """A score that each query's ``best`` documents reach at least, from the block with its greatest bound."""
    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top, at = np.zeros(many), np.zeros(many, dtype=np.int64)
        for batch in batches:
            for block, kinds, most in zip(batch["block"], batch["kinds"], batch["most"]):
                for first, weights in queries.value.tables(kinds):
                    bound = most @ weights
                    better = first + np.flatnonzero(bound > top[first:first + len(bound)])
                    top[better], at[better] = bound[better - first], block
        found = np.flatnonzero(top)
        yield pd.DataFrame({"query": found, "bound": top[found], "block": at[found]})

    chosen = blocks.select("block", "kinds", "most").mapInPandas(bounds, "query long, bound double, block long").groupBy("query").agg(
        F.max_by("block", "bound").alias("block")).select("block").distinct()
    found = visit(blocks.join(F.broadcast(chosen), "block", "left_semi"), queries, np.zeros(many), best)  # one block a query at most
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    rows = found.withColumn("place", place).where(F.col("place") == best).select("query", "score").toPandas()
    least = np.zeros(many)
    least[rows["query"].to_numpy(dtype=np.int64)] = rows["score"].to_numpy(dtype=float)
    return least


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, doc_key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text", block: int = BLOCK) -> DataFrame:
    """``(item_key, rank, doc_key, score)``: the ``best`` documents of each item by the words that they share.

    A term's weight falls with the share of documents that hold it; its part in a score grows
    with its count in a document and falls with the document's length.  Each term of an item
    counts once.  Equal scores go by ascending id; documents without a common term are left
    out.  Null and empty texts have no terms.  Rows without an id are counted as documents
    but never returned; items without an id or terms have no rows.  Repeated documents are
    ranked one by one.
    """
    asked = query_terms(items, item_key, text)
    turns = -(-asked.count() // MOST_TERMS)
    spark, out = docs.sparkSession, None
    for turn in range(max(1, turns)):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(max(1, turns))) == turn).toPandas()
        names, query = np.unique(rows["item"].to_numpy(dtype=np.int64), return_inverse=True)
        terms, term = np.unique(rows["term"].to_numpy(dtype=object).astype(str), return_inverse=True)
        numbers = {t.encode("utf-8", "surrogatepass"): i for i, t in enumerate(terms.tolist())}
        with small_batches(spark):
            counted = written(count_terms(docs, doc_key, text, numbers), "terms")
            weights, filled, length = term_weights(counted, len(terms))
            blocks = written(file_documents(counted, weights, filled, length, block), "blocks")
            queries = spark.sparkContext.broadcast(Queries(query, term, weights, len(terms)))
            least = first_thresholds(blocks, queries, len(names), best)
            found = written(visit(blocks, queries, least, best), "found")
        named = spark.createDataFrame(pd.DataFrame({"query": np.arange(len(names)), "item": names}), "query long, item long")
        found = found.join(named, "query").select("item", "id", "score")
        out = found if out is None else out.unionByName(found)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return out.withColumn("rank", place).where(F.col("rank") <= best).select(
        F.col("item").alias(item_key), "rank", F.col("id").alias(doc_key), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
