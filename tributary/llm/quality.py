"""Text quality by gradient-boosted trees over document statistics.

Statistics describe shape, not content: word lengths, repetition, letter case, symbols,
lines.  Trees are grown on histograms of binned statistics and stored as flat arrays,
one row per tree, so that a batch of documents walks all trees with a few numpy steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_table, replace_columns
from tributary.llm.labels import held_out, training_sample

FOLDS, HELD = 3, 1
MOST_LABELLED = 30_000
STATISTICS = ["words", "word_length", "distinct_words", "top_word", "repeated_next", "short_words", "long_words",
              "lines", "distinct_lines", "longest_line", "upper", "digits", "symbols", "rare_symbols", "stops", "commas",
              "symbol_words", "end_symbols"]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of each code point below 65536: 0 other, 1 upper, 2 digit, 3 sentence mark, 4 comma, 5 other symbol."""
    kinds = np.zeros(1 << 16, dtype=np.int8)
    for c in range(1 << 16):
        ch = chr(c)
        kinds[c] = (1 if ch.isupper() else 2 if ch.isdigit() else 3 if ch in ".!?" else 4 if ch == "," else
                    5 if not ch.isalnum() and not ch.isspace() else 0)
    return kinds


def statistics(text: str) -> list[float]:
    """The statistics of one whole text, in the order of :data:`STATISTICS`; all 0 for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, chars = len(words), len(text)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    lines = [x for x in text.split("\n") if x]
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = np.bincount(_kinds()[np.minimum(raw, 0xFFFF)], minlength=6)
    bare = sum(c for w, c in counts.items() if not any(map(str.isalnum, w[:3])))
    ended = sum(c for w, c in counts.items() if not w[-1].isalnum() and w[-1] not in ".,!?;:")
    return [float(np.log(n)), float(lengths.mean()), len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n, float((lengths <= 3).mean()), float((lengths >= 12).mean()),
            len(lines) / n, len(set(lines)) / max(1, len(lines)), max(map(len, lines), default=0) / chars,
            kind[1] / chars, kind[2] / chars, (kind[3] + kind[4] + kind[5]) / chars, kind[5] / chars, kind[3] / n,
            kind[4] / n, bare / n, ended / n]


class BoostedTrees:
    """Trees of equal depth as arrays: node i has children 2i + 1 and 2i + 2; the last level are leaves."""

    def __init__(self, depth: int = 4, trees: int = 80, rate: float = 0.15, bins: int = 64, ridge: float = 2.0):
        self.depth, self.trees, self.rate, self.bins, self.ridge = depth, trees, rate, bins, ridge
        self.base = 0.0
        inner = 2 ** depth - 1
        self.feature = np.zeros((trees, inner), dtype=np.int64)
        self.cut = np.full((trees, inner), np.inf)
        self.leaf = np.zeros((trees, inner + 1))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Grow trees on log loss; splits are searched over histograms of binned values."""
        if not len(x) or y.min() == y.max():
            self.base = 4.0 * (2 * y.mean() - 1) if len(x) else 0.0
            return self
        n, width, bins = len(x), x.shape[1], self.bins
        edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
        binned = np.column_stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)])
        self.base = float(np.log(y.mean() / (1 - y.mean())))
        z = np.full(n, self.base)
        columns = np.arange(width) * bins
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-z))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(n, dtype=np.int64)
            for level in range(self.depth):
                first, many = 2 ** level - 1, 2 ** level
                at = ((node - first)[:, None] * (width * bins) + columns + binned).ravel()
                hist = [np.bincount(at, np.repeat(v, width), many * width * bins).reshape(many, width, bins).cumsum(2)
                        for v in (slope, bend)]
                whole = [h[:, :, -1:] for h in hist]
                worth = sum(g * g / (h + self.ridge) for g, h in
                            ((hist[0], hist[1]), (whole[0] - hist[0], whole[1] - hist[1]))) - whole[0] ** 2 / (whole[1] + self.ridge)
                worth = worth[:, :, :-1].reshape(many, -1)
                best = worth.argmax(axis=1)
                f, b = best // (bins - 1), best % (bins - 1)
                self.feature[t, first:first + many] = f
                self.cut[t, first:first + many] = np.where(worth.max(axis=1) > 1e-6, edges[f, b], np.inf)
                node = self._down(t, node, x)
            own = node - (2 ** self.depth - 1)
            g, h = (np.bincount(own, v, 2 ** self.depth) for v in (slope, bend))
            self.leaf[t] = self.rate * g / (h + self.ridge)
            z += self.leaf[t][own]
        return self

    def _down(self, t: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (x[np.arange(len(x)), self.feature[t, node]] > self.cut[t, node])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row: all trees are walked together, one level at a time."""
        node, rows = np.zeros((len(x), self.trees), dtype=np.int64), np.arange(len(x))[:, None]
        tree = np.arange(self.trees)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.cut[tree, node])
        z = self.base + self.leaf[tree, node - (2 ** self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-z))


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t or "") for t in texts], dtype=np.float64).reshape(len(texts), len(STATISTICS))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> BoostedTrees:
    """Trees from a bounded sample of labelled documents; only its statistics reach the driver."""
    sample = F.broadcast(training_sample(labels, label, key, FOLDS, HELD, MOST_LABELLED))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(_table(batch["text"]), columns=STATISTICS).assign(label=batch["label"].to_numpy())

    rows = docs.select(key, "text").join(sample, key).select("text", "label").mapInPandas(
        describe, ", ".join(f"{s} double" for s in STATISTICS) + ", label int").toPandas()
    rows = rows.sort_values(list(rows.columns))
    return BoostedTrees().fit(rows[STATISTICS].to_numpy(), rows["label"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Add ``quality_score``, 0 to 1 (higher: better); null and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.score(_table(batch)))

    return replace_columns(docs, ["quality_score"]).withColumn("quality_score", score("text"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id", FOLDS, HELD).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
