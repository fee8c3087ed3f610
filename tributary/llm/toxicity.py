"""Toxicity from two Kneser-Ney language models of word spelling, one per class.

Each class has its own counts of five-letter stretches (word starts included).  What a
class has seen too rarely falls back to shared counts over all documents: in how many
different surroundings a shorter stretch occurs.  So inflected and compounded forms of an
expression still resemble it.  A word's evidence is its log-likelihood under the toxic
model minus that under the ordinary one.  A document is judged by its evidence per letter
and by its most telling words, since a long text with a single insult is toxic too.

Every stretch has its own counts, and every document takes part in the shared ones, so
the model grows with the number of different stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import TEXTS_AT_ONCE, read_table, replace_columns, small_batches
from tributary.llm.labels import held_out, training_sample

ORDER = 5
DISCOUNT = 0.75
PIECE = 1 << 17
FOLDS, HELD = 5, 0
# Intercept, evidence per letter, most telling word, telling words together: where fitting starts.
USUAL_WEIGHTS = np.array([-7.0, 1.0, 1.0, 0.0])
RIDGE = 0.5
UNSEEN = 1 / 64  # share of a letter that was never counted
MOST_WORDS = 500_000  # words that a task remembers as counted


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    """Lower-case letter for each code point below 65536; 1 where it is no letter."""
    table = np.ones(1 << 16, dtype=np.uint64)
    for c in range(1 << 16):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def pieces(texts: list[str], size: int = PIECE) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and texts in portions of about ``size`` characters; longer texts are cut after a space."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = min(len(text), at + size)
            if end < len(text):
                end = text.rfind(" ", at, end) + 1 or end
            rows.append(row)
            parts.append(text[at:end])
            held += end - at
            at = end
            if held >= size:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


@dataclass
class Letters:
    """Letters of several texts in a row: hashes of the stretch that ends at each, for each length."""

    grams: list[np.ndarray]      # [k]: k letters up to here, k = 1 to ORDER
    contexts: list[np.ndarray]   # [k]: the k - 1 letters before
    left: list[np.ndarray]       # [k]: the letter before the stretch, or the one after it if nothing stands before
    whole: np.ndarray            # hash of each word
    word: np.ndarray             # index of the word
    text: np.ndarray             # index of the text, by letter
    starts: np.ndarray           # first letter of each word


def read_letters(parts: list[str]) -> Letters | None:
    joined = "\n" + "\n".join(parts) + "\n"
    raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(raw < 1 << 16, _lower()[np.minimum(raw, (1 << 16) - 1)], raw.astype(np.uint64))
    is_letter = codes != 1
    # the end of a word is predicted like a letter; further separators are left out
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]
    if not kept.any():
        return None
    text_at = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    text_at = np.concatenate([text_at[:1], text_at])
    codes, text = codes[kept], text_at[kept]
    ends = codes == 1
    word = np.concatenate([[0], np.cumsum(ends)[:-1]])
    starts = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1]).astype(np.int64)
    place = np.arange(len(codes)) - starts[word]
    placed = (codes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
    whole = np.add.reduceat((placed ^ (placed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93), starts)
    after = np.where(ends, np.uint64(0), np.roll(codes, -1))
    grams, contexts, left = [codes], [codes], [codes]
    history = np.zeros(len(codes), dtype=np.uint64)
    for k in range(1, ORDER + 1):
        contexts.append(history * np.uint64(2) + np.uint64(1))
        grams.append((history + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ (codes * np.uint64(0xC2B2AE3D27D4EB4F)))
        if k < ORDER:
            back = np.zeros(len(codes), dtype=np.uint64)
            back[k:] = codes[:-k]
            back[place < k] = 0
            back[place == k - 1] = 1  # the word's start
            left.append(np.where(place < k - 1, after, back))
            history = (history ^ back) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(k)
    return Letters(grams, contexts, left, whole, word, text, starts)


def _slot(hashes: np.ndarray, bits: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


class Places:
    """Finds the row of each 64-bit key; keys that meet at one slot move on to the next free one."""

    def __init__(self, keys: np.ndarray):
        self.many = len(keys)
        self.bits = max(4, (2 * self.many).bit_length())
        self.keys = np.append(keys, np.uint64(0))
        self.rows = np.full(1 << self.bits, self.many, dtype=np.int32)
        slot, todo = _slot(keys, self.bits), np.arange(self.many)
        while len(todo):
            free = todo[self.rows[slot[todo]] == self.many]
            self.rows[slot[free]] = free
            todo = todo[self.rows[slot[todo]] != todo]
            slot[todo] = (slot[todo] + 1) % len(self.rows)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key; the number of rows for unknown ones."""
        slot = _slot(keys, self.bits)
        row = self.rows[slot]
        todo = np.flatnonzero((row < self.many) & (self.keys[row] != keys))
        while len(todo):
            slot[todo] = (slot[todo] + 1) % len(self.rows)
            row[todo] = at = self.rows[slot[todo]]
            todo = todo[(at < self.many) & (self.keys[at] != keys[todo])]
        return row


def count_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of one partition: each shorter stretch with what stands before it, and the longest ones per class.

    Texts are read in portions, and a batch's portions are added up before they are handed on.
    """
    known: set[str] = set()
    for batch in batches:
        fresh: set[str] = set()  # surroundings count once, however often a word occurs
        for text in batch["text"]:
            fresh.update(set((text or "").split()) - known)
        found: dict[int, list] = {k: [] for k in range(1, ORDER)}
        for _, parts in pieces([" ".join(fresh)]):
            x = read_letters(parts)
            for k in range(1, ORDER if x else 0):
                found[k].append(_once(x.grams[k], x.contexts[k], x.left[k])[0])
        for k, stretches in found.items():
            if stretches:
                (gram, context, left), _ = _once(*np.concatenate(stretches, axis=1))
                yield _counted(k, gram, context, left=left.view(np.int64))
        known = fresh if len(known) > MOST_WORDS else known | fresh
        label = batch["label"].fillna(-1).to_numpy(dtype=np.int64)
        for c, name in enumerate(("ordinary", "toxic")):
            stretches, counts = [], []
            for _, parts in pieces([batch["text"].iloc[i] or "" for i in np.flatnonzero(label == c)]):
                x = read_letters(parts)
                if x:
                    of, same = _once(x.grams[ORDER], x.contexts[ORDER], np.zeros(len(x.text), dtype=np.uint64))
                    stretches.append(of)
                    counts.append(np.bincount(same))
            if stretches:
                (gram, context, _), same = _once(*np.concatenate(stretches, axis=1))
                yield _counted(ORDER, gram, context, **{name: np.bincount(same, np.concatenate(counts)).astype(np.int64)})


def _once(gram: np.ndarray, context: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of stretch and left neighbour as three rows, and where each given one is among them."""
    _, at, same = np.unique(gram ^ left * np.uint64(0xD6E8FEB86659FD93), return_index=True, return_inverse=True)
    return np.stack([gram[at], context[at], left[at]]), same


def _counted(k: int, gram: np.ndarray, context: np.ndarray, left=0, ordinary=0, toxic=0) -> pd.DataFrame:
    return pd.DataFrame({"k": k, "gram": gram.view(np.int64), "context": context.view(np.int64),
                         "left": left, "ordinary": ordinary, "toxic": toxic})


class SpellingModels:
    """Discounted shares and back-off weights by stretch, ready for look-up."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: one row per length and stretch."""
        self.grams, self.contexts, self.shares = {}, {}, {}
        for k in range(1, ORDER + 1):
            part = counts[counts["k"] == k]
            gram, context = (part[c].to_numpy(dtype=np.int64).view(np.uint64) for c in ("gram", "context"))
            context, of = np.unique(context, return_inverse=True)
            self.grams[k], self.contexts[k] = Places(gram), Places(context)
            self.shares[k] = [self._shares(part[name].to_numpy(dtype=np.int64), of, len(context))
                              for name in (("ordinary", "toxic") if k == ORDER else ("left",))]
        self.weights = USUAL_WEIGHTS.copy()

    @staticmethod
    def _shares(n: np.ndarray, context: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
        """Share of each stretch and back-off weight of each context; the last of both is for unknown ones."""
        total = np.bincount(context, weights=n, minlength=contexts + 1)
        kinds = np.bincount(context, weights=n > 0, minlength=contexts + 1)
        share = np.append(np.maximum(n - DISCOUNT, 0) / np.maximum(total[context], 1), 0)
        back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        return share.astype(np.float32), back.astype(np.float32)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Per text: evidence per letter, that of the most telling word, and that of telling words together."""
        total, letters, top, telling = (np.zeros(len(texts)) for _ in range(4))
        for rows, parts in pieces(texts):
            x = read_letters(parts)
            if x is None:
                continue
            size = np.diff(x.starts, append=len(x.text))
            _, first, same = np.unique(x.whole, return_index=True, return_inverse=True)
            once = np.zeros(len(x.starts), dtype=bool)  # repeated words are looked up once
            once[first] = True
            letter = np.flatnonzero(once[x.word])
            p = np.full(len(letter), UNSEEN, dtype=np.float32)
            for k in range(1, ORDER + 1):
                gram, context = self.grams[k].find(x.grams[k][letter]), self.contexts[k].find(x.contexts[k][letter])
                found = [share[gram] + back[context] * p for share, back in self.shares[k]]
                p = found[0]
            ordinary, toxic = (f + np.float32(1e-12) for f in found)
            words = np.zeros(len(x.starts))
            words[once] = np.add.reduceat(np.log(toxic / ordinary), np.cumsum(size[once]) - size[once])
            words = words[first][same]
            row = np.asarray(rows)[x.text[x.starts]]
            total += np.bincount(row, words, len(texts))
            letters += np.bincount(row, size, len(texts))
            telling += np.bincount(row, np.maximum(words - 3, 0), len(texts))
            first = np.flatnonzero(np.diff(row, prepend=-1))  # rows of a portion stand in order
            top[row[first]] = np.maximum(top[row[first]], np.maximum.reduceat(words, first))
        return np.column_stack([total / np.maximum(letters, 1), top, np.log1p(telling)])

    def fit(self, evidence: np.ndarray, label: np.ndarray) -> None:
        """Logistic weights that turn evidence into a score, by Newton steps; few labels stay near the usual weights."""
        x = np.column_stack([np.ones(len(evidence)), evidence])
        self.weights = USUAL_WEIGHTS.copy()
        for _ in range(25 if len(x) else 0):
            p = self._logistic(x @ self.weights)
            slope = x.T @ (label - p) - RIDGE * (self.weights - USUAL_WEIGHTS)
            self.weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(x.shape[1]), slope)

    @staticmethod
    def _logistic(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, texts: list[str]) -> np.ndarray:
        return self._logistic(self.weights[0] + self.evidence(texts) @ self.weights[1:])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic") -> SpellingModels:
    """Models from the labelled documents (a bounded sample) and the shared counts of all documents."""
    sample = F.broadcast(training_sample(labels, label, key, FOLDS, HELD))
    texts = docs.select(F.col(key), "text")
    counted = texts.join(sample.where("not tune"), key, "left").select("text", "label")
    rows = counted.mapInPandas(count_stretches, "k int, gram long, context long, left long, ordinary long, toxic long")
    sums = [F.min("context").alias("context"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")]
    once = rows.groupBy("k", "gram", "left").agg(*sums)
    with small_batches(docs.sparkSession, TEXTS_AT_ONCE):
        counts = once.groupBy("k", "gram").agg(*sums, F.count("left").alias("left")).toPandas()
    models = SpellingModels(counts)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = shared.value.evidence([t or "" for t in batch["text"]])
            yield pd.DataFrame({"label": batch["label"], "a": found[:, 0], "b": found[:, 1], "c": found[:, 2]})

    tuned = texts.join(sample.where("tune"), key).select("text", "label").mapInPandas(
        look, "label int, a double, b double, c double").toPandas()
    models.fit(tuned[["a", "b", "c"]].to_numpy(), tuned["label"].to_numpy())
    return models


def score_toxicity(docs: DataFrame, models: SpellingModels) -> DataFrame:
    """Add ``toxicity``, 0 to 1; null and empty texts get the score of a text without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.score([t or "" for t in batch]))

    return replace_columns(docs, ["toxicity"]).withColumn("toxicity", score("text"))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns as they were."""
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return score_toxicity(rows, train(docs, labels, key)).where(F.col("toxicity") < limit).select("_row.*")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id", FOLDS, HELD).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
