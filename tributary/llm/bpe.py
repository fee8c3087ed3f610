"""Byte-level BPE encoding and decoding of whole texts, with tree concatenation for long unsplit text.

A text is normally split into words before merges are applied.  Text without any split
(a long run of letters, a base64 block) has no such pieces; it is halved instead, the
halves are encoded in parallel, and each join is repaired: a window of tokens around it
is encoded again and grows until its outer tokens agree with both sides.  A token
sequence is the right one exactly when each neighbouring pair is, so agreement at both
ends of the window makes the joined sequence equal to encoding the text at once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_table, replace_columns

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG = 4096
ROWS = 256  # texts whose ids are handed on together
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE:
    """Encoder and decoder for one tokenizer file (JSON, byte-level BPE without normalizer)."""

    def __init__(self, content: str, long: int = LONG):
        spec = json.loads(content)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in vocab.items() if word not in self.special}
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged) or spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a plain byte-level BPE whose token ids follow its merges")
        self.long = long
        self.by_word = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.bytes = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self.number = {i: str(i) for i in self.bytes}
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; special tokens written in the text become their ids."""
        blocks = range(0, len(text) - self.long + 1, self.long)
        if all(text.find(" ", i, i + self.long) >= 0 for i in blocks):  # no unsplit run of two blocks
            return self.by_word.encode(text, allowed_special="all")
        ids: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.words.findall(part):
                ids += self.by_halves(word) if len(word) > self.long else self.unsplit.encode_ordinary(word)
        return ids

    def by_halves(self, text: str) -> list[int]:
        """Encode unsplit text: pieces in parallel, then joined pairwise up the tree."""
        pieces = [text[i:i + self.long] for i in range(0, len(text), self.long)]
        level = self.unsplit.encode_ordinary_batch(pieces, num_threads=2)
        while len(level) > 1:
            level = [self.join(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        return level[0] if level else []

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of both sides' text, re-encoding a growing window around the join."""
        width = 4
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            window = b"".join(map(self.bytes.__getitem__, left[a:] + right[:b]))
            try:
                again = self.unsplit.encode_ordinary(window.decode())
            except UnicodeDecodeError:  # the window cuts a character: take one token more
                width += 1
                continue
            if (not a or again[0] == left[a]) and (b == len(right) or again[-1] == right[b - 1]):
                return left[:a] + again + right[b:]
            width *= 2

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def joined(self, ids: list[int]) -> str:
        return ",".join(map(self.number.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(content: str) -> ByteBPE:
    return ByteBPE(content)


def id_lists(bpe: ByteBPE, texts: pa.Array) -> pa.Array:
    """Token ids of each text as Arrow lists of 32-bit numbers, so that an id never takes more than four bytes for long."""
    ids = [np.array(bpe.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, dtype=np.int32), *ids]))


def encode_texts(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``n_tokens``; a null text counts as empty.

    The tokenizer file (a few MB) is read where the job starts and sent with the function,
    so executors need no copy of it.  Existing columns of the added names are replaced.
    """
    with open(path, encoding="utf-8") as f:
        content = f.read()
    shared = df.sparkSession.sparkContext.broadcast(content)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(shared.value)
        for batch in texts:
            for at in range(0, len(batch), ROWS):
                yield id_lists(bpe, batch.slice(at, ROWS))

    df = replace_columns(df, ["ids", "n_tokens"]) if text not in ("ids", "n_tokens") else df
    return df.withColumn("ids", encode(text)).withColumn("n_tokens", F.size("ids").cast("long"))


def token_digests(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both, one row per input row.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the
    decoded text; token ids stay inside the task, document by document.
    """
    with open(path, encoding="utf-8") as f:
        content = f.read()
    shared = df.sparkSession.sparkContext.broadcast(content)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(shared.value)
        for batch in batches:
            rows = []
            for name, t in zip(batch["key"], batch["text"]):
                ids = bpe.encode(t or "")
                rows.append((name, len(ids), hashlib.sha256(bpe.joined(ids).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        digest, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return token_digests(read_table(spark, folder, "documents"), vocabulary_path())
