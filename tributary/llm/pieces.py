"""SentencePiece tokens that know where they stand in the original text.

A text is first normalised: at each place the longest prefix that the model's compiled
character map lists is replaced, white space becomes a visible mark, and every byte of
the result remembers the source character it came from.  Tokens are cut from the
normalised text, and this record projects each of them back to a span of original bytes.

No token goes on past the end of a word, so each word is encoded once and remembered;
the ids of a text are those of its words in a row.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tributary.llm.common import read_table, replace_columns

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
PORTION = 1 << 20     # characters whose new words are encoded together
REMEMBERED = 500_000  # words that a task keeps from one portion to the next


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class CharacterMap:
    """Replacement rules in compiled form: a double-array trie over UTF-8 bytes, then the new texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size:]
        self.opens: dict[str, bool] = {}

    def walk(self, data: bytes, at: int) -> tuple[int, int, int]:
        """Bytes of the longest rule that fits at ``at`` (0: none), where its text stands, and how far rules go on."""
        units, length, text, depth = self.units, 0, 0, 0
        node = self._children(0, units[0])
        while at + depth < len(data):
            byte = data[at + depth]
            node ^= byte
            unit = units[node]
            if unit & 0x800000FF != byte:
                break
            node, depth = self._children(node, unit), depth + 1
            if unit >> 8 & 1:
                length, text = depth, units[node] & 0x7FFFFFFF
        return length, text, depth

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def openings(self, letters: set[str]) -> list[bytes]:
        """Those characters that a rule can begin with."""
        for c in letters - self.opens.keys():
            self.opens[c] = self.walk(c.encode(), 0)[2] == len(c.encode())
        return [c.encode() for c in letters if self.opens[c]]

    def replacements(self, text: str, data: bytes) -> Iterator[tuple[int, int, bytes]]:
        """``(start, end, new text)`` for each place of the text that a rule changes, longest rule first."""
        first = self.openings(set(text))
        done = 0
        for found in re.finditer(b"|".join(map(re.escape, first)), data) if first else ():
            at = found.start()
            if at >= done:
                length, new, _ = self.walk(data, at)
                done = at + length
                if length:
                    yield at, done, self.texts[new:self.texts.index(b"\0", new)]


class Pieces:
    """Encoder and decoder for one model (BPE with byte fallback)."""

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        kinds = model.SentencePiece
        rules = model.normalizer_spec
        self.add_prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in model.pieces)
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or crossing
                or model.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces
                or any(p.type == kinds.USER_DEFINED for p in model.pieces)):
            raise ValueError("needs a BPE model with byte fallback whose tokens end with the word")
        self.size = np.array([{kinds.BYTE: 1, kinds.CONTROL: 0}.get(p.type, len(p.piece.encode())) for p in model.pieces])
        self.bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else b"" if p.type == kinds.CONTROL else
                      p.piece.encode() for p in model.pieces]
        whole = SentencePieceProcessor(model_proto=content)
        self.begin, self.end = (array("I", [i]).tobytes() for i in (whole.bos_id(), whole.eos_id()))
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self.plain = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.known: dict[str, bytes] = {}  # ids of words as little-endian 32-bit numbers

    def normalized(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text that tokens are cut from, and for each of its bytes, and its end, the original byte it came from."""
        data = text.encode()
        size, raw = len(data), np.frombuffer(data, dtype=np.uint8)
        source = np.arange(size)
        if not text.isascii():  # all bytes of a character come from its first one
            source = np.maximum.accumulate(np.where(raw & 0xC0 != 0x80, source, 0))
        if self.map:
            parts, sources, done = [], [], 0
            for start, end, new in self.map.replacements(text, data):
                parts += [data[done:start], new]
                sources += [source[done:start], np.full(len(new), start)]
                done = end
            data, source = b"".join([*parts, data[done:]]), np.concatenate([*sources, source[done:]])
            raw = np.frombuffer(data, dtype=np.uint8)
        blank = raw == 0x20
        if self.squeeze:  # one space between words, none before them
            kept = ~(blank & np.concatenate([[True], blank[:-1]])[:len(blank)])
            source, blank = source[kept], blank[kept]
            data = raw[kept].tobytes()
        if not data:
            return b"", np.array([0])
        prefix = [source[:1]] * 3 if self.add_prefix else []
        source = np.concatenate([*prefix, np.repeat(source, np.where(blank, 3, 1)), [size]])
        plain = SPACE.encode() * self.add_prefix + data.replace(b" ", SPACE.encode())
        if self.squeeze:
            plain = plain[:len(plain.decode().rstrip(SPACE).encode())]
        return plain, source[:len(plain) + 1]

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
        """For each text its ids as little-endian 32-bit numbers, begin and end included, and each one's span of original bytes."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= PORTION:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
        plain = [self.normalized(t) for t in texts]
        words = [WORD.findall(p.decode()) for p, _ in plain]
        fresh = list(set().union(*words) - self.known.keys())
        self.known.update(zip(fresh, (array("I", ids).tobytes() for ids in self.plain.encode(fresh, num_threads=1))))
        for own, (_, source) in zip(words, plain):
            ids = b"".join([self.begin, *map(self.known.__getitem__, own), self.end])
            size = self.size[np.frombuffer(ids, dtype="<u4")]
            ends = np.cumsum(size)
            yield ids, source[ends - size], source[ends]
        if len(self.known) > REMEMBERED:
            self.known.clear()

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters.

        One leading space goes, or all of them where the model drops extra spaces.
        """
        found = list(map(self.bytes.__getitem__, memoryview(ids).cast("I").tolist()))
        for at, piece in enumerate(found):
            if piece and (self.add_prefix or self.squeeze):
                found[at] = piece.removeprefix(SPACE.encode())
                if found[at] or not self.squeeze:
                    break
        return b"".join(found).decode("utf-8", "replace").replace(SPACE, " ")


@lru_cache(maxsize=1)
def _loaded(content: bytes) -> Pieces:
    return Pieces(content)


def _shared_model(df: DataFrame, path: str):
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends``: token ids of the whole text and the original UTF-8 bytes each one covers.

    A null text counts as empty and has the begin and end ids only.  These two, and the
    first bytes of a character that is spelled byte by byte, cover nothing.  Existing columns
    of the added names are replaced.
    """
    shared = _shared_model(df, path)

    @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _loaded(shared.value)
        for batch in texts:
            rows = list(coder.encode(t or "" for t in batch))
            yield pd.DataFrame({"ids": [np.frombuffer(r[0], dtype="<i4") for r in rows],
                                "starts": [r[1].astype(np.int32) for r in rows], "ends": [r[2].astype(np.int32) for r in rows]})

    body = F.col(text)
    own = replace_columns(df.withColumn("_text", body), ["ids", "starts", "ends"]).withColumn("_found", encode("_text"))
    return own.select(*[F.col(f"`{c}`") for c in own.columns if c not in ("_text", "_found")], "_found.*")


def piece_digests(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return digests, one row per input row.

    ``ids_sha256`` is over the ids as little-endian 32-bit numbers, ``decoded_sha256`` over
    the decoded text.  ``spans_sha256`` is over each token's first and last byte in the same
    form as the ids.  Texts and ids stay inside the task.
    """
    shared = _shared_model(df, path)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, sha = _loaded(shared.value), lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for name, (ids, starts, ends) in zip(batch["key"], coder.encode(t or "" for t in batch["text"])):
                spans = np.column_stack([starts, ends]).astype("<u4").tobytes()
                rows.append((name, len(ids) // 4, sha(ids), sha(coder.decode(ids).encode()), sha(spans)))
            yield pd.DataFrame(rows, columns=[key, "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        digest, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return piece_digests(read_table(spark, folder, "documents"), model_path())
