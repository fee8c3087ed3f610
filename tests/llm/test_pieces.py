"""SentencePiece tokens and their spans against the library itself.  The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from tributary.llm import pieces

TEXTS = ["", " ", "  ", "a", "Hello  world ", "  two leading", "naïve café 😀😀 ▁mark", "x" * 3000, "line\nbreak\ttab\r\n", "<s> </s> <0x41>",
         "ﬁne Ａｂｃ ½ é   ①", "日本語 テキスト ｶﾞ", "\0null", "한국어 " * 300, "a 　 b", "trailing　"]


def _model(rule: str | None, squeeze: bool) -> bytes:
    with open(pieces.model_path(), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    if rule:  # the library's own compiled map for this rule
        made = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        model.normalizer_spec.precompiled_charsmap = made.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    return model.SerializeToString()


@pytest.mark.parametrize("rule, squeeze", [(None, False), (None, True), ("nmt_nfkc", False), ("nmt_nfkc", True), ("nfkc_cf", True)])
def test_ids_and_spans_equal_the_library(rule, squeeze):
    content = _model(rule, squeeze)
    own, whole = pieces.Pieces(content), SentencePieceProcessor(model_proto=content)
    rng = random.Random(7)
    mixed = ["".join(rng.choices("ab  \n.éﬁ½éＡ日😀　▁", k=rng.randint(1, 60))) for _ in range(300)]
    for text, (found, starts, ends) in zip(TEXTS + mixed, own.encode(TEXTS + mixed), strict=True):
        ids = memoryview(found).cast("I").tolist()
        assert ids == whole.encode(text, add_bos=True, add_eos=True), repr(text)
        assert own.decode(found) == whole.decode(ids)
        expected = [(p.begin, p.end) for p in whole.encode(text, return_type="proto").pieces]
        assert list(zip(starts.tolist(), ends.tolist()))[1:-1] == expected, repr(text)


def test_rows_keep_their_columns(spark):
    rows = [(1, None, "taken"), (2, "one two", None), (None, "é", "x"), (2, "one two", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pieces.encode_pieces(df, pieces.model_path())
    assert found.columns == ["doc_id", "text", "ids", "starts", "ends"]
    got = sorted((r["doc_id"] or 0, len(r["ids"]), r["ends"][-1]) for r in found.collect())
    assert got == [(0, 3, 2), (1, 2, 0), (2, 4, 7), (2, 4, 7)]
    digests = pieces.piece_digests(df, pieces.model_path()).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in digests) == [(0, 3), (1, 2), (2, 4), (2, 4)]
    assert pieces.encode_pieces(df.where("false"), pieces.model_path()).count() == 0
