"""Ranked search against scoring every document.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tributary.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, best=10):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])]
    return sorted(out)


@pytest.mark.parametrize("block, most_terms", [(4, 1 << 20), (256, 40)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block, most_terms):
    monkeypatch.setattr(lexical_search, "MOST_TERMS", most_terms)  # few: items are searched in turns
    rng = random.Random(block)
    words = [f"W{k}" if k % 3 else f"é{k}" for k in range(60)]
    text = lambda n: rng.choice([" ", "-", "_"]).join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=n))
    docs = [(i, text(rng.randint(1, 40))) for i in range(700)] + [(800 + i, "w1 w2 w4 same") for i in range(30)]
    docs += [(900, None), (901, ""), (902, " - "), (None, "w1 w2"), (5, "w1 w2 w4"), (903, "w1 " * 5000), (904, "ÀB日本 x{y}")]
    items = [(k, text(8)) for k in range(12)] + [(20, "unknownword"), (21, None), (22, "w1 W1 w2"), (22, "w4"), (23, "Àb日本 Y")]
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                          spark.createDataFrame(items, "item_id long, text string"), block=block)
    assert sorted(tuple(r) for r in found.collect()) == _brute(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(docs, spark.createDataFrame([(1, "a")], items.schema)).count() == 0
    assert lexical_search.rank_documents(spark.createDataFrame([(1, "a")], docs.schema), items).count() == 0
