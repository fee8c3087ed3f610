"""The conversation trie against a plain-Python version.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tributary.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def _brute(rows, members):
    convs = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(convs[c])] for c in {*convs, *members}}
    through, ends = defaultdict(list), defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            through[tuple(path[:d])].append(c)
        ends[tuple(path)].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    inner = {node[:-1] for node in through if node}
    for node, convs_ in through.items():
        children[node[:-1] if node else None] += 1
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in inner
            saved[node[:d]] += (len(convs_) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(c), len(n), min(through[n[:-1]]) if n else -1, len(c), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()) for n, c in through.items())


def _found(df):
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"],
                   r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in df.collect())


@pytest.mark.parametrize("small", [3, 40, prefix_trie.SMALL])
def test_trie_equals_plain_python(spark, small, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_SPAN", 4)   # several pieces per group of ids
    monkeypatch.setattr(prefix_trie, "TURN_SPAN", 8)  # a long conversation lies in several spans
    rng = random.Random(small)
    rows = [(c, t, rng.choice(["user", "assistant", None]) if t > 1 else "user", rng.choice("aé") if t else "hello", "taken")
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "same", None) for c in range(100, 120) for t in range(3)]      # equal conversations
    rows += [(200, t, "user", f"turn {t}", None) for t in range(150)]                       # a long path
    rows += [(201, t, "user", f"turn {t}", None) for t in range(90)]
    rows += [(300, None, None, None, None), (300, 1, "user", "", None), (301, 2, "user", "x" * 5000, None), (None, 1, "user", "lost", None)]
    members = [400, 401, 0]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(m,) for m in members], "conv_id long"), small)
    assert _found(trie) == _brute(rows, members)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
