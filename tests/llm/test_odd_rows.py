"""Corpus operators on tables without near copies, and on rows without ids.  All rows are made up."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pandas as pd

from tributary.llm import embedding_index, inner_products, jaccard_join, secrets
from tributary.llm.common import connected_components, setting, shared_folder


def _unrelated(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))


def test_unrelated_texts_are_groups_of_their_own(spark):
    rows = spark.createDataFrame([(i, _unrelated(i)) for i in range(8)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.group_similar(rows).collect()}
    assert got == {i: i for i in range(8)}


def test_one_near_pair_among_many_partitions(spark):
    rows = [(i, _unrelated(i)) for i in range(40)] + [(90, _unrelated(7) + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.group_similar(docs).collect()}
    assert got == {i: i for i in range(40)} | {90: 7}


def test_tables_for_comparing_near_copies_are_smaller_than_the_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=12)) for _ in range(20)]
    texts = [text + more for text in (" ".join(rng.choices(words, k=300)) for _ in range(200)) for more in ("", " more")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(shared_folder(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.group_similar(docs).collect()}
    assert got == {i: i - i % 2 for i in range(400)}
    tables = [p for p in set(folder.rglob("*.parquet")) - before if p.is_file()]
    assert tables and sum(p.stat().st_size for p in tables) < sum(map(len, texts)) / 3


def test_marks_are_sorted_once_and_never_joined(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c")], "doc_id long, text string")
    common = spark.sparkContext.broadcast(np.zeros(jaccard_join.COUNTERS, dtype=bool))
    plan = jaccard_join._meeting_sets(docs, common, 5, 80, 0, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("RepartitionByExpression") == 1 and plan.count("Sort ") == 1


def test_sets_at_marks_are_paired_across_batches():
    rng = np.random.default_rng(3)
    mark = np.concatenate([rng.integers(-40, 40, 300), np.full(60, 5), np.arange(100, 150)])
    rows = pd.DataFrame({"mark": mark, "code": rng.integers(-30, 30, len(mark))}).sort_values(["mark", "code"])
    wanted = set()
    for _, codes in rows.groupby("mark")["code"]:
        sets = sorted(set(codes))
        crowded = len(sets) > jaccard_join.FEW
        wanted |= {(a, b, crowded) for a in (sets[:1] if crowded else sets) for b in sets if a < b}
    for size in (1, 7, 1000):
        found = pd.concat(jaccard_join.sets_at_marks(rows[i:i + size] for i in range(0, len(rows), size)))
        assert set(found.itertuples(index=False, name=None)) == wanted
    assert {crowded for *_, crowded in wanted} == {True, False}


def test_components_of_a_few_edges_are_kept_in_few_files(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20) if i != 9], "a long, b long")
    with setting(spark, "spark.sql.shuffle.partitions", "64"), setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        found = connected_components(edges)
        assert {tuple(r) for r in found.collect()} == {(i, 0 if i < 10 else 10) for i in range(21)}
    written = [p for p in Path(shared_folder(spark).removeprefix("file:")).rglob("rdd-*") if p.is_dir()]
    newest = max(written, key=lambda p: int(p.name.split("-")[1]))
    assert 0 < len(list(newest.glob("part-*"))) <= 8


def test_vectors_without_ids_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (2, [1.0, 0.01]), (None, [1.0, 0.0]), (None, [0.5, 0.5]), (4, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in embedding_index.link_near_duplicates(df).collect())
    assert got == [(0, 0, None), (0, 0, None), (1, 2, 1), (2, 2, 1), (2, 2, 1), (4, 0, 4)]
    numbers = spark.createDataFrame([(1, [3, 1]), (None, [9, 9]), (2, [1, 1])], "id long, v array<long>")
    found = inner_products.top_inner_products(numbers, numbers).orderBy("query_id").collect()
    assert [(r["query_id"], r["id"], r["score"]) for r in found] == [(1, 2, 4), (2, 1, 4)]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    same, other = _unrelated(1), _unrelated(2)
    rows = [(1, same, "a"), (1, same, "b"), (2, same + " more", "c"), (1, other, "d"), (None, same, "e"), (None, _unrelated(3), "f"),
            (3, None, "g"), (3, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    kept = [r["_row"] for r in jaccard_join.one_of_each_group(docs).collect()]
    assert len([k for k in kept if k in "abce"]) == 1 and set("dfgh") < set(kept) and len(kept) == 5
    unique = spark.createDataFrame([(5, same), (4, same + " more"), (6, other)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in jaccard_join.one_of_each_group(unique).collect()) == [4, 6]


def test_links_paths_and_identifiers_are_no_secrets(spark):
    plain = ["https://host.org/wiki/Quick-start_guide/by-path", "src/main/python/feature_builder.py",
             "https://news.host/2023/05/17/big-ship-wrecks-found", "com/company/InternationalizationHelperFactory2",
             "MAX_RETRY_COUNT_PER_CONNECTION_POOL", "2024-11-05-23-59-59-run-17", "--------------------------------"]
    keys = ["Zx81kQpL0vTn47RbWcYd5sQ", "path/to/Zx81kQpL0vTn47RbWcYd5sQ", "wJbqrXUtnFKMI/K7MDZNG/bPxRfiCYzQmT", "9f8A3c71E0b25D64aF18"]  # made up
    df = spark.createDataFrame(list(enumerate(plain + keys)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redacted(df).collect()}
    assert [clean[i] for i in range(len(plain))] == plain
    assert all("[secret]" in clean[len(plain) + i] for i in range(len(keys)))
