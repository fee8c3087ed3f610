"""Exact similarity join of documents by the Jaccard distance of their word n-grams.

Jaccard distance is a metric, so a document's distance to a pivot says which others can
be near it.  The join works in regions around pivots:

1. Documents with equal n-gram sets are one entry from here on.
2. N-grams are dealt into parts by a hash, into more parts than two sets within the
   distance can differ in n-grams, so such sets agree in a whole part.  Unrelated texts
   hardly ever do.  Up to eight sets of similar size that share a part are compared in
   pairs.  More of them form a region, whose pivot is one of them.  Unrelated texts are all at distance 1
   from any pivot, so regions have to come from shared content; a document near several
   pivots is copied into each of their regions.
3. Every member's distance to its pivot is computed.  Members within the distance are
   linked to the pivot and so to each other.
4. The others can only be near members whose distance to the pivot differs by no more
   than the join distance (triangle inequality).  Regions are cut into rings of that
   width, and each ring meets itself and the next one, in tiles of bounded size.

Texts travel to their pivots and n-grams are made there, since a text takes less room than
its n-grams.  Inside a region a set is kept as its difference from the pivot, which is short
for near copies.  Tiles report which members hang together, never their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tributary.llm.common import TEXTS_AT_ONCE, connected_components, fewer_tasks, read_table, small_batches, written

COUNTERS = 1 << 20
TILE, TILE_GRAMS = 256, 1 << 17
STEP = 1.4
SLOTS = 1 << 23
FEW = 8


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_grams(text: str | None, n: int) -> np.ndarray:
    """Distinct 64-bit codes of the word n-grams of a whole text, sorted.

    A-Z are lower-cased; words are runs of anything but ASCII white space.  Fewer than
    ``n`` words count as one n-gram; no words give an empty array.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    span = min(n, len(words))
    grams = np.full(len(words) - span + 1, span, dtype=np.uint64)
    for k in range(span):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(words) - span + 1 + k]
    grams = np.sort(_mix(grams).view(np.int64))
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


def _counter(grams: np.ndarray) -> np.ndarray:
    return ((grams >> 40) & (COUNTERS - 1)).astype(np.int64)


def _code(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int((_mix(grams.view(np.uint64)).sum(dtype=np.uint64) + np.uint64(len(grams))).view(np.int64))


def _size_steps(size: int, percent: int) -> range:
    """Steps of set size in which a set can meet a linked one: its own, and those of smaller partners."""
    step = lambda x: int(math.log(x, STEP) + 1e-9)
    return range(step(-(-percent * size // 100)), step(size) + 1)


@lru_cache(maxsize=None)
def _parts(step: int, percent: int) -> tuple[int, int]:
    """Into how many parts sets of a size step are dealt, and how many of these may be empty.

    The smaller of two linked sets has below ``STEP ** (step + 1)`` n-grams, which bounds how
    many n-grams differ.  No parts: sets so small are linked only if they are equal.
    """
    differ = int((100 - percent) * STEP ** (step + 1) / percent + 1e-6)
    if not differ:
        return 0, 0
    empty = (differ + 1) * math.exp(-(STEP ** step) / (differ + 1))
    spare = math.ceil(empty + 2 * math.sqrt(empty))
    return differ + 1 + spare, spare


def _part_marks(grams: np.ndarray, parts: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """One number for the n-grams in each part that has any, and the parts without."""
    mixed = _mix(grams.view(np.uint64) + np.uint64(salt))
    part = (mixed % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part)
    first = np.flatnonzero(np.diff(part[order], prepend=-1))
    sums = np.add.reduceat(_mix(mixed)[order], first) if len(first) else mixed
    return _mix(sums), np.setdiff1d(np.arange(parts), part)


def meeting_marks(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Marks of a set, of which any two different linked sets share one.

    Common n-grams are left out, so that a passage in many texts does not bring them
    together.  Sets that then have too many empty parts also get marks of all their
    n-grams, and if parts are still empty, marks for these.
    """
    marks = [np.zeros(0, dtype=np.uint64)]
    for step in _size_steps(len(grams), percent) if len(grams) else ():
        parts, spare = _parts(step, percent)
        for kind, part_of in enumerate((grams[~common[_counter(grams)]], grams) if parts else ()):
            found, empty = _part_marks(part_of, parts, 2 * step + kind + 1)
            marks.append(found)
            if len(empty) <= spare:
                break
        else:
            if parts:
                marks.append(_mix((empty * 1000 + step).astype(np.uint64)))
    return (np.concatenate(marks) >> np.uint64(16)).astype(np.int64)


def common_grams(texts: DataFrame, n: int) -> np.ndarray:
    """Which of a fixed number of counters count common n-grams.

    This only serves to leave n-grams out of marks, for all sets alike, so n-grams that
    share a counter do no harm.  All texts are counted, into tables of fixed size.
    """
    chunk = 1 << 12

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            grams = [word_grams(t, n) for t in batch["text"]]
            found += np.bincount(_counter(np.concatenate([*grams, grams[0][:0]])), minlength=COUNTERS).astype(np.int32)
        rows = found.reshape(-1, chunk)
        at = np.flatnonzero(rows.any(axis=1))
        yield pd.DataFrame({"chunk": at, "counts": [rows[i].tobytes() for i in at]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, dtype=np.int32).astype(np.int64) for x in rows["counts"])
        return pd.DataFrame({"chunk": rows["chunk"][:1], "counts": [total.tobytes()]})

    parts = (texts.mapInPandas(count, "chunk int, counts binary").groupBy("chunk")
             .applyInPandas(add, "chunk int, counts binary").toPandas())
    total = np.zeros((COUNTERS // chunk, chunk))
    for at, counts in zip(parts["chunk"], parts["counts"]):
        total[at] = np.frombuffer(counts, dtype=np.int64)
    usual = total.mean()
    return (total > usual + 6 * np.sqrt(usual) + 20).ravel()


def linked_members(a: dict, b: dict | None, percent: int) -> list[tuple[int, int]]:
    """``(code, smallest code that hangs together with it)`` for the linked members of one or two tiles.

    With differences A and B from the same pivot, two sets differ in |A| + |B| - 2 |A and B| n-grams.
    """
    other = a if b is None else b
    both = np.intersect1d(a["grams"], other["grams"])
    common = np.zeros((len(a["code"]), len(other["code"])), dtype=np.float32)
    for at in range(0, len(both), 4096):
        part = both[at:at + 4096]
        common += _marks(a, part) @ _marks(other, part).T
    differ = a["differ"][:, None] + other["differ"] - 2 * common.astype(np.int64)
    sizes = a["n"][:, None] + other["n"]
    linked = 100 * (sizes - differ) >= percent * (sizes + differ)
    i, j = np.nonzero(np.triu(linked, 1) if b is None else linked)
    codes = a["code"] if b is None else np.concatenate([a["code"], b["code"]])
    j = j if b is None else j + len(a["code"])
    label = codes.copy()
    while len(i):
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        if (new == label).all():
            break
        label = new
    at = np.flatnonzero(label != codes)
    return list(zip(codes[at].tolist(), label[at].tolist()))


def _marks(tile: dict, grams: np.ndarray) -> np.ndarray:
    at = np.searchsorted(grams, tile["grams"])
    hit = grams[np.minimum(at, len(grams) - 1)] == tile["grams"]
    marks = np.zeros((len(tile["code"]), len(grams)), dtype=np.float32)
    marks[np.repeat(np.arange(len(tile["code"])), tile["differ"])[hit], at[hit]] = 1
    return marks


def _differences(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """Set sizes of texts and their pivots, in how many n-grams they differ and, in crowded regions, in which."""
    pivot, near = None, None
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            if row.pivot != pivot:  # rows of one pivot mostly follow each other
                pivot, near = row.pivot, word_grams(row.pivot_text, n)
            grams = word_grams(row.text, n)
            apart = np.setxor1d(grams, near, assume_unique=True)
            rows.append((row.pivot, row.code, row.crowded, len(grams), len(near), len(apart), apart if row.crowded else None))
        if rows:  # an empty column would have no list type
            yield pd.DataFrame(rows, columns=["pivot", "code", "crowded", "n", "size", "differ", "grams"])


def _paired(mark: np.ndarray, code: np.ndarray) -> pd.DataFrame:
    """Pairs among the few sets at each mark; where there are more, the smallest is the pivot of all others."""
    start = np.flatnonzero(np.diff(mark, prepend=~mark[:1]))
    many = np.diff(start, append=len(mark))
    first, many, at = np.repeat(start, many), np.repeat(many, many), np.arange(len(mark))
    later = [at[(many <= FEW) & (at - apart >= first)] for apart in range(1, FEW)]
    crowd = at[(many > FEW) & (at > first)]
    pivots = np.concatenate([i - apart for apart, i in enumerate(later, 1)] + [first[crowd]])
    return pd.DataFrame({"pivot": code[pivots], "code": code[np.concatenate([*later, crowd])],
                         "crowded": np.arange(len(pivots)) >= len(pivots) - len(crowd)})


def sets_at_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(pivot, code, crowded)`` for rows ``(mark, code)`` that come sorted by both; pairs can be repeated.

    Only the last mark's first sets are held between batches, however many sets meet there.
    """
    mark = code = np.zeros(0, dtype=np.int64)
    for batch in batches:
        mark, code = np.concatenate([mark, batch["mark"]]), np.concatenate([code, batch["code"]])
        fresh = np.ones(len(mark), dtype=bool)  # copies of a text repeat its marks
        fresh[1:] = (mark[1:] != mark[:-1]) | (code[1:] != code[:-1])
        mark, code = mark[fresh], code[fresh]
        last = np.searchsorted(mark, mark[-1]) if len(mark) else 0
        yield _paired(mark[:last], code[:last])
        mark, code = mark[last:], code[last:]
        if len(mark) > FEW:
            yield _paired(mark, code)
            mark, code = mark[:FEW + 1], code[:FEW + 1]
    yield _paired(mark, code)


def _meeting_sets(texts: DataFrame, common: Broadcast, n: int, percent: int, share: int, shares: int) -> DataFrame:
    """``(pivot, code, crowded)`` for the sets that meet at one share of all marks; ``crowded`` ones form a region."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [word_grams(t, n) for t in batch["text"]]
            marks = [m[m % shares == share] for m in (meeting_marks(grams, common.value, percent) for grams in sets)]
            codes = np.array([_code(grams) for grams in sets], dtype=np.int64)
            yield pd.DataFrame({"code": np.repeat(codes, list(map(len, marks))), "mark": np.concatenate([*marks, codes[:0]])})

    # one sort brings the sets of a mark together, so a task holds its rows once and no tables of marks
    meets = texts.select("text").mapInPandas(mark, "code long, mark long").repartition("mark").sortWithinPartitions("mark", "code")
    return meets.mapInPandas(sets_at_marks, "pivot long, code long, crowded boolean").groupBy(
        "pivot", "code").agg(F.max("crowded").alias("crowded"))


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)`` for each row: links are pairs of Jaccard similarity ``percent`` or more.

    ``component_id`` is the smallest key reachable through links, itself included.  Null
    and empty texts have no n-grams and link with nothing; rows without a key take part
    and get the group's smallest key.  Repeated rows are equal sets.  All pairs are
    found; nothing is capped.
    """
    with small_batches(docs.sparkSession, TEXTS_AT_ONCE):
        return _grouped(docs, key, text, n, percent)


def _grouped(docs: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_grams(texts.select("text"), n))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [word_grams(t, n) for t in batch["text"]]
            yield pd.DataFrame({"n": list(map(len, sets)), "code": list(map(_code, sets)), "id": batch["id"].to_numpy()})

    kind = docs.schema[key].dataType.simpleString()
    entries = written(fewer_tasks(texts.mapInPandas(describe, f"n long, code long, id {kind}")), "sets")
    # marks are the largest table here, so each pass deals out a share of them and leaves only the sets that meet
    passes = max(1, round(12 * (100 - percent) / percent))
    met = [written(fewer_tasks(_meeting_sets(texts, common, n, percent, share, passes)), "meetings") for share in range(passes)]
    members = met[0] if passes == 1 else written(fewer_tasks(
        reduce(DataFrame.union, met).groupBy("pivot", "code").agg(F.max("crowded").alias("crowded"))), "regions")

    # one text of each of these sets; a bit per hashed id says which texts to read again
    codes = members.select("code").union(members.select("pivot")).distinct()
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    chosen = entries.groupBy("code").agg(F.min("id").alias("id")).join(codes, "code").select(slot.alias("slot"))
    words = chosen.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas()
    flags = np.zeros(SLOTS // 64, dtype=np.int64)
    flags[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    wanted = docs.sparkSession.sparkContext.broadcast(np.unpackbits(flags.view(np.uint8), bitorder="little").view(bool))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = batch["text"][wanted.value[batch["slot"]]]
            yield pd.DataFrame({"code": np.array([_code(word_grams(t, n)) for t in chosen], dtype=np.int64), "text": chosen.to_numpy()})

    sets = written(fewer_tasks(texts.select("text", slot.alias("slot")).mapInPandas(pick, "code long, text string")), "texts")
    sets = sets.dropDuplicates(["code"])
    near = members.join(sets, "code").join(
        sets.select(F.col("code").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    placed = near.select("pivot", "code", "crowded", "text", "pivot_text").mapInPandas(
        lambda batches: _differences(batches, n),
        "pivot long, code long, crowded boolean, n long, size long, differ long, grams array<long>")
    # distance 2 * differ / (n + size + differ), in whole steps of the join distance: 0 is linked
    width = (100 - percent) * (F.col("n") + F.col("size") + F.col("differ"))
    placed = placed.withColumn("ring", F.greatest(F.ceil(200 * F.col("differ") / width), F.lit(1)) - 1).drop("size")
    placed = written(fewer_tasks(placed.where("crowded or ring = 0")), "rings")
    found = placed.where("ring = 0").select(F.col("code").alias("a"), F.col("pivot").alias("b"))
    placed = placed.where("crowded")

    counts = placed.groupBy("pivot", "ring").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / TILE), F.ceil(F.sum("differ") / TILE_GRAMS)).alias("tiles"),
        F.count(F.lit(1)).alias("many"))
    open_ = counts.groupBy("pivot").agg(F.sum("many").alias("all"), F.max("ring").alias("last")).where("all > 1 and last > 0")
    tiles = written(fewer_tasks(
        placed.join(counts.join(open_, "pivot"), ["pivot", "ring"])
        .withColumn("tile", F.pmod(F.xxhash64("code"), F.col("tiles")))
        .groupBy("pivot", "ring", "tile").agg(*[F.collect_list(c).alias(c) for c in ("code", "n", "differ")],
                                              F.flatten(F.collect_list("grams")).alias("grams"))), "tiles")
    tile = F.struct("ring", "tile", "code", "n", "differ", "grams")
    left, right = tiles.select("pivot", tile.alias("a")), tiles.select("pivot", tile.alias("b"))
    met = left.join(right, "pivot").where(
        "a.ring > 0 and a.ring = b.ring and a.tile < b.tile or b.ring = a.ring + 1").select("a", "b")
    alone = left.where("a.ring > 0 and size(a.code) > 1").select("a", F.lit(None).cast(right.schema["b"].dataType).alias("b"))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = lambda t: {k: np.asarray(t[k], dtype=np.int64) for k in ("code", "n", "differ", "grams")}
        for batch in batches:
            links = []
            for a, b in zip(batch["a"], batch["b"]):
                links += linked_members(opened(a), opened(b) if isinstance(b, dict) else None, percent)
            yield pd.DataFrame(links, columns=["a", "b"])

    edges = found.union(met.union(alone).mapInPandas(meet, "a long, b long"))
    groups = connected_components(edges)
    own = entries.groupBy("code").agg(F.min("id").alias("id")).join(
        groups.withColumnRenamed("node", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
    least = own.groupBy("component").agg(F.min("id").alias("component_id"))
    classes_of = own.join(least, "component").select("code", "component_id")
    return (entries.join(classes_of, "code", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that have a smaller key in their group; columns stay as they are.

    Null and empty texts are like nothing and stay.  Where keys are repeated or missing they
    cannot tell rows apart; rows are then numbered, and the first one of each group stays.
    """
    rows, keys = docs.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
    own = docs.columns
    if rows != keys:
        key = "_row"
        while key in own:
            key += "_"
        docs = written(docs.withColumn(key, F.monotonically_increasing_id()), "numbered")
    copies = group_similar(docs, key, text, n, percent).where(F.col(key) > F.col("component_id")).select(key)
    return docs.join(copies, key, "left_anti").select(*own)


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group they belong to at three-word similarity 0.9."""
    return group_similar(read_table(spark, folder, "documents"), n=3, percent=90)
