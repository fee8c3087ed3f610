"""Shared openings of conversations: a prefix trie with totals over each subtree.

Conversations that begin with the same turns share the nodes of these turns.  A node is
named by the smallest conversation that passes through it and by its depth, so its parent
has the same or a smaller conversation's name, one turn up.

Subtree totals come from a centroid decomposition.  ``load`` is the number of turns that
conversations have at or below a node.  In a component, the nodes with more than half of
its load form one path down from its top; the last of them is the centroid.  What lies
below the centroid is summed once and added to all nodes on that path.  Then the centroid
is taken out: each of its children becomes the top of a component of its own, and no part
has more than half of the load.  So the number of rounds grows with the logarithm of the
table, even where one conversation has very many turns.  Components of bounded size are
summed inside a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import ranked, written

TURN_SPAN = 1024    # turn numbers that one task puts in order
ID_SPAN = 4096      # conversation ids joined into one piece of text
SMALL = 1 << 14     # components up to this load are summed inside a task
MOST_SENT = 100_000  # rows of a table of components that is broadcast
NODE, TOP = ["conv_id", "depth"], ["top_id", "top_depth"]
MARKS = 3


def turn_span(turn: Column) -> Column:
    """A number that grows with the turn: null turns come first."""
    return F.coalesce(F.floor(turn / TURN_SPAN), F.lit(-(1 << 60)))


def prefixes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, from 0: ``conv_id, depth, turns, bytes, node, parent``.

    ``node`` stands for the sequence of roles and texts so far.  Each turn adds three
    36-bit hashes of itself and its place, so running sums name a sequence in 108 bits and
    can be worked out in pieces.  ``bytes`` is the size of the last text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", turn_span(F.col("turn")).alias("span"), F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"))
    rows = ranked(rows, ["span"], ["conv_id"], [F.asc_nulls_first("turn"), "a", "b"])
    marks, sums = [f"m{k}" for k in range(MARKS)], [f"s{k}" for k in range(MARKS)]
    rows = written(rows.select("conv_id", "span", F.col("rank").cast("long").alias("depth"), "bytes", *[
        F.shiftrightunsigned(F.xxhash64(F.lit(k), "rank", "a", "b"), 28).alias(m) for k, m in enumerate(marks)]), "turns")

    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("conv_id", "span").agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in marks]).select(
        "conv_id", "span", F.sum("n").over(whole).alias("turns"),
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(s) for m, s in zip(marks, sums)])
    upto = Window.partitionBy("conv_id", "span").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.select("conv_id", "span", "depth", "bytes", *marks, *[F.sum(m).over(upto).alias(f"_{m}") for m in marks])
    node = F.struct(*[(F.col(s) + F.col(f"_{m}")).alias(m) for m, s in zip(marks, sums)])
    parent = F.struct(*[(F.col(s) + F.col(f"_{m}") - F.col(m)).alias(m) for m, s in zip(marks, sums)])
    steps = inside.join(spans, ["conv_id", "span"]).select(
        "conv_id", "depth", "turns", "bytes", node.alias("node"), parent.alias("parent"))

    known = rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns"))
    if members is not None:
        known = known.unionByName(members.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("turns")))
    start = F.struct(*[F.lit(0).cast("long").alias(m) for m in marks])
    roots = known.groupBy("conv_id").agg(F.max("turns").alias("turns")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), "turns", F.lit(0).cast("long").alias("bytes"),
        start.alias("node"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"))
    return steps.unionByName(roots)


def joined_digests(ends: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, ends_sha256)``: SHA-256 of each group's ``conv_id`` values in order, as decimals joined by commas.

    Ids are joined in pieces of neighbouring ids.  A group with several pieces is hashed
    piece after piece, so no task holds a whole group.
    """
    pieces = ends.groupBy(*keys, F.floor(F.col("conv_id") / ID_SPAN).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    pieces = written(pieces, "ends")
    groups = pieces.groupBy(*keys).agg(F.count(F.lit(1)).alias("many"), F.min("ids").alias("ids"))
    short = groups.where("many = 1").select(*keys, F.sha2(F.col("ids").cast("binary"), 256).alias("ends_sha256"))

    def chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            found = []
            for *now, ids in zip(*[batch[c] for c in [*keys, "ids"]]):
                if now == key:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    found.append((*key, digest.hexdigest()))
                key, digest = now, hashlib.sha256(ids.encode())
            if found:
                yield pd.DataFrame(found, columns=[*keys, "ends_sha256"])
        if digest:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*keys, "ends_sha256"])

    long = pieces.join(groups.where("many > 1").select(*keys), keys).repartition(*keys).sortWithinPartitions(*keys, "part")
    return short.unionByName(long.select(*keys, "ids").mapInPandas(chained, short.schema))


def _sent(df: DataFrame, many: int) -> DataFrame:
    """Broadcast a table of few rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if many <= MOST_SENT else df


def _whole_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches so that no component lies in two of them."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held):
            last = (held[TOP] == held[TOP].iloc[-1]).all(axis=1)
            if not last.all():
                yield held[~last].reset_index(drop=True)
                held = held[last]
    if held is not None and len(held):
        yield held.reset_index(drop=True)


def subtree_totals(trie: DataFrame, paths: DataFrame, values: list[str], small: int = SMALL) -> DataFrame:
    """``(conv_id, depth, *values)`` with each value summed over the node's subtree.

    ``trie`` has the nodes with ``parent_conv_id``, ``load`` and the values.  ``paths`` says
    which node (``via``) a conversation passes at each depth, and that node's parent
    (``above``); it tells whether a node lies below a centroid.
    """
    root = trie.where("depth = 0").select("conv_id").first()
    sums = [f"_{v}" for v in values]
    rest = trie.select(*NODE, F.coalesce("parent_conv_id", "conv_id").alias("parent_conv_id"), "load", *values,
                       *[F.lit(0).cast("long").alias(s) for s in sums],
                       F.lit(root[0] if root else None).cast("long").alias("top_id"), F.lit(0).cast("long").alias("top_depth"))
    columns, centroids, ready = rest.columns, [], []
    while True:
        large = rest.groupBy(*TOP).agg(F.max("load").alias("whole"), F.count(F.lit(1)).alias("nodes")).where(
            (F.col("whole") > small) & (F.col("nodes") > 1)).drop("nodes")
        many = large.count()
        if not many:
            ready.append(rest)
            break
        ready.append(rest.join(_sent(large.select(*TOP), many), TOP, "left_anti"))
        heavy = rest.join(_sent(large, many), TOP).where(2 * F.col("load") > F.col("whole"))
        middle = written(heavy.groupBy(*TOP).agg(F.max("whole").alias("whole"), F.max(
            F.struct(F.col("depth").alias("depth"), F.col("conv_id").alias("id"), F.col("load").alias("load"))).alias("mid")), "centroids")

        # which child of the centroid a node lies below, if any
        near = rest.join(_sent(middle, many), TOP)
        below = (2 * F.col("load") <= F.col("whole")) & (F.col("depth") > F.col("mid.depth"))
        steps = paths.select("conv_id", (F.col("depth") - 1).alias("_at"), "via", "above")
        under = near.where(below).withColumn("_at", F.col("mid.depth")).join(steps, ["conv_id", "_at"]).select(
            *near.columns, F.when(F.col("above") == F.col("mid.id"), F.col("via")).alias("child"))
        split = written(under.unionByName(near.where(~below).withColumn("child", F.lit(None).cast("long"))), "split")

        centre = (F.col("depth") == F.col("mid.depth")) & (F.col("conv_id") == F.col("mid.id"))
        found = split.where(F.col("child").isNotNull() | centre).groupBy(*TOP).agg(*[F.sum(v).alias(f"+{v}") for v in values])
        upper = 2 * F.col("load") > F.col("whole")
        added = split.join(_sent(found, many), TOP).withColumn("_centre", centre).select(
            "_centre", *NODE, "parent_conv_id", (F.col("load") - F.when(upper, F.col("mid.load")).otherwise(0)).alias("load"), *values,
            *[(F.col(s) + F.when(upper, F.col(f"+{v}")).otherwise(0)).alias(s) for v, s in zip(values, sums)],
            F.coalesce("child", "top_id").alias("top_id"),
            F.when(F.col("child").isNotNull(), F.col("mid.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"))
        added = written(added, "components")
        centroids.append(added.where("_centre").select(*NODE, *[F.col(s).alias(v) for v, s in zip(values, sums)]))
        rest = added.where("not _centre").select(*columns)

    def inside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_components(batches):
            total = rows[values].to_numpy(dtype=np.int64)
            depth = rows["depth"].to_numpy()
            names = pd.MultiIndex.from_arrays([rows["conv_id"], depth])
            parent = names.get_indexer(pd.MultiIndex.from_arrays([rows["parent_conv_id"], depth - 1]))
            child = np.flatnonzero((depth > rows["top_depth"]) & (parent >= 0))
            child = child[np.argsort(-depth[child], kind="stable")]
            for level in np.split(child, np.flatnonzero(np.diff(depth[child])) + 1):  # the deepest first
                np.add.at(total, parent[level], total[level])
            yield pd.concat([rows[NODE], pd.DataFrame(total + rows[sums].to_numpy(dtype=np.int64), columns=values)], axis=1)

    shape = "conv_id long, depth long, " + ", ".join(f"{v} long" for v in values)
    out = None
    for part in ready:
        out = part if out is None else out.unionByName(part)
    out = out.repartition(*TOP).sortWithinPartitions(*TOP).mapInPandas(inside, shape)
    for part in centroids:
        out = out.unionByName(part)
    return out


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, small: int = SMALL) -> DataFrame:
    """The trie of conversations ``(conv_id, turn, role, text)``: one row per different sequence of first turns.

    Turns are in order of ``turn``, null first; equal ones in an order that depends on
    their role and text.  A null role or text counts as empty.  ``members`` can name further
    conversations (``conv_id``) that have no turns.  Rows without a ``conv_id`` are left out;
    repeated rows are further turns; other columns are ignored; no conversations, no nodes.

    Columns: ``conv_id, depth`` (the smallest conversation through the node, and its number
    of turns), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (bytes of text
    that the subtree's nodes hold once and not once per conversation) and ``ends_sha256``
    (digest of the conversations that end here).
    """
    rows = written(prefixes(turns, members), "prefixes")
    nodes = written(rows.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("load"), F.min("parent").alias("parent")), "nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    names = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = written(nodes.join(children, ["depth", "node"], "left").join(names, ["depth", "parent"], "left").select(
        *NODE, "node", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "load",
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "trie")
    paths = written(rows.where("depth > 0").select("conv_id", "depth", "node").join(
        trie.select("depth", "node", F.col("conv_id").alias("via"), F.col("parent_conv_id").alias("above")), ["depth", "node"])
        .select("conv_id", "depth", "via", "above"), "paths")
    totals = subtree_totals(trie, paths, ["n_leaves", "saved_tokens"], small)

    marks = [F.col(f"node.m{k}").alias(f"m{k}") for k in range(MARKS)]
    keys = ["depth", *[f"m{k}" for k in range(MARKS)]]
    ends = joined_digests(rows.where("depth = turns").select("conv_id", "depth", *marks), keys)
    return (trie.drop("n_leaves", "saved_tokens", "load").select("*", *marks).join(ends, keys, "left").join(totals, NODE)
            .select(*NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
