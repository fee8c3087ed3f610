"""As-of join of two streams: each fact gets the version that was valid at its own time.

Versions and waiting facts are kept in a fixed number of state entries that keys share, since
Spark's cost of calling Python for an entry is far above that of a row.  A fact waits until the watermark has passed
its time, since an earlier version could still arrive; a timer then sends it out even if
no more rows come.  Facts that come later than the watermark are answered at once
from the versions that are still kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE = ("version_key array<string>, version_ms array<long>, version array<string>, "
         "fact_key array<string>, fact_ms array<long>, fact array<string>")
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
# Spark drops rows of a keyed stream whose watermark column is behind the watermark.  Late facts must
# stay, so the column that carries this mark holds a far date; the watermark itself comes from the inputs.
WATERMARK_MARK = {"spark.watermarkDelayMs": 0}


def temporal_join_stream(facts: DataFrame, versions: DataFrame, name: str, delay: str = "10 seconds",
                         keep_ms: int = 86_400_000, spread: int = 4, buckets: int = 256) -> DataFrame:
    """Rows of ``facts`` with the column ``name``: the newest version of their key at or before their time.

    ``facts`` has ``key`` (text), ``at`` (timestamp) and columns to carry along; ``versions``
    has ``key``, ``at`` and ``value`` (text).  Both are streams.  Versions should arrive at most
    ``delay`` out of order; facts can be later, and find the right version as long as they are
    at most ``keep_ms`` behind the watermark.  Of older versions, a key keeps only the one that
    is valid when this time begins.  A null key or time matches nothing.  Facts of one key are
    spread over ``spread`` tasks, each with a copy of the key's versions.  There are ``buckets``
    state entries for each of these.
    """
    carried = [f for f in facts.schema.fields if f.name not in ("key", "at")]
    row = F.to_json(F.struct(*[f.name for f in carried]), JSON_TIMES)
    ms = F.when(F.col("key").isNotNull(), F.unix_millis("at"))
    left = facts.withWatermark("at", delay).select(F.coalesce("key", F.lit("")).alias("key"), F.coalesce(ms, F.lit(-(1 << 62))).alias("ms"),
                                                   row.alias("fact"), F.lit(None).cast("string").alias("value"))
    left = left.withColumn("share", F.pmod(F.xxhash64("fact"), F.lit(spread)))
    right = versions.where("key is not null and at is not null").withWatermark("at", delay).select(
        "key", F.unix_millis("at").alias("ms"), F.lit(None).cast("string").alias("fact"), "value",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("share"))
    both = left.unionByName(right).select("*", F.lit("2200-01-01").cast("timestamp").alias("_on_time", metadata=WATERMARK_MARK))

    # Defined here so that it is sent to executors by value.
    def join(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = [list(c) for c in state.get] if state.exists else [[] for _ in range(6)]
        for batch in batches:
            is_fact = batch["fact"].notna()
            for at, rows, value in ((0, batch[~is_fact], "value"), (3, batch[is_fact], "fact")):
                for column, name in zip(kept[at:at + 3], ("key", "ms", value)):
                    column += rows[name].tolist()
        table = lambda columns, value: pd.DataFrame({
            "key": pd.Series(columns[0], dtype=object), "ms": np.array(columns[1], dtype=np.int64),
            value: pd.Series(columns[2], dtype=object)}).sort_values("ms", kind="stable")
        versions, facts = table(kept[:3], "value"), table(kept[3:], "fact")
        watermark = state.getCurrentWatermarkMs()
        due = facts["ms"] < watermark
        if due.any():
            yield pd.merge_asof(facts[due], versions, on="ms", by="key")[["fact", "value"]]  # newest version at or before each fact
        old = versions["ms"] <= watermark - keep_ms
        versions = versions[~old | ~versions.assign(old=old).duplicated(["key", "old"], keep="last")]
        wait = facts[~due]
        state.update(tuple(t[c].tolist() for t, value in ((versions, "value"), (wait, "fact")) for c in ("key", "ms", value)))
        if len(wait):
            state.setTimeoutTimestamp(max(int(wait["ms"].iloc[0]), watermark + 1))

    both = both.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    joined = both.groupBy("bucket", "share").applyInPandasWithState(
        join, "fact string, value string", STATE, "append", GroupStateTimeout.EventTimeTimeout)
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried)
    return joined.select(F.from_json("fact", shape, JSON_TIMES).alias("_f"), F.col("value").alias(name)).select("_f.*", name)
