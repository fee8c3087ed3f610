"""Changelog normalization as a stream: the live row of every key kept in state.

Rows of each key arrive in change order (one topic partition per key).  Per key the
state holds the live row, if any.  An insert or after-image becomes ``+I`` when
nothing is live, nothing when it equals the live row, else ``-U`` of the live row
and ``+U`` of the new one; a delete retracts the live row; before-images are
ignored.  Signed sums over the output then count every change once, whatever was
redelivered.  Within a micro-batch a key's rows are ordered by position first.

Keys share a fixed number of state entries, since Spark's cost of calling Python for an
entry is far above that of a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary.streaming.temporal import JSON_TIMES

POSITION = ("kafka_partition", "kafka_offset", "row_index")
RESULT = "row string, _op string, kafka_partition int, kafka_offset bigint, row_index int"


def normalize_stream(changes: DataFrame, keys: Sequence[str], values: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Streaming repaired changelog (append mode) with ``values``, ``_op`` and positions.

    ``buckets`` is the number of state entries that all keys share.
    """
    # Defined inside the function so it is shipped to executors by value with the plan.
    def on_bucket(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        live = dict(zip(*state.get)) if state.exists else {}
        rows = [r for b in batches for r in zip(b["place"].tolist(), b["kafka_offset"].tolist(), b["row_index"].tolist(),
                                                b["key"].tolist(), b["_op"].tolist(), b["row"].tolist())]
        rows.sort(key=lambda r: r[:3])
        out = []
        for place, offset, index, key, op, row in rows:
            was = live.get(key)
            at = (None if place < 0 else place, offset, index)
            if op == "-D":
                if was is not None:
                    out.append((was, "-D", *at))
                    del live[key]
            elif was is None:
                out.append((row, "+I", *at))
                live[key] = row
            elif was != row:
                out += [(was, "-U", *at), (row, "+U", *at)]
                live[key] = row
        state.update((list(live), list(live.values())))
        if out:
            yield pd.DataFrame(out, columns=["row", "_op", *POSITION]).astype({"kafka_partition": "Int32"})

    kept = changes.where(F.col("_op").isin("+I", "+U", "-D"))
    for k in keys:
        kept = kept.where(kept[k].isNotNull())
    key = F.to_json(F.struct(*keys), JSON_TIMES)
    rows = kept.select(F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket"), key.alias("key"), "_op",
                       F.to_json(F.struct(*values), JSON_TIMES).alias("row"),
                       F.coalesce("kafka_partition", F.lit(-1)).alias("place"), "kafka_offset", "row_index")
    repaired = rows.groupBy("bucket").applyInPandasWithState(
        on_bucket, RESULT, "key array<string>, row array<string>", "append", GroupStateTimeout.NoTimeout)
    types = {f.name: f.dataType.simpleString() for f in changes.schema.fields}
    shape = ", ".join(f"`{c}` {types[c]}" for c in values)
    return repaired.select(F.from_json("row", shape, JSON_TIMES).alias("_r"), "_op", *POSITION).select("_r.*", "_op", *POSITION)
