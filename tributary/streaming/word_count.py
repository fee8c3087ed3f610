"""Running word count over a stream of text lines, one output row per token.

Per-word counts live in checkpointed operator state (``applyInPandasWithState``), so
the job survives stops and restarts: every token is emitted once with the number of
occurrences of its word so far.  Lines must arrive in ``line_id`` order (as a topic
partition delivers them); within a micro-batch the state function orders the tokens
by (line_id, token_index).

Words share a fixed number of state entries, since Spark's cost of calling Python for
an entry is far above that of a row.  The shuffle is one hash exchange on the entry; a
hot word's tokens of one micro-batch go to one Python worker, a load bounded by the
micro-batch size (``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary.plans.words import tokens

OUTPUT_SCHEMA = "line_id long, token_index int, word string, running_count long"
STATE_SCHEMA = "word array<string>, count array<long>"


def running_word_count_stream(lines: DataFrame, buckets: int = 1024) -> DataFrame:
    """Streaming DataFrame of ``line_id, token_index, word, running_count`` (append mode).

    ``buckets`` is the number of state entries that all words share.  An entry is written whole when
    one of its words occurs, so very large vocabularies need more of them.  A job that resumes a
    checkpoint must keep the number it was started with.
    """

    # Defined inside the function so it is shipped to executors by value with the plan.
    def count_tokens(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        totals = dict(zip(*state.get)) if state.exists else {}

        def count(word: str) -> int:
            totals[word] = totals.get(word, 0) + 1
            return totals[word]

        line, index, word = (np.concatenate(c) for c in zip(*(
            (b["line_id"].astype("int64"), b["token_index"], b["word"]) for b in batches)))
        order = np.lexsort((index, line))
        word = word[order]
        counts = np.fromiter(map(count, word), "int64", len(word))
        state.update((list(totals), list(totals.values())))
        yield pd.DataFrame({"line_id": line[order], "token_index": index[order], "word": word, "running_count": counts})

    toks = tokens(lines.select("line_id", "value")).withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
    return toks.groupBy("bucket").applyInPandasWithState(
        count_tokens, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_word_count(lines: DataFrame, output_path: str, checkpoint: str, available_now: bool = True,
                     trigger_seconds: float = 1.0):
    """Run the word count into a Parquet folder with an exactly-once file sink."""
    writer = (running_word_count_stream(lines).writeStream.format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
