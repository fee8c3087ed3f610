"""Per-key inactivity counts in event time, as a stream with keyed state and timers.

For every word, occurrences are counted (never reset) and ``(word, count)`` is
emitted whenever the word then stays quiet for ``gap`` of event time; ``fired_at`` is
the occurrence time plus the gap.  Occurrences at one instant count together.

State per word (``applyInPandasWithState`` with an event-time timeout):

* ``count``: occurrences finalized so far;
* ``pending``: occurrence times (and multiplicities) not yet finalized, because the
  watermark has not passed them.

On each trigger the occurrences of the batch join ``pending``; those below the
watermark are complete (nothing older can still arrive).  Each is emitted when the
next occurrence is also below the watermark and more than ``gap`` later, or when
the watermark has passed its time plus ``gap`` (any later occurrence is then more
than ``gap`` away).  A timeout is set at the earliest time
that could fire, so a quiet word fires without new data for it.  A late line is
placed by its event time, as long as it is not older than the watermark delay;
choose the delay to cover the expected lateness.  State is one small record per
word and is checkpointed with the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary.plans.words import tokens

OUTPUT_SCHEMA = "word string, count long, fired_at timestamp"
STATE_SCHEMA = "count long, pending_ms array<long>, pending_n array<long>"


def inactivity_stream(lines: DataFrame, gap_seconds: int = 60, watermark_delay: str = "4 hours") -> DataFrame:
    """Streaming ``word, count, fired_at`` rows (append mode) from lines with ``sent_at``."""
    gap_ms = gap_seconds * 1000

    # Defined inside the function so it is shipped to executors by value with the plan.
    def on_word(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (word,) = key
        count, pending = 0, {}
        if state.exists:
            count, ms, ns = state.get
            pending = dict(zip(ms or [], ns or []))
        for b in batches:
            if len(b):
                times = (pd.to_datetime(b["sent_at"], utc=True).astype("int64") // 1_000_000).tolist()
                for t in times:
                    pending[t] = pending.get(t, 0) + 1
        watermark = state.getCurrentWatermarkMs()
        times = sorted(pending)
        fired_words, fired_counts, fired_at = [], [], []
        keep_from = len(times)
        for i, t in enumerate(times):
            # Rows older than the watermark no longer arrive, so times below it are complete.
            nxt = times[i + 1] if i + 1 < len(times) else None
            if t >= watermark:
                keep_from = i
                break
            if nxt is not None and nxt < watermark:
                fires = nxt - t > gap_ms
            elif watermark > t + gap_ms:
                fires = True
            else:
                keep_from = i
                break
            count += pending[t]
            if fires:
                fired_words.append(word)
                fired_counts.append(count)
                fired_at.append(t + gap_ms)
        rest = times[keep_from:]
        if rest:
            state.update((count, rest, [pending[t] for t in rest]))
            state.setTimeoutTimestamp(max(rest[0] + gap_ms, watermark))
        else:
            state.update((count, [], []))
        if fired_words:
            yield pd.DataFrame({"word": fired_words, "count": fired_counts,
                                "fired_at": pd.to_datetime(fired_at, unit="ms", utc=True)})

    toks = tokens(lines.select("line_id", "sent_at", "value")).withWatermark("sent_at", watermark_delay)
    return toks.groupBy("word").applyInPandasWithState(
        on_word, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start_inactivity(lines: DataFrame, output_path: str, checkpoint: str, gap_seconds: int = 60,
                     watermark_delay: str = "4 hours", available_now: bool = True, trigger_seconds: float = 1.0):
    """Run the inactivity counter into a Parquet folder with an exactly-once file sink."""
    writer = (inactivity_stream(lines, gap_seconds, watermark_delay).writeStream.format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
