"""Word jobs over text lines of comma-separated words (``word_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.functions.text import split_tokens
from tributary.operators.projections import stream_to_view
from tributary.operators.sequence import previous_row, running_count
from tributary.session import configure, table_path

LINES = "word_lines"
LINE_BUCKET = 1 << 16
TIME_BUCKET_MS = 3_600_000

# Reference SQL (DuckDB, over a view named word_lines) for the word jobs; tests compare with it.
TOKENS_SQL = """
WITH lines AS (
  SELECT line_id, sent_at,
         CASE WHEN value IS NULL THEN []::VARCHAR[]
              WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS toks
  FROM word_lines),
tokens AS (
  SELECT line_id, sent_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_index,
         unnest(toks) AS word
  FROM lines)
"""

RUNNING_WORD_COUNT_SQL = TOKENS_SQL + """
SELECT line_id, token_index, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, token_index
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM tokens
"""

TOP_WORDS_SQL = TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total
FROM (SELECT word, count(*) AS total FROM tokens WHERE word <> '' GROUP BY word)
QUALIFY rank <= 20
"""

WORD_VIEW_SQL = TOKENS_SQL + """
SELECT line_id, token_index, word AS name FROM tokens
"""

WORD_INACTIVITY_SQL = TOKENS_SQL + """
SELECT word, count, sent_at + INTERVAL 60 SECOND AS fired_at
FROM (
  SELECT word, sent_at,
         sum(n) OVER (PARTITION BY word ORDER BY sent_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count,
         lead(sent_at) OVER (PARTITION BY word ORDER BY sent_at) AS next_at
  FROM (SELECT word, sent_at, count(*) AS n FROM tokens GROUP BY word, sent_at))
WHERE next_at IS NULL OR next_at - sent_at > INTERVAL 60 SECOND
"""


def read_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(sf_dir, LINES))


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id``, ``token_index``, ``word`` (plus ``sent_at`` when present)."""
    extra = ["sent_at"] if "sent_at" in lines.columns else []
    return lines.select("line_id", *extra, F.posexplode(split_tokens(F.col("value"))).alias("token_index", "word")) \
                .select("line_id", F.col("token_index").cast("int").alias("token_index"), "word", *extra)


def running_word_counts(toks: DataFrame, line_bucket: int = LINE_BUCKET) -> DataFrame:
    """Running count of each word after every occurrence, in (line_id, token_index) order.

    Lines are cut into buckets of consecutive ids, so a very frequent word is counted
    by many tasks; each bucket's starting count comes from per-(word, bucket) totals.
    """
    order = F.struct(F.col("line_id").alias("l"), F.col("token_index").alias("t"))
    bucket = F.floor(F.col("line_id") / F.lit(line_bucket))
    return running_count(toks, ["word"], order, bucket).select("line_id", "token_index", "word", "running_count")


def word_count_running(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every token with the running count of its word up to and including it."""
    return running_word_counts(tokens(read_lines(spark, sf_dir)))


def top_words(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties broken by word (code point order).

    Counting is a partial aggregate; ``orderBy().limit()`` plans as a distributed
    top-k (each task keeps its best ``k``), so no task sees all words.
    """
    counts = tokens(read_lines(spark, sf_dir)).where(F.col("word") != "") \
        .groupBy("word").agg(F.count("*").cast("bigint").alias("total"))
    best = counts.orderBy(F.col("total").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "total")


def word_view_query(spark: SparkSession, sf_dir: str, view: str = "words") -> DataFrame:
    """Register the tokens as a view whose data column is ``name`` and query it with SQL."""
    toks = tokens(read_lines(spark, sf_dir)).select("line_id", "token_index", "word")
    stream_to_view(spark, toks, view, ["line_id", "token_index", "name"])
    return spark.sql(f"SELECT line_id, token_index, name FROM {view}")


def inactivity_counts(toks: DataFrame, gap_seconds: int = 60, time_bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Per word, emit (word, count so far) whenever the word then stays quiet for ``gap_seconds``.

    Occurrences at one instant count together.  Time is cut into spans as long as the gap, and
    tokens are first counted per (word, span), a partial aggregate: within a span no two
    occurrences are more than a gap apart, so only the last one can fire.  A running sum and the
    next occurrence time are then taken over these rows in time order, split into time buckets so
    a hot word spreads out.  ``fired_at`` is the occurrence time plus the gap.
    """
    gap_ms = gap_seconds * 1000
    ms = F.unix_millis("sent_at")
    timed = toks.select("word", "sent_at", F.floor(ms / F.lit(time_bucket_ms)).alias("_b"))
    # One small row per (word, bucket): the count before it and the first occurrence after it,
    # which is the previous row in reverse time order.
    buckets = timed.groupBy("word", "_b").agg(F.count("*").alias("_size"), F.min("sent_at").alias("_start"))
    before = Window.partitionBy("word").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("word", "_b", "_start", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    carry = previous_row(carry, ["word"], -F.col("_b"), None, F.col("_start"), name="_after").drop("_start")

    spans = timed.groupBy("word", "_b", F.floor(ms / F.lit(max(gap_ms, 1))).alias("_span")).agg(
        F.count("*").alias("_n"), F.min("sent_at").alias("_from"), F.max("sent_at").alias("_to"))
    in_bucket = Window.partitionBy("word", "_b").orderBy("_from")
    so_far = F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    counted = spans.select("word", "_b", "_to", so_far.alias("_in"), F.lead("_from").over(in_bucket).alias("_next")) \
                   .join(carry, ["word", "_b"], "left")
    next_ms = F.unix_millis(F.coalesce("_next", "_after"))
    fires = counted.where(next_ms.isNull() | (next_ms - F.unix_millis("_to") > gap_ms))
    return fires.select("word", (F.col("_in") + F.col("_before")).alias("count"),
                        (F.col("_to") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("fired_at"))


def word_inactivity_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts emitted each time a word has been quiet for 60 seconds of event time."""
    return inactivity_counts(tokens(read_lines(spark, sf_dir)))
