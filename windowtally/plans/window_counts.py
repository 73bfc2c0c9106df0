"""Batch sliding-window questions over the plain-text word topic.

Each function reads the raw records, decodes ``message`` as UTF-8 text
(invalid bytes become U+FFFD; nothing is trimmed or case-folded) and counts
over epoch-aligned sliding windows. Every row counts, repeats and late rows
included. Defaults are the snapshot profile: 10 s windows sliding by 5 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.functions.text import utc_wall_clock
from windowtally.operators import ranking
from windowtally.operators.records import raw_value_equals, text_words
from windowtally.operators.windows import (
    Sliding, assign_windows, window_counts, window_matches,
)
from windowtally.plans.common import DEFAULT_K, DEFAULT_TERM, TEXT_TOPIC, json_source, text_source
from windowtally.streaming.workspace import job_folder


def topic_words(spark: SparkSession, tables_dir: str, topic: str = TEXT_TOPIC, keep=None) -> DataFrame:
    """Decoded rows of one plain-text topic."""
    return text_words(text_source(tables_dir).read(spark, topic), keep=keep)


def sliding_window_assign(spark, tables_dir, topic=TEXT_TOPIC, size="10 seconds", slide="5 seconds"):
    """Every record once per window covering it, with its partition and offset."""
    words = topic_words(spark, tables_dir, topic, keep=["partition", "offset"])
    placed = assign_windows(words, Sliding(size, slide))
    return placed.select("window_start", "window_end", "partition", "offset")


def window_row_counts(spark, tables_dir, topic=TEXT_TOPIC, size="10 seconds", slide="5 seconds"):
    """All rows per window, null messages included."""
    return window_counts(topic_words(spark, tables_dir, topic), Sliding(size, slide), count="rows")


def window_message_counts(spark, tables_dir, topic=TEXT_TOPIC, size="10 seconds", slide="5 seconds"):
    """Non-null messages per window; a window of null messages only gives 0."""
    return window_counts(topic_words(spark, tables_dir, topic), Sliding(size, slide), count="messages")


def window_match_counts(spark, tables_dir, term=DEFAULT_TERM, topic=TEXT_TOPIC,
                           size="10 seconds", slide="5 seconds"):
    """Rows equal to ``term`` per window holding at least one match."""
    records = text_source(tables_dir).read(spark, topic)
    pushed = raw_value_equals(term)
    if pushed is not None:
        records = records.where(pushed)
    return window_matches(text_words(records), term, Sliding(size, slide))


def window_word_row_counts(spark, tables_dir, topic=TEXT_TOPIC, size="10 seconds", slide="5 seconds"):
    """Rows per (window, message); null messages form one group."""
    words = topic_words(spark, tables_dir, topic)
    return window_counts(words, Sliding(size, slide), by=["message"], count="rows")


def window_word_message_counts(spark, tables_dir, topic=TEXT_TOPIC, size="10 seconds", slide="5 seconds"):
    """Messages per (window, message); the null group exists with total 0."""
    words = topic_words(spark, tables_dir, topic)
    return window_counts(words, Sliding(size, slide), by=["message"], count="messages")


def newest_words(words: DataFrame, windows: Sliding, k: int) -> DataFrame:
    """The rows that the ``k`` newest non-empty windows can hold.

    Each slide of time with rows is the start of a non-empty window, so rows
    before the k-th newest such slide fall in older windows only.
    """
    us = F.unix_micros("ts")
    slides = words.where(us.isNotNull()).select((us - F.pmod(us, F.lit(windows.slide_us))).alias("start")).distinct()
    oldest = slides.orderBy(F.desc("start")).limit(k).agg(F.min("start")).first()[0]
    return words.where(F.col("ts") >= F.timestamp_micros(F.lit(oldest).cast("long")))


def latest_window_total(spark, tables_dir, topic=TEXT_TOPIC, size="10 seconds", slide="5 seconds"):
    """The newest non-empty window with its row count (often a partial window)."""
    words = newest_words(topic_words(spark, tables_dir, topic), Sliding(size, slide), 1)
    return ranking.latest_window(window_counts(words, Sliding(size, slide), count="rows"))


def newest_top_k_words(spark, tables_dir, k=DEFAULT_K, topic=TEXT_TOPIC,
                       size="10 seconds", slide="5 seconds"):
    """First ``k`` (window, word) counts ranked newest window first, then count."""
    words = newest_words(topic_words(spark, tables_dir, topic), Sliding(size, slide), k)
    counts = window_counts(words, Sliding(size, slide), by=["message"], count="rows")
    top = ranking.with_rank(ranking.newest_top_k(counts, k))
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "message", "total")


def window_top_k_words(spark, tables_dir, k=DEFAULT_K, topic=TEXT_TOPIC,
                       size="10 seconds", slide="5 seconds"):
    """Top ``k`` non-null words of every window by count, ties by message bytes."""
    counts = window_word_row_counts(spark, tables_dir, topic, size, slide)
    top = ranking.top_k_per_window(counts, k)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "message", "total")


def window_word_share(spark, tables_dir, topic=TEXT_TOPIC, size="60 seconds", slide="5 seconds"):
    """Each non-null word's share of its window's non-null messages.

    Window totals are counted first and stored, one row per window. Spark then
    knows their size: it sends them to all tasks while they are small, so the
    per-word counts need no shuffle by window and a hot window no task of its own.
    """
    words = topic_words(spark, tables_dir, topic).where(F.col("message").isNotNull())
    path = job_folder(spark, "window_word_share")
    window_counts(words, Sliding(size, slide)).select("window_end", F.col("total").alias("_window_total")).write.parquet(path)
    totals = spark.read.schema("window_end TIMESTAMP, _window_total BIGINT").parquet(path)
    counts = window_counts(words, Sliding(size, slide), by=["message"], count="rows")
    return counts.join(totals, "window_end").select(
        utc_wall_clock("window_end").alias("end_time"),
        "message",
        "total",
        (F.col("total") / F.col("_window_total")).alias("share"),
    )


def all_topics_window_totals(spark, tables_dir, size="60 seconds", slide="5 seconds"):
    """Rows of both raw topics dumps together per window, and each side's part."""
    windows = Sliding(size, slide)
    text = text_source(tables_dir).read(spark).select(F.col("timestamp").alias("ts"), F.lit(1).alias("_text"))
    js = json_source(tables_dir).read(spark).select(F.col("timestamp").alias("ts"), F.lit(0).alias("_text"))
    counts = window_counts(text.unionByName(js), windows, by=["_text"], count="rows")
    out = counts.groupBy("window_end").agg(
        F.sum(F.when(F.col("_text") == 1, F.col("total")).otherwise(0)).alias("text_rows"),
        F.sum(F.when(F.col("_text") == 0, F.col("total")).otherwise(0)).alias("json_rows"),
    )
    return out.select(
        utc_wall_clock("window_end").alias("end_time"),
        "text_rows",
        "json_rows",
        (F.col("text_rows") + F.col("json_rows")).alias("total"),
    )


# Reference SQL (DuckDB) for the queries whose result plain SQL can state.
# Windows are computed from epoch microseconds: a row at ``us`` lies in the
# windows starting at (floor(us / slide) - i) * slide for i in 0..size/slide-1.

WINDOW_ROW_COUNTS_SQL = """
WITH r AS (SELECT CAST(floor(epoch_us("timestamp") / 5000000.0) AS BIGINT) AS pane
           FROM word_records WHERE topic = 'wordstream.text')
SELECT make_timestamp((pane - i) * 5000000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp((pane - i) * 5000000 + 10000000) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS total
FROM r, range(2) t(i)
GROUP BY pane - i
"""

WINDOW_MESSAGE_COUNTS_SQL = """
WITH r AS (SELECT CAST(floor(epoch_us("timestamp") / 5000000.0) AS BIGINT) AS pane, value
           FROM word_records WHERE topic = 'wordstream.text')
SELECT make_timestamp((pane - i) * 5000000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp((pane - i) * 5000000 + 10000000) AT TIME ZONE 'UTC' AS window_end,
       count(value) AS total
FROM r, range(2) t(i)
GROUP BY pane - i
"""

WINDOW_MATCH_COUNTS_SQL = """
WITH r AS (SELECT CAST(floor(epoch_us("timestamp") / 5000000.0) AS BIGINT) AS pane
           FROM word_records WHERE topic = 'wordstream.text' AND value = encode('sorel'))
SELECT make_timestamp((pane - i) * 5000000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp((pane - i) * 5000000 + 10000000) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS total
FROM r, range(2) t(i)
GROUP BY pane - i
"""

LATEST_WINDOW_TOTAL_SQL = f"""
SELECT * FROM ({WINDOW_ROW_COUNTS_SQL}) ORDER BY window_end DESC LIMIT 1
"""

SLIDING_WINDOW_ASSIGN_SQL = """
WITH r AS (SELECT CAST(floor(epoch_us("timestamp") / 5000000.0) AS BIGINT) AS pane, "partition", "offset"
           FROM word_records WHERE topic = 'wordstream.text')
SELECT make_timestamp((pane - i) * 5000000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp((pane - i) * 5000000 + 10000000) AT TIME ZONE 'UTC' AS window_end,
       "partition", "offset"
FROM r, range(2) t(i)
"""

ALL_TOPICS_WINDOW_TOTALS_SQL = """
WITH r AS (
  SELECT CAST(floor(epoch_us("timestamp") / 5000000.0) AS BIGINT) AS pane, 1 AS is_text FROM word_records
  UNION ALL
  SELECT CAST(floor(epoch_us("timestamp") / 5000000.0) AS BIGINT) AS pane, 0 AS is_text FROM json_records)
SELECT make_timestamp((pane - i) * 5000000 + 60000000) AS end_time,
       sum(is_text) AS text_rows, sum(1 - is_text) AS json_rows, count(*) AS total
FROM r, range(12) t(i)
GROUP BY pane - i
"""
