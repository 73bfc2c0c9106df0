"""Vocabulary questions: producer word lists, watch terms and word drift.

Word lists and watch terms are small lookup tables, which Spark broadcasts as
long as their size in bytes allows it. Words are counted before they meet a
list; Spark moves the lookup below that count where it can broadcast the list.
Counting combines map-side, so a word holding a large share of all rows costs
one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowtally.functions.text import utc_wall_clock
from windowtally.operators.windows import FINAL_WINDOWS, Sliding, window_counts
from windowtally.plans.common import TEXT_TOPIC, read_table
from windowtally.plans.window_counts import topic_words


def list_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (list_name, word) entries with a non-null word."""
    lists = read_table(spark, tables_dir, "word_lists")
    return lists.where(F.col("word").isNotNull()).select("list_name", "word").distinct()


def watch_term_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null watch terms, compared byte for byte."""
    terms = read_table(spark, tables_dir, "watch_terms")
    return terms.where(F.col("term").isNotNull()).select("term").distinct()


def list_word_counts(spark, tables_dir, topic=TEXT_TOPIC):
    """How often each listed word occurs on the text topic (0 when never).

    Records are counted once per distinct listed word and the counts then
    attached to every list holding that word, so a word shared by several
    lists does not multiply the record stream before aggregation.
    """
    entries = list_words(spark, tables_dir)
    listed = entries.select(F.col("word").alias("message")).distinct()
    words = topic_words(spark, tables_dir, topic).groupBy("message").agg(F.count(F.lit(1)).alias("total"))
    hits = words.join(listed, "message", "left_semi")
    return entries.join(hits, F.col("word") == F.col("message"), "left").select(
        "list_name", "word", F.coalesce("total", F.lit(0)).alias("total"))


def unlisted_words(spark, tables_dir, topic=TEXT_TOPIC):
    """Messages sent on the text topic that no word list holds, with their counts."""
    listed = list_words(spark, tables_dir).select(F.col("word").alias("message")).distinct()
    words = topic_words(spark, tables_dir, topic).where(F.col("message").isNotNull())
    return words.groupBy("message").agg(F.count(F.lit(1)).alias("total")).join(listed, "message", "left_anti")


def word_first_last_seen(spark, tables_dir, topic=TEXT_TOPIC):
    """First and last record time and count of every distinct word."""
    words = topic_words(spark, tables_dir, topic).where(F.col("message").isNotNull())
    return words.groupBy("message").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("total"))


def watch_term_totals(spark, tables_dir, topic=TEXT_TOPIC):
    """Per registered term: matches, matches since registration, first match time.

    Records are counted per term and time before they meet the registrations,
    so a term registered many times is still matched once per record. The
    matches since a registration are those of its own minute from its time on,
    plus those of all later minutes, so no task sorts all records of a term.
    """
    terms = read_table(spark, tables_dir, "watch_terms").select("term_id", "term", "added_at")
    words = topic_words(spark, tables_dir, topic).select(F.col("message").alias("term"), "ts")
    counts = words.join(watch_term_set(spark, tables_dir), "term", "left_semi").groupBy("term", "ts").agg(
        F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("term").agg(F.sum("n").alias("total"), F.min("ts").alias("first_seen"))

    registered = terms.where("term is not null and added_at is not null").select(
        "term", F.col("added_at").alias("ts"), F.lit(0).cast("bigint").alias("n")).distinct()
    minute = F.expr("floor(unix_micros(ts) / 60000000)")
    points = counts.where("ts is not null").unionByName(registered).withColumn("minute", minute)
    rest_of_minute = Window.partitionBy("term", "minute").orderBy(F.desc("ts"))
    later_minutes = Window.partitionBy("term").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = points.groupBy("term", "minute").agg(F.sum("n").alias("n")).select(
        "term", "minute", F.coalesce(F.sum("n").over(later_minutes), F.lit(0)).alias("later"))
    since = points.withColumn("now", F.sum("n").over(rest_of_minute)).where("n = 0").join(
        minutes, ["term", "minute"]).select(
        "term", F.col("ts").alias("added_at"), (F.col("now") + F.col("later")).alias("since"))

    return terms.join(totals, "term", "left").join(since, ["term", "added_at"], "left").select(
        "term_id", "term", F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("since", F.lit(0)).alias("since_added"), "first_seen")


def watch_term_window_counts(spark, tables_dir, topic=TEXT_TOPIC, windows: Sliding = FINAL_WINDOWS):
    """Matches of every watch term per sliding window holding a match."""
    words = topic_words(spark, tables_dir, topic).select("message", "ts")
    hits = words.join(watch_term_set(spark, tables_dir), F.col("message") == F.col("term"))
    counts = window_counts(hits.select("term", "ts"), windows, by=["term"], count="rows")
    return counts.select("term", utc_wall_clock("window_end").alias("end_time"), "total")


LIST_WORD_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT list_name, word FROM word_lists WHERE word IS NOT NULL),
m AS (SELECT value FROM word_records WHERE topic = 'wordstream.text')
SELECT e.list_name, e.word, count(m.value) AS total
FROM e LEFT JOIN m ON m.value = encode(e.word)
GROUP BY e.list_name, e.word
"""

WATCH_TERM_TOTALS_SQL = """
WITH m AS (SELECT value, "timestamp" AS ts FROM word_records WHERE topic = 'wordstream.text')
SELECT t.term_id, t.term, count(m.value) AS total,
       count(m.value) FILTER (WHERE m.ts >= t.added_at) AS since_added, min(m.ts) AS first_seen
FROM watch_terms t LEFT JOIN m ON m.value = encode(t.term)
GROUP BY t.term_id, t.term
"""

WATCH_TERM_WINDOW_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT term FROM watch_terms WHERE term IS NOT NULL),
m AS (SELECT t.term, CAST(floor(epoch_us(w."timestamp") / 5000000.0) AS BIGINT) AS pane
      FROM word_records w JOIN t ON w.value = encode(t.term) WHERE w.topic = 'wordstream.text')
SELECT term, make_timestamp((pane - i) * 5000000 + 60000000) AS end_time, count(*) AS total
FROM m, range(12) r(i)
GROUP BY term, pane - i
"""
