"""Generating word streams and publishing them as topic records, in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windowtally.operators.records import header_text, json_records, text_records
from windowtally.plans.common import read_table
from windowtally.sources import generator
from windowtally.streaming.sinks import TopicTarget
from windowtally.streaming.workspace import job_folder


def cycle_words(spark, tables_dir, list_name="cycle-main", rows=1_000_000, rate=1000,
                start="2026-03-02 08:00:00"):
    """A producer word list repeated in order, one word per row, at a fixed rate."""
    lists = read_table(spark, tables_dir, "word_lists")
    return generator.cycle_words(spark, lists, list_name, rows, rate, start)


def publish_words(words: DataFrame, target: TopicTarget, topic: str, encoding: str = "text") -> None:
    """Append each word as a keyless record (text or ``{"message":...}`` JSON) to ``topic``.

    Every executor writes its own partitions; ``seq`` travels as a record header.
    """
    encode = {"text": text_records, "json": json_records}[encoding]
    target.write_batch(encode(words, headers=["seq"]), topic)


def start_publishing(spark: SparkSession, word_lists: DataFrame, target: TopicTarget, topic: str, checkpoint: str,
                     encoding: str = "text", list_name: str = "cycle-main", rate: int = 1000) -> StreamingQuery:
    """Send a word list to ``topic`` over and over, ``rate`` words a second, until the query is stopped."""
    encode = {"text": text_records, "json": json_records}[encoding]
    words = generator.stream_cycle(spark, word_lists, list_name, rate)
    return target.write_stream(encode(words, headers=["seq"]), topic, "append", checkpoint, {"processingTime": "1 second"})


def read_published(spark: SparkSession, target: TopicTarget, topic: str) -> DataFrame:
    """Published records read back as (seq, key, value, timestamp)."""
    records = target.read_folder_topic(spark, topic)
    return records.select(header_text("seq").cast("bigint").alias("seq"), "key", "value", "timestamp")


def _publish_and_read(spark, tables_dir, topic, encoding, name):
    target = TopicTarget(folder=f"{job_folder(spark, name)}/topics")
    publish_words(cycle_words(spark, tables_dir), target, topic, encoding)
    return read_published(spark, target, topic)


def text_topic_publish(spark, tables_dir, topic="wordstream.text.generated"):
    """The default word cycle published as plain-text records and read back."""
    return _publish_and_read(spark, tables_dir, topic, "text", "text_topic_publish")


def json_topic_publish(spark, tables_dir, topic="wordstream.json.generated"):
    """The default word cycle published as JSON records and read back."""
    return _publish_and_read(spark, tables_dir, topic, "json", "json_topic_publish")


CYCLE_WORDS_SQL = """
WITH l AS (SELECT position, arg_min(word, entry_id) AS word FROM word_lists
           WHERE list_name = 'cycle-main' GROUP BY position),
i AS (SELECT row_number() OVER (ORDER BY position) - 1 AS idx, word FROM l),
n AS (SELECT count(*) AS len FROM i)
SELECT r.range AS seq, i.word AS message,
       make_timestamp(epoch_us(TIMESTAMP '2026-03-02 08:00:00') + (r.range * 1000000) // 1000)
         AT TIME ZONE 'UTC' AS ts
FROM range(1000000) r, n JOIN i ON i.idx = r.range % n.len
"""
