"""A distributed word-stream generator: a producer word list repeated in order."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def list_entries(word_lists: DataFrame, list_name: str) -> DataFrame:
    """The list as (index, word): its distinct positions in ascending order, one word each.

    An entry stored twice at one position counts once (the lowest entry id wins).
    """
    entries = word_lists.where(F.col("list_name") == F.lit(list_name))
    first = entries.groupBy("position").agg(F.min_by("word", "entry_id").alias("word"))
    return first.select(
        (F.row_number().over(Window.orderBy("position")) - 1).cast("bigint").alias("index"), "word")


def _entries_to_cycle(word_lists: DataFrame, list_name: str) -> tuple[DataFrame, int]:
    entries = list_entries(word_lists, list_name)
    length = entries.count()
    if length == 0:
        raise ValueError(f"word list {list_name!r} is empty")
    return entries, length


def cycle_words(
    spark: SparkSession,
    word_lists: DataFrame,
    list_name: str = "cycle-main",
    rows: int = 1_000_000,
    rate: float = 1000,
    start: str = "2026-03-02 08:00:00",
) -> DataFrame:
    """``rows`` words cycling through a list at ``rate`` words per second from ``start`` (UTC).

    Row ``seq`` carries the word at list index ``seq mod L`` and the time
    ``start + seq / rate`` seconds, truncated to the microsecond. Rows are
    generated by ``spark.range`` across the cluster; the list joins on its
    index, so no row passes through the driver.
    """
    entries, length = _entries_to_cycle(word_lists, list_name)
    start_us = (datetime.fromisoformat(start) - _EPOCH) // timedelta(microseconds=1)
    per_second = Fraction(str(rate))
    offset_us = F.expr(f"div(id * {1_000_000 * per_second.denominator}L, {per_second.numerator}L)")
    seq = spark.range(rows).select(
        F.col("id").alias("seq"),
        F.pmod(F.col("id"), F.lit(length)).alias("index"),
        F.timestamp_micros(F.lit(start_us) + offset_us).alias("ts"),
    )
    out = seq.join(entries, "index")
    return out.select("seq", F.col("word").alias("message"), "ts")


def stream_cycle(spark: SparkSession, word_lists: DataFrame, list_name: str = "cycle-main", rate: int = 1000) -> DataFrame:
    """The words of a list in order, over and over, as an endless stream of ``rate`` words per second."""
    entries, length = _entries_to_cycle(word_lists, list_name)
    ticks = spark.readStream.format("rate").option("rowsPerSecond", str(rate)).load()
    seq = ticks.select(F.col("value").alias("seq"), F.pmod("value", F.lit(length)).alias("index"), F.col("timestamp").alias("ts"))
    return seq.join(entries, "index").select("seq", F.col("word").alias("message"), "ts")
