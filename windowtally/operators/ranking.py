"""Newest-window and top-k selections over window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_window(counts: DataFrame, end: str = "window_end") -> DataFrame:
    """The row of the window with the latest end (at most one row).

    In batch this plans as a per-partition top-1 followed by a merge, so no
    full sort or shuffle of the counts happens.
    """
    return counts.orderBy(F.desc(end)).limit(1)


def newest_order(end: str = "window_end", total: str = "total", message: str = "message"):
    """Window end descending, then count descending, then message by UTF-8 bytes, nulls last."""
    return [F.desc(end), F.desc(total), F.asc_nulls_last(message)]


def newest_top_k(word_counts: DataFrame, k: int = 10, end: str = "window_end") -> DataFrame:
    """The first ``k`` groups of one global ranking: newest window first, then highest count.

    Older windows fill in when the newest one holds fewer than ``k`` words, so
    a word can appear more than once.
    """
    return word_counts.orderBy(*newest_order(end)).limit(k)


def with_rank(top: DataFrame, end: str = "window_end") -> DataFrame:
    """Number the (at most ``k``) rows of :func:`newest_top_k` 1, 2, ... in ranking order."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_order(end))))


def top_k_per_window(
    word_counts: DataFrame,
    k: int = 10,
    window_cols: tuple[str, ...] = ("window_start", "window_end"),
    total: str = "total",
    message: str = "message",
) -> DataFrame:
    """The ``k`` most frequent non-null words of every window, ranked 1..k.

    Ties break by message bytes ascending. ``row_number() <= k`` lets the
    optimizer insert a partial group limit before the shuffle, so each task
    ships at most ``k`` rows per window.
    """
    w = Window.partitionBy(*window_cols).orderBy(F.desc(total), F.asc(message))
    return (
        word_counts.where(F.col(message).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
