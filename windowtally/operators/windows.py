"""Sliding event-time windows and the counts over them.

Windows are half-open ``[start, end)``, aligned to the Unix epoch, and a row
belongs to every window that covers its timestamp; empty windows give no row.

Batch counts are computed in two steps when the slide divides the size: rows
are first counted per *pane* (one slide long), then the counts of a word's
panes are summed in time order into the windows covering them. The per-row
work is a cheap integer division, the first aggregation combines map-side
before its shuffle, and the window expansion runs after the last shuffle, so a
word costs two rows per pane there rather than ``size / slide``. Streaming plans use Spark's
``window()`` so the watermark can close windows and free their state.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
}


def duration_micros(duration: str | int | float) -> int:
    """``"10 seconds"``, ``"1 minute"``, ``"500 ms"`` or a number of seconds, in microseconds."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNIT_MICROS:
        raise ValueError(f"not a duration: {duration!r}")
    return int(round(float(m.group(1)) * _UNIT_MICROS[m.group(2).lower()]))


@dataclass(frozen=True)
class Sliding:
    """A sliding window specification: ``size`` long, starting every ``slide``."""

    size: str = "10 seconds"
    slide: str = "5 seconds"

    @property
    def size_us(self) -> int:
        return duration_micros(self.size)

    @property
    def slide_us(self) -> int:
        return duration_micros(self.slide)

    @property
    def panes_per_window(self) -> int | None:
        """``size / slide`` when the slide divides the size, else None."""
        q, r = divmod(self.size_us, self.slide_us)
        return q if r == 0 else None

    def spark_window(self, ts: Column | str) -> Column:
        return F.window(ts, f"{self.size_us} microseconds", f"{self.slide_us} microseconds")


SNAPSHOT_WINDOWS = Sliding("10 seconds", "5 seconds")
FINAL_WINDOWS = Sliding("60 seconds", "5 seconds")


def assign_windows(df: DataFrame, windows: Sliding, ts: str = "ts") -> DataFrame:
    """One row per (input row, covering window), with ``window_start`` and ``window_end``."""
    w = windows.spark_window(ts)
    return df.select(w.alias("_w"), "*").select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *df.columns
    )


def _count_expr(count: str, column: str) -> Column:
    if count == "rows":
        return F.count(F.lit(1))
    if count == "messages":
        return F.count(F.col(column))
    raise ValueError(f"count must be rows or messages, not {count!r}")


def window_counts(
    df: DataFrame,
    windows: Sliding,
    by: list[str] | None = None,
    count: str = "rows",
    ts: str = "ts",
    column: str = "message",
) -> DataFrame:
    """Rows (``count="rows"``) or non-null ``column`` values (``"messages"``) per window.

    Returns ``window_start, window_end, *by, total``. Grouping keys in ``by``
    compare byte for byte, and null keys form their own group.
    """
    by = list(by or [])
    agg = _count_expr(count, column)
    if df.isStreaming or windows.panes_per_window is None:
        out = df.groupBy(windows.spark_window(ts).alias("_w"), *by).agg(agg.alias("total"))
        return out.select(
            F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *by, "total"
        )
    return _pane_window_counts(df, windows, by, agg, ts)


# Slides of window starts whose pane counts are summed in one task.
START_BLOCK = 1 << 12


def pane_number(windows: Sliding, ts: str = "ts") -> Column:
    """The slide of time a row is in, counted from 1970; exact for earlier times too."""
    us = f"unix_micros({ts})"
    return F.expr(f"div({us} - pmod({us}, {windows.slide_us}L), {windows.slide_us}L)")


def panes_to_windows(panes: DataFrame, windows: Sliding, by: list[str], block: int = START_BLOCK) -> DataFrame:
    """Counts ``_n`` per ``_pane, *by`` summed per window holding a pane: ``_start, *by, total``.

    ``_start`` counts slides, like ``_pane``, and each pane may come once per
    group. A pane adds its count from the first window covering it on and takes it
    away after the last, so a running sum over these two steps gives the totals of
    all windows up to the next step. Groups are cut into blocks of window starts.
    """
    reach = windows.panes_per_window - 1

    def block_of(start: str) -> str:
        return f"div({start} - pmod({start}, {block}L), {block}L)"

    held = panes.select("_pane", *by, "_n", F.expr(
        f"explode(sequence({block_of(f'(_pane - {reach}L)')}, {block_of('_pane')}))").alias("_block"))
    first = F.greatest(F.col("_pane") - reach, F.col("_block") * block)
    last = F.least(F.col("_pane"), F.col("_block") * block + (block - 1))
    steps = held.select(*by, "_block", F.explode(F.array(
        F.struct(first.alias("start"), F.col("_n").alias("n"), F.lit(1).alias("panes")),
        F.struct((last + 1).alias("start"), (-F.col("_n")).alias("n"), F.lit(-1).alias("panes")))).alias("_step"))
    in_order = Window.partitionBy(*by, "_block").orderBy("_step.start")
    sums = steps.select(*by, F.col("_step.start").alias("_from"), F.lead("_step.start").over(in_order).alias("_next"),
                        F.sum("_step.n").over(in_order).alias("total"), F.sum("_step.panes").over(in_order).alias("_panes"))
    return sums.where("_panes > 0 and _next > _from").select(
        F.explode(F.sequence(F.col("_from"), F.col("_next") - 1)).alias("_start"), *by, "total")


def _pane_window_counts(df, windows: Sliding, by, agg, ts) -> DataFrame:
    panes = df.where(F.col(ts).isNotNull()).groupBy(pane_number(windows, ts).alias("_pane"), *by).agg(agg.alias("_n"))
    start = F.col("_start") * F.lit(windows.slide_us)
    return panes_to_windows(panes, windows, by).select(
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + F.lit(windows.size_us)).alias("window_end"),
        *by,
        "total",
    )


def window_matches(
    df: DataFrame, term: str, windows: Sliding, ts: str = "ts", column: str = "message"
) -> DataFrame:
    """Rows whose ``column`` equals ``term`` byte for byte, per window holding a match.

    Batch plans filter before counting. A streaming plan must not: rows that
    do not match still carry event time forward, so it counts matches with
    ``count_if`` and drops empty windows afterwards, which lets the watermark
    close a rare term's windows on time.
    """
    match = F.col(column) == F.lit(term)
    if df.isStreaming:
        out = df.groupBy(windows.spark_window(ts).alias("_w")).agg(F.count_if(match).alias("total"))
        return out.where(F.col("total") > 0).select(
            F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "total"
        )
    return window_counts(df.where(match), windows, count="rows", ts=ts)
