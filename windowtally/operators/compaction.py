"""Reading keyed (upsert) topics back as tables.

An upsert topic is a changelog: per key, the record with the greatest
offset in its partition is the current value, and a null value deletes the
key. Keys compare as bytes. Compaction is one grouped ``max_by`` per key, so
it combines map-side and never holds a key's history in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowtally.functions.text import (
    CORRUPT_FIELD, STRICT_JSON_OPTIONS, has_more_than_one_value, json_text_field, utc_micros, wall_clock_time,
)

KEY = ["topic", "partition", "key"]

# Offsets whose versions of a key are compared in one task.
VERSION_BLOCK = 1 << 16


def last_per_key(records: DataFrame, keys: list[str] | None = None, order: str = "offset") -> DataFrame:
    """The newest record of every key, deletions included (value null)."""
    keys = list(keys or KEY)
    last = records.groupBy(*keys).agg(F.max_by(F.struct("value", order), order).alias("_last"))
    return last.select(*keys, F.col("_last.value").alias("value"), F.col(f"_last.{order}").alias(order))


def compact(records: DataFrame, keys: list[str] | None = None, order: str = "offset") -> DataFrame:
    """The current table of an upsert topic: last value per key, deleted keys removed."""
    return last_per_key(records, keys, order).where(F.col("value").isNotNull())


def parse_result_value(value: Column, fields: str, fraction: bool = True) -> Column:
    """A result record's JSON value as a struct of ``fields`` plus ``_ok``.

    ``_ok`` is true when the value is one strict JSON object whose ``total``
    is an integer and whose ``end_time`` is ``yyyy-MM-dd HH:mm:ss`` text,
    with a fraction of a second if ``fraction`` allows it. A ``message`` must be a
    string or null. ``fields`` is a DDL list with
    ``end_time STRING``; the parsed time comes back as ``end_time_ntz``.
    """
    opts = dict(STRICT_JSON_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_FIELD)
    typed = fields.replace("message STRING", "message VARIANT")
    parsed = F.from_json(value.cast("string"), f"{typed}, {CORRUPT_FIELD} STRING", opts)
    is_text = F.lit(True)
    if typed != fields:
        is_text = F.coalesce(F.schema_of_variant(parsed["message"]).isin("STRING", "VOID"), F.lit(True))
        parsed = parsed.withField("message", F.try_variant_get(parsed["message"], "$", "string"))
    end_ntz = wall_clock_time(parsed["end_time"], fraction)
    ok = (
        parsed.isNotNull()
        & parsed[CORRUPT_FIELD].isNull()
        & parsed["total"].isNotNull()
        & end_ntz.isNotNull()
        & is_text
        & ~F.coalesce(has_more_than_one_value(value.cast("string")), F.lit(True))
    )
    return F.struct(parsed.alias("_p"), end_ntz.alias("end_time_ntz"), ok.alias("_ok"))


def value_history(records: DataFrame, block: int = VERSION_BLOCK) -> DataFrame:
    """Every stretch of successive versions of a key with the same value.

    Returns ``topic, partition, key, first_offset, value, valid_from, valid_to,
    versions``. ``valid_to`` is the arrival of the next version, deletions
    included, and null for the value a reader holds now. Deletions are no stretch.

    Versions are compared within blocks of offsets. What the blocks before and
    after add is one row for each key and block, so a key of many versions isn't
    sorted in one task.
    """
    part = [*KEY, "_block"]
    in_order, blocks = Window.partitionBy(*part).orderBy("offset"), Window.partitionBy(*KEY).orderBy("_block")
    rows = records.select(*KEY, "offset", "value", "timestamp", F.expr(f"div(offset, {block}L)").alias("_block"))
    held = rows.groupBy(*part).agg(F.max_by(F.struct("value"), "offset").alias("_last"), F.count(F.lit(1)).alias("_n"))
    held = held.select(*part, F.lag("_last").over(blocks).alias("_last_before"), (F.sum("_n").over(blocks) - F.col("_n")).alias("_before"),
                       F.sum("_n").over(Window.partitionBy(*KEY)).alias("_all"))
    placed = rows.withColumns({"_previous": F.lag(F.struct("value")).over(in_order), "_place": F.row_number().over(in_order)}).join(held, part)
    previous = F.coalesce("_previous", "_last_before")
    changes = placed.where(previous.isNull() | ~previous["value"].eqNullSafe(F.col("value"))).withColumn(
        "_change", F.struct("timestamp", (F.col("_before") + F.col("_place")).alias("place")))
    firsts = changes.groupBy(*part).agg(F.min_by("_change", "offset").alias("_first"))
    firsts = firsts.select(*part, F.lead("_first").over(blocks).alias("_first_after"))
    following = F.coalesce("_next", "_first_after")
    ended = changes.withColumn("_next", F.lead("_change").over(in_order)).join(firsts, part)
    return ended.where(F.col("value").isNotNull()).select(
        *KEY, F.col("offset").alias("first_offset"), "value", F.col("timestamp").alias("valid_from"),
        following["timestamp"].alias("valid_to"),
        (F.coalesce(following["place"], F.col("_all") + 1) - F.col("_change.place")).alias("versions"))


def values_at(history: DataFrame, instant: Column) -> DataFrame:
    """The rows of a value history that a reader held at ``instant``."""
    return history.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))


def corrections(held: DataFrame, expected: DataFrame) -> DataFrame:
    """The records that turn what upsert topics hold into what they should hold.

    ``held`` are compacted rows ``topic, partition, key, value``; ``expected`` are
    ``topic, key, value``, each key once. A key held with another value gets the
    expected one, a key that isn't expected a null value (a deletion), and an
    expected key held nowhere a record without a partition, which the broker then
    chooses. Keys that hold the expected value need none, so there is nothing to
    correct afterwards.
    """
    held = held.select("topic", "key", "partition", F.col("value").alias("held_value"), F.lit(True).alias("is_held"))
    expected = expected.select("topic", "key", "value", F.lit(True).alias("is_expected"))
    both = held.join(expected, ["topic", "key"], "full_outer")
    right = F.col("is_held") & F.col("is_expected") & (F.col("held_value") == F.col("value"))
    return both.where(~F.coalesce(right, F.lit(False))).select("topic", "partition", "key", "value")


def result_delays(records: DataFrame) -> DataFrame:
    """How long after its window's end each result arrived first and last, in microseconds.

    Returns per ``topic, partition, key``: ``versions``, ``first_us`` and ``last_us``.
    Deletions don't count, nor do records whose key names no window end.
    """
    end_us = utc_micros(wall_clock_time(json_text_field("key", "end_time")))
    delays = records.where(F.col("value").isNotNull()).select(
        *KEY, "offset", (F.unix_micros("timestamp") - end_us).alias("delay")).where("delay is not null")
    return delays.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.min_by("delay", "offset").alias("first_us"),
        F.max_by("delay", "offset").alias("last_us"))
