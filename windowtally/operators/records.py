"""Raw topic records to typed word rows, and typed rows back to records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowtally.functions.text import json_envelope, json_message, json_payload_is_bad, utf8_text

POSITION = ["topic", "partition", "offset"]

# Producers that cannot read a clock send -1 ms, 1969-12-31 23:59:59.999 UTC.
EPOCH = "1970-01-01 00:00:00"


def has_usable_timestamp(ts: Column | str = "timestamp") -> Column:
    """False for a missing time, the no-timestamp value and anything else before 1970-01-01 UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.unix_micros(c) >= 0, F.lit(False))


def raw_value_equals(term: str) -> Column | None:
    """A predicate on the raw value bytes implied by ``utf8 text == term``, for scan pushdown.

    Repaired text equals a term holding no U+FFFD only when the bytes were
    valid and equal, so the byte comparison is exact; Parquet can then skip
    data on it. Terms holding U+FFFD get no predicate.
    """
    if "\ufffd" in term:
        return None
    return F.col("value") == F.lit(bytearray(term.encode("utf-8")))


def decode_text(records: DataFrame) -> DataFrame:
    """Key and value as text, record time, and its unshifted copy ``timestampGMT``."""
    return records.select(
        "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "timestamp",
        F.col("timestamp").cast("timestamp").alias("timestampGMT"),
    )


def text_words(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Plain-text records as ``message`` (value as UTF-8 text) and ``ts`` (record time)."""
    keep = list(keep or [])
    return records.select(*keep, utf8_text("value").alias("message"), F.col("timestamp").alias("ts"))


def json_words(records: DataFrame, keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """JSON records as ``message`` (field of a strict JSON object) and ``ts`` (record time)."""
    keep = list(keep or [])
    return records.select(
        *keep, json_message("value", strict=strict).alias("message"), F.col("timestamp").alias("ts")
    )


def bad_json_payloads(records: DataFrame) -> DataFrame:
    """Records whose payload is not one strict JSON object, with the payload as text."""
    return records.where(json_payload_is_bad("value")).select(
        *POSITION, utf8_text("value").alias("payload")
    )


def with_processing_time(df: DataFrame) -> DataFrame:
    """Adds ``proctime``, the wall-clock time of the query or micro-batch reading the row."""
    return df.withColumn("proctime", F.current_timestamp())


def text_records(words: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Word rows as plain-text records: value is the word's UTF-8 bytes; without a column ``key`` they are keyless."""
    return _records(words, F.encode(F.col("message"), "UTF-8"), headers)


def json_records(words: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Word rows as JSON records ``{"message":...}``; without a column ``key`` they are keyless."""
    return _records(words, F.encode(json_envelope("message"), "UTF-8"), headers)


def header_text(name: str) -> Column:
    """The first header of that name as text, null without one."""
    return F.decode(F.filter("headers", lambda header: header["key"] == F.lit(name))[0]["value"], "UTF-8")


def _records(words: DataFrame, value: Column, headers: list[str] | None) -> DataFrame:
    key = F.col("key") if "key" in words.columns else F.lit(None).cast("binary").alias("key")
    cols = [key, value.alias("value"), F.col("ts").alias("timestamp")]
    if headers:
        cols.append(
            F.array(*[
                F.struct(F.lit(h).alias("key"), F.encode(F.col(h).cast("string"), "UTF-8").alias("value"))
                for h in headers
            ]).alias("headers")
        )
    return words.select(*cols)
