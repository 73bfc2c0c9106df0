"""Stored records compared with what their producers logged as sent.

A producer logs each acknowledged send with its number (``send_id``) and the
position the record got. A retry after a missed acknowledgement logs the same
number at another position, so the log tells a resend from a word that recurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowtally.operators.positions import TP
from windowtally.operators.records import POSITION


def delivery_counts(records: DataFrame, send_log: DataFrame) -> DataFrame:
    """What became of the words sent to each topic partition.

    ``sent`` words are those logged, ``arrived`` those stored at one logged
    position or more, ``lost`` the others. ``resent`` positions hold a word that an
    earlier one holds already, and ``unlogged`` ones are in no log, so arrived +
    resent + unlogged are all positions stored. Copies of a position or of a log
    line count once. One shuffle brings both sides of a position together.
    """
    stored = records.select(*POSITION, F.lit(None).cast("bigint").alias("send_id"), F.lit(1).alias("stored"))
    logged = send_log.select(*POSITION, "send_id", F.lit(0).alias("stored"))
    positions = stored.unionByName(logged).groupBy(*POSITION).agg(
        F.max("send_id").alias("send_id"), F.max("stored").alias("stored"))
    words = positions.groupBy(*TP, "send_id").agg(F.sum("stored").alias("stored"))
    is_word, held = F.col("send_id").isNotNull(), F.col("stored")
    counts = words.groupBy(*TP).agg(
        F.count("send_id").alias("sent"),
        F.count_if(is_word & (held > 0)).alias("arrived"),
        F.count_if(is_word & (held == 0)).alias("lost"),
        F.sum(F.when(is_word & (held > 1), held - 1).otherwise(0)).alias("resent"),
        F.sum(F.when(is_word, 0).otherwise(held)).alias("unlogged"),
    )
    return counts.select("topic", "partition", "sent", "arrived", "lost", "resent", "unlogged")


def with_send(records: DataFrame, send_log: DataFrame) -> DataFrame:
    """One row per stored position, with ``send_id`` and ``sent_at`` of its log line (null without one).

    Other columns are those of one of the position's copies. Log lines of other
    topics take no part.
    """
    columns = [name for name in records.columns if name not in POSITION]
    held = records.select(*POSITION, F.struct(*columns).alias("record"), F.lit(None).cast(
        send_log.select(F.struct("send_id", "sent_at")).schema[0].dataType).alias("send"))
    logged = send_log.select(*POSITION, F.lit(None).cast(held.schema["record"].dataType).alias("record"),
                             F.struct("send_id", "sent_at").alias("send"))
    both = held.unionByName(logged).groupBy(*POSITION).agg(
        F.first("record", ignorenulls=True).alias("record"), F.first("send", ignorenulls=True).alias("send"))
    return both.where("record is not null").select(*POSITION, "record.*", "send.*")


def one_per_send(records: DataFrame, send_log: DataFrame) -> DataFrame:
    """One record per word sent: of the positions that hold one send, that of the lowest offset.

    Records that no log line names are kept, as nothing shows that they were sent before.
    """
    sent = with_send(records, send_log)
    word = F.coalesce(F.col("send_id"), -F.col("offset") - 1)
    names = [name for name in records.columns if name not in ("topic", "partition")]
    first = sent.groupBy(*TP, F.col("send_id").isNull().alias("unlogged"), word.alias("word")).agg(
        F.min_by(F.struct(*names), "offset").alias("record"))
    return first.select(*TP, "record.*").select(*records.columns)
