"""Audits of the raw topic dumps: copies, gaps, partitions, payloads and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.functions.text import utf8_text
from windowtally.operators import deliveries, positions
from windowtally.operators.percentiles import exact_percentiles, same_group
from windowtally.operators.records import POSITION, text_words
from windowtally.operators.windows import FINAL_WINDOWS, duration_micros
from windowtally.plans.common import MIRROR_TOPIC, TEXT_TOPIC, json_source, keyed_source, read_table, text_source
from windowtally.streaming.workspace import job_folder

RAW = ["key", "value", "topic", "partition", "offset", "timestamp"]


def raw_word_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of the plain-text and JSON topic dumps together."""
    text = text_source(tables_dir).read(spark).select(*RAW)
    js = json_source(tables_dir).read(spark).select(*RAW)
    return text.unionByName(js)


def stored_twice_records(spark, tables_dir):
    """Record positions stored more than once, with their number of copies."""
    return positions.stored_copies(raw_word_topics(spark, tables_dir))


def offset_gap_report(spark, tables_dir):
    """Missing offset ranges inside each topic partition."""
    return positions.offset_gaps(raw_word_topics(spark, tables_dir)).select(
        "topic", "partition", "first_missing", "last_missing", "missing")


def partition_summary(spark, tables_dir):
    """Rows, positions, offset and time ranges, and untimed rows per topic partition."""
    keyed = keyed_source(tables_dir).read(spark).select(*RAW)
    return positions.partition_summary(raw_word_topics(spark, tables_dir).unionByName(keyed))


def payload_size_summary(spark, tables_dir):
    """Messages and payload bytes per topic."""
    return positions.payload_sizes(raw_word_topics(spark, tables_dir))


def producer_record_counts(spark, tables_dir):
    """Rows and distinct positions per topic and producer key."""
    return positions.producer_counts(raw_word_topics(spark, tables_dir))


def late_record_report(spark, tables_dir, delay="5 seconds"):
    """Records behind their partition's newest earlier time by more than ``delay``."""
    return positions.late_records(raw_word_topics(spark, tables_dir), duration_micros(delay))


def watermark_delay_costs(spark, tables_dir, delays=(0, 5, 10, 20, 60, 300, 1800)):
    """What the closing-window jobs would lose of each topic's late records, for candidate watermark delays in seconds."""
    placed = positions.with_newest_before(raw_word_topics(spark, tables_dir))
    path = job_folder(spark, "watermark_delay_costs")
    placed.write.parquet(path)
    return positions.delay_costs(spark.read.schema(placed.schema).parquet(path), list(delays), FINAL_WINDOWS)


def records_per_second(spark, tables_dir):
    """Offered load: rows per topic and second of event time."""
    return positions.per_second_load(raw_word_topics(spark, tables_dir))


def resent_record_removal(spark, tables_dir, topic=TEXT_TOPIC):
    """Words of a text topic, each send once: stored copies go, and so do the resends that the send log shows."""
    records = text_source(tables_dir).read(spark, topic)
    sends = read_table(spark, tables_dir, "send_log").where(F.col("topic") == topic)
    return text_words(deliveries.one_per_send(records, sends), keep=POSITION)


def delivery_audit(spark, tables_dir):
    """Words sent, arrived, lost, stored again and never logged, per partition of the text topics."""
    return deliveries.delivery_counts(text_source(tables_dir).read(spark), read_table(spark, tables_dir, "send_log"))


def producer_lag_report(spark, tables_dir, topic=MIRROR_TOPIC, percents=(50, 99)):
    """Delay from the producer's clock at sending to arrival on a topic with arrival times, per producer key."""
    records = text_source(tables_dir).read(spark, topic).select(*POSITION, "key", "timestamp")
    sends = read_table(spark, tables_dir, "send_log").where(F.col("topic") == topic)
    lags = deliveries.with_send(records, sends).select(
        utf8_text("key").alias("producer"), (F.unix_micros("timestamp") - F.unix_micros("sent_at")).alias("lag_us"))
    counts = lags.groupBy("producer").agg(
        F.count(F.lit(1)).alias("records"), F.count("lag_us").alias("timed"),
        F.min("lag_us").alias("min_us"), F.max("lag_us").alias("max_us"))
    marks = exact_percentiles(lags, ["producer"], "lag_us", list(percents)).withColumnRenamed("producer", "_of_producer")
    return counts.join(marks, same_group(["producer"], "_of_"), "left").select(
        "producer", "records", "timed", "min_us", *[F.col(f"p{p}").alias(f"p{p}_us") for p in percents], "max_us")


# Reference SQL (DuckDB) for the audits.

STORED_TWICE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM (SELECT topic, "partition", "offset" FROM word_records
      UNION ALL SELECT topic, "partition", "offset" FROM json_records)
GROUP BY ALL HAVING count(*) > 1
"""

OFFSET_GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM
           (SELECT topic, "partition", "offset" FROM word_records
            UNION ALL SELECT topic, "partition", "offset" FROM json_records)),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM p)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

PARTITION_SUMMARY_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "timestamp" FROM word_records
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM json_records
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM keyed_records)
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS positions,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") FILTER (WHERE epoch_us("timestamp") >= 0) AS min_ts,
       max("timestamp") FILTER (WHERE epoch_us("timestamp") >= 0) AS max_ts,
       count(*) FILTER (WHERE epoch_us("timestamp") < 0) AS no_ts
FROM r GROUP BY topic, "partition"
"""

PAYLOAD_SIZE_SUMMARY_SQL = """
WITH r AS (SELECT topic, value FROM word_records UNION ALL SELECT topic, value FROM json_records)
SELECT topic, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS bytes,
       coalesce(sum(octet_length(value)), 0) / nullif(count(value), 0) AS mean_bytes,
       max(octet_length(value)) AS max_bytes
FROM r GROUP BY topic
"""

PRODUCER_RECORD_COUNTS_SQL = """
WITH r AS (SELECT topic, key, "partition", "offset" FROM word_records
           UNION ALL SELECT topic, key, "partition", "offset" FROM json_records)
SELECT topic, decode(key) AS producer, count(*) AS rows,
       count(DISTINCT ("partition", "offset")) AS positions
FROM r GROUP BY topic, key
"""

LATE_RECORD_REPORT_SQL = """
WITH p AS (SELECT topic, "partition", "offset", any_value("timestamp") AS ts FROM
           (SELECT topic, "partition", "offset", "timestamp" FROM word_records
            UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM json_records)
           GROUP BY ALL),
m AS (SELECT *, max(epoch_us(ts)) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM p)
SELECT topic, "partition", "offset", ts, newest - epoch_us(ts) AS behind_us
FROM m WHERE epoch_us(ts) < newest - 5000000
"""

RECORDS_PER_SECOND_SQL = """
WITH r AS (SELECT topic, "timestamp" FROM word_records UNION ALL SELECT topic, "timestamp" FROM json_records)
SELECT topic, make_timestamp(CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) * 1000000)
         AT TIME ZONE 'UTC' AS second,
       count(*) AS total
FROM r GROUP BY ALL
"""

DELIVERY_AUDIT_SQL = """
WITH w AS (SELECT DISTINCT topic, "partition", "offset", true AS stored FROM word_records),
l AS (SELECT DISTINCT topic, "partition", "offset", send_id FROM send_log),
s AS (SELECT topic, "partition", send_id, count(stored) AS n
      FROM l FULL JOIN w USING (topic, "partition", "offset") GROUP BY ALL)
SELECT topic, "partition", count(send_id) AS sent, count(send_id) FILTER (n > 0) AS arrived,
       count(send_id) FILTER (n = 0) AS lost,
       coalesce(sum(n - 1) FILTER (send_id IS NOT NULL AND n > 1), 0)::BIGINT AS resent,
       coalesce(sum(n) FILTER (send_id IS NULL), 0)::BIGINT AS unlogged
FROM s GROUP BY topic, "partition"
"""

PRODUCER_LAG_REPORT_SQL = """
WITH w AS (SELECT topic, "partition", "offset", any_value(key) AS key, any_value("timestamp") AS arrived
           FROM word_records WHERE topic = 'wordstream.text.mirror' GROUP BY ALL),
l AS (SELECT topic, "partition", "offset", any_value(sent_at) AS sent_at FROM send_log GROUP BY ALL),
g AS (SELECT decode(key) AS producer, epoch_us(arrived) - epoch_us(sent_at) AS lag
      FROM w LEFT JOIN l USING (topic, "partition", "offset")),
c AS (SELECT producer, lag, row_number() OVER (PARTITION BY producer ORDER BY lag NULLS LAST) AS place,
             count(lag) OVER (PARTITION BY producer) AS n FROM g)
SELECT producer, count(*) AS records, count(lag) AS timed, min(lag) AS min_us,
       min(lag) FILTER (place * 100 >= n * 50) AS p50_us, min(lag) FILTER (place * 100 >= n * 99) AS p99_us,
       max(lag) AS max_us
FROM c GROUP BY producer
"""
