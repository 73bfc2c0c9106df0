"""The two streaming profiles: live snapshots and final per-window results.

*Snapshot* jobs read bare-word records, count over 10 s windows sliding by
5 s and re-send their whole (small) result on every trigger in complete
mode: the newest window's total, the newest window holding a search term,
and a global top-k of per-window word counts. Complete mode keeps every
window's state for the life of the query, so it suits inspection rather than
long-running production; its declared watermark evicts nothing.

*Final* jobs read JSON records, count over 60 s windows sliding by 5 s and
emit each window once, when the watermark (newest event time minus 5 s)
passes its end, in append mode. State for a window is dropped as it is
emitted, so state stays bounded however long the job runs. Results go to
upsert topics keyed by window end (and word), as JSON key and value.

Each query keeps its own checkpoint, so it restarts where it stopped with
its window state intact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowtally.functions.text import format_count, format_word_count, json_object, utc_wall_clock
from windowtally.operators import ranking
from windowtally.operators.positions import TP
from windowtally.operators.records import POSITION, json_records, json_words, text_words
from windowtally.operators.windows import FINAL_WINDOWS, SNAPSHOT_WINDOWS, Sliding, window_counts, window_matches
from windowtally.sources.topics import RecordSource
from windowtally.streaming.sinks import TopicTarget, run_to_end
from windowtally.streaming.workspace import read_if_written

CATCH_UP = {"availableNow": True}


@dataclass(frozen=True)
class SnapshotProfile:
    windows: Sliding = SNAPSHOT_WINDOWS
    watermark: str = "20 seconds"
    term: str = "sorel"
    k: int = 10


@dataclass(frozen=True)
class FinalProfile:
    windows: Sliding = FINAL_WINDOWS
    watermark: str = "5 seconds"
    term: str = "sorel"


# ---- snapshot profile -------------------------------------------------------

def snapshot_words(source: RecordSource, spark: SparkSession, topic: str, profile=SnapshotProfile(),
                   max_records_per_trigger: int | None = None, starting: str = "earliest",
                   positions: str | None = None) -> DataFrame:
    """The text topic as a watermarked stream of (message, ts), from its ``earliest`` or ``latest`` offsets."""
    records = source.stream(spark, topic, starting, max_records_per_trigger, positions)
    return text_words(records).withWatermark("ts", profile.watermark)


def snapshot_total(words: DataFrame, profile=SnapshotProfile()) -> DataFrame:
    """Row count of the newest non-empty window, as text (``value``)."""
    counts = window_counts(words, profile.windows, count="rows")
    return ranking.latest_window(counts).select(format_count("total").alias("value"))


def snapshot_grep(words: DataFrame, profile=SnapshotProfile()) -> DataFrame:
    """Match count of the newest window holding the term, as text.

    Complete mode keeps every window, so filtering first is safe here.
    """
    matches = words.where(F.col("message") == F.lit(profile.term))
    counts = window_counts(matches, profile.windows, count="rows")
    return ranking.latest_window(counts).select(format_count("total").alias("value"))


def snapshot_top_k(spark: SparkSession, words: DataFrame, view: str, profile=SnapshotProfile()) -> DataFrame:
    """Up to k ``word - count`` lines ranked newest window first, via a query on a named view."""
    counts = window_counts(words, profile.windows, by=["message"], count="rows")
    counts.createOrReplaceTempView(view)
    top = spark.sql(
        f"SELECT message, total FROM {view} "
        f"ORDER BY window_end DESC, total DESC, message ASC NULLS LAST LIMIT {int(profile.k)}"
    )
    return top.select(format_word_count("message", "total").alias("value"))


def as_text_records(values: DataFrame) -> DataFrame:
    """A ``value`` text column as keyless records."""
    return values.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))


def start_snapshot_jobs(
    spark: SparkSession,
    source: RecordSource,
    target: TopicTarget,
    checkpoints: str,
    topic: str,
    outputs: dict[str, str],
    profile=SnapshotProfile(),
    trigger: dict | None = None,
    view: str = "snapshot_word_counts",
    max_records_per_trigger: int | None = None,
    starting: str = "earliest",
) -> dict[str, StreamingQuery]:
    """Start the snapshot questions named in ``outputs`` (total, grep, top_k -> topic).

    All share one source definition; each runs as its own query with its
    own checkpoint and complete-mode output topic. With ``starting="latest"``
    they read what arrives from their first start on, also what arrives while
    they are stopped.
    """
    words = snapshot_words(source, spark, topic, profile, max_records_per_trigger, starting,
                           f"{checkpoints}/start-{topic}")
    builders = {
        "total": lambda: snapshot_total(words, profile),
        "grep": lambda: snapshot_grep(words, profile),
        "top_k": lambda: snapshot_top_k(spark, words, view, profile),
    }
    started = {}
    for question, out_topic in outputs.items():
        started[question] = target.write_stream(
            as_text_records(builders[question]()), out_topic, "complete",
            f"{checkpoints}/{out_topic}", trigger or CATCH_UP,
        )
    return started


def start_snapshot_updates(
    spark: SparkSession,
    source: RecordSource,
    target: TopicTarget,
    checkpoints: str,
    topic: str,
    out_topic: str,
    profile=SnapshotProfile(),
    trigger: dict | None = None,
    max_records_per_trigger: int | None = None,
    starting: str = "earliest",
) -> StreamingQuery:
    """Start the snapshot total for long runs: each trigger sends the counts of the windows it changed.

    Records are keyed by window end, as JSON, and hold the count as text. The
    state of a window is dropped once the watermark passes it; later rows of
    such a window don't count.
    """
    records = source.stream(spark, topic, starting, max_records_per_trigger, f"{checkpoints}/start-{topic}")
    counts = window_counts(with_event_clock(text_words(records), profile), profile.windows, ts=EVENT)
    ends = counts.select(_end_time(profile).cast("string").alias("end_time"), format_count("total").alias("value"))
    updates = ends.select(F.encode(json_object(["end_time"]), "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    return target.write_stream(updates, out_topic, "update", f"{checkpoints}/{out_topic}", trigger or CATCH_UP)


# ---- final profile ----------------------------------------------------------

# Spark starts a query's watermark at the epoch, so in the first micro-batch a
# window ending at or before 1970-01-01 would count as late. Final jobs window
# an event clock running one day (a whole number of slides) ahead and shift
# the results back: windows stay epoch-aligned and the watermark arithmetic is
# unchanged, but the no-timestamp value (-1 ms) keeps its windows.
EVENT = "_event"
CLOCK_LEAD_US = 86_400_000_000


def clock_lead_us(windows: Sliding) -> int:
    """The event clock's lead: at least a day, in whole slides."""
    return -(-CLOCK_LEAD_US // windows.slide_us) * windows.slide_us


def with_event_clock(words: DataFrame, profile) -> DataFrame:
    """Adds the watermarked event clock the final jobs window on."""
    lead = clock_lead_us(profile.windows)
    clock = F.timestamp_micros(F.unix_micros("ts") + F.lit(lead))
    return words.withColumn(EVENT, clock).withWatermark(EVENT, profile.watermark)


def _end_time(profile, end: str = "window_end"):
    back = F.timestamp_micros(F.unix_micros(end) - F.lit(clock_lead_us(profile.windows)))
    return utc_wall_clock(back).alias("end_time")


def final_words(source: RecordSource, spark: SparkSession, topic: str, profile=FinalProfile(),
                max_records_per_trigger: int | None = None, keep: list[str] | None = None,
                payload: str = "json", strict: bool = False, where: Column | None = None) -> DataFrame:
    """A topic from its first offset as a watermarked stream of (message, ts).

    ``payload`` is ``json`` (field ``message`` of a strict JSON object) or
    ``text`` (the value itself). With ``strict`` the first malformed JSON payload
    fails the job; otherwise its message is null. Records that don't meet ``where``
    are not read and don't advance the watermark.
    """
    records = source.stream(spark, topic, starting="earliest", max_records_per_trigger=max_records_per_trigger)
    if where is not None:
        records = records.where(where)
    words = json_words(records, keep=keep, strict=strict) if payload == "json" else text_words(records, keep=keep)
    return with_event_clock(words, profile)


def final_total(words: DataFrame, profile=FinalProfile(), count: str = "messages") -> DataFrame:
    """Non-null messages, or all ``rows``, of every window, once it closes: (total, end_time)."""
    counts = window_counts(words, profile.windows, count=count, ts=EVENT)
    return counts.select("total", _end_time(profile))


def final_grep(words: DataFrame, profile=FinalProfile()) -> DataFrame:
    """Matches of the term in every closed window holding one: (total, end_time).

    Non-matching rows still advance event time, so rare terms' windows close on time.
    """
    counts = window_matches(words, profile.term, profile.windows, ts=EVENT)
    return counts.select("total", _end_time(profile))


def final_word_counts(words: DataFrame, profile=FinalProfile()) -> DataFrame:
    """Every word's count in every closed window: (total, message, end_time); null's total is 0."""
    counts = window_counts(words, profile.windows, by=["message"], count="messages", ts=EVENT)
    return counts.select("total", "message", _end_time(profile))


def final_position_word_counts(words: DataFrame, profile=FinalProfile()) -> DataFrame:
    """``final_word_counts`` of rows with ``topic, partition, offset``, each position counted once.

    State holds one row per position. It is dropped by a clock that runs one window
    size ahead, so it stays until the position's last window closes, and a late row
    still counts in the windows that are open. Both clocks keep the watermark of ``words``.
    """
    size, watermark = F.lit(profile.windows.size_us), words.schema[EVENT].metadata
    until = F.timestamp_micros(F.unix_micros(EVENT) + size).alias("_until", metadata=watermark)
    once = words.select(*POSITION, "message", until).dropDuplicates([*POSITION, "_until"])
    event = F.timestamp_micros(F.unix_micros("_until") - size).alias(EVENT, metadata=watermark)
    return final_word_counts(once.select("message", event), profile)


def final_term_counts(spark: SparkSession, words: DataFrame, terms: DataFrame, profile=FinalProfile()) -> DataFrame:
    """Matches of many terms at once per closed window: (term, end_time, total).

    Every row reaches the windowed count, so all rows advance event time; a
    row counts for the term it equals, and rows matching no term count for none.
    A term listed more than once is matched once.
    """
    distinct_terms = terms.where(F.col("term").isNotNull()).select("term").distinct()
    tagged = words.join(distinct_terms, F.col("message") == F.col("term"), "left")
    w = profile.windows.spark_window(EVENT)
    counts = tagged.groupBy(w.alias("_w"), "term").agg(F.count_if(F.col("term").isNotNull()).alias("total"))
    return counts.where(F.col("total") > 0).select("term", _end_time(profile, "_w.end"), "total")


def as_keyed_records(results: DataFrame, key_columns: list[str]) -> DataFrame:
    """Results as upsert records: JSON of the key columns as key, JSON of all columns as value.

    Zoneless times are written to the second, with a fraction only where they have one.
    """
    times = {name: F.col(name).cast("string") for name, kind in results.dtypes if kind == "timestamp_ntz"}
    results = results.withColumns(times)
    return results.select(
        F.encode(json_object(key_columns), "UTF-8").alias("key"),
        F.encode(json_object(results.columns), "UTF-8").alias("value"),
    )


FINAL_KEYS = {"total": ["end_time"], "grep": ["end_time"], "words": ["end_time", "message"]}


def start_final_jobs(
    spark: SparkSession,
    source: RecordSource,
    target: TopicTarget,
    checkpoints: str,
    topic: str,
    outputs: dict[str, str],
    profile=FinalProfile(),
    trigger: dict | None = None,
    key_columns: dict[str, list[str]] | None = None,
    max_records_per_trigger: int | None = None,
    strict: bool = False,
    where: Column | None = None,
) -> dict[str, StreamingQuery]:
    """Start the final questions named in ``outputs`` (total, grep, words -> topic).

    Each writes keyed JSON records in append mode to its own upsert topic.
    ``key_columns`` overrides a question's key; keying word counts by
    ``["end_time"]`` alone reproduces a window-only key, which compaction
    reduces to one word per window. With ``strict`` malformed JSON stops the jobs.
    ``where`` selects the records to read.
    """
    words = final_words(source, spark, topic, profile, max_records_per_trigger, strict=strict, where=where)
    builders = {"total": final_total, "grep": final_grep, "words": final_word_counts}
    keys = dict(FINAL_KEYS, **(key_columns or {}))
    started = {}
    for question, out_topic in outputs.items():
        results = builders[question](words, profile)
        started[question] = target.write_stream(
            as_keyed_records(results, keys[question]), out_topic, "append",
            f"{checkpoints}/{out_topic}", trigger or CATCH_UP,
        )
    return started


def run_final_jobs_strictly(
    spark: SparkSession,
    source: RecordSource,
    target: TopicTarget,
    folder: str,
    topic: str,
    outputs: dict[str, str],
    profile=FinalProfile(),
    where: Column | None = None,
) -> None:
    """Run the final questions over all present records; write their results only if every payload is good.

    The jobs write to topics in ``folder`` first. These are published to
    ``target`` after all jobs have ended, so a malformed payload raises an error
    and leaves no records, whichever job meets it and however late.
    """
    staged = TopicTarget(folder=f"{folder}/staged")
    started = start_final_jobs(spark, source, staged, f"{folder}/checkpoints", topic, outputs, profile, strict=True, where=where)
    run_to_end(*started.values())
    for out_topic in outputs.values():
        target.write_batch(staged.read_folder_topic(spark, out_topic).select("key", "value", "timestamp"), out_topic)


# ---- text to JSON ------------------------------------------------------------

PUBLISHED_SCHEMA = "topic STRING, partition INT, last BIGINT"


def start_json_bridge(
    spark: SparkSession,
    source: RecordSource,
    target: TopicTarget,
    checkpoint: str,
    topic: str,
    json_topic: str,
    trigger: dict | None = None,
    max_records_per_trigger: int | None = None,
) -> StreamingQuery:
    """Republish a plain-text word topic as JSON records, each position once.

    Key and time are copied, and headers name the source partition and offset.
    Offsets of a partition only rise, so the greatest one published is all that
    has to be remembered to drop what is stored again later. It is kept beside the
    checkpoint for each micro-batch. Files of a dump that arrive apart have to be
    in the order of their offsets.
    """
    def publish(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        before = read_if_written(session, f"{checkpoint}-published/epoch={epoch - 1}", PUBLISHED_SCHEMA)
        ends = batch.select(*TP, F.col("offset").alias("last")).unionByName(before)
        ends.groupBy(*TP).agg(F.max("last").alias("last")).write.mode("overwrite").parquet(
            f"{checkpoint}-published/epoch={epoch}")
        new = batch.join(before, TP, "left").where("last is null or offset > last").dropDuplicates(POSITION)
        words = text_words(new, keep=["key", "partition", "offset"])
        target.write_epoch(json_records(words, headers=["partition", "offset"]), json_topic, checkpoint, epoch)

    records = source.stream(spark, topic, max_records_per_trigger=max_records_per_trigger)
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP))
    return writer.foreachBatch(publish).start()


def rank_closed_windows(word_counts: DataFrame, k: int) -> DataFrame:
    """Top ``k`` non-null words of each window in a batch of closed-window counts.

    In append mode a window's counts are emitted together, once, so ranking
    each micro-batch on its own ranks every window exactly once, with no
    state kept between batches.
    """
    return ranking.top_k_per_window(word_counts, k, window_cols=("end_time",))


def await_any(spark: SparkSession) -> None:
    """Block until any running query stops (the long-running entry point's main loop)."""
    spark.streams.awaitAnyTermination()
