"""Streaming jobs run to the end of the available records and read back.

Each function starts the job as a Structured Streaming query over a topic
dump (replayed as a file stream), lets it catch up with an ``availableNow``
trigger, and returns what it wrote to its output topic, decoded. Output
topics and checkpoints go to a new folder under the session's shared
checkpoint folder. Against a Kafka cluster the same jobs are started with
:func:`windowtally.streaming.jobs.start_snapshot_jobs` /
:func:`~windowtally.streaming.jobs.start_final_jobs` and a continuous trigger.
"""

from __future__ import annotations

import functools

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.functions.text import MALFORMED, json_payload_is_bad, json_text_field, utf8_text, wall_clock_time
from windowtally.operators.compaction import compact, parse_result_value
from windowtally.operators.records import header_text, text_words
from windowtally.operators.windows import window_counts
from windowtally.plans.common import (
    DEFAULT_K, DEFAULT_TERM, JSON_TOPIC, OUT_GREP, OUT_TOTAL, OUT_WORDS, TEXT_TOPIC,
    json_source, read_table, text_source,
)
from windowtally.sources.topics import RECORD_COLUMNS
from windowtally.streaming import jobs
from windowtally.streaming.sinks import TopicTarget, console_sink, run_to_end, write_table_stream
from windowtally.streaming.workspace import job_folder

SNAPSHOT_TOPICS = {"total": OUT_TOTAL, "grep": OUT_GREP, "top_k": OUT_WORDS}
FINAL_TOPICS = {"total": OUT_TOTAL, "grep": OUT_GREP, "words": OUT_WORDS}
TOTAL_FIELDS = "total BIGINT, end_time STRING"
WORD_FIELDS = "total BIGINT, message STRING, end_time STRING"


def _workspace(spark: SparkSession, name: str) -> tuple[TopicTarget, str]:
    folder = job_folder(spark, name)
    return TopicTarget(folder=f"{folder}/topics"), f"{folder}/checkpoints"


def snapshot_values(spark: SparkSession, target: TopicTarget, topic: str) -> DataFrame:
    """The last snapshot written to a snapshot topic, as text values."""
    return target.last_epoch(spark, topic).select(utf8_text("value").alias("value"))


def _run_snapshot(spark, tables_dir, questions, topic, term, k, name):
    target, checkpoints = _workspace(spark, name)
    profile = jobs.SnapshotProfile(term=term, k=k)
    outputs = {q: SNAPSHOT_TOPICS[q] for q in questions}
    started = jobs.start_snapshot_jobs(spark, text_source(tables_dir), target, checkpoints, topic, outputs,
                                       profile, view=f"{name}_word_counts")
    run_to_end(*started.values())
    return target, outputs


def snapshot_total(spark, tables_dir, topic=TEXT_TOPIC):
    """Last snapshot of the newest window's row count, as text."""
    target, outputs = _run_snapshot(spark, tables_dir, ["total"], topic, DEFAULT_TERM, DEFAULT_K, "snapshot_total")
    return snapshot_values(spark, target, outputs["total"])


def snapshot_grep(spark, tables_dir, term=DEFAULT_TERM, topic=TEXT_TOPIC):
    """Last snapshot of the newest matching window's match count, as text."""
    target, outputs = _run_snapshot(spark, tables_dir, ["grep"], topic, term, DEFAULT_K, "snapshot_grep")
    return snapshot_values(spark, target, outputs["grep"])


def snapshot_top_k(spark, tables_dir, k=DEFAULT_K, topic=TEXT_TOPIC):
    """Last snapshot of the global top-k ``word - count`` lines."""
    target, outputs = _run_snapshot(spark, tables_dir, ["top_k"], topic, DEFAULT_TERM, k, "snapshot_top_k")
    return snapshot_values(spark, target, outputs["top_k"])


def snapshot_fan_out(spark, tables_dir, term=DEFAULT_TERM, k=DEFAULT_K, topic=TEXT_TOPIC):
    """The three snapshot questions from one source: (query, value) of each last snapshot."""
    target, outputs = _run_snapshot(spark, tables_dir, ["total", "grep", "top_k"], topic, term, k, "snapshot_fan_out")
    parts = [
        snapshot_values(spark, target, out_topic).select(F.lit(q).alias("query"), "value")
        for q, out_topic in outputs.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def console_snapshot_preview(spark, tables_dir, k=DEFAULT_K, topic=TEXT_TOPIC, rows=20):
    """Prints the top-k snapshot to the console on each trigger; returns the last snapshot printed."""
    words = jobs.snapshot_words(text_source(tables_dir), spark, topic)
    top = jobs.snapshot_top_k(spark, words, "console_preview_word_counts", jobs.SnapshotProfile(k=k))
    target, checkpoints = _workspace(spark, "console_snapshot_preview")
    shown = console_sink(top, rows=rows, trigger=jobs.CATCH_UP, checkpoint=f"{checkpoints}/console")
    kept = target.write_stream(jobs.as_text_records(top), OUT_WORDS, "complete",
                               f"{checkpoints}/{OUT_WORDS}", jobs.CATCH_UP)
    run_to_end(shown, kept)
    return snapshot_values(spark, target, OUT_WORDS)


def typed_results(spark: SparkSession, target: TopicTarget, topic: str, fields: str) -> DataFrame:
    """An upsert topic compacted by key (last value wins) and decoded to typed columns."""
    records = target.read_folder_topic(spark, topic)
    current = compact(records, keys=["key"], order="_order")
    parsed = current.withColumn("_v", parse_result_value(F.col("value"), fields)).where("_v._ok")
    cols = [F.col("_v._p.total").alias("total")]
    if "message" in fields:
        cols.append(F.col("_v._p.message").alias("message"))
    cols.append(F.col("_v.end_time_ntz").alias("end_time"))
    return parsed.select(*cols)


def _run_final(spark, tables_dir, questions, term=DEFAULT_TERM, name="final", topic=JSON_TOPIC,
               key_columns=None, target=None, checkpoints=None):
    if target is None:
        target, checkpoints = _workspace(spark, name)
    outputs = {q: FINAL_TOPICS[q] for q in questions}
    started = jobs.start_final_jobs(spark, json_source(tables_dir), target, checkpoints, topic, outputs,
                                    jobs.FinalProfile(term=term), key_columns=key_columns)
    run_to_end(*started.values())
    return target, outputs


def final_total(spark, tables_dir, topic=JSON_TOPIC):
    """Non-null messages of every closed 60 s window, as read back from the upsert topic."""
    target, outputs = _run_final(spark, tables_dir, ["total"], name="final_total", topic=topic)
    return typed_results(spark, target, outputs["total"], TOTAL_FIELDS)


def final_grep(spark, tables_dir, term=DEFAULT_TERM, topic=JSON_TOPIC):
    """Matches of ``term`` in every closed 60 s window holding one."""
    target, outputs = _run_final(spark, tables_dir, ["grep"], term=term, name="final_grep", topic=topic)
    return typed_results(spark, target, outputs["grep"], TOTAL_FIELDS)


def final_word_counts(spark, tables_dir, topic=JSON_TOPIC):
    """Every word's count in every closed 60 s window, keyed by window end and word."""
    target, outputs = _run_final(spark, tables_dir, ["words"], name="final_word_counts", topic=topic)
    return typed_results(spark, target, outputs["words"], WORD_FIELDS)


def final_fan_out(spark, tables_dir, term=DEFAULT_TERM, topic=JSON_TOPIC):
    """The three final questions from one source: every keyed record written, as text."""
    target, outputs = _run_final(spark, tables_dir, ["total", "grep", "words"], term=term,
                                 name="final_fan_out", topic=topic)
    parts = [
        target.read_folder_topic(spark, t).select(
            F.lit(t).alias("topic"), utf8_text("key").alias("key"), utf8_text("value").alias("value"))
        for t in outputs.values()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def final_fan_out_strict(spark, tables_dir, term=DEFAULT_TERM, topic=JSON_TOPIC):
    """The three final questions in strict mode, over all records and over those with good payloads only.

    Returns the keyed records that each run (``all``, ``good``) leaves, as text. A
    run that meets a malformed payload fails and leaves none.
    """
    parts = []
    for run, where in (("all", None), ("good", ~json_payload_is_bad("value"))):
        folder = job_folder(spark, f"final_fan_out_strict_{run}")
        target = TopicTarget(folder=f"{folder}/topics")
        try:
            jobs.run_final_jobs_strictly(spark, json_source(tables_dir), target, folder, topic, FINAL_TOPICS,
                                         jobs.FinalProfile(term=term), where)
        except StreamingQueryException as failure:
            if MALFORMED not in str(failure):
                raise
        parts += [target.read_folder_topic(spark, t).select(
            F.lit(run).alias("run"), F.lit(t).alias("topic"), utf8_text("key").alias("key"), utf8_text("value").alias("value"))
            for t in FINAL_TOPICS.values()]
    return functools.reduce(DataFrame.unionByName, parts)


def snapshot_total_update(spark, tables_dir, topic=TEXT_TOPIC):
    """Row counts of all 10 s windows, sent as they change, as a reader of the updates holds them at the end."""
    target, checkpoints = _workspace(spark, "snapshot_total_update")
    run_to_end(jobs.start_snapshot_updates(spark, text_source(tables_dir), target, checkpoints, topic, OUT_TOTAL))
    last = compact(target.read_folder_topic(spark, OUT_TOTAL), keys=["key"], order="_order")
    return last.select(wall_clock_time(json_text_field("key", "end_time"), fraction=True).alias("end_time"),
                       utf8_text("value").alias("value"))


def text_to_json_bridge(spark, tables_dir, topic=TEXT_TOPIC, json_topic="wordstream.json.bridged"):
    """The text topic republished as JSON records, each position once, with the position it came from."""
    target, checkpoints = _workspace(spark, "text_to_json_bridge")
    run_to_end(jobs.start_json_bridge(spark, text_source(tables_dir), target, f"{checkpoints}/{json_topic}", topic, json_topic))
    records = target.read_folder_topic(spark, json_topic)
    return records.select(header_text("partition").cast("int").alias("partition"),
                          header_text("offset").cast("bigint").alias("offset"), "key", "value", "timestamp")


def final_word_counts_rerun(spark, tables_dir, topic=JSON_TOPIC):
    """Final word counts written twice (second run from a fresh checkpoint) into one topic,
    compacted: idempotent keyed writes leave exactly one run's rows."""
    target, checkpoints = _workspace(spark, "final_word_counts_rerun")
    for run in ("first", "second"):
        _run_final(spark, tables_dir, ["words"], topic=topic, target=target, checkpoints=f"{checkpoints}/{run}")
    return typed_results(spark, target, OUT_WORDS, WORD_FIELDS)


def text_final_word_counts(spark, tables_dir, topic=TEXT_TOPIC):
    """The final profile over the plain-text topic: per-word counts of closed 60 s windows."""
    target, checkpoints = _workspace(spark, "text_final_word_counts")
    profile = jobs.FinalProfile()
    words = jobs.final_words(text_source(tables_dir), spark, topic, profile, payload="text")
    results = jobs.final_word_counts(words, profile)
    q = target.write_stream(jobs.as_keyed_records(results, ["end_time", "message"]), OUT_WORDS, "append",
                            f"{checkpoints}/{OUT_WORDS}", jobs.CATCH_UP)
    run_to_end(q)
    return typed_results(spark, target, OUT_WORDS, WORD_FIELDS)


def final_word_counts_dedup(spark, tables_dir, topic=JSON_TOPIC):
    """Final word counts counting each stored record position once.

    Copies of a position carry the same time, so they fall into the same
    windows and are merged there.
    """
    target, checkpoints = _workspace(spark, "final_word_counts_dedup")
    profile = jobs.FinalProfile()
    words = jobs.final_words(json_source(tables_dir), spark, topic, profile,
                             keep=["topic", "partition", "offset"])
    results = jobs.final_position_word_counts(words, profile)
    q = target.write_stream(jobs.as_keyed_records(results, ["end_time", "message"]), OUT_WORDS, "append",
                            f"{checkpoints}/{OUT_WORDS}", jobs.CATCH_UP)
    run_to_end(q)
    return typed_results(spark, target, OUT_WORDS, WORD_FIELDS)


def final_grep_watch_terms(spark, tables_dir, topic=JSON_TOPIC):
    """Matches of every registered watch term per closed 60 s window, one query for all terms."""
    target, checkpoints = _workspace(spark, "final_grep_watch_terms")
    profile = jobs.FinalProfile()
    words = jobs.final_words(json_source(tables_dir), spark, topic, profile)
    terms = read_table(spark, tables_dir, "watch_terms").where(F.col("term").isNotNull()).select("term").distinct()
    results = jobs.final_term_counts(spark, words, terms, profile)
    q = target.write_stream(jobs.as_keyed_records(results, ["term", "end_time"]), "wordstream.out.terms",
                            "append", f"{checkpoints}/terms", jobs.CATCH_UP)
    run_to_end(q)
    current = compact(target.read_folder_topic(spark, "wordstream.out.terms"), keys=["key"], order="_order")
    fields = "term STRING, end_time STRING, total BIGINT"
    parsed = current.withColumn("_v", parse_result_value(F.col("value"), fields)).where("_v._ok")
    return parsed.select(F.col("_v._p.term").alias("term"), F.col("_v.end_time_ntz").alias("end_time"),
                         F.col("_v._p.total").alias("total"))


def final_top_k_words(spark, tables_dir, k=DEFAULT_K, topic=JSON_TOPIC):
    """The ``k`` most frequent words of every closed 60 s window, ranked once per window.

    Final word counts are emitted in append mode; each micro-batch holds only
    complete windows, so it is ranked on its own and appended to a table.
    """
    folder = job_folder(spark, "final_top_k_words")
    profile = jobs.FinalProfile()
    counts = jobs.final_word_counts(jobs.final_words(json_source(tables_dir), spark, topic, profile), profile)

    def rank(batch: DataFrame, epoch: int) -> None:
        ranked = jobs.rank_closed_windows(batch, k)
        ranked.select("end_time", F.col("rank").cast("int"), "message", "total").write.mode("overwrite").parquet(
            f"{folder}/ranks/epoch={epoch}")

    q = (counts.writeStream.outputMode("append").foreachBatch(rank)
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(**jobs.CATCH_UP).start())
    run_to_end(q)
    schema = "end_time TIMESTAMP_NTZ, rank INT, message STRING, total BIGINT"
    return spark.read.schema(schema).parquet(f"{folder}/ranks").select("end_time", "rank", "message", "total")


def word_counts_update_changelog(spark, tables_dir, topic=TEXT_TOPIC):
    """Per-window word counts emitted in update mode: only the groups each trigger changed.

    Returns every emitted row with the micro-batch (``epoch``) that emitted it.
    The watermark lets update mode drop the state of windows it has closed.
    """
    folder = job_folder(spark, "word_counts_update_changelog")
    profile = jobs.SnapshotProfile()
    records = text_source(tables_dir).stream(spark, topic, starting="earliest")
    words = jobs.with_event_clock(text_words(records), profile)
    lead = F.lit(jobs.clock_lead_us(profile.windows))
    counts = window_counts(words, profile.windows, by=["message"], count="rows", ts=jobs.EVENT).select(
        F.timestamp_micros(F.unix_micros("window_start") - lead).alias("window_start"),
        F.timestamp_micros(F.unix_micros("window_end") - lead).alias("window_end"),
        "message", "total")

    def append(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(
            f"{folder}/changes/epoch={epoch}")

    q = (counts.writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(**jobs.CATCH_UP).start())
    run_to_end(q)
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, message STRING, total BIGINT, epoch BIGINT"
    return spark.read.schema(schema).option("basePath", f"{folder}/changes").parquet(f"{folder}/changes")


def text_subscribe_latest(spark, tables_dir, topic=TEXT_TOPIC):
    """Records of the text topic that arrive after the job starts, read from the latest offsets."""
    folder = job_folder(spark, "text_subscribe_latest")
    stream = text_source(tables_dir).stream(spark, topic, starting="latest")
    q = write_table_stream(stream, f"{folder}/records", f"{folder}/checkpoint", jobs.CATCH_UP)
    run_to_end(q)
    schema = ", ".join(f"{c} {t}" for c, t in zip(RECORD_COLUMNS, [
        "BINARY", "BINARY", "STRING", "INT", "BIGINT", "TIMESTAMP", "INT"]))
    return spark.read.schema(schema).parquet(f"{folder}/records")

