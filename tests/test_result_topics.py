"""Results that jobs write to topics, compared with plain Python or with separately tested counts."""

import collections
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from windowtally import cli
from windowtally.operators.compaction import parse_result_value
from windowtally.operators.windows import Sliding
from windowtally.plans import streams, window_counts
from windowtally.sources.topics import RecordSource
from windowtally.streaming import jobs
from windowtally.streaming.sinks import run_to_end, write_table_stream
from windowtally.streaming.workspace import job_folder

from tests.conftest import BASE_US, records_table, write_arrival


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def parsed(value):
    """A result value as Python reads it, or None if a result reader must leave it out."""
    try:
        result = json.loads(value)
    except (TypeError, ValueError):
        return None
    ok = (isinstance(result, dict) and isinstance(result.get("total"), int)
          and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", result.get("end_time") or "")
          and isinstance(result.get("message"), (str, type(None))))
    return result if ok else None


def keyed_records(folder):
    return sorted(pq.read_table(os.path.join(folder, "keyed_records.parquet")).to_pylist(), key=lambda r: r["offset"])


def json_object(value):
    """The JSON object in a payload, or None."""
    try:
        found = json.loads(value.decode("utf-8"), parse_constant=lambda name: json.loads(""))
    except (AttributeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def newest_records(folder, topic):
    newest = {}
    for r in keyed_records(folder):
        if r["topic"] == topic:
            newest[r["partition"], r["key"]] = r["value"]
    return newest


def test_result_values_need_text_messages(spark):
    """The values are made up for this test."""
    end = '"end_time":"2026-03-02 08:00:00"'
    values = [(f'{{"total":1,"message":{m},{end}}}',) for m in ('"7"', "7", "null", '{"a":1}')] + [(f'{{"total":1,{end}}}',)]
    fields = "total BIGINT, message STRING, end_time STRING"
    got = spark.createDataFrame(values, "value STRING").select(parse_result_value(F.col("value"), fields).alias("v"))
    assert [(r.v._ok, r.v._p.message) for r in got.collect() if r.v._ok] == [(True, "7"), (True, None), (True, None)]
    assert got.where("v._ok").count() == 3


def test_fan_outs_equal_their_single_jobs(spark, small_tables):
    fan_out = streams.final_fan_out(spark, small_tables).cache()
    total = rows(streams.final_total(spark, small_tables).selectExpr("total", "string(end_time)"))
    words = rows(streams.final_word_counts(spark, small_tables).selectExpr("total", "message", "string(end_time)"))
    written = collections.defaultdict(collections.Counter)
    for r in fan_out.collect():
        written[r.topic][tuple(json.loads(r.value).values())] += 1
    assert written["wordstream.out.total"] == total
    assert written["wordstream.out.words"] == words

    snapshots = rows(streams.snapshot_fan_out(spark, small_tables))
    for question in ("total", "grep", "top_k"):
        single = getattr(streams, f"snapshot_{question}")(spark, small_tables)
        assert rows(single) == {(value,): n for (q, value), n in snapshots.items() if q == question}
    assert rows(streams.console_snapshot_preview(spark, small_tables)) == rows(streams.snapshot_top_k(spark, small_tables))


def test_closed_window_ranks_and_update_changelog(spark, small_tables):
    per_window = collections.defaultdict(list)
    for r in streams.final_word_counts(spark, small_tables).where("message is not null").collect():
        per_window[r.end_time].append((-r.total, r.message.encode(), r.message))
    expected = collections.Counter((end, rank, word, -total) for end, words in per_window.items()
                                   for rank, (total, _, word) in enumerate(sorted(words)[:10], 1))
    ranked = streams.final_top_k_words(spark, small_tables)
    assert ranked.columns == ["end_time", "rank", "message", "total"]
    assert rows(ranked) == expected

    changes = streams.word_counts_update_changelog(spark, small_tables)
    last = changes.groupBy("window_start", "window_end", "message").agg(F.max_by("total", "epoch").alias("total"))
    counts = window_counts.window_word_row_counts(spark, small_tables)
    assert rows(last) == rows(counts.select(last.columns))


def json_stream(spark, arrivals):
    folder = job_folder(spark, "test-arrivals")
    offset = 0
    for i, arrival in enumerate(arrivals):
        write_arrival(folder, records_table([(f'{{"message":"{w}"}}', s) for w, s in arrival], first_offset=offset), i)
        offset += len(arrival)
    return RecordSource(path=folder)


def test_late_words_count_once_in_open_windows(spark):
    """A word 21 s late still counts in the windows that are open, and its stored copy does not."""
    source = json_stream(spark, [[("a", 40)], [], [("late", 20)], [("z", 300)]])
    write_arrival(source.path, records_table([('{"message":"a"}', 40)]), 1)
    words = jobs.final_words(source, spark, "t", max_records_per_trigger=1, keep=["topic", "partition", "offset"])
    out = job_folder(spark, "test-late")
    run_to_end(write_table_stream(jobs.final_position_word_counts(words), f"{out}/rows", f"{out}/ck", jobs.CATCH_UP))
    found = spark.read.parquet(f"{out}/rows").groupBy("message").agg(F.count("*"), F.max("total")).collect()
    assert {tuple(r) for r in found} == {("a", 12, 1), ("late", 9, 1)}


def test_state_holds_each_position_once(spark):
    """Forty words in one window size: one state row for each position, and twelve for the word's windows."""
    source = json_stream(spark, [[("a", 40)] * 40])
    words = jobs.final_words(source, spark, "t", keep=["topic", "partition", "offset"])
    out = job_folder(spark, "test-state")
    query = write_table_stream(jobs.final_position_word_counts(words), f"{out}/rows", f"{out}/ck", jobs.CATCH_UP)
    run_to_end(query)
    assert sum(state["numRowsUpdated"] for state in query.recentProgress[0]["stateOperators"]) == 40 + 12


def test_windows_within_a_second_keep_their_own_keys(spark):
    profile = jobs.FinalProfile(windows=Sliding("1 second", "250 milliseconds"))
    words = jobs.final_words(json_stream(spark, [[("a", 1)], [("z", 60)]]), spark, "t", profile)
    out = job_folder(spark, "test-fractions")
    records = jobs.as_keyed_records(jobs.final_total(words, profile), ["end_time"])
    run_to_end(write_table_stream(records, f"{out}/rows", f"{out}/ck", jobs.CATCH_UP))
    kept = spark.read.parquet(f"{out}/rows").select(
        "key", parse_result_value(F.col("value"), "total BIGINT, end_time STRING").alias("v")).where("v._ok")
    ends = [(r[0] - BASE_US) / 1e6 for r in kept.selectExpr("unix_micros(timestamp(v.end_time_ntz))").collect()]
    assert sorted(ends) == [1.25, 1.5, 1.75, 2.0]
    assert kept.select("key").distinct().count() == 4


def test_command_line_passes_start_and_limit(monkeypatch):
    seen = {}
    monkeypatch.setattr(jobs, "start_snapshot_jobs", lambda *args, **options: seen.update(options) or {})
    monkeypatch.setattr(jobs, "start_final_jobs", lambda *args, **options: seen.update(options) or {})
    common = ["--servers", "broker:9092", "--checkpoints", "/shared/ck", "--max-records-per-trigger", "500"]
    cli.start(None, cli.build_parser().parse_args(["snapshot", *common, "--starting", "latest"]))
    assert seen == {"max_records_per_trigger": 500, "starting": "latest"}
    seen.clear()
    cli.start(None, cli.build_parser().parse_args(["final", *common, "--strict"]))
    assert seen == {"max_records_per_trigger": 500, "strict": True}
