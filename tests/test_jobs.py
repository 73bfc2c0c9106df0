import json
from types import SimpleNamespace

from pyspark.sql import functions as F

from windowtally import cli
from windowtally.cli import build_parser
from windowtally.operators.compaction import compact
from windowtally.plans import publish
from windowtally.sources.topics import RecordSource
from windowtally.streaming import jobs
from windowtally.streaming.sinks import TopicTarget, run_to_end
from windowtally.streaming.workspace import job_folder

from tests.conftest import records_table, write_arrival


def test_cli_takes_broker_topics_term_and_k():
    args = build_parser().parse_args(
        ["snapshot", "--servers", "b:9092", "--checkpoints", "/ck", "--term", "tavi", "--k", "3"])
    assert (args.profile, args.servers, args.term, args.k, args.total_topic) == (
        "snapshot", "b:9092", "tavi", 3, "wordstream.out.total")


def test_cli_starts_the_bridge_the_updates_and_the_publisher(monkeypatch):
    started = []
    for module, name in ((jobs, "start_json_bridge"), (jobs, "start_snapshot_updates"), (publish, "start_publishing")):
        monkeypatch.setattr(module, name, lambda *args, name=name, **options: started.append((name, args[3:], options)))
    common = ["--servers", "b:9092", "--checkpoints", "/ck"]
    cli.start(None, build_parser().parse_args(["bridge", *common, "--to", "json", "--source-topic", "words"]))
    cli.start(None, build_parser().parse_args(["updates", *common, "--starting", "latest"]))
    reader = SimpleNamespace(read=SimpleNamespace(parquet=lambda path: path))
    cli.start(reader, build_parser().parse_args(["publish", *common, "--to", "words", "--word-lists", "/lists", "--encoding", "json"]))
    assert [name for name, _, _ in started] == ["start_json_bridge", "start_snapshot_updates", "start_publishing"]
    assert started[0][1][:3] == ("/ck", "words", "json")
    assert started[1][2] == {"starting": "latest", "max_records_per_trigger": None}
    assert started[2][1] == ("words", "/ck", "json", "cycle-main", 1000)


def run_final_words(spark, key_columns=None):
    work = job_folder(spark, "test-final-keys")
    # Made-up JSON records: three words in the first 5 s, then one far later record to close the windows.
    rows = [('{"message":"a"}', 1), ('{"message":"a"}', 2), ('{"message":"b"}', 3), ('{"message":"c"}', 200)]
    write_arrival(f"{work}/in", records_table(rows, topic="json"), 0)
    target = TopicTarget(folder=f"{work}/topics")
    started = jobs.start_final_jobs(spark, RecordSource(path=f"{work}/in"), target, f"{work}/ck", "json",
                                    {"words": "out"}, key_columns=key_columns)
    run_to_end(*started.values())
    current = compact(target.read_folder_topic(spark, "out"), keys=["key"], order="_order")
    return [json.loads(r.value) for r in current.select(F.col("value").cast("string").alias("value")).collect()]


def test_word_counts_keyed_by_window_and_word_keep_every_word(spark):
    values = run_final_words(spark)
    first = sorted((v["message"], v["total"]) for v in values if v["end_time"] == "2024-01-01 00:00:05")
    assert first == [("a", 2), ("b", 1)]


def test_window_only_key_keeps_one_word_per_window(spark):
    values = run_final_words(spark, key_columns={"words": ["end_time"]})
    ends = [v["end_time"] for v in values]
    assert len(ends) == len(set(ends))
    assert {v["message"] for v in values if v["end_time"] == "2024-01-01 00:00:05"} <= {"a", "b"}


def test_final_windows_of_the_no_timestamp_value_are_kept(spark):
    from tests.conftest import BASE_US
    work = job_folder(spark, "test-epoch")
    # Made-up JSON records: one with the no-timestamp value (-1 ms), one much later to close its windows.
    minus_one_ms = (-1_000 - BASE_US) / 1_000_000
    rows = [('{"message":"a"}', minus_one_ms), ('{"message":"b"}', 0)]
    write_arrival(f"{work}/in", records_table(rows, topic="json"), 0)
    target = TopicTarget(folder=f"{work}/topics")
    started = jobs.start_final_jobs(spark, RecordSource(path=f"{work}/in"), target, f"{work}/ck", "json",
                                    {"total": "out"})
    run_to_end(*started.values())
    values = [json.loads(r.value) for r in target.read_folder_topic(spark, "out").select(
        F.col("value").cast("string").alias("value")).collect()]
    ends = sorted(v["end_time"] for v in values)
    assert ends[0] == "1970-01-01 00:00:00" and len(ends) == 12
