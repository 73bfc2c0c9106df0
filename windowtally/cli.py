"""Command-line entry point for the long-running jobs.

    spark-submit --py-files windowtally.zip windowtally/cli.py final --servers broker:9092 --checkpoints /shared/ck/final
    python -m windowtally.cli snapshot --servers broker:9092 --checkpoints /shared/ck/snap --term sorel --k 10
    python -m windowtally.cli updates --servers broker:9092 --checkpoints /shared/ck/updates
    python -m windowtally.cli bridge --servers broker:9092 --checkpoints /shared/ck/bridge --to wordstream.json
    python -m windowtally.cli publish --servers broker:9092 --checkpoints /shared/ck/words --to wordstream.text --word-lists /data/word_lists.parquet

``snapshot`` and ``final`` start their three questions from one source
definition, each as its own streaming query with its own checkpoint and output
topic. ``updates`` sends the window totals that changed, ``bridge`` republishes a
text topic as JSON, and ``publish`` sends the words of a list over and over. Each
command waits until any of its queries stops.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from windowtally.plans import publish
from windowtally.sources.topics import RecordSource
from windowtally.streaming import jobs
from windowtally.streaming.sinks import TopicTarget


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="windowtally", description=__doc__.split("\n")[0])
    profiles = parser.add_subparsers(dest="profile", required=True)

    def add(name: str, text: str, reads: bool = True) -> argparse.ArgumentParser:
        command = profiles.add_parser(name, help=text)
        command.add_argument("--servers", required=True, help="Kafka bootstrap servers")
        command.add_argument("--checkpoints", required=True, help="shared folder for the queries' checkpoints")
        if reads:
            command.add_argument("--source-topic", default="wordstream.json" if name == "final" else "wordstream.text")
            command.add_argument("--trigger", default="5 seconds", help="processing-time trigger interval")
            command.add_argument("--max-records-per-trigger", type=int)
        return command

    snapshot, final = add("snapshot", "newest windows, sent whole on each trigger"), add("final", "each window once, when it closes")
    updates = add("updates", "window totals, sent as they change")
    for command in (snapshot, final, updates):
        command.add_argument("--total-topic", default="wordstream.out.total")
    for command in (snapshot, final):
        command.add_argument("--grep-topic", default="wordstream.out.grep")
        command.add_argument("--words-topic", default="wordstream.out.words")
        command.add_argument("--term", default="sorel")
    for command in (snapshot, updates):
        command.add_argument("--starting", choices=["earliest", "latest"], default="earliest",
                             help="where a job without a checkpoint starts")
    snapshot.add_argument("--k", type=int, default=10)
    final.add_argument("--strict", action="store_true", help="stop the jobs at malformed JSON")
    bridge, words = add("bridge", "a text topic republished as JSON"), add("publish", "words sent to a topic", reads=False)
    for command in (bridge, words):
        command.add_argument("--to", required=True, help="topic to write")
    words.add_argument("--encoding", choices=["text", "json"], default="text")
    words.add_argument("--word-lists", required=True, help="Parquet table of word lists")
    words.add_argument("--list", default="cycle-main")
    words.add_argument("--rate", type=int, default=1000, help="words per second")
    return parser


def start(spark: SparkSession, args: argparse.Namespace) -> None:
    target = TopicTarget(servers=args.servers)
    if args.profile == "publish":
        publish.start_publishing(spark, spark.read.parquet(args.word_lists), target, args.to, args.checkpoints,
                                 args.encoding, args.list, args.rate)
        return
    source, trigger = RecordSource(servers=args.servers), {"processingTime": args.trigger}
    limit = {"max_records_per_trigger": args.max_records_per_trigger}
    job = (spark, source, target, args.checkpoints, args.source_topic)
    if args.profile == "bridge":
        jobs.start_json_bridge(*job, args.to, trigger, **limit)
    elif args.profile == "updates":
        jobs.start_snapshot_updates(*job, args.total_topic, jobs.SnapshotProfile(), trigger, starting=args.starting, **limit)
    elif args.profile == "snapshot":
        outputs = {"total": args.total_topic, "grep": args.grep_topic, "top_k": args.words_topic}
        profile = jobs.SnapshotProfile(term=args.term, k=args.k)
        jobs.start_snapshot_jobs(*job, outputs, profile, trigger, starting=args.starting, **limit)
    else:
        outputs = {"total": args.total_topic, "grep": args.grep_topic, "words": args.words_topic}
        jobs.start_final_jobs(*job, outputs, jobs.FinalProfile(term=args.term), trigger, strict=args.strict, **limit)


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"windowtally-{args.profile}").getOrCreate()
    start(spark, args)
    jobs.await_any(spark)


if __name__ == "__main__":
    main()
