import pytest
from pyspark.sql import functions as F

from windowtally.functions.text import json_message
from windowtally.plans import publish
from windowtally.sources import generator
from windowtally.sources.topics import RecordSource
from windowtally.streaming.sinks import TopicTarget
from windowtally.streaming.workspace import job_folder


def test_record_source_needs_exactly_one_location():
    with pytest.raises(ValueError):
        RecordSource()
    with pytest.raises(ValueError):
        RecordSource(path="/x", servers="b:9092")
    assert RecordSource(servers="b:9092").is_kafka


def test_dumps_stream_alike_from_files_folders_and_addresses(spark, small_tables, tmp_path):
    file, folder = f"{small_tables}/json_records.parquet", f"{tmp_path}/json_records.parquet"
    rows = spark.read.parquet(file)
    rows.repartition(3).write.parquet(folder)
    for number, path in enumerate((file, folder, f"file://{file}", f"file://{folder}")):
        stream = RecordSource(path=path).stream(spark)
        query = (stream.writeStream.format("memory").queryName(f"dump_{number}").trigger(availableNow=True)
                 .option("checkpointLocation", f"{tmp_path}/checkpoint-{number}").start())
        query.awaitTermination()
        assert spark.table(f"dump_{number}").count() == rows.count() > 0


def test_batch_read_selects_topics(spark, small_tables):
    source = RecordSource(path=f"{small_tables}/word_records.parquet")
    topics = {r.topic for r in source.read(spark, "wordstream.text").select("topic").distinct().collect()}
    assert topics == {"wordstream.text"}
    assert source.read(spark).select("topic").distinct().count() == 3


def word_list(spark):
    # Made-up list: position 1 entered twice (lowest entry id wins), a null word and a padded word.
    rows = [(1, "l", 0, "sit"), (2, "l", 1, "amet"), (9, "l", 1, "AMET"), (3, "l", 2, None), (4, "l", 3, " ut ")]
    return spark.createDataFrame(rows, "entry_id long, list_name string, position int, word string")


def test_generator_cycles_the_list_at_the_rate(spark):
    rows = generator.cycle_words(spark, word_list(spark), "l", rows=10, rate=4,
                                 start="2026-03-02 08:00:00").orderBy("seq").collect()
    assert [r.message for r in rows] == ["sit", "amet", None, " ut "] * 2 + ["sit", "amet"]
    gaps = {(b.ts - a.ts).total_seconds() for a, b in zip(rows, rows[1:])}
    assert gaps == {0.25}
    with pytest.raises(ValueError):
        generator.cycle_words(spark, word_list(spark), "missing", rows=1)


def test_published_records_read_back_whole(spark):
    target = TopicTarget(folder=f"{job_folder(spark, 'test-publish')}/topics")
    words = generator.cycle_words(spark, word_list(spark), "l", rows=50, rate=10)
    publish.publish_words(words, target, "text", "text")
    publish.publish_words(words, target, "json", "json")
    text = publish.read_published(spark, target, "text")
    js = publish.read_published(spark, target, "json")
    assert text.count() == js.count() == 50
    got = text.join(words, "seq").where(
        ~F.col("value").eqNullSafe(F.encode("message", "UTF-8")) | (F.col("timestamp") != F.col("ts")))
    assert got.count() == 0
    back = js.join(words, "seq").where(~json_message("value").eqNullSafe(F.col("message")))
    assert back.count() == 0
    assert js.where(F.col("value").isNull()).count() == 0
    assert {r.key for r in js.select("key").distinct().collect()} == {None}
