"""Where streaming results go: topics, Parquet tables and the console.

A :class:`TopicTarget` writes Kafka records (``key``, ``value``, optional
``headers``, ``timestamp`` and ``partition``) either to a Kafka cluster or, where no broker is available, to a
folder per topic. The folder form keeps Kafka's delivery contract: each
micro-batch lands in its own sub-folder named by writer and epoch and is
overwritten if the batch is replayed after a failure, so a restart from the
same checkpoint never duplicates a batch.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowtally.streaming.workspace import read_if_written

RECORD_OUT_SCHEMA = (
    "key BINARY, value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>, "
    "timestamp TIMESTAMP, partition INT, appended_at TIMESTAMP, writer STRING, epoch BIGINT"
)

# Header that carries a record's own time to Kafka, in microseconds since 1970.
TIME_HEADER = "ts"


def _writer_id(checkpoint: str) -> str:
    """A writer name derived from its checkpoint, so a restarted query keeps its name."""
    return "w" + hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def _folder_records(records: DataFrame) -> DataFrame:
    """Records in the folder-topic layout; like Kafka, a missing timestamp means write time."""
    out = records
    if "key" not in out.columns:
        out = out.withColumn("key", F.lit(None).cast("binary"))
    if "headers" not in out.columns:
        out = out.withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))
    if "timestamp" not in out.columns:
        out = out.withColumn("timestamp", F.current_timestamp())
    if "partition" not in out.columns:
        out = out.withColumn("partition", F.lit(None).cast("int"))
    return out.select("key", "value", "headers", "timestamp", "partition", F.current_timestamp().alias("appended_at"))


def kafka_records(records: DataFrame) -> DataFrame:
    """Records in the columns of Spark's Kafka sink, which sets no times: a record's own time becomes a header."""
    if "timestamp" not in records.columns:
        return records
    time = F.struct(F.lit(TIME_HEADER).alias("key"),
                    F.encode(F.unix_micros("timestamp").cast("string"), "UTF-8").alias("value"))
    headers = F.array(time)
    if "headers" in records.columns:
        headers = F.concat(F.coalesce("headers", F.array().cast(records.schema["headers"].dataType)), headers)
    return records.withColumn("headers", headers).drop("timestamp")


@dataclass(frozen=True)
class TopicTarget:
    """Output topics on a Kafka cluster (``servers``) or in a folder (``folder``)."""

    servers: str | None = None
    folder: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.servers is None) == (self.folder is None):
            raise ValueError("give exactly one of servers (Kafka) or folder")

    def topic_path(self, topic: str) -> str:
        return f"{self.folder}/{topic}"

    def write_stream(
        self, records: DataFrame, topic: str, mode: str, checkpoint: str, trigger: dict, name: str | None = None
    ) -> StreamingQuery:
        """Start a query writing ``records`` (key, value[, headers]) to ``topic``."""
        records = kafka_records(records) if self.servers is not None else records
        writer = records.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**trigger)
        if name:
            writer = writer.queryName(name)
        if self.servers is not None:
            return (
                writer.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", topic)
                .options(**self.options)
                .start()
            )
        return writer.foreachBatch(lambda batch, epoch: self.write_epoch(batch, topic, checkpoint, epoch)).start()

    def write_epoch(self, records: DataFrame, topic: str, checkpoint: str, epoch: int) -> None:
        """Append one micro-batch of the query with this checkpoint; a folder topic holds it once if it is replayed."""
        if self.servers is not None:
            self.write_batch(records, topic)
            return
        _folder_records(records).write.mode("overwrite").option("compression", "zstd").parquet(
            f"{self.topic_path(topic)}/writer={_writer_id(checkpoint)}/epoch={epoch}")

    def write_batch(self, records: DataFrame, topic: str) -> None:
        """Append a batch table of records to ``topic``."""
        if self.servers is not None:
            (kafka_records(records).write.format("kafka").option("kafka.bootstrap.servers", self.servers)
             .option("topic", topic).options(**self.options).save())
            return
        wid = "b" + uuid.uuid4().hex[:12]
        _folder_records(records).write.mode("overwrite").option("compression", "zstd").parquet(f"{self.topic_path(topic)}/writer={wid}/epoch=0")

    def read_folder_topic(self, spark: SparkSession, topic: str) -> DataFrame:
        """Records of a folder topic, with ``_order`` giving their append order."""
        df = read_if_written(spark, self.topic_path(topic), RECORD_OUT_SCHEMA)
        return df.withColumn("topic", F.lit(topic)).withColumn(
            "_order", F.struct("appended_at", "writer", "epoch"))

    def last_epoch(self, spark: SparkSession, topic: str) -> DataFrame:
        """The records of the newest micro-batch written to ``topic`` (the last snapshot)."""
        df = self.read_folder_topic(spark, topic)
        newest = df.agg(F.max("_order").alias("_newest"))
        return df.join(newest, df["_order"] == newest["_newest"], "left_semi")


def write_table_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append closed results to a Parquet folder; the file sink's log makes it exactly-once."""
    return (
        df.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


def console_sink(df: DataFrame, mode: str = "complete", rows: int = 20, trigger: dict | None = None,
                 checkpoint: str | None = None) -> StreamingQuery:
    """Print the whole result (complete mode) to the driver console on each trigger."""
    writer = df.writeStream.outputMode(mode).format("console").option("numRows", rows).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {})).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger; at a failure stop the others and re-raise it."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()
