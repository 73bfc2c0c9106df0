"""Kafka-shaped record sources, read as batch tables or as streams.

A topic lives either on a Kafka cluster (``servers``) or in a Parquet dump
that has the columns of Spark's Kafka source (``path``). Both are read with
the same declared schema, so nothing is inferred and every downstream
operator sees identical columns in batch and streaming plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.streaming.workspace import job_folder, read_if_written

# The columns of Spark's Kafka source, in its order.
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


@dataclass(frozen=True)
class RecordSource:
    """Where raw topic records come from.

    ``servers`` selects a Kafka cluster; ``path`` a Parquet dump (a file or a
    folder) of records with Kafka's columns, which may hold several topics.
    ``options`` pass straight through to the reader, e.g. Kafka security
    settings or ``maxOffsetsPerTrigger``.
    """

    path: str | None = None
    servers: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.path is None) == (self.servers is None):
            raise ValueError("give exactly one of path (Parquet dump) or servers (Kafka)")

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    def read(self, spark: SparkSession, topics: list[str] | str | None = None) -> DataFrame:
        """All records of the given topics (all topics when None) as a batch table."""
        topics = _topic_list(topics)
        if self.is_kafka:
            reader = spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
            reader = reader.option("subscribe", ",".join(topics)) if topics else reader.option(
                "subscribePattern", ".*")
            df = reader.options(**self.options).load().select(*RECORD_COLUMNS)
        else:
            df = spark.read.schema(RECORD_SCHEMA).parquet(self.path)
            if topics:
                df = df.where(F.col("topic").isin(topics))
        return df

    def stream(
        self,
        spark: SparkSession,
        topics: list[str] | str | None = None,
        starting: str = "earliest",
        max_records_per_trigger: int | None = None,
        positions: str | None = None,
    ) -> DataFrame:
        """The records as an unbounded stream.

        ``starting`` is ``earliest`` or ``latest``. On Kafka these are the
        source's own starting offsets, which a checkpoint overrides. A Parquet
        dump has no offsets of its own, so ``latest`` takes each partition's
        greatest offset when the query is first defined and passes on only
        records above it. These offsets are kept in the folder ``positions``.
        Name the same one at a restart, beside the checkpoint: what arrived
        while the query was stopped is then read.
        ``max_records_per_trigger`` bounds a micro-batch: Kafka's
        ``maxOffsetsPerTrigger``, or for a dump one file per trigger.
        """
        topics = _topic_list(topics)
        if self.is_kafka:
            reader = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("startingOffsets", starting)
            )
            reader = reader.option("subscribe", ",".join(topics)) if topics else reader.option(
                "subscribePattern", ".*")
            if max_records_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
            return reader.options(**self.options).load().select(*RECORD_COLUMNS)

        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_records_per_trigger:
            reader = reader.option("maxFilesPerTrigger", "1")
        df = reader.options(**self.options).parquet(_stream_location(self.path))
        if topics:
            df = df.where(F.col("topic").isin(topics))
        if starting == "latest":
            df = _after_start(spark, df, self.read(spark, topics), positions or job_folder(spark, "start-positions"))
        elif starting != "earliest":
            raise ValueError(f"starting must be earliest or latest, not {starting!r}")
        return df


def _topic_list(topics) -> list[str] | None:
    if topics is None:
        return None
    return [topics] if isinstance(topics, str) else list(topics)


def _stream_location(path: str) -> str:
    """The path as a pattern that only it matches.

    A file stream source takes a plain path for a folder. A pattern may match a
    file or a folder, in any file system, without looking there first.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path


START_SCHEMA = "topic STRING, partition INT, start_after BIGINT"


def _after_start(spark: SparkSession, stream: DataFrame, snapshot: DataFrame, path: str) -> DataFrame:
    """Records of ``stream`` above the offsets kept at ``path``; those of ``snapshot`` are kept if there are none yet.

    A row without a topic shows that the offsets were written to their end.
    """
    if read_if_written(spark, path, START_SCHEMA).where("topic is null").isEmpty():
        ends = snapshot.groupBy("topic", "partition").agg(F.max("offset").alias("start_after"))
        written = spark.createDataFrame([(None, None, None)], START_SCHEMA)
        ends.unionByName(written).repartition(1).write.mode("overwrite").parquet(path)
    starts = spark.read.schema(START_SCHEMA).parquet(path)
    joined = stream.join(starts, ["topic", "partition"], "left")
    return joined.where("start_after is null or offset > start_after").select(*RECORD_COLUMNS)
