"""Names and table locations shared by the query plans."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from windowtally.sources.topics import RecordSource

TEXT_TOPIC = "wordstream.text"
MIRROR_TOPIC = "wordstream.text.mirror"
JSON_TOPIC = "wordstream.json"
OUT_TOTAL = "wordstream.out.total"
OUT_GREP = "wordstream.out.grep"
OUT_WORDS = "wordstream.out.words"
DEFAULT_TERM = "sorel"
DEFAULT_K = 10


def table_path(tables_dir: str, name: str) -> str:
    """A table of a tables folder: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def text_source(tables_dir: str) -> RecordSource:
    return RecordSource(path=table_path(tables_dir, "word_records"))


def json_source(tables_dir: str) -> RecordSource:
    return RecordSource(path=table_path(tables_dir, "json_records"))


def keyed_source(tables_dir: str) -> RecordSource:
    return RecordSource(path=table_path(tables_dir, "keyed_records"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
