import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

RECORD_ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])

BASE_US = 1_704_067_200_000_000  # 2024-01-01 00:00:00 UTC


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="windowtally-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("windowtally-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


def at(seconds: float) -> int:
    """Microseconds since the epoch, ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return BASE_US + int(round(seconds * 1_000_000))


def records_table(rows, topic="t", partition=0, first_offset=0):
    """Topic records from (value, seconds-after-base or None) pairs; value None stays null."""
    cols = {c: [] for c in RECORD_ARROW_SCHEMA.names}
    for i, (value, sec) in enumerate(rows):
        cols["key"].append(None)
        cols["value"].append(None if value is None else (value if isinstance(value, bytes) else value.encode()))
        cols["topic"].append(topic)
        cols["partition"].append(partition)
        cols["offset"].append(first_offset + i)
        cols["timestamp"].append(None if sec is None else at(sec))
        cols["timestampType"].append(0)
    return pa.table(cols, schema=RECORD_ARROW_SCHEMA)


def write_arrival(folder: str, table: pa.Table, index: int) -> None:
    """One file per arrival, with rising modification times so a file stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"arrival-{index:04d}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 3600 + index
    os.utime(path, (stamp, stamp))
