"""Folders for checkpoints, stand-in topics and written tables.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder of its own, which is also registered as the session's
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ROOT_NAME = "windowtally"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for an unset local session."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="windowtally-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name``; runs never share state by accident."""
    return f"{shared_folder(spark)}/{ROOT_NAME}/{name}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str) -> str:
    """A folder that later runs of the same job find again (tables appended to over runs)."""
    return f"{shared_folder(spark)}/{ROOT_NAME}/{name}"


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or one without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)
