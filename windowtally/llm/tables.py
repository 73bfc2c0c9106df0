"""Intermediate tables of corpus jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windowtally.streaming.workspace import job_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new shared table and read it back.

    Cuts the lineage, so that a lost executor costs a reread and not a rerun,
    and gives the optimizer the table's real size. Files stay until the shared
    folder is cleaned.
    """
    path = job_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
