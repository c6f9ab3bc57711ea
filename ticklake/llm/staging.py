"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticklake.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then see one fixed set of rows, however often they read it and
    whichever executors are lost, and nothing before it runs again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
