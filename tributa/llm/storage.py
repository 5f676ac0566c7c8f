"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once as Parquet to the shared folder and read from there.

    Later steps neither recompute them nor depend on the executors that made them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """df for the right side of a join: broadcast if it has at most `rows` short rows, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
