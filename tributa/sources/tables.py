"""Typed reads of the input tables.

Tables are Parquet files or folders named after the table under one base
folder (``<base>/<name>.parquet``).  Every read uses the declared schema from
:mod:`tributa.sources.schemas`, so filters and projections reach the scan
(``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tributa.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the input tables under one base folder."""

    spark: SparkSession
    base: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def load(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)
