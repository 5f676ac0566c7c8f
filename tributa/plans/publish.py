"""Publishing job outputs as versioned Parquet folders.

Every run writes into its own folder (see :func:`tributa.session.run_dir`),
so a job never overwrites a table it reads, and a rerun never mixes with an
earlier run's files.  Reading the written folder back cuts the lineage of
long multi-step jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the table read back.

    An existing folder is an error, never replaced: callers write into fresh
    run folders.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables that don't depend on each other under ``folder``, at the same time; see :func:`write_table`."""
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(tables, pool.map(lambda name: write_table(tables[name], f"{folder}/{name}"), tables)))
