"""Versioned Parquet stores for ledger snapshots and artifacts.

A store is a folder of ``version=<v>`` sub-folders.  Publishing writes a new
version and never touches an existing one, so a job can read one version
while writing the next, a retried job cannot corrupt what readers see, and
nothing the caller points at is ever deleted.  Readers take the newest
complete version: after a version's data is committed, a one-row entry is
added to the store's manifest (``_manifest/version=<v>``), so a version is
listed only once it is whole.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def new_version() -> str:
    """Sortable, unique version label: UTC milliseconds plus a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _list_version(spark: SparkSession, root: str, version: str) -> None:
    entry = spark.range(0, 1, 1, 1).select(F.lit(version).alias("published"))
    entry.write.mode("errorifexists").parquet(f"{root}/_manifest/version={version}")


def publish(df: DataFrame, root: str, version: str | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and list it in the manifest; returns the version."""
    root = root.rstrip("/")
    version = version or new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/version={version}")
    _list_version(df.sparkSession, root, version)
    return version


def publish_tables(tables: dict[str, DataFrame], root: str, version: str | None = None) -> str:
    """Write several tables as one version (``version=<v>/<name>``), listed once all are written."""
    root = root.rstrip("/")
    version = version or new_version()
    spark = next(iter(tables.values())).sparkSession
    write = lambda name: tables[name].write.mode("errorifexists").parquet(f"{root}/version={version}/{name}")
    with ThreadPoolExecutor(4) as pool:  # small tables don't wait for the large one
        list(pool.map(write, tables))
    _list_version(spark, root, version)
    return version


def read_version_table(spark: SparkSession, root: str, version: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/version={version}/{name}")


def read_all_versions(spark: SparkSession, root: str, name: str, schema: StructType, label: str | None = None) -> DataFrame:
    """One table's rows from every listed version under ``root``; no rows for an empty store.

    The plan has one scan, however many versions there are. ``label`` names a
    column for each row's version.
    """
    root = root.rstrip("/")
    if _manifest(spark, root) is None:
        none = spark.createDataFrame([], schema)
        return none.withColumn(label, F.lit(None).cast("string")) if label else none
    listed = spark.read.schema("published string").parquet(f"{root}/_manifest").select(F.col("published").alias("version"))
    with_version = StructType([*schema.fields, StructField("version", StringType())])
    rows = spark.read.schema(with_version).option("basePath", root).parquet(f"{root}/version=*/{name}")
    kept = rows.join(listed, "version", "left_semi")
    return kept.select(*schema.names, *([F.col("version").alias(label)] if label else []))


def read_version(spark: SparkSession, root: str, version: str, schema: StructType) -> DataFrame:
    path = f"{root.rstrip('/')}/version={version}"
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The labels of all listed versions, or None for an empty store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_manifest")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema("published string").parquet(folder.toString())


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest listed version under ``root``, or None for an empty store."""
    manifest = _manifest(spark, root)
    return None if manifest is None else manifest.agg(F.max("published")).first()[0]


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return read_version(spark, root, version, schema)


def batch_label(batch_id: int) -> str:
    return f"{batch_id:012d}"


def published_batches(spark: SparkSession, root: str) -> set[str]:
    """Labels of micro-batches already published under ``root`` (one small metadata read)."""
    manifest = _manifest(spark, root)
    if manifest is None:
        return set()
    return {r["b"] for r in manifest.select(F.substring_index("published", "-", 1).alias("b")).distinct().collect()}


def publish_batch(tables: dict[str, DataFrame], root: str, batch_id: int) -> str | None:
    """Publish one micro-batch's tables as a version labelled by the batch id.

    A batch that is already listed is not written again, so a replayed
    micro-batch changes nothing twice.  Returns the version, or None when skipped.
    """
    label = batch_label(batch_id)
    spark = next(iter(tables.values())).sparkSession
    if label in published_batches(spark, root):
        return None
    return publish_tables(tables, root, f"{label}-{uuid.uuid4().hex[:8]}")
