"""Reading the ledger tables from a SQL database over JDBC.

The read is split into ``num_partitions`` ranges of a numeric key column
(the table's id), so each executor reads one range in parallel; the result
is cast to the declared schema so the jobs see the same types as from
Parquet.  Credentials go in ``properties`` and never into a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.sources.schemas import TABLES


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    source_table: str,
    key_column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    column_map: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``source_table`` as the input table ``name`` (e.g. 'vouchers').

    ``column_map`` maps our column names to the source's where they differ;
    missing source columns must be mapped, and extra ones are dropped.
    """
    schema = TABLES[name]
    raw = spark.read.jdbc(
        url,
        source_table,
        column=key_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    mapping = column_map or {}
    return raw.select(*[F.col(mapping.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
