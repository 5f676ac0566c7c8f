"""Gap-free numbering of rows without gathering a group into one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group
to one task.  When one issuer holds a large share of the ledger that task
becomes the whole job.  :func:`number_rows` computes the same numbers in
steps that all split a large group:

1. cut each group into slices by ranges of the order key, such as days of
   arrival or blocks of ids;
2. number rows within each (group, slice) and count them;
3. add, per slice, the number of rows the group has in earlier slices, from a
   table with one row per (group, slice).

A row's slice is an expression of its own values, so both uses of it agree
whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BLOCK = 1 << 20


def id_block(name: str) -> Column:
    """Blocks of about a million consecutive ids."""
    return F.floor(F.col(name) / ID_BLOCK)


def number_rows(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], name: str, slice_by: Sequence[Column]
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``partition_by`` group in ``order_by`` order.

    ``order_by`` must make the order total (end it with a unique key).
    ``slice_by`` must follow it: a row in a later slice comes later.  An empty
    ``partition_by`` numbers the whole frame.
    """
    slices = [f"_slice{i}" for i in range(len(slice_by))]
    keys = [*partition_by, *slices]
    sliced = df.withColumns(dict(zip(slices, slice_by, strict=True)))
    before = Window.partitionBy(*partition_by).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias(f"_o{k}") for k in keys], F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    same = [F.col(k).eqNullSafe(F.col(f"_o{k}")) for k in keys]
    numbered = sliced.withColumn("_place", inside).join(offsets, same)
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_place")).cast("long").alias(name))
