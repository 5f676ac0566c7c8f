"""A coarse filter by key, applied before a join would shuffle wide rows.

Joining a few requested keys to a large table of files or archives moves every file across the network
once the keys outgrow a broadcast. ``only_asked_for`` first drops the rows whose key nobody asks for: the
keys are hashed to the bits of a set of fixed size, which is broadcast whatever their number. Rows
whose bit is set by another key pass too, so the join itself must follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
"""Bits of the set: at most BITS / 64 rows, 8 MB. Four million keys let about one other row in nine pass."""


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def only_asked_for(rows: DataFrame, key: str, asked: DataFrame) -> DataFrame:
    """The rows whose ``key`` may occur in ``asked``, a frame with a column of that name and type."""
    bit = asked.filter(F.col(key).isNotNull()).select(_bit(key).alias("bit"))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    words = bit.groupBy(F.floor(F.col("bit") / 64).alias("_word")).agg(F.bit_or(mask).alias("_mask"))
    keyed = rows.withColumn("_word", F.floor(_bit(key) / 64)).join(F.broadcast(words), "_word")
    return keyed.filter(F.getbit("_mask", (_bit(key) % 64).cast("int")) == 1).select(*rows.columns)
