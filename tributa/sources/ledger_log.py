"""A ledger kept as a base and the changes since.

Every version of a ledger store holds only the rows that it changed or added, as its table ``changes``.
The ledger at a version is the base with each voucher's latest change up to then in place of its
stored row, so writing costs what changed and reading one more pass over the changes. ``compact``
writes the ledger of the newest version as a new base; earlier versions stay as they are, and readers
take the newest base that is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.sources.schemas import VOUCHER_COLUMNS, VOUCHERS
from tributa.sources.store import latest_version, publish, read_all_versions, read_version

DUE = 0.2
"""The share of the ledger's rows that changes may reach before they are merged into a new base."""


def overlaid(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The ledger with the rows of ``changes`` (one per voucher) in place of its own; new vouchers are added.

    Filters on the result reach both scans.
    """
    kept = ledger.select(*VOUCHER_COLUMNS).join(changes.select("voucher_id"), "voucher_id", "left_anti")
    return kept.select(*VOUCHER_COLUMNS).unionByName(changes.select(*VOUCHER_COLUMNS))


def latest_changes(spark: SparkSession, root: str, after: str = "", upto: str | None = None) -> DataFrame:
    """Each changed voucher's row as the newest version that changed it left it, of the versions in (after, upto]."""
    changes = read_all_versions(spark, root, "changes", VOUCHERS, "_version").filter(F.col("_version") > after)
    if upto is not None:
        changes = changes.filter(F.col("_version") <= upto)
    latest = changes.groupBy("voucher_id").agg(F.max_by(F.struct(*VOUCHER_COLUMNS), "_version").alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in VOUCHER_COLUMNS])


def _base(spark: SparkSession, root: str, start: DataFrame) -> tuple[DataFrame, str]:
    """The newest base and the version that it covers; ``start`` while there is none."""
    label = latest_version(spark, f"{root.rstrip('/')}/base")
    if label is None:
        return start, ""
    return read_version(spark, f"{root.rstrip('/')}/base", label, VOUCHERS), label.rpartition("_")[0]


def current_ledger(spark: SparkSession, start: DataFrame, root: str, upto: str | None = None) -> DataFrame:
    """The ledger of the newest version under ``root``, or of version ``upto``, which no base may have passed yet.

    ``start`` is the ledger before the first version.
    """
    return overlaid(*base_and_changes(spark, start, root, upto))


def base_and_changes(spark: SparkSession, start: DataFrame, root: str, upto: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The two parts of :func:`current_ledger`, for readers that write the merged changes before they read them often."""
    base, covered = _base(spark, root, start)
    return base, latest_changes(spark, root, covered, upto)


def compact(spark: SparkSession, start: DataFrame, root: str) -> str | None:
    """Write the ledger of the newest version as a new base; returns that version, None for an empty store.

    Versions published meanwhile stay changes on top of the new base. A run that stops midway leaves
    the earlier base in use.
    """
    newest = latest_version(spark, root)
    if newest is not None:
        publish(current_ledger(spark, start, root, newest), f"{root.rstrip('/')}/base", f"{newest}_{uuid.uuid4().hex[:8]}")
    return newest


def compact_if_due(spark: SparkSession, start: DataFrame, root: str, share: float = DUE) -> bool:
    """Compact once the changes since the last base have more than ``share`` of its rows."""
    base, covered = _base(spark, root, start)
    changes = read_all_versions(spark, root, "changes", VOUCHERS, "_version").filter(F.col("_version") > covered)
    due = changes.count() > share * base.count()
    if due:
        compact(spark, start, root)
    return due
