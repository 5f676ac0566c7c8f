"""The ledger scan: vouchers with their issuer's tax id and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tributa.sources.schemas import VOUCHER_COLUMNS

SCAN_COLUMNS = ["voucher_id", "issuer_id", "ruc", "channel_id"] + [
    c for c in VOUCHER_COLUMNS if c not in ("voucher_id", "issuer_id")
]


def issuer_keys(issuers: DataFrame) -> DataFrame:
    """The issuer columns every queue needs.  Small (one row per issuer); Spark
    broadcasts it when its size is under ``spark.sql.autoBroadcastJoinThreshold``
    and falls back to a shuffled join otherwise."""
    return issuers.select("issuer_id", "ruc", "channel_id")


def scan_ledger(vouchers: DataFrame, issuers: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Vouchers of known issuers, values unchanged, plus ``ruc`` and ``channel_id``.

    With ``observation`` the scan also counts vouchers whose issuer is unknown
    (metric ``unknown_issuer_vouchers``), in the same pass.
    """
    joined = vouchers.join(issuer_keys(issuers).withColumn("_known", F.lit(True)), "issuer_id", "left")
    if observation is not None:
        joined = joined.observe(
            observation, F.count_if(F.col("_known").isNull()).alias("unknown_issuer_vouchers")
        )
    return joined.filter(F.col("_known")).select(*SCAN_COLUMNS)
