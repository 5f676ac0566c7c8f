"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tributa import jobs
from tributa.functions.text import strip_space
from tributa.operators.reports import NO_CUSTOMER


def test_distinct_customer_estimates_within_five_percent(spark):
    base = data_dir("sf0.1")
    got = jobs.approx_distinct_customers(spark, base)
    vouchers = spark.read.parquet(f"{base}/vouchers.parquet")
    customer = strip_space(F.col("customer_id"))
    exact = vouchers.groupBy("issuer_id", F.trunc("issued_at", "month").alias("month")).agg(
        F.count_distinct(F.when(~customer.isin(*NO_CUSTOMER), customer)).alias("exact")
    )
    joined = got.join(exact, ["issuer_id", "month"])
    assert joined.count() == got.count() == exact.count()
    bad = joined.filter(F.abs(F.col("customers_estimate") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0


def test_delay_quantiles_within_one_percent_of_rank(spark):
    base = data_dir("sf0.1")
    got = {(r.operation, r.channel_id): r for r in jobs.response_delay_quantiles(spark, base).collect()}
    vouchers = spark.read.parquet(f"{base}/vouchers.parquet")
    issuers = spark.read.parquet(f"{base}/issuers.parquet").select("issuer_id", "channel_id")
    responses = spark.read.parquet(f"{base}/responses.parquet")
    issued = vouchers.join(issuers, "issuer_id").select("voucher_id", "channel_id", "issued_at")
    delay = F.timestamp_diff(
        "MICROSECOND",
        F.convert_timezone(F.lit("America/Lima"), F.lit("UTC"), F.col("issued_at")),
        F.convert_timezone(None, F.lit("UTC"), F.col("received_at")),
    ) / F.lit(1_000_000.0)
    rows = responses.join(issued, "voucher_id").select("operation", "channel_id", delay.alias("d"))
    w = Window.partitionBy("operation", "channel_id")
    ranked = rows.withColumn("n", F.count("*").over(w)).withColumn("r", F.row_number().over(w.orderBy("d")))
    for (op, ch), r in got.items():
        group = ranked.filter((F.col("operation") == op) & (F.col("channel_id") == ch))
        n = r.answers
        assert group.count() == n
        for q, value in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            ranks = group.filter(F.col("d") == value).agg(F.min("r"), F.max("r")).first()
            target = q * n
            assert ranks[0] is not None
            assert ranks[0] - 0.01 * n - 1 <= target <= ranks[1] + 0.01 * n + 1
