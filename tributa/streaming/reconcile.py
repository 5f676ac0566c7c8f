"""Applying answers to the ledger as they arrive, one by one in arrival order.

An answer can only change vouchers that share one (issuer, xml_path) group with
the voucher it names: a send changes its voucher and, when a void send
fails, every row on its path; a poll changes the vouchers holding its ticket,
each on its own.  What all answers make of a voucher is worked out at once
(see :mod:`tributa.plans.settle`), with the result of taking them in order of
(received_at, response_id).

Answers may come late, in a later micro-batch than newer ones.  So a
micro-batch settles the groups it touches from the starting ledger, with all
their answers so far, and the result doesn't depend on how the answers were
split into batches.

Each micro-batch publishes its answers and the rows it touched as one version
labelled by the batch id, so a replayed batch is skipped and a restart resumes
from the published changes; the ledger is the starting ledger with each
voucher's latest change applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.functions.text import element_text
from tributa.operators.queues import DEFAULT_CUTOFF
from tributa.plans.publish import write_table
from tributa.plans.settle import settle, settled_rows
from tributa.session import run_dir
from tributa.sources.ledger import scan_ledger
from tributa.sources.ledger_log import current_ledger
from tributa.sources.schemas import RESPONSES
from tributa.sources.store import batch_label, publish_batch, read_all_versions

def group_key() -> Column:
    """The (issuer, path) group of a ledger row; a row without a path is its own group."""
    return F.when(
        F.col("xml_path").isNotNull(), F.concat(F.col("issuer_id").cast("string"), F.lit("|"), F.col("xml_path"))
    ).otherwise(F.concat(F.lit("#"), F.col("voucher_id").cast("string")))


def _touched(ledger: DataFrame, responses: DataFrame, new: DataFrame) -> DataFrame:
    """The groups that the ``new`` ones of the responses can change; a polled ticket may come from any void-send answer."""
    keyed = ledger.select("voucher_id", "issuer_id", "ticket", group_key().alias("gkey"))
    groups = keyed.select("voucher_id", "gkey", F.col("issuer_id").alias("_issuer"))
    named = new.filter(F.col("operation").isin("sendBill", "sendSummary")).join(groups, "voucher_id").select("gkey")
    handed = (
        responses.filter(F.col("operation") == "sendSummary").join(groups, "voucher_id")
        .select(F.col("_issuer").alias("issuer_id"), F.explode(F.array("ticket", element_text(F.col("body"), "ticket"))).alias("ticket"), "gkey")
    )
    polled = new.filter(F.col("operation") == "getStatus").select("issuer_id", "ticket").distinct()
    holders = keyed.select("issuer_id", "ticket", "gkey").unionByName(handed)
    return named.unionByName(holders.join(polled, ["issuer_id", "ticket"]).select("gkey")).distinct()


def reconcile_changes(
    vouchers: DataFrame, issuers: DataFrame, responses: DataFrame, cutoff=DEFAULT_CUTOFF, folder: str | None = None,
    new: DataFrame | None = None,
) -> DataFrame:
    """The rows that ``responses`` change, after applying them one by one.

    With ``new``, some of the responses, all rows of the groups that these touch, as a late answer can
    undo what others did. Matched answers are written under ``folder`` (a fresh run folder by default).
    """
    folder = folder or run_dir(vouchers.sparkSession, "reconcile")
    ledger = scan_ledger(vouchers, issuers)
    if new is not None:
        touched = _touched(ledger, responses, new)
        ledger = write_table(ledger.withColumn("gkey", group_key()).join(touched, "gkey", "left_semi").drop("gkey"), f"{folder}/touched")
    steps = settle(ledger, responses, folder, cutoff)[0]
    if new is not None:
        return settled_rows(ledger, steps, "left")
    return settled_rows(vouchers, write_table(steps, f"{folder}/steps"))


def reconcile_batch(vouchers: DataFrame, issuers: DataFrame, responses: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The whole ledger after applying ``responses`` one by one."""
    changed = reconcile_changes(vouchers, issuers, responses, cutoff)
    return vouchers.join(changed.select("voucher_id"), "voucher_id", "left_anti").unionByName(changed)


def run_stream_reconcile(
    spark: SparkSession, source: str, vouchers: DataFrame, issuers: DataFrame, root: str, checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Drain the answer stream at ``source``; returns the ledger after all published batches."""
    reader = spark.readStream.schema(RESPONSES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = write_table(batch, f"{run_dir(spark, 'answers')}/batch")
        earlier = read_all_versions(spark, root, "answers", RESPONSES, "_version")
        earlier = earlier.filter(~F.col("_version").startswith(batch_label(batch_id))).drop("_version")
        late = {"responses": batch.unionByName(earlier), "new": batch} if earlier.take(1) else {"responses": batch}
        publish_batch({"answers": batch, "changes": reconcile_changes(vouchers, issuers, **late)}, root, batch_id)

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(availableNow=True).start()
    query.awaitTermination()
    return current_ledger(spark, vouchers, root)
