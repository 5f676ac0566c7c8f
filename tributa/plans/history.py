"""What happened to each document as the answers arrived, one by one.

The changes that the answers make, each the work of one answer, are a log from which histories and
day-by-day backlogs are read, without going through the ledger again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributa.functions.keyset import only_asked_for
from tributa.operators.queues import DEFAULT_CUTOFF, QUEUES, issuers_with_work, queue_names
from tributa.operators.reconcile import MUTABLE
from tributa.plans.publish import write_table
from tributa.plans.settle import arrival_day, each_step, settle, settled_rows
from tributa.sources.ledger import scan_ledger

STATE = ["status_id", "status_message"]


def change_log(vouchers: DataFrame, issuers: DataFrame, responses: DataFrame, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One row per voucher and answer that changed its state or queues: both before and after, and the answer.

    ``step`` gives the order of a voucher's rows.
    """
    ledger = scan_ledger(vouchers, issuers)
    side = F.struct(*STATE, queue_names(list(QUEUES)).alias("queues"))
    steps = each_step(ledger, settle(ledger, responses, folder, cutoff)[0], side)
    return write_table(steps.filter(~F.col("old").eqNullSafe(F.col("new"))), f"{folder}/log")


def document_history(vouchers: DataFrame, log: DataFrame) -> DataFrame:
    """Every state of every document, from the stored one (step 0) on, and the answer that brought it.

    ``collateral`` marks documents that a failed void of another one put in error. Only changed
    documents are sorted; the ledger is joined once, to the first change of each.
    """
    order = Window.partitionBy("voucher_id").orderBy("step")
    by_void = (F.col("operation") == "sendSummary") & (F.col("new.status_id") == 4) & ~F.col("old.status_id").eqNullSafe(5)
    changed = log.filter(~F.struct("old.status_id", "old.status_message").eqNullSafe(F.struct("new.status_id", "new.status_message")))
    later = changed.select(
        "voucher_id", "issuer_id", F.row_number().over(order).alias("step"), "new.status_id", "new.status_message",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to"), "response_id",
        by_void.alias("collateral"),
    )
    ends = changed.groupBy("voucher_id").agg(F.min_by("received_at", "step").alias("valid_to"))
    stored = vouchers.join(ends, "voucher_id", "left").select(
        "voucher_id", "issuer_id", F.lit(0).alias("step"), *STATE, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to",
        F.lit(None).cast("long").alias("response_id"), F.lit(False).alias("collateral"),
    )
    return stored.unionByName(later)


def backlog_by_day(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """How many documents entered, left and still wait in each issuer's queues, for each day on which any moved.

    Kept from the changes alone: the stored ledger is counted once, and each day adds and subtracts.
    """
    daily = log.groupBy("voucher_id", "issuer_id", arrival_day().alias("day")).agg(
        F.min_by("old.queues", "step").alias("old"), F.max_by("new.queues", "step").alias("new")
    )
    moves = lambda a, b, by: F.transform(F.array_except(a, b), lambda q: F.struct(q.alias("queue"), F.lit(by).alias("by")))
    moved = (
        daily.select("day", "issuer_id", F.explode(F.concat(moves("new", "old", 1), moves("old", "new", -1))).alias("move"))
        .groupBy("day", "move.queue", "issuer_id")
        .agg(F.count_if(F.col("move.by") == 1).alias("entered"), F.count_if(F.col("move.by") == -1).alias("left_queue"))
    )
    stored = issuers_with_work(ledger).select("queue", "issuer_id", "pending")
    so_far = F.sum(F.col("entered") - F.col("left_queue")).over(Window.partitionBy("queue", "issuer_id").orderBy("day"))
    return moved.withColumn("change", so_far).join(stored, ["queue", "issuer_id"], "left").select(
        "day", "queue", "issuer_id", "entered", "left_queue", (F.coalesce("pending", F.lit(0)) + F.col("change")).alias("waiting")
    )


def retry_failed(
    vouchers: DataFrame, issuers: DataFrame, responses: DataFrame, folder: str, cutoff=DEFAULT_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """(documents with failed tries, changed ledger rows) when a failure leaves a document in its queue.

    A later answer can so still settle it. Documents already stored in error stay there.
    """
    steps, tries = settle(scan_ledger(vouchers, issuers), responses, folder, cutoff, keep_failed=True)
    steps = write_table(steps, f"{folder}/steps")
    last = F.max(F.struct("received_at", "response_id", "new.status_message"))
    failed = write_table(tries.groupBy("voucher_id").agg(F.count(F.lit(1)).alias("failed_tries"), last.alias("last")), f"{folder}/failed")
    after = settled_rows(only_asked_for(vouchers, "voucher_id", failed).join(failed, "voucher_id", "left_semi"), steps, "left")
    report = failed.join(after, "voucher_id").select(
        "issuer_id", "voucher_id", "failed_tries", F.col("last.received_at").alias("last_failed_at"),
        F.col("last.status_message").alias("last_error"), *MUTABLE,
    )
    return report, settled_rows(vouchers, steps)
