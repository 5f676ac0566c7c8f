"""Replaying the answers one arrival day at a time.

:func:`replay_by_waves` works out what the days make of each document in a fixed number of steps.
:func:`replay_by_day` goes through them: each UTC arrival day runs one reconcile round (as :func:`apply_updates`) with
that day's answers on the ledger the previous day left, with queues
re-evaluated and the intermediary send cap applied per day.  The loop over
days runs on the driver (days are bounded by the calendar, not by the data);
each day's ledger part is written and read back, so the lineage stays one day
long and a lost executor recomputes at most one day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tributa.operators import reconcile as rc
from tributa.operators.queues import ANSWERED_QUEUES, DEFAULT_CAP, DEFAULT_CUTOFF, QUEUES
from tributa.plans.publish import write_table
from tributa.plans.settle import arrival_day, each_step, settle, settled_rows
from tributa.sources.ledger import scan_ledger
from tributa.sources.ledger_log import overlaid
from tributa.sources.schemas import VOUCHER_COLUMNS


def changeable(vouchers: DataFrame, issuers: DataFrame) -> DataFrame:
    """Ids of vouchers an answer can still change: those in an answered queue, and every
    row sharing (issuer, path) with a pending void, which a failed void send would move."""
    scanned = scan_ledger(vouchers, issuers)
    in_queue = reduce(lambda a, b: a | b, [QUEUES[n].predicate() for n in ANSWERED_QUEUES])
    queued = scanned.filter(in_queue).select("voucher_id")
    void_paths = (
        scanned.filter(QUEUES["ose_void_send"].predicate() | QUEUES["direct_void_send"].predicate())
        .filter(F.col("xml_path").isNotNull())
        .select("issuer_id", "xml_path")
        .distinct()
    )
    on_void_paths = scanned.join(void_paths, ["issuer_id", "xml_path"], "left_semi").select("voucher_id")
    return queued.unionByName(on_void_paths).distinct()


def replay_by_day(
    vouchers: DataFrame, issuers: DataFrame, responses: DataFrame, folder: str,
    cutoff=DEFAULT_CUTOFF, cap: int = DEFAULT_CAP,
) -> tuple[DataFrame, DataFrame]:
    """(per-day report, final ledger); each day's ledger part is written under ``folder``.

    Only the rows an answer can still change take part in the daily loop; the
    rest of the ledger is carried over unchanged.  The report has one row per
    arrival day: answers, rows_changed (vouchers whose state, message, ticket
    or acknowledgement path differ from the day before) and still_pending
    (vouchers in state 1 after the day).
    """
    spark = vouchers.sparkSession
    dated = responses.withColumn("_day", arrival_day())
    answers = dated.groupBy(F.col("_day").alias("day")).agg(F.count(F.lit(1)).alias("answers"))
    days = [r["day"] for r in answers.select("day").orderBy("day").collect()]
    base = vouchers.select(*VOUCHER_COLUMNS)
    ids = write_table(changeable(base, issuers), f"{folder}/changeable")
    active = write_table(base.join(ids, "voucher_id", "left_semi"), f"{folder}/day-0000")
    fixed = base.join(ids, "voucher_id", "left_anti")
    fixed_pending = fixed.filter(F.col("status_id") == 1).count()
    stats = []
    for i, day in enumerate(days, start=1):
        scanned = scan_ledger(active, issuers)
        matched = rc.matched_answers(scanned, dated.filter(F.col("_day") == F.lit(day)), cutoff, cap)
        updated = rc.apply_updates(active, rc.all_updates(scanned, matched), change_flag="_changed")
        # Two counts per day come back to the driver, gathered while the day's ledger is written.
        counts = Observation(f"day-{i}")
        updated = updated.observe(
            counts, F.count_if("_changed").alias("rows_changed"), F.count_if(F.col("status_id") == 1).alias("still_pending")
        ).drop("_changed")
        active = write_table(updated, f"{folder}/day-{i:04d}")
        row = counts.get
        stats.append((day, row["rows_changed"], row["still_pending"] + fixed_pending))
    counts = spark.createDataFrame(stats, "day date, rows_changed long, still_pending long")
    report = answers.join(counts, "day").select("day", "answers", "rows_changed", "still_pending")
    return report, fixed.unionByName(active)


def replay_by_waves(
    vouchers: DataFrame, issuers: DataFrame, responses: DataFrame, folder: str,
    cutoff=DEFAULT_CUTOFF, cap: int = DEFAULT_CAP,
) -> tuple[DataFrame, DataFrame]:
    """The same result as :func:`replay_by_day`, in two waves however many days there are.

    The first wave finds the day that settles each sending, the second the day of each ticket's poll
    (see :mod:`tributa.plans.settle`).
    """
    base = vouchers.select(*VOUCHER_COLUMNS)
    ledger = scan_ledger(base, issuers)
    steps = write_table(settle(ledger, responses, folder, cutoff, by_day=True, cap=cap)[0], f"{folder}/steps")
    changes = each_step(ledger, steps, F.struct(*rc.MUTABLE))
    totals = changes.groupBy(F.col("at.round").alias("day")).agg(
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
        F.count_if((F.col("old.status_id") == 1) & (F.col("new.status_id") != 1)).alias("left_pending"),
    )
    pending_at_start = base.filter(F.col("status_id") == 1).count()
    left_so_far = F.sum("left_pending").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    answers = responses.groupBy(arrival_day().alias("day")).agg(F.count(F.lit(1)).alias("answers"))
    report = answers.join(totals, "day", "left").fillna(0, ["rows_changed", "left_pending"]).select(
        "day", "answers", "rows_changed", (F.lit(pending_at_start) - left_so_far).cast("long").alias("still_pending")
    )
    return report, overlaid(base, write_table(settled_rows(base, steps), f"{folder}/changes"))
