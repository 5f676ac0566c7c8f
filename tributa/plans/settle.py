"""What a series of answers makes of each document, without going through them one at a time.

Answers are taken in rounds: one answer each, or all of one day at once, of which the latest counts.
An answer changes a document only while it waits for one, so a document has few changes, however many
answers there are:

* pending documents and voids are settled by the first round with an answer to their sending;
* documents that wait for a ticket, as stored or since their sending, by the first later poll of it;
* the first failed void on a path puts every row there in error, where no further answer reaches it.

Each of these is one join. The few changes of a document are then put in order: those after the failed
void of its path don't happen.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.functions.keyset import only_asked_for
from tributa.operators import reconcile as rc
from tributa.operators.queues import DEFAULT_CUTOFF, QUEUES
from tributa.plans.publish import write_table
from tributa.sources.schemas import VOUCHER_COLUMNS

SENDS = {"ose_send": "sendBill", "direct_invoices": "sendBill", "ose_void_send": "sendSummary", "direct_void_send": "sendSummary"}
POLLS = ["summary_poll", "ose_void_poll", "direct_void_poll"]
KEPT = ["voucher_id", "issuer_id", "ruc", "channel_id", "doc_type", "xml_path", *rc.MUTABLE]
ANSWER = ["at", "received_at", "response_id", "operation"]


def arrival_day() -> Column:
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("received_at")))


def _send_queue(cutoff) -> Column:
    """The send queue that a ledger row is in; without a cap."""
    recent = F.col("issued_at") >= F.lit(cutoff).cast("timestamp_ntz")
    fits = {name: QUEUES[name].predicate() & (recent if name == "ose_send" else F.lit(True)) for name in SENDS}
    return F.coalesce(*[F.when(p, name) for name, p in fits.items()])


def _answers(responses: DataFrame, by_day: bool) -> DataFrame:
    """Answers in short form. ``at`` is their round and their place in it; the lowest place counts."""
    arrival = F.struct("received_at", "response_id")
    latest_first = F.struct(-F.unix_micros("received_at"), -F.col("response_id"))
    at = F.struct((arrival_day() if by_day else arrival).alias("round"), (latest_first if by_day else F.lit(0)).alias("place"))
    return responses.select("voucher_id", "issuer_id", "ticket", at.alias("at"), *ANSWER[1:], rc.short_answer().alias("said"))


def _tried(matched: DataFrame, keep_failed: bool) -> DataFrame:
    """Each waiting document's answers up to the one that settles it, which is marked ``settles``."""
    counts = F.col("new.status_id") != 4 if keep_failed else F.lit(True)
    first = F.min(F.when(counts, F.col("at"))).over(Window.partitionBy("voucher_id"))
    rows = rc.judged(matched).withColumn("_first", first).filter(F.col("_first").isNull() | (F.col("at") <= F.col("_first")))
    return rows.withColumn("settles", F.coalesce(F.col("at") == F.col("_first"), F.lit(False))).drop("_first")


def _days_sent(batches: Iterator[pd.DataFrame], cap: int) -> Iterator[pd.DataFrame]:
    """The day on which each document's answer counts, given each issuer's documents in the order of their ids.

    ``free`` holds, for each of the issuer's places in the queue, the day on which its last document left.
    """
    issuer, free = None, []
    for batch in batches:
        sent = []
        for row in batch.itertuples(index=False):
            if row.issuer_id != issuer:
                issuer, free = row.issuer_id, [-math.inf] * cap
            day = min((d for d in row.days if d > free[0]), default=math.inf)
            if day < math.inf:
                sent.append((row.voucher_id, int(day)))
            heapq.heappushpop(free, min(day, math.inf if pd.isna(row.failed) else row.failed))
        yield pd.DataFrame(sent, columns=["voucher_id", "day"], dtype="int64")


def _within_cap(bills: DataFrame, waiting: DataFrame, failed: DataFrame, cap: int) -> DataFrame:
    """Answers to sendings, less those to intermediary documents that weren't among their issuer's ``cap`` lowest ids that day.

    Only issuers with more than ``cap`` pending documents are looked at, and of their documents those
    that leave the queue some day, and the first ``cap`` that never do.
    """
    pending = waiting.filter(F.col("queue") == "ose_send").select("voucher_id", "issuer_id")
    capped = pending.groupBy("issuer_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > cap).select("issuer_id")
    number = lambda day: F.unix_date(day).cast("long")
    answered = bills.groupBy("voucher_id").agg(F.collect_set(number(F.col("at.round"))).alias("days"))
    rows = (
        pending.join(capped, "issuer_id", "left_semi").join(answered, "voucher_id", "left")
        .join(failed.select("voucher_id", number(F.col("at.round")).alias("failed")), "voucher_id", "left")
    )
    stays = F.col("days").isNull() & F.col("failed").isNull()
    rank = F.row_number().over(Window.partitionBy("issuer_id").orderBy("voucher_id"))
    staying = rows.filter(stays).withColumn("_rank", rank).filter(F.col("_rank") <= cap).drop("_rank")
    ordered = (
        rows.filter(~stays).unionByName(staying).withColumn("days", F.coalesce("days", F.array().cast("array<bigint>")))
        .repartition("issuer_id").sortWithinPartitions("issuer_id", "voucher_id")
    )
    sent = ordered.mapInPandas(lambda batches: _days_sent(batches, cap), "voucher_id long, day long")
    free = bills.join(capped, "issuer_id", "left_anti")
    return free.unionByName(bills.withColumn("day", number(F.col("at.round"))).join(sent, ["voucher_id", "day"], "left_semi").select(bills.columns))


def settle(
    ledger: DataFrame, responses: DataFrame, folder: str, cutoff=DEFAULT_CUTOFF, by_day: bool = False,
    cap: int | None = None, keep_failed: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(changes of each document, failed tries) when the answers reach a scanned ledger.

    ``steps`` has a voucher's ledger updates in order. ``cap`` limits each issuer's intermediary documents
    in a day's round. With ``keep_failed``, answers that would put documents in error leave them
    in their queue and are returned as tries. Matched answers are written under ``folder``.
    """
    answers = _answers(responses, by_day)
    waiting = ledger.withColumn("queue", _send_queue(cutoff)).filter(F.col("queue").isNotNull()).select(*KEPT, "queue")
    asked = reduce(lambda c, q: c.when(F.col("queue") == q, SENDS[q]), SENDS, F)
    matched = waiting.join(answers.drop("issuer_id", "ticket").filter(F.col("voucher_id").isNotNull()), "voucher_id").filter(F.col("operation") == asked)
    voids = write_table(_tried(matched.filter(F.col("operation") == "sendSummary"), keep_failed), f"{folder}/void-sends")

    whole_path = (F.col("new.scope") == "path") & F.col("xml_path").isNotNull()
    cause = F.struct("at", "new.status_message", *ANSWER[1:])
    causes = voids.filter("settles").filter(whole_path).groupBy("issuer_id", "xml_path").agg(F.min(cause).alias("_cause"))
    paths = ledger.select("voucher_id", "issuer_id", "xml_path")
    failed = only_asked_for(paths, "xml_path", causes).join(causes, ["issuer_id", "xml_path"]).select("voucher_id", "_cause.*")
    failed = write_table(failed, f"{folder}/failed-paths")

    bills = matched.filter(F.col("operation") == "sendBill")
    if cap is not None:
        bills = _within_cap(bills, waiting, failed, cap)
    bills = write_table(_tried(bills, keep_failed), f"{folder}/sends")

    sent = voids.unionByName(bills)
    now = {c: F.coalesce(f"new.{c}", c) for c in rc.MUTABLE}
    moved = sent.filter("settles").select(*[now.get(c, F.col(c)).alias(c) for c in KEPT], F.col("at.round").alias("since"))
    holding = F.coalesce(*[F.when(QUEUES[name].predicate(), name) for name in POLLS])
    holders = ledger.select(*KEPT, F.lit(None).cast(moved.schema["since"].dataType).alias("since")).unionByName(moved)
    holders = holders.withColumn("queue", holding).filter(F.col("queue").isNotNull())
    polls = answers.drop("voucher_id").filter(F.col("operation") == "getStatus")
    polled = holders.join(polls, ["issuer_id", "ticket"]).filter(F.col("since").isNull() | (F.col("at.round") > F.col("since")))
    polled = write_table(_tried(polled.drop("since"), keep_failed), f"{folder}/polls")

    tried = sent.unionByName(polled)
    own = tried.filter("settles").filter(~whole_path).select("voucher_id", *ANSWER, F.lit(False).alias("by_path"), "new.*").drop("scope")
    error = {"status_id": F.lit(4), "ticket": F.lit(None).cast("string"), "cdr_path": F.lit(None).cast("string"), "by_path": F.lit(True)}
    events = own.unionByName(failed.withColumns(error))
    each = F.sort_array(F.collect_list(F.struct(*[c for c in own.columns if c != "voucher_id"])))
    return events.groupBy("voucher_id").agg(each.alias("steps")).withColumn("steps", _happened(F.col("steps"))), tried.filter("not settles")


def _happened(steps: Column) -> Column:
    """A document's changes without those after its path's failed void; a later answer of the same round overrules the failure."""
    path = F.get(F.filter(steps, lambda s: s["by_path"]), F.lit(0))
    same = lambda s: ~s["by_path"] & (s["at"]["round"] == path["at"]["round"])
    overruled = F.exists(steps, lambda s: same(s) & (s["at"]["place"] < path["at"]["place"]))
    return (
        F.when(path.isNull(), steps)
        .when(overruled, F.filter(steps, lambda s: ~s["by_path"]))
        .otherwise(F.filter(steps, lambda s: s["by_path"] | (s["at"]["round"] < path["at"]["round"])))
    )


def _after(n: Column) -> dict[str, Column]:
    """The changeable columns after a row's first ``n`` steps."""
    done = F.slice("steps", F.lit(1), n)
    last = lambda c: F.try_element_at(F.filter(F.transform(done, lambda s: s[c]), lambda x: x.isNotNull()), F.lit(-1))
    return {c: F.coalesce(last(c), F.col(f"stored.{c}")) for c in rc.MUTABLE}


def settled_rows(vouchers: DataFrame, steps: DataFrame, how: str = "inner") -> DataFrame:
    """The vouchers that have steps (with ``left``, all) as their last step leaves them.

    Those without steps are dropped before the join, so ``steps`` is read twice and should be a written table.
    """
    steps_or_none = {"steps": F.coalesce("steps", F.array()), "stored": F.struct(*rc.MUTABLE)}
    if how == "inner":
        vouchers = only_asked_for(vouchers, "voucher_id", steps)
    joined = vouchers.join(steps, "voucher_id", how).withColumns(steps_or_none)
    new = _after(F.size("steps"))
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in VOUCHER_COLUMNS])


def each_step(ledger: DataFrame, steps: DataFrame, side: Column) -> DataFrame:
    """One row per voucher and step: ``side`` of the ledger row before and after it, and the answer behind it."""
    asked = only_asked_for(ledger.select(*KEPT), "voucher_id", steps)  # reads no more of the steps than their ids
    rows = asked.join(steps, "voucher_id").withColumn("stored", F.struct(*rc.MUTABLE))
    rows = rows.select("*", F.posexplode("steps").alias("_before", "_answer"))
    rows = rows.withColumns(_after(F.col("_before"))).withColumn("old", side)
    rows = rows.withColumns(_after(F.col("_before") + 1)).withColumn("new", side)
    return rows.select("voucher_id", "issuer_id", "old", "new", *[f"_answer.{c}" for c in ANSWER], (F.col("_before") + 1).alias("step"))
