"""Batch rounds of the back office, each a single lazy plan over all issuers.

A round reads a ledger snapshot, stages its remote calls as rows, applies the
answers it has, and publishes everything it produces as one new version of
its output store: the ledger rows that it changed, the staged requests, stored
archives and reports.  The returned ledger is the one before with the published
changes in place, so a round writes in proportion to its answers.  A chain of
rounds (:func:`nightly_cycle`) shares one store, and its changes so far are one
table however many rounds there were.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.operators import reconcile as rc
from tributa.operators import requests as rq
from tributa.operators import summaries as summ
from tributa.operators import voids as vd
from tributa.operators.issuers import enrich_with_issuer
from tributa.operators.queues import DEFAULT_CAP, DEFAULT_CUTOFF
from tributa.plans.publish import write_table
from tributa.session import run_dir
from tributa.sources.artifacts import attach_documents, send_queue_rows
from tributa.sources.ledger import scan_ledger
from tributa.sources.ledger_log import overlaid
from tributa.sources.schemas import ISSUERS, VOUCHER_COLUMNS, VOUCHERS
from tributa.sources.store import publish_tables, read_version_table


@dataclass
class RoundResult:
    version: str
    ledger: DataFrame
    issuers: DataFrame
    changes: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)


def _publish(
    root: str, ledger: DataFrame, changes: DataFrame, issuers: DataFrame, extra: dict[str, DataFrame], issuers_changed: bool = False
) -> RoundResult:
    """Publish the rows that a round changed in ``ledger``, with its other tables."""
    tables = {"changes": changes.select(*VOUCHER_COLUMNS), **extra}
    if issuers_changed:
        tables["issuers"] = issuers
    version = publish_tables(tables, root)
    spark = ledger.sparkSession
    changes = read_version_table(spark, root, version, "changes", VOUCHERS)
    new_issuers = read_version_table(spark, root, version, "issuers", ISSUERS) if issuers_changed else issuers
    outputs = {
        name: spark.read.parquet(f"{root.rstrip('/')}/version={version}/{name}") for name in extra
    }
    return RoundResult(version, overlaid(ledger, changes), new_issuers, changes, outputs)


def _acks(classified: DataFrame) -> DataFrame:
    return rq.acknowledgement_artifacts(classified)


def _written(classified: DataFrame) -> DataFrame:
    """A round's classified answers, written once for all tables that the round derives from them."""
    return write_table(classified, f"{run_dir(classified.sparkSession, 'classified')}/answers")


def _send_round(
    vouchers: DataFrame, issuers: DataFrame, artifacts: DataFrame, responses: DataFrame, root: str,
    queue: str, classify, cutoff=DEFAULT_CUTOFF, cap: int = DEFAULT_CAP,
) -> RoundResult:
    ledger = scan_ledger(vouchers, issuers)
    queued = send_queue_rows(ledger, cutoff, cap).filter(F.col("queue") == queue)
    requests = rq.send_requests(queued, artifacts)
    missing = attach_documents(queued, artifacts).filter(F.col("file_state") != "ok").drop("content")
    classified = _written(classify(rc.matched_answers(ledger, responses, cutoff, cap, [queue])))
    changes = rc.changed_rows(vouchers, classified.select(*rc.UPDATE_COLUMNS))
    return _publish(root, vouchers, changes, issuers, {"requests": requests, "missing_files": missing, "acks": _acks(classified)})


def ose_send_round(vouchers, issuers, artifacts, responses, root, cutoff=DEFAULT_CUTOFF, cap=DEFAULT_CAP) -> RoundResult:
    """Send capped pending intermediary documents and apply the answers."""
    return _send_round(vouchers, issuers, artifacts, responses, root, "ose_send", rc.classify_ose_documents, cutoff, cap)


def direct_invoice_send_round(vouchers, issuers, artifacts, responses, root) -> RoundResult:
    """Send pending direct invoices and apply the authority's answers."""
    return _send_round(vouchers, issuers, artifacts, responses, root, "direct_invoices", rc.classify_direct_invoices)


def _void_send_round(vouchers, issuers, artifacts, responses, root, queue, classify) -> RoundResult:
    ledger = scan_ledger(vouchers, issuers)
    queued = send_queue_rows(ledger).filter(F.col("queue") == queue)
    requests = rq.send_requests(queued, artifacts)
    classified = _written(classify(rc.matched_answers(ledger, responses, queues=[queue])))
    updates = write_table(rc.updates_of(ledger, classified), f"{run_dir(vouchers.sparkSession, 'void_updates')}/updates")
    return _publish(root, vouchers, rc.changed_rows(vouchers, updates), issuers, {"requests": requests})


def ose_void_send_round(vouchers, issuers, artifacts, responses, root) -> RoundResult:
    """Send pending intermediary voids, one call per notice path; spread failures to the path."""
    return _void_send_round(vouchers, issuers, artifacts, responses, root, "ose_void_send", rc.classify_ose_void_sends)


def direct_void_send_round(vouchers, issuers, artifacts, responses, root) -> RoundResult:
    """Send pending direct voids, one call per notice path; spread failures to the path."""
    return _void_send_round(
        vouchers, issuers, artifacts, responses, root, "direct_void_send", rc.classify_direct_void_sends
    )


def _poll_round(vouchers, issuers, responses, root, queue, classify) -> RoundResult:
    ledger = scan_ledger(vouchers, issuers)
    requests = rq.poll_requests(ledger).filter(F.col("queue") == queue)
    classified = _written(classify(rc.matched_answers(ledger, responses, queues=[queue])))
    changes = rc.changed_rows(vouchers, classified.select(*rc.UPDATE_COLUMNS))
    return _publish(root, vouchers, changes, issuers, {"requests": requests, "acks": _acks(classified)})


def summary_poll_round(vouchers, issuers, responses, root) -> RoundResult:
    """Poll each sent summary's ticket once and settle all its receipts."""
    return _poll_round(vouchers, issuers, responses, root, "summary_poll", rc.classify_summary_polls)


def ose_void_poll_round(vouchers, issuers, responses, root) -> RoundResult:
    return _poll_round(vouchers, issuers, responses, root, "ose_void_poll", rc.classify_ose_void_polls)


def direct_void_poll_round(vouchers, issuers, responses, root) -> RoundResult:
    return _poll_round(vouchers, issuers, responses, root, "direct_void_poll", rc.classify_direct_void_polls)


def receipt_summary_round(vouchers, issuers, voucher_totals, root, run_date=None, start=summ.DEFAULT_START) -> RoundResult:
    """Group pending direct receipts into numbered daily summaries, render them, mark members summarised.

    The run date is read from the clock once, so documents and ledger agree on
    their paths also around midnight. An issuer that has summaries of that date
    continues after its highest number, others begin with ``start``.
    """
    ledger = scan_ledger(vouchers, issuers)
    run_date = run_date or vouchers.sparkSession.range(1).select(summ.lima_today()).first()[0]
    work = run_dir(vouchers.sparkSession, "summary_numbers")
    first = write_table(summ.first_numbers(vouchers, issuers, run_date, start), f"{work}/first")
    headers = summ.daily_summaries(ledger, voucher_totals, run_date, first)
    documents = summ.render_summaries(ledger, voucher_totals, enrich_with_issuer(issuers), run_date, first)
    marks = write_table(summ.mark_summarised(ledger, voucher_totals, run_date, first), f"{work}/marks")
    changes = rc.changed_rows(vouchers, marks, fields=["status_id", "xml_path"])
    members = marks.groupBy("xml_path").agg(F.count(F.lit(1)).alias("members"))
    return _publish(root, vouchers, changes, issuers, {"summaries": headers, "documents": documents, "members": members})


def repeat_summary_round(vouchers, issuers, voucher_totals, root, run_date) -> DataFrame:
    """A further summary round on ``run_date``: one row per issuer and pending day with its new number and path."""
    done = receipt_summary_round(vouchers, issuers, voucher_totals, root, run_date).outputs
    return done["summaries"].drop("receipts").join(done["members"], "xml_path", "left").select(
        "issuer_id", "issue_date", "summary_no", F.coalesce("members", F.lit(0)).cast("long").alias("receipts"),
        F.when(F.col("members") > 0, F.col("xml_path")).alias("xml_path"),
    )


def receipt_void_round(vouchers, issuers, root) -> RoundResult:
    """Number summarised receipts awaiting a void, write their notices and advance the counters.

    Notices, counters and the ledger (voided rows now point at their notice,
    message cleared) are published in one version, so a rerun on the
    published result finds nothing left to number.
    """
    ledger = scan_ledger(vouchers, issuers)
    # Numbered once; notices, counters and pointers all follow from the written numbers.
    numbered = write_table(vd.number_voids(ledger, issuers), f"{run_dir(vouchers.sparkSession, 'void_numbers')}/numbers")
    notices = vd.void_notices(numbered, issuers)
    documents = vd.render_void_notices(notices)
    new_issuers = vd.raised_counters(issuers, numbered)
    pointers = documents.select(
        "voucher_id", F.col("path").alias("xml_path"), F.lit("").alias("status_message")
    )
    changes = rc.changed_rows(vouchers, pointers, fields=["xml_path", "status_message"])
    return _publish(
        root, vouchers, changes, new_issuers, {"notices": notices, "documents": documents.select("ruc", "kind", "path", "content")},
        issuers_changed=True,
    )


SCHEDULE = [
    "ose_send",
    "direct_invoice_send",
    "summary_poll",
    "receipt_void",
    "ose_void_send",
    "direct_void_send",
    "ose_void_poll",
    "direct_void_poll",
    "receipt_summary",
]


INTERMEDIARY = ["ose_send", "ose_void_send", "ose_void_poll"]
"""Rounds of issuers that send through the intermediary; all others are for issuers that send directly."""


def nightly_cycle(
    vouchers, issuers, voucher_totals, artifacts, responses, root, run_date=None, schedule: Sequence[str] = SCHEDULE
) -> list[tuple[str, RoundResult]]:
    """All rounds in schedule order, each on the ledger the previous round published, in one store.

    Answers are matched against whichever queue the ledger places a voucher in
    at that round; summaries are built last, as at the end of the day.

    An issuer sends either directly or through the intermediary, and a round changes documents of one
    kind of issuer only. So the rounds of both kinds run side by side, each kind in schedule order.
    """

    def run(names: list[str]) -> list[tuple[RoundResult, DataFrame]]:
        """Each round's result, and one row for each voucher that these rounds have changed up to then."""
        ledger, books, files, done = vouchers, issuers, artifacts, []
        for name in names:
            if name == "ose_send":
                r = ose_send_round(ledger, books, files, responses, root)
            elif name == "direct_invoice_send":
                r = direct_invoice_send_round(ledger, books, files, responses, root)
            elif name == "summary_poll":
                r = summary_poll_round(ledger, books, responses, root)
            elif name == "receipt_void":
                r = receipt_void_round(ledger, books, root)
                files = files.unionByName(r.outputs["documents"].select(*files.columns))
            elif name == "ose_void_send":
                r = ose_void_send_round(ledger, books, files, responses, root)
            elif name == "direct_void_send":
                r = direct_void_send_round(ledger, books, files, responses, root)
            elif name == "ose_void_poll":
                r = ose_void_poll_round(ledger, books, responses, root)
            elif name == "direct_void_poll":
                r = direct_void_poll_round(ledger, books, responses, root)
            else:
                r = receipt_summary_round(ledger, books, voucher_totals, root, run_date)
            changes = r.changes
            if done:
                changes = write_table(overlaid(done[-1][1], changes), f"{run_dir(vouchers.sparkSession, 'night')}/changes")
            done.append((r, changes))
            ledger, books = overlaid(vouchers, changes), r.issuers
        return done

    kinds = [[n for n in schedule if n in INTERMEDIARY], [n for n in schedule if n not in INTERMEDIARY]]
    with ThreadPoolExecutor(2) as pool:
        done = [dict(zip(names, found)) for names, found in zip(kinds, pool.map(run, kinds))]
    results, changed = [], {}
    for name in schedule:
        kind = int(name not in INTERMEDIARY)
        r, changed[kind] = done[kind][name]
        r.ledger = overlaid(vouchers, reduce(DataFrame.unionByName, changed.values()))
        issuers = r.issuers = r.issuers if kind else issuers
        results.append((name, r))
    return results


AUDITED = [
    "ose_send",
    "direct_invoice_send",
    "receipt_summary",
    "summary_poll",
    "receipt_void",
    "ose_void_send",
    "direct_void_send",
    "ose_void_poll",
    "direct_void_poll",
]


def ledger_snapshot_history(vouchers, issuers, voucher_totals, artifacts, responses, root) -> DataFrame:
    """Documents in each state, for the stored ledger (version 0) and the version each round publishes."""
    results = nightly_cycle(vouchers, issuers, voucher_totals, artifacts, responses, root, schedule=AUDITED)
    versions = [(None, vouchers), *((f"{name}_round", r.ledger) for name, r in results)]
    counts = [
        ledger.groupBy("status_id", "status_message").agg(F.count(F.lit(1)).alias("documents"))
        .select(F.lit(i).alias("version"), F.lit(name).cast("string").alias("round"), "status_id", "status_message", "documents")
        for i, (name, ledger) in enumerate(versions)
    ]
    return reduce(DataFrame.unionByName, counts)
