"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, and returns the job's result as a DataFrame (lazy unless the job
must publish files first)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.operators import intake as it
from tributa.operators import issuers as iss
from tributa.operators import queues as q
from tributa.operators import reconcile as rc
from tributa.operators import reports as rep
from tributa.operators import requests as rq
from tributa.operators import summaries as summ
from tributa.operators import voids as vd
from tributa.operators.messages import hidden_by_spelling
from tributa.plans import intake as intake_plan
from tributa.plans import history, operate, rounds
from tributa.plans.publish import write_table
from tributa.session import run_dir
from tributa.sources import artifacts as art
from tributa.sources.ledger import scan_ledger as _scan
from tributa.sources.tables import load
from tributa.sources.tables import table_path
from tributa.streaming import activity as st_activity
from tributa.streaming import intake as st_intake

def _ledger(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return _scan(t.vouchers, t.issuers)


# Ledger scan and work queues -------------------------------------------------


def scan_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The ledger scan; the number of vouchers with an unknown issuer is observed in the same pass
    (``unknown_issuer_vouchers`` of the returned frame's ``observation`` once an action ran)."""
    from pyspark.sql import Observation

    t = load(spark, base)
    observation = Observation("ledger_scan")
    df = _scan(t.vouchers, t.issuers, observation)
    df.observation = observation
    return df


def queue_ose_send(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_ose_send(_ledger(spark, base))


def queue_direct_invoices(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_direct_invoices(_ledger(spark, base))


def queue_direct_receipts(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_direct_receipts(_ledger(spark, base))


def queue_summary_poll(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_summary_poll(_ledger(spark, base))


def queue_receipt_voids(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_receipt_voids(_ledger(spark, base))


def queue_ose_void_send(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_ose_void_send(_ledger(spark, base))


def queue_direct_void_send(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_direct_void_send(_ledger(spark, base))


def queue_ose_void_poll(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_ose_void_poll(_ledger(spark, base))


def queue_direct_void_poll(spark: SparkSession, base: str) -> DataFrame:
    return q.queue_direct_void_poll(_ledger(spark, base))


def issuers_with_work(spark: SparkSession, base: str) -> DataFrame:
    return q.issuers_with_work(_ledger(spark, base))


def cap_per_issuer(spark: SparkSession, base: str) -> DataFrame:
    return q.cap_per_issuer(_ledger(spark, base))


def dispatch_order(spark: SparkSession, base: str) -> DataFrame:
    ledger = _ledger(spark, base)
    return q.dispatch_order(ledger, summ.pending_days(ledger))


# Daily summaries ---------------------------------------------------------------


def pending_days(spark: SparkSession, base: str) -> DataFrame:
    return summ.pending_days(_ledger(spark, base))


def number_summaries(spark: SparkSession, base: str) -> DataFrame:
    return summ.number_summaries(summ.pending_days(_ledger(spark, base)))


def summary_lines(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return summ.summary_lines(q.queue_direct_receipts(_scan(t.vouchers, t.issuers)), t.voucher_totals)


def daily_summaries(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return summ.daily_summaries(_scan(t.vouchers, t.issuers), t.voucher_totals)


def mark_summarised(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return summ.mark_summarised(_scan(t.vouchers, t.issuers), t.voucher_totals)


def receipts_without_totals(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return summ.receipts_without_totals(_scan(t.vouchers, t.issuers), t.voucher_totals)


def render_summaries(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    documents = summ.render_summaries(_scan(t.vouchers, t.issuers), t.voucher_totals, iss.enrich_with_issuer(t.issuers))
    return write_table(documents, f"{run_dir(spark, 'summaries')}/documents")


def enrich_with_issuer(spark: SparkSession, base: str) -> DataFrame:
    return iss.enrich_with_issuer(load(spark, base).issuers)


# Voids ---------------------------------------------------------------------------


def number_voids(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return vd.number_voids(_scan(t.vouchers, t.issuers), t.issuers).select("issuer_id", "voucher_id", "void_no")


def advance_void_counters(spark: SparkSession, base: str) -> DataFrame:
    """The counters as published, in one version with the notices that they number."""
    t = load(spark, base)
    done = rounds.receipt_void_round(t.vouchers, t.issuers, run_dir(spark, "void_counters"))
    return done.issuers.select("issuer_id", "void_counter")


def void_notices(spark: SparkSession, base: str) -> DataFrame:
    """One record per published void notice."""
    t = load(spark, base)
    return rounds.receipt_void_round(t.vouchers, t.issuers, run_dir(spark, "void_notices")).outputs["notices"]


def void_notice_documents(spark: SparkSession, base: str) -> DataFrame:
    """The rendered notice of every numbered void, of accepted requests and of summarised receipts."""
    t = load(spark, base)
    return intake_plan.void_notice_documents(t.submissions, t.issuers, t.vouchers, run_dir(spark, "void_documents")).select(
        "issuer_id", "void_no", "ruc", "voucher_id", "submission_id", "path", "content"
    )


# Reports -------------------------------------------------------------------------


def ledger_state_counts(spark: SparkSession, base: str) -> DataFrame:
    return rep.ledger_state_counts(load(spark, base).vouchers)


def stranded_before_cutoff(spark: SparkSession, base: str) -> DataFrame:
    return rep.stranded_before_cutoff(_ledger(spark, base))


def ledger_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    return rep.ledger_duplicate_documents(load(spark, base).vouchers)


def missing_document_numbers(spark: SparkSession, base: str) -> DataFrame:
    """The runs of numbers that each issuer's document series skip."""
    return rep.missing_document_numbers(load(spark, base).vouchers)


def shared_path_groups(spark: SparkSession, base: str) -> DataFrame:
    return rep.shared_path_groups(load(spark, base).vouchers)


def issuer_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rep.issuer_monthly_sales(t.vouchers, t.voucher_totals)


def totals_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rep.totals_mismatch(t.vouchers, t.voucher_totals)


def top_error_messages(spark: SparkSession, base: str) -> DataFrame:
    return rep.top_error_messages(load(spark, base).vouchers)


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    return rep.approx_distinct_customers(load(spark, base).vouchers)


def response_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rep.response_delay_quantiles(_scan(t.vouchers, t.issuers), t.responses)


def unmatched_responses(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rep.unmatched_responses(t.vouchers, t.responses)


# Intake --------------------------------------------------------------------------



def read_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests with a well-formedness flag; malformed ones are also written to a quarantine table."""
    root = run_dir(spark, "read_submissions")
    requests = write_table(it.read_submissions(load(spark, base).submissions), f"{root}/requests")
    write_table(
        requests.filter(~F.col("well_formed")).select(
            "submission_id", "entry", "ruc", "file_name", "received_at", F.lit("malformed").alias("reject_reason")
        ),
        f"{root}/quarantine",
    )
    return requests


def normalize_submissions(spark: SparkSession, base: str) -> DataFrame:
    return it.normalize_submissions(load(spark, base).submissions)


def extract_payload_fields(spark: SparkSession, base: str) -> DataFrame:
    return it.extract_payload_fields(it.normalize_submissions(load(spark, base).submissions))


def payload_json(spark: SparkSession, base: str) -> DataFrame:
    return it.payload_json(it.normalize_submissions(load(spark, base).submissions))


def key_submissions(spark: SparkSession, base: str) -> DataFrame:
    return it.key_submissions(load(spark, base).submissions).select(
        "submission_id", "extension", "stem", "type_code", "series", "number", "reject_reason"
    )


def key_void_requests(spark: SparkSession, base: str) -> DataFrame:
    return it.key_void_requests(load(spark, base).submissions).select(
        "submission_id", "target_ruc", "type_code", "series", "number", "reject_reason"
    )


def route_documents(spark: SparkSession, base: str) -> DataFrame:
    return it.route_documents(it.key_submissions(load(spark, base).submissions)).select(
        "submission_id", "doc_kind", "wants_pdf", "ack", F.col("route_reject").alias("reject_reason")
    )


def route_voids(spark: SparkSession, base: str) -> DataFrame:
    return it.route_voids(it.key_void_requests(load(spark, base).submissions)).select(
        "submission_id", "doc_kind", "ack", F.col("route_reject").alias("reject_reason")
    )


def validate_issuers(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return it.validate_issuers(it.distinct_submissions(t.submissions), t.issuers).select(
        "submission_id", "ruc_clean", "issuer_id", F.col("issuer_reject").alias("reject_reason")
    )


def flag_duplicates(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    keyed = it.validate_issuers(it.key_submissions(t.submissions), t.issuers)
    return it.flag_duplicates(keyed, t.vouchers)


def resolve_void_targets(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    routed = it.route_voids(it.validate_issuers(it.key_void_requests(t.submissions), t.issuers))
    return it.resolve_void_targets(routed, t.vouchers)


def intake_sales_documents(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    result = intake_plan.run_sales_intake(t.submissions, t.issuers, t.vouchers, run_dir(spark, "intake_sales"))
    return result.verdicts.select("submission_id", "issuer_id", "doc_kind", "wants_pdf", "ack", "status", "reject_reason")


def intake_void_requests(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    result = intake_plan.run_void_intake(t.submissions, t.issuers, t.vouchers, run_dir(spark, "intake_voids"))
    return result.verdicts.select(
        "submission_id", "issuer_id", "voucher_id", "doc_kind", "ack", "void_no", "status", "reject_reason"
    )


def rejected_submissions(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return it.rejected_submissions(
        it.judge_sales(t.submissions, t.issuers, t.vouchers), it.judge_voids(t.submissions, t.issuers, t.vouchers)
    )


def register_accepted_requests(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The ledger after intake. ``store`` is the folder of the lasting ledger; without one, the run has its own."""
    return operate.register_accepted_requests(load(spark, base), store or run_dir(spark, "ledger"))


def operate_by_month(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Per month and issuer, what operating the back office on one lasting ledger gives."""
    return operate.operate_by_month(load(spark, base), store or run_dir(spark, "ledger"))


# Answers and ledger updates ------------------------------------------------------------



def _matched(spark: SparkSession, base: str, queues=None):
    t = load(spark, base)
    ledger = _scan(t.vouchers, t.issuers)
    return t, ledger, rc.matched_answers(ledger, t.responses, queues=queues)


def match_responses(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rc.match_responses(rc.answered_vouchers(_scan(t.vouchers, t.issuers), t.responses))


_CLASSIFY_COLUMNS = ["voucher_id", "issuer_id", "status_id", "status_message", "cdr_path"]
_VOID_SEND_COLUMNS = ["voucher_id", "issuer_id", "status_id", "status_message", "ticket", "scope"]


def classify_direct_invoices(spark: SparkSession, base: str) -> DataFrame:
    return rc.classify_direct_invoices(_matched(spark, base, ["direct_invoices"])[2]).select(*_CLASSIFY_COLUMNS)


def classify_ose_documents(spark: SparkSession, base: str) -> DataFrame:
    return rc.classify_ose_documents(_matched(spark, base, ["ose_send"])[2]).select(*_CLASSIFY_COLUMNS)


def classify_ose_void_sends(spark: SparkSession, base: str) -> DataFrame:
    return rc.classify_ose_void_sends(_matched(spark, base, ["ose_void_send"])[2]).select(*_VOID_SEND_COLUMNS)


def classify_direct_void_sends(spark: SparkSession, base: str) -> DataFrame:
    return rc.classify_direct_void_sends(_matched(spark, base, ["direct_void_send"])[2]).select(*_VOID_SEND_COLUMNS)


def classify_ose_void_polls(spark: SparkSession, base: str) -> DataFrame:
    return rc.classify_ose_void_polls(_matched(spark, base, ["ose_void_poll"])[2]).select(*_CLASSIFY_COLUMNS)


def classify_direct_void_polls(spark: SparkSession, base: str) -> DataFrame:
    return rc.classify_direct_void_polls(_matched(spark, base, ["direct_void_poll"])[2]).select(*_CLASSIFY_COLUMNS)


def classify_summary_polls(spark: SparkSession, base: str) -> DataFrame:
    return rc.classify_summary_polls(_matched(spark, base, ["summary_poll"])[2]).select(*_CLASSIFY_COLUMNS)


def spread_failures(spark: SparkSession, base: str) -> DataFrame:
    t, ledger, matched = _matched(spark, base, ["ose_void_send", "direct_void_send"])
    failures = rc.classify_ose_void_sends(matched).unionByName(rc.classify_direct_void_sends(matched))
    return rc.spread_failures(ledger, failures).select(
        "voucher_id", "issuer_id", "status_id", "status_message", "source_voucher_id"
    )


def apply_updates(spark: SparkSession, base: str) -> DataFrame:
    """All classified answers applied to the ledger, published as a new snapshot."""
    from tributa.sources.schemas import VOUCHERS
    from tributa.sources.store import publish, read_version

    t, ledger, matched = _matched(spark, base)
    root = run_dir(spark, "apply_updates")
    version = publish(rc.apply_updates(t.vouchers, rc.all_updates(ledger, matched)), root)
    return read_version(spark, root, version, VOUCHERS)


def ledger_changes(spark: SparkSession, base: str) -> DataFrame:
    t, ledger, matched = _matched(spark, base)
    after = rc.apply_updates(t.vouchers, rc.all_updates(ledger, matched))
    return rc.ledger_changes(t.vouchers, after)


def conflicting_answers(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose answers contradict each other, since the ledger keeps only what the latest one says."""
    t = load(spark, base)
    return rc.conflicting_answers(_scan(t.vouchers, t.issuers), t.responses)


def repair_status_messages(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Corrected spellings of status messages; the repaired ledger is the next version of ``store``, or of the run's own."""
    from tributa.sources.ledger_log import current_ledger
    from tributa.sources.store import publish_tables

    t = load(spark, base)
    store = store or run_dir(spark, "repaired_messages")
    vouchers = current_ledger(spark, t.vouchers, store)
    found = write_table(hidden_by_spelling(_scan(vouchers, t.issuers)), f"{run_dir(spark, 'spellings')}/found")
    changes = rc.changed_rows(vouchers, found.select("voucher_id", F.col("new_message").alias("status_message")), ["status_message"])
    publish_tables({"changes": changes}, store)
    return found


def document_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state that each document passed through as answers arrived."""
    t = load(spark, base)
    return history.document_history(t.vouchers, history.change_log(t.vouchers, t.issuers, t.responses, run_dir(spark, "history")))


def backlog_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Documents that entered, left and wait in each issuer's queues, day by day."""
    t = load(spark, base)
    log = history.change_log(t.vouchers, t.issuers, t.responses, run_dir(spark, "backlog"))
    return history.backlog_by_day(_scan(t.vouchers, t.issuers), log)


def retry_failed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents with failed tries, which stay in their queue; the resulting ledger rows are published as changes."""
    from tributa.sources.store import publish_tables

    t = load(spark, base)
    root = run_dir(spark, "retries")
    report, changes = history.retry_failed(t.vouchers, t.issuers, t.responses, f"{root}/answers")
    publish_tables({"changes": changes}, f"{root}/ledger")
    return report


# Files and outgoing calls ---------------------------------------------------------------


def attach_documents(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return art.attach_documents(art.send_queue_rows(_scan(t.vouchers, t.issuers)), t.artifacts)


def outbound_requests(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    ledger = _scan(t.vouchers, t.issuers)
    return rq.outbound_requests(art.send_queue_rows(ledger), ledger, t.artifacts)


def _all_classified(spark: SparkSession, base: str) -> DataFrame:
    return rc.classify_all(_matched(spark, base)[2])


def acknowledgement_artifacts(spark: SparkSession, base: str) -> DataFrame:
    return rq.acknowledgement_artifacts(_all_classified(spark, base))


def write_artifacts(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "artifacts")
    version = art.write_artifacts(rq.acknowledgement_artifacts(_all_classified(spark, base)), root)
    return art.read_artifacts(spark, root, version)


# Rounds -----------------------------------------------------------------------------------


def ose_send_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.ose_send_round(t.vouchers, t.issuers, t.artifacts, t.responses, run_dir(spark, "ose_send")).ledger


def direct_invoice_send_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.direct_invoice_send_round(
        t.vouchers, t.issuers, t.artifacts, t.responses, run_dir(spark, "direct_invoice_send")
    ).ledger


def receipt_summary_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.receipt_summary_round(t.vouchers, t.issuers, t.voucher_totals, run_dir(spark, "receipt_summary")).ledger


def repeat_summary_round(spark: SparkSession, base: str, run_date: str = "2024-12-31") -> DataFrame:
    """The summaries of a further run on a day that already has some."""
    t = load(spark, base)
    return rounds.repeat_summary_round(t.vouchers, t.issuers, t.voucher_totals, run_dir(spark, "repeat_summary"), run_date)


def summary_poll_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.summary_poll_round(t.vouchers, t.issuers, t.responses, run_dir(spark, "summary_poll")).ledger


def ledger_snapshot_history(spark: SparkSession, base: str) -> DataFrame:
    """How many documents are in each state after every round of a night, from the published ledgers."""
    t = load(spark, base)
    return rounds.ledger_snapshot_history(
        t.vouchers, t.issuers, t.voucher_totals, t.artifacts, t.responses, run_dir(spark, "snapshot_history")
    )


def receipt_void_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.receipt_void_round(t.vouchers, t.issuers, run_dir(spark, "receipt_void")).outputs["notices"]


def ose_void_send_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.ose_void_send_round(t.vouchers, t.issuers, t.artifacts, t.responses, run_dir(spark, "ose_void_send")).ledger


def direct_void_send_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.direct_void_send_round(
        t.vouchers, t.issuers, t.artifacts, t.responses, run_dir(spark, "direct_void_send")
    ).ledger


def ose_void_poll_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.ose_void_poll_round(t.vouchers, t.issuers, t.responses, run_dir(spark, "ose_void_poll")).ledger


def direct_void_poll_round(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return rounds.direct_void_poll_round(t.vouchers, t.issuers, t.responses, run_dir(spark, "direct_void_poll")).ledger


def nightly_cycle(spark: SparkSession, base: str) -> DataFrame:
    """The ledger after all rounds of one night, each round reading the previous one's snapshot."""
    t = load(spark, base)
    results = rounds.nightly_cycle(
        t.vouchers, t.issuers, t.voucher_totals, t.artifacts, t.responses, run_dir(spark, "nightly_cycle")
    )
    return results[-1][1].ledger


def unanswered_requests(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    ledger = _scan(t.vouchers, t.issuers)
    return rc.unanswered_requests(ledger, rc.answered_vouchers(ledger, t.responses))


# Streams ----------------------------------------------------------------------------------



def _stream_source(base: str, name: str) -> str:
    # A file-stream source needs a folder or a glob; the glob also matches a folder of that name.
    return table_path(base, name) + "*"


def stream_issuer_activity(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "stream_issuer_activity")
    return st_activity.run_issuer_activity(spark, _stream_source(base, "submissions"), f"{root}/out", f"{root}/checkpoint")


def stream_intake(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    root = run_dir(spark, "stream_intake")
    verdicts = st_intake.run_stream_intake(
        spark, _stream_source(base, "submissions"), t.issuers, t.vouchers, f"{root}/out", f"{root}/checkpoint"
    )
    return verdicts.select("submission_id", "entry", "issuer_id", "status", "reject_reason", "ack")


def stream_reconcile(spark: SparkSession, base: str) -> DataFrame:
    from tributa.streaming import reconcile as st_reconcile

    t = load(spark, base)
    root = run_dir(spark, "stream_reconcile")
    return st_reconcile.run_stream_reconcile(
        spark, _stream_source(base, "responses"), t.vouchers, t.issuers, f"{root}/out", f"{root}/checkpoint"
    )


def reconcile_by_day_replay(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival day of the answers: answers, ledger rows changed and documents still pending.
    The final ledger is published next to the report."""
    from tributa.plans.replay import replay_by_waves
    from tributa.sources.store import publish

    t = load(spark, base)
    root = run_dir(spark, "reconcile_by_day_replay")
    report, ledger = replay_by_waves(t.vouchers, t.issuers, t.responses, f"{root}/waves")
    publish(ledger, f"{root}/ledger")
    return write_table(report, f"{root}/report")
