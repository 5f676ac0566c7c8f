"""Each send and poll round's ledger against a plain replay of its classified answers."""

from __future__ import annotations

import pytest

from tests.conftest import bag, duck
from tributa import jobs
from tributa.operators import reconcile
from tributa.sources.tables import load

ROUNDS = {
    "ose_send_round": "classify_ose_documents",
    "direct_invoice_send_round": "classify_direct_invoices",
    "summary_poll_round": "classify_summary_polls",
    "ose_void_send_round": "classify_ose_void_sends",
    "direct_void_send_round": "classify_direct_void_sends",
    "ose_void_poll_round": "classify_ose_void_polls",
    "direct_void_poll_round": "classify_direct_void_polls",
}


@pytest.mark.parametrize("name", ROUNDS)
def test_round_changes_the_answered_vouchers_and_their_paths(spark, base, name):
    ledger = {r.voucher_id: r.asDict() for r in load(spark, base).vouchers.collect()}
    before = {i: dict(r) for i, r in ledger.items()}
    on_path: dict[tuple, list[int]] = {}
    for r in before.values():
        on_path.setdefault((r["issuer_id"], r["xml_path"]), []).append(r["voucher_id"])
    updates = getattr(jobs, ROUNDS[name])(spark, base).collect()
    spread: dict[int, set] = {}
    for u in updates:
        own = before[u.voucher_id]
        if getattr(u, "scope", "id") == "path" and own["xml_path"] is not None:
            for i in on_path[own["issuer_id"], own["xml_path"]]:
                spread.setdefault(i, set()).add(u.status_message)
        else:
            fields = {f: u[f] for f in ("status_id", "status_message", "ticket", "cdr_path") if f in u and u[f] is not None}
            ledger[u.voucher_id].update(fields)
    after = {r.voucher_id: r.asDict() for r in getattr(jobs, name)(spark, base).collect()}
    assert updates and after.keys() == ledger.keys()
    for i, row in after.items():
        if i in spread and row["status_id"] == 4:
            assert row["status_message"] in spread[i]
            # the path's failure is the latest answer, and leaves ticket and acknowledgement as they were
            assert row == before[i] | {f: row[f] for f in ("status_id", "status_message")}
        else:
            assert row == ledger[i]


def test_ledger_changes_are_the_rows_that_differ(spark, base):
    before = {r.voucher_id: r for r in load(spark, base).vouchers.collect()}
    fields = ("status_id", "status_message", "ticket", "cdr_path")
    changed = {
        r.voucher_id: tuple((before[r.voucher_id][f], r[f]) for f in fields)
        for r in jobs.apply_updates(spark, base).collect() if any(before[r.voucher_id][f] != r[f] for f in fields)
    }
    got = {r.voucher_id: tuple((r[f"old_{f}"], r[f"new_{f}"]) for f in fields) for r in jobs.ledger_changes(spark, base).collect()}
    assert got == changed and got


def test_unanswered_requests_are_the_queued_vouchers_without_an_answer(spark, base):
    from tributa.operators.queues import QUEUES, queue_membership
    from tributa.sources.ledger import scan_ledger

    t = load(spark, base)
    answered = {(r[0], r[1]) for r in duck(base, reconcile.MATCH_RESPONSES_SQL)}
    want: dict[tuple, list] = {}
    for r in queue_membership(scan_ledger(t.vouchers, t.issuers), queues=list(QUEUES)).collect():
        if (r.queue, r.voucher_id) not in answered:
            want.setdefault((r.queue, r.issuer_id), []).append(r.issued_at)
    assert bag(jobs.unanswered_requests(spark, base).collect()) == bag((*k, len(v), min(v)) for k, v in want.items())


def test_acknowledgements_hold_the_latest_answers_archive(spark, base):
    archives = {bytes(r.cdr_zip) for r in load(spark, base).responses.filter("cdr_zip is not null").collect()}
    paths = {u.cdr_path for n in ("classify_direct_invoices", "classify_direct_void_polls", "classify_summary_polls")
             for u in getattr(jobs, n)(spark, base).collect() if u.cdr_path}
    rows = {r.path: r for r in jobs.acknowledgement_artifacts(spark, base).collect()}
    direct = [r for p, r in rows.items() if p in paths]
    assert direct and all(bytes(r.content) in archives and r.path.startswith(r.ruc) for r in direct)


def test_requests_are_read_once_with_their_form_checked(spark, base):
    want = duck(base, """SELECT submission_id, coalesce(entry IN ('standard', 'credit', 'void', 'void_portal') AND channel_id IN (1, 2)
                         AND length(file_name) > 0, false) FROM submissions GROUP BY ALL""")
    assert bag(jobs.read_submissions(spark, base).select("submission_id", "well_formed").collect()) == bag(want)
