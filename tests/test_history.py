"""Histories, backlogs and retries equal a plain replay of the answers, one at a time."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.conftest import bag, data_dir
from tests.test_streams import _POLL, brute_force_reconcile
from tributa.plans import history, settle
from tributa.plans.publish import write_table
from tributa.session import run_dir
from tributa.sources.ledger import scan_ledger
from tributa.sources.tables import load


@pytest.fixture(scope="module")
def case(spark):
    """The tables, with made-up answers added: each one again a day later, and polls of the tickets of void sends."""
    t = load(spark, data_dir("sf0.001"))
    later = lambda df, days: df.withColumns(
        {"response_id": F.col("response_id") + days * 10**9, "received_at": F.col("received_at") + F.expr(f"interval {days} days")}
    )
    polls = t.responses.where("operation = 'sendSummary' and ticket is not null").withColumns(
        {"operation": F.lit("getStatus"), "voucher_id": F.lit(None).cast("long"), "success": F.col("response_id") % 2 == 0}
    )
    answers = t.responses.union(later(t.responses, 1)).union(later(polls, 2)).cache()
    t = SimpleNamespace(vouchers=t.vouchers, issuers=t.issuers, responses=answers)
    plain = lambda df: [r.asDict() for r in df.collect()]
    responses = plain(t.responses)
    for r in responses:
        r["received_at"] = r["received_at"].replace(tzinfo=None)
    return t, plain(t.vouchers), plain(t.issuers), responses


@pytest.fixture(scope="module")
def log(case):
    t = case[0]
    return history.change_log(t.vouchers, t.issuers, t.responses, tempfile.mkdtemp())


def _state(v):
    return v["status_id"], v["status_message"]


def test_history_has_every_state_in_order(case, log):
    t, vouchers, issuers, responses = case
    changes = []
    brute_force_reconcile(vouchers, issuers, responses, log=changes)
    steps = defaultdict(list)
    for r, old, new in changes:
        if _state(old) != _state(new):
            steps[old["voucher_id"]].append((r, old, new))
    want = []
    for v in vouchers:
        own = steps[v["voucher_id"]]
        times = [None, *[r["received_at"] for r, _, _ in own], None]
        want.append((v["voucher_id"], v["issuer_id"], 0, *_state(v), None, times[1], None, False))
        for i, (r, old, new) in enumerate(own, start=1):
            collateral = r["operation"] == "sendSummary" and new["status_id"] == 4 and old["status_id"] != 5
            want.append((v["voucher_id"], v["issuer_id"], i, *_state(new), times[i], times[i + 1], r["response_id"], collateral))
    got = history.document_history(t.vouchers, log).collect()
    assert any(w[2] > 1 for w in want) and bag(got) == bag(want)


def _queues(v, channel):
    """The queues that a document waits in, by the rules of each."""
    kind, status = v["doc_type"], v["status_id"]
    found = {q for q, (ch, st, message) in _POLL.items() if (channel, *_state(v)) == (ch, st, message)}
    rules = {
        "ose_send": channel == 1 and status == 1,
        "direct_invoices": channel == 2 and status == 1 and kind == 1,
        "direct_receipts": channel == 2 and status == 1 and kind == 3,
        "receipt_voids": channel == 2 and status == 5 and kind == 3 and v["status_message"] == "Resumen Aceptado",
        "ose_void_send": channel == 1 and status == 5,
        "direct_void_send": channel == 2 and status == 5,
    }
    return found | {q for q, fits in rules.items() if fits}


def test_backlog_equals_counts_of_each_day_s_ledger(case, log):
    t, vouchers, issuers, responses = case
    channel = {i["issuer_id"]: i["channel_id"] for i in issuers}
    inside = lambda v: {(q, v["issuer_id"]) for q in _queues(v, channel.get(v["issuer_id"]))}
    waiting, now = Counter(k for v in vouchers for k in inside(v)), {v["voucher_id"]: inside(v) for v in vouchers}
    changes, want = [], []
    brute_force_reconcile(vouchers, issuers, responses, log=changes)
    for day, of_day in groupby(changes, lambda c: c[0]["received_at"].date()):
        after = {new["voucher_id"]: inside(new) for _, _, new in of_day}
        entered = Counter(k for i, q in after.items() for k in q - now[i])
        left = Counter(k for i, q in after.items() for k in now[i] - q)
        now.update(after)
        waiting.update(entered)
        waiting.subtract(left)
        want += [(day, *k, entered[k], left[k], waiting[k]) for k in {*entered, *left}]
    assert want and bag(history.backlog_by_day(scan_ledger(t.vouchers, t.issuers), log).collect()) == bag(want)


def test_failed_documents_can_still_be_settled(case):
    t, vouchers, issuers, responses = case
    failed, want = [], {}
    ledger = brute_force_reconcile(vouchers, issuers, responses, failed=failed)
    for v, r, message in failed:
        n = want.get(v["voucher_id"], (0, 0, 0))[2] + 1
        want[v["voucher_id"]] = (v["issuer_id"], v["voucher_id"], n, r["received_at"], message)
    report, changed = history.retry_failed(t.vouchers, t.issuers, t.responses, tempfile.mkdtemp())
    state = ["status_id", "status_message", "ticket", "cdr_path"]
    assert any(w[2] > 1 for w in want.values())
    assert bag(report.collect()) == bag((*w, *[ledger[i][c] for c in state]) for i, w in want.items())
    assert all(tuple(r[c] for c in state) == tuple(ledger[r.voucher_id][c] for c in state) for r in changed.collect())


def test_no_answers_change_nothing(case):
    t = case[0]
    none = t.responses.limit(0)
    empty = history.change_log(t.vouchers, t.issuers, none, tempfile.mkdtemp())
    assert history.document_history(t.vouchers, empty).filter("step = 0 and valid_to is null").count() == t.vouchers.count()
    assert history.backlog_by_day(scan_ledger(t.vouchers, t.issuers), empty).count() == 0
    assert history.retry_failed(t.vouchers, t.issuers, none, tempfile.mkdtemp())[0].count() == 0


def _tables(folder):
    return {name for name in os.listdir(folder) if not name.startswith(("_", "."))}


def test_many_answers_to_a_document_take_no_more_steps(case):
    """The made-up answers of the case repeat each answer; the work done for them is that of the stored ones."""
    t = case[0]
    once, often = tempfile.mkdtemp(), tempfile.mkdtemp()
    history.change_log(t.vouchers, t.issuers, t.responses.filter("response_id < 1000000000"), once)
    history.change_log(t.vouchers, t.issuers, t.responses, often)
    assert _tables(once) == _tables(often)


def test_vouchers_without_changes_are_dropped_before_the_join(spark, base):
    """The ledger outgrows a broadcast; only the rows that answers changed should then be moved."""
    t = load(spark, base)
    steps = settle.settle(scan_ledger(t.vouchers, t.issuers), t.responses, run_dir(spark, "test_moved"), keep_failed=True)[0]
    steps = write_table(steps, f"{run_dir(spark, 'test_moved')}/steps")
    changed = settle.settled_rows(t.vouchers, steps)
    plan = changed._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit" in plan and changed.count() == steps.count() < t.vouchers.count() / 2
