"""Rounds publish complete versions and do not repeat work on their own output."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import functions as F

from tests.conftest import bag, data_dir
from tributa.plans import rounds
from tributa.sources.tables import load


def test_receipt_void_rerun_numbers_nothing_twice(spark):
    t = load(spark, data_dir("sf0.01"))
    first = rounds.receipt_void_round(t.vouchers, t.issuers, tempfile.mkdtemp() + "/r1")
    notices = first.outputs["notices"]
    assert notices.count() > 0
    assert notices.groupBy("issuer_id", "void_no").count().filter(F.col("count") > 1).count() == 0
    second = rounds.receipt_void_round(first.ledger, first.issuers, tempfile.mkdtemp() + "/r2")
    assert second.outputs["notices"].count() == 0
    counters = {r.issuer_id: r.void_counter for r in first.issuers.collect()}
    top = {r.issuer_id: r.m for r in notices.groupBy("issuer_id").agg(F.max("void_no").alias("m")).collect()}
    assert all(counters[i] == m for i, m in top.items())
    assert first.ledger.count() == t.vouchers.count()


def test_summary_round_marks_each_summary_with_its_own_path(spark):
    t = load(spark, data_dir("sf0.01"))
    result = rounds.receipt_summary_round(t.vouchers, t.issuers, t.voucher_totals, tempfile.mkdtemp() + "/s", run_date="2024-12-31")
    changed = result.ledger.join(t.vouchers.select("voucher_id", F.col("xml_path").alias("old")), "voucher_id").filter(
        ~F.col("xml_path").eqNullSafe(F.col("old"))
    )
    headers = result.outputs["summaries"].filter(F.col("line_count") > 0)
    assert changed.select("xml_path").distinct().count() == headers.count()
    assert result.outputs["documents"].count() == headers.count()


def test_rounds_of_direct_issuers_do_not_wait_for_the_intermediary(spark, monkeypatch):
    t = load(spark, data_dir("sf0.001"))
    send, invoices, began = rounds.ose_send_round, rounds.direct_invoice_send_round, threading.Event()
    first = send(t.vouchers, t.issuers, t.artifacts, t.responses, tempfile.mkdtemp() + "/a")
    second = invoices(first.ledger, first.issuers, t.artifacts, t.responses, tempfile.mkdtemp() + "/b")

    def after_the_invoices_began(*args):
        assert began.wait(60)
        return send(*args)

    monkeypatch.setattr(rounds, "direct_invoice_send_round", lambda *args: began.set() or invoices(*args))
    monkeypatch.setattr(rounds, "ose_send_round", after_the_invoices_began)
    results = rounds.nightly_cycle(
        t.vouchers, t.issuers, t.voucher_totals, t.artifacts, t.responses, tempfile.mkdtemp() + "/n", schedule=["ose_send", "direct_invoice_send"]
    )
    want = [bag(r.ledger.collect()) for r in (first, second)]
    assert [bag(r.ledger.collect()) for _, r in results] == want and want[0] != want[1] != bag(t.vouchers.collect())
