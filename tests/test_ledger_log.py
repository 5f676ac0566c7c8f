"""A ledger kept as a base and changes reads like one that is written whole, also across a compaction."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import bag
from tributa.operators import reconcile as rc
from tributa.plans import rounds
from tributa.sources.ledger import scan_ledger
from tributa.sources.ledger_log import compact, compact_if_due, current_ledger
from tributa.sources.schemas import VOUCHERS
from tributa.sources.store import publish_tables
from tributa.sources.tables import load


def test_compacting_between_two_rounds_changes_no_ledger(spark, base):
    t, root = load(spark, base), tempfile.mkdtemp(prefix="log-")
    first = rounds.direct_invoice_send_round(t.vouchers, t.issuers, t.artifacts, t.responses, root)
    matched = rc.classify_direct_invoices(rc.matched_answers(scan_ledger(t.vouchers, t.issuers), t.responses, queues=["direct_invoices"]))
    whole = rc.apply_updates(t.vouchers, matched.select(*rc.UPDATE_COLUMNS))
    want = bag(whole.collect())
    assert bag(first.ledger.collect()) == want == bag(current_ledger(spark, t.vouchers, root).collect())

    assert compact(spark, t.vouchers, root) == first.version
    assert bag(current_ledger(spark, t.vouchers.limit(0), root).collect()) == want  # the base stands alone
    second = rounds.direct_void_send_round(current_ledger(spark, t.vouchers, root), t.issuers, t.artifacts, t.responses, root)
    plain = rounds.direct_void_send_round(whole, t.issuers, t.artifacts, t.responses, tempfile.mkdtemp(prefix="log-"))
    assert bag(current_ledger(spark, t.vouchers, root).collect()) == bag(second.ledger.collect()) == bag(plain.ledger.collect()) != want


def test_a_round_writes_only_the_rows_it_changes(spark, base):
    t, root = load(spark, base), tempfile.mkdtemp(prefix="log-")
    done = rounds.summary_poll_round(t.vouchers, t.issuers, t.responses, root)
    written = spark.read.parquet(f"{root}/version={done.version}/changes")
    assert 0 < written.count() == done.ledger.exceptAll(t.vouchers.select(*done.ledger.columns)).count()
    assert not os.path.exists(f"{root}/version={done.version}/ledger")


def test_later_versions_win_and_new_rows_are_added(spark):
    """Three made-up vouchers."""
    row = lambda i, status: tuple({"voucher_id": i, "issuer_id": 1, "status_id": status}.get(c) for c in VOUCHERS.names)
    frame = lambda *rows: spark.createDataFrame([row(*r) for r in rows], VOUCHERS)
    start, root = frame((1, 1), (2, 1)), tempfile.mkdtemp(prefix="log-")
    states = lambda: {r.voucher_id: r.status_id for r in current_ledger(spark, start, root).select("voucher_id", "status_id").collect()}
    assert states() == {1: 1, 2: 1} and compact(spark, start, root) is None
    publish_tables({"changes": frame((2, 3))}, root, "a1")
    assert not compact_if_due(spark, start, root, share=0.5)
    publish_tables({"changes": frame((2, 4), (3, 1))}, root, "a2")
    assert states() == {1: 1, 2: 4, 3: 1}
    assert compact_if_due(spark, start, root, share=0.5)
    publish_tables({"changes": frame((1, 5))}, root, "a3")
    assert states() == {1: 5, 2: 4, 3: 1}


def test_filters_reach_the_scans_of_base_and_changes(spark, base):
    t, root = load(spark, base), tempfile.mkdtemp(prefix="log-")
    rounds.summary_poll_round(t.vouchers, t.issuers, t.responses, root)
    plan = current_ledger(spark, t.vouchers, root).filter(F.col("status_id") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status_id,1)" in plan
