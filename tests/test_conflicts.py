"""Contradicting answers, and messages whose spelling hides a document from its queue."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from tests.conftest import bag
from tributa import jobs
from tributa.operators import reconcile as rc
from tributa.operators.messages import hidden_by_spelling
from tributa.sources.ledger import scan_ledger
from tributa.sources.ledger_log import current_ledger
from tributa.sources.tables import load


def test_conflicts_are_answers_that_differ_when_each_is_the_only_one(spark, base):
    """The k-th answers to all vouchers are classified together, one k after the other."""
    t = load(spark, base)
    ledger, answers = scan_ledger(t.vouchers, t.issuers), defaultdict(list)
    queue = {r.voucher_id: r.queue for r in rc.answered_vouchers(ledger, t.responses, cap=None).collect()}
    rest = t.responses
    while True:
        found = rc.classify_all(rc.matched_answers(ledger, rest, cap=None)).select("voucher_id", "issuer_id", "answered_at", "response_id", "status_id").collect()
        if not found:
            break
        for r in found:
            answers[r.voucher_id, r.issuer_id].append((r.answered_at, r.response_id, r.status_id))
        used = spark.createDataFrame(sorted({(r.response_id,) for r in found}), "response_id long")
        rest = spark.createDataFrame(rest.join(used, "response_id", "left_anti").select(*t.responses.columns).collect(), t.responses.schema)
    want = [
        (queue[v], v, i, len(a), [s for _, _, s in sorted(a)], [r for _, r, _ in sorted(a)]) for (v, i), a in answers.items() if len({s for _, _, s in a}) > 1
    ]
    assert want and bag(jobs.conflicting_answers(spark, base).collect()) == bag(want)


def test_repaired_messages_stay_repaired(spark, base):
    store, t = tempfile.mkdtemp(prefix="store-"), load(spark, base)
    first = jobs.repair_status_messages(spark, base, store)
    assert first.count() > 0
    ledger = current_ledger(spark, t.vouchers, store)
    assert ledger.exceptAll(t.vouchers.select(*ledger.columns)).count() == first.count()
    assert jobs.repair_status_messages(spark, base, store).count() == 0


def test_spellings(spark):
    """Made-up spellings of one message."""
    same = ["ANULANDO", " Anulando", "anul_ando", "Anulándo", "Anulándo", "Anu lando\t"]
    other = ["Anulando", "", None, "Anulado", "Anulando!", "Ａnulando", "Anulando​1"]
    ledger = spark.createDataFrame([(i, 7, 1, 6, m) for i, m in enumerate(same + other)], "voucher_id long, issuer_id long, channel_id int, status_id int, status_message string")
    assert sorted(r.voucher_id for r in hidden_by_spelling(ledger).collect()) == list(range(len(same)))
