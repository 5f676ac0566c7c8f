"""The coarse key filter keeps every requested row and drops nearly all others before a shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F
from tributa.functions.keyset import only_asked_for
from tributa.operators import reconcile
from tributa.operators.intake import named_documents
from tributa.plans import settle
from tributa.session import run_dir
from tributa.sources.ledger import scan_ledger
from tributa.sources.tables import load


def test_rows_that_pass_follow_the_request_not_the_archive(spark):
    """Made-up files, a hundred of them requested."""
    asked = spark.range(100).select(F.concat(F.lit("p"), F.col("id") * 7).alias("path")).union(spark.sql("SELECT CAST(NULL AS STRING)"))
    files = lambda n: spark.range(n).select(F.concat(F.lit("p"), "id").alias("path"), F.lit("x").alias("content"))
    for n in (10_000, 200_000):
        passed = only_asked_for(files(n), "path", asked)
        assert passed.columns == ["path", "content"] and passed.count() < 110
        assert passed.join(asked, "path").count() == 100
    assert only_asked_for(files(100), "path", asked.limit(0)).count() == 0


def test_only_named_documents_of_the_ledger_are_aggregated(spark, base):
    t = load(spark, base)
    few = t.vouchers.limit(5).select("issuer_id", "doc_type", F.trim("series").alias("series"), "number")
    found = named_documents(t.vouchers, few, "voucher_id")
    assert found.join(few, few.columns, "left_semi").count() >= 5 and found.count() < 20


def test_vouchers_without_an_update_do_not_reach_the_join(spark, base, monkeypatch):
    joined, join = [], reconcile._updated
    monkeypatch.setattr(reconcile, "_updated", lambda vouchers, *rest: joined.append(vouchers) or join(vouchers, *rest))
    vouchers = load(spark, base).vouchers
    updates = vouchers.filter("voucher_id % 1000 = 1").select("voucher_id", F.lit("new").alias("status_message"))
    changed = reconcile.changed_rows(vouchers, updates, ["status_message"])
    assert changed.filter("status_message = 'new'").count() == changed.count() == updates.count() > 0
    assert joined[0].count() < 2 * updates.count() < vouchers.count() / 100


def test_the_log_of_changes_joins_only_vouchers_that_have_some(spark, base, monkeypatch):
    t, passed, keep = load(spark, base), [], settle.only_asked_for
    ledger = scan_ledger(t.vouchers, t.issuers)
    steps = settle.settle(ledger, t.responses, run_dir(spark, "test_steps"))[0]
    monkeypatch.setattr(settle, "only_asked_for", lambda *args: passed.append(keep(*args)) or passed[-1])
    log = settle.each_step(ledger, steps, F.struct("status_id"))
    assert 0 < log.select("voucher_id").distinct().count() <= passed[0].count() < steps.count() * 1.1 < ledger.count()
