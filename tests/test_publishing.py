"""What the void and summary rounds publish agrees with itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tributa.plans import rounds
from tributa.session import run_dir
from tributa.sources.tables import load


def test_notices_counters_and_ledger_agree_and_no_number_repeats(spark, base):
    t = load(spark, base)
    done = rounds.receipt_void_round(t.vouchers, t.issuers, run_dir(spark, "test_voids"))
    notices, documents = done.outputs["notices"], done.outputs["documents"]
    assert notices.count() == notices.select("issuer_id", "void_no").distinct().count() > 0
    top = notices.groupBy("issuer_id").agg(F.max("void_no").alias("top")).join(done.issuers, "issuer_id")
    assert top.filter("top != void_counter").count() == 0
    pointed = done.ledger.join(documents.select(F.col("path").alias("xml_path")), "xml_path", "left_semi")
    assert pointed.count() == notices.count()
    again = rounds.receipt_void_round(done.ledger, done.issuers, run_dir(spark, "test_voids"))
    assert again.outputs["notices"].count() == 0


def test_every_version_of_the_snapshot_history_has_all_documents(spark):
    from tests.conftest import data_dir

    t = load(spark, data_dir("sf0.001"))
    history = rounds.ledger_snapshot_history(t.vouchers, t.issuers, t.voucher_totals, t.artifacts, t.responses, run_dir(spark, "test_history"))
    total = t.vouchers.count()
    assert {(r.version, r.n) for r in history.groupBy("version").agg(F.sum("documents").alias("n")).collect()} == {(v, total) for v in range(10)}
