"""The split numbering equals row_number() over the same partitions and order."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tributa import jobs
from tributa.functions.sequence import number_rows
from tributa.operators.queues import queue_rows
from tributa.sources.ledger import scan_ledger
from tributa.sources.tables import load

rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 50)), min_size=0, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_number_rows_matches_row_number(spark, data):
    data = [(g, k, i) for i, (g, k) in enumerate(data)]
    df = spark.createDataFrame(data, "g int, k int, id int")
    got = {(r.id, r.n) for r in number_rows(df, ["g"], ["k", "id"], "n", [F.floor(F.col("k") / 7)]).collect()}
    w = Window.partitionBy("g").orderBy("k", "id")
    want = {(r.id, r.n) for r in df.withColumn("n", F.row_number().over(w)).collect()}
    assert got == want


def test_whole_frame_numbering_with_one_hot_group(spark):
    df = spark.range(0, 5000).select((F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 7)).alias("g"), "id")
    got = number_rows(df, ["g"], ["id"], "n", [F.floor(F.col("id") / 300)])
    w = Window.partitionBy("g").orderBy("id")
    want = df.withColumn("n", F.row_number().over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_queue_positions_over_a_large_ledger_with_all_columns(spark):
    """Written out in full, so that no column is pruned and no row can go missing unseen."""
    base = data_dir("sf0.1")
    t = load(spark, base)
    ledger = scan_ledger(t.vouchers, t.issuers)
    columns = ["issuer_id", "ruc", "voucher_id", "xml_path", "position"]
    for queue, job, window in (
        ("direct_invoices", jobs.queue_direct_invoices, Window.orderBy("issuer_id", "voucher_id")),
        ("direct_void_send", jobs.queue_direct_void_send, Window.partitionBy("issuer_id").orderBy("voucher_id")),
    ):
        want = queue_rows(ledger, queue).withColumn("position", F.row_number().over(window)).select(*columns).toPandas()
        got = job(spark, base).select(*columns).toPandas()
        same = ["issuer_id", "voucher_id"]
        assert got.sort_values(same).reset_index(drop=True).astype(str).equals(want.sort_values(same).reset_index(drop=True).astype(str))
