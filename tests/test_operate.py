"""The lasting ledger: registering requests, operating month by month, notices and repeated summaries."""

from __future__ import annotations

import datetime as dt
import re
from xml.etree import ElementTree
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F
from tributa import jobs
from tributa.plans import rounds
from tributa.session import run_dir
from tributa.sources.schemas import ISSUERS, VOUCHERS
from tributa.sources.tables import load

LIMA = ZoneInfo("America/Lima")


def _first_fields(r) -> dict[str, str | None]:
    """The first value of each payload field, decoded as each entry point sends it."""
    if r.payload is None:
        return {}
    if r.entry == "standard":
        text = bytes(r.payload).decode("latin-1")
    else:
        second = bytes(r.payload_2 or b"") if r.channel_id == 2 else b""
        text = (bytes(r.payload) + second).decode().replace("'", "")
    pieces = text.split("|")
    if pieces[-1] == "":
        pieces.pop()
    found: dict[str, str | None] = {}
    for i in range(0, len(pieces), 2):
        found.setdefault(pieces[i].strip(), pieces[i + 1] if i + 1 < len(pieces) else None)
    return found


def test_notices_read_back_and_numbers_have_no_gap(spark, base):
    t = load(spark, base)
    rows = jobs.void_notice_documents(spark, base).collect()
    vouchers = {r.voucher_id: r for r in t.vouchers.collect()}
    reasons = {r.submission_id: r.void_reason for r in t.submissions.filter("entry = 'void_portal'").collect()}
    counters = {r.issuer_id: r.void_counter or 0 for r in t.issuers.collect()}
    assert len({r.path for r in rows}) == len(rows) > 0
    numbers: dict[int, list[int]] = {}
    for r in rows:
        numbers.setdefault(r.issuer_id, []).append(r.void_no)
        texts = {e.tag: e.text for e in ElementTree.fromstring(bytes(r.content))}
        v = vouchers[r.voucher_id]
        assert (texts["ruc"], texts["void_no"], texts["series"], texts["number"]) == (r.ruc, str(r.void_no), v.series, str(v.number))
        assert (texts.get("void_reason") or "") == (reasons.get(r.submission_id) or "")
    for issuer, given in numbers.items():
        assert sorted(given) == list(range(counters[issuer] + 1, counters[issuer] + len(given) + 1))


def test_xml_elements_keep_marks_and_drop_what_xml_forbids(spark):
    from tributa.functions.text import xml_element

    text = "a<b> & 'c'\r\n\x01😀".encode("utf-16", "surrogatepass").decode("utf-16")  # made up for the test
    row = spark.createDataFrame([(text,), (None,)], "x string").select(xml_element("x", F.col("x")).alias("x")).collect()
    assert ElementTree.fromstring(row[0].x).text == text.replace("\x01", "") and row[1].x == ""


def test_summaries_continue_after_the_numbers_of_the_day(spark):
    issuers = spark.createDataFrame([(i, str(i) * 11, 2, "n", None, None, None) for i in (1, 2)], ISSUERS)
    row = lambda i, issuer, status, path: (i, issuer, 3, "B001", i, dt.datetime(2024, 12, i), None, None, None, None, status, None, None, path, None)
    a, b = "1" * 11, "2" * 11
    vouchers = spark.createDataFrame(
        [
            row(1, 1, 4, f"{a}/{a}-RC-20241231-41.xml"), row(2, 1, 1, None), row(3, 1, 1, f"{a}/{a}-RC-20241230-90.xml"),
            row(4, 2, 1, f"{b}/{b}-RC-20241231-4x.xml"), row(5, 2, 1, f"{a}/{b}-RC-20241231-77.xml"),
        ],
        VOUCHERS,
    )
    totals = spark.createDataFrame([(i, 1, 1, 1, 1) for i in (2, 2, 4)], "voucher_id long, taxed int, exempt int, unaffected int, igv int")
    totals = totals.select("voucher_id", *[F.col(c).cast("decimal(18,2)") for c in totals.columns[1:]])
    got = rounds.repeat_summary_round(vouchers, issuers, totals, run_dir(spark, "test_repeat"), "2024-12-31").collect()
    assert {(r.issuer_id, r.issue_date.day, r.summary_no, r.receipts, r.xml_path) for r in got} == {
        (1, 2, 42, 1, f"{a}/{a}-RC-20241231-42.xml"), (1, 3, 43, 0, None),
        (2, 4, 30, 1, f"{b}/{b}-RC-20241231-30.xml"), (2, 5, 31, 0, None),
    }
