"""Hand-written cases for the rules of each job, on small frames built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from tributa.operators import intake as it
from tributa.operators import queues as q
from tributa.operators import reconcile as rc
from tributa.sources.ledger import scan_ledger
from tributa.sources.schemas import ISSUERS, RESPONSES, SUBMISSIONS, VOUCHERS

T0 = dt.datetime(2024, 10, 5, 10, 0, 0)


def issuer(issuer_id, channel, counter=None, ruc=None):
    return (issuer_id, ruc or f"2010000000{issuer_id}", channel, f"Empresa {issuer_id}", None, None, counter)


def voucher(vid, issuer_id, doc_type=1, status=1, message=None, issued=T0, path=None, ticket=None, series="F001", number=None):
    return (vid, issuer_id, doc_type, series, number or vid, issued, None, "1", "00000042", Decimal("10.00"),
            status, message, ticket, path, None)


def frames(spark, issuers, vouchers):
    return spark.createDataFrame(issuers, ISSUERS), spark.createDataFrame(vouchers, VOUCHERS)


def test_ose_cutoff_is_inclusive(spark):
    iss, vou = frames(spark, [issuer(1, 1)], [
        voucher(1, 1, issued=dt.datetime(2024, 10, 1, 23, 59, 59)),
        voucher(2, 1, issued=dt.datetime(2024, 10, 2, 0, 0, 0)),
    ])
    got = [r.voucher_id for r in q.queue_ose_send(scan_ledger(vou, iss)).collect()]
    assert got == [2]


def test_cap_keeps_lowest_ids_per_issuer(spark):
    rows = [voucher(i, 1) for i in range(1, 82)] + [voucher(100 + i, 3) for i in range(3)]
    iss, vou = frames(spark, [issuer(1, 1), issuer(3, 1)], rows)
    got = q.cap_per_issuer(scan_ledger(vou, iss)).groupBy("issuer_id").agg(F.count("*").alias("n"), F.max("voucher_id").alias("top"))
    assert {(r.issuer_id, r.n, r.top) for r in got.collect()} == {(1, 80, 80), (3, 3, 102)}


def test_unknown_issuer_is_left_out_of_the_ledger_scan(spark):
    iss, vou = frames(spark, [issuer(1, 2)], [voucher(1, 1), voucher(2, 9)])
    assert [r.voucher_id for r in scan_ledger(vou, iss).collect()] == [1]


def _answers(spark, rows):
    full = []
    for r in rows:
        base = dict(response_id=None, received_at=dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc), issuer_id=1,
                    operation="sendBill", voucher_id=None, ticket=None, success=None, error_code=None, cdr_code=None,
                    notes=None, cdr_zip=None, body=None)
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, RESPONSES)


def test_direct_invoice_codes_and_notes(spark):
    codes = ["0", "1999", "2000", "3999", "4000", " 0 ", "ABC", None]
    iss, vou = frames(spark, [issuer(1, 2)], [voucher(i + 1, 1, path=f"2010000000 1/x-{i}.xml") for i in range(len(codes) + 2)])
    answers = [dict(response_id=i + 1, voucher_id=i + 1, success=True, cdr_code=c, cdr_zip=b"PK") for i, c in enumerate(codes)]
    answers.append(dict(response_id=50, voucher_id=len(codes) + 1, success=True, cdr_code="0", notes=["a", "b"]))
    answers.append(dict(response_id=51, voucher_id=len(codes) + 2, success=False, error_code="0111"))
    ledger = scan_ledger(vou, iss)
    got = {r.voucher_id: r for r in rc.classify_direct_invoices(rc.matched_answers(ledger, _answers(spark, answers))).collect()}
    assert [got[i + 1].status_id for i in range(len(codes))] == [3, 4, 2, 2, 4, 3, 4, 4]
    assert got[1].status_message == "Aceptado" and got[3].status_message == "2000"
    assert got[7].status_message == "Excepcion"
    assert got[len(codes) + 1].status_message == "a; b"
    failed = got[len(codes) + 2]
    assert (failed.status_id, failed.status_message, failed.cdr_path) == (4, "0111", "")
    assert got[1].cdr_path.endswith("/R-x-0.zip")


def test_ose_bodies_use_whole_elements(spark):
    bodies = {
        1: "<soap:Fault><faultstring>0111</faultstring></soap:Fault>",
        2: "<br:sendBillResponse><br:applicationResponse>UEs=</br:applicationResponse></br:sendBillResponse>",
        3: "not xml at all",
        4: "<applicationResponse>UEs=</applicationResponse>",
    }
    iss, vou = frames(spark, [issuer(1, 1)], [voucher(i, 1, path=f"r/r-01-F001-{i}.zip") for i in bodies])
    answers = _answers(spark, [dict(response_id=i, voucher_id=i, body=b) for i, b in bodies.items()])
    matched = rc.matched_answers(scan_ledger(vou, iss), answers)
    got = {r.voucher_id: r for r in rc.classify_ose_documents(matched).collect()}
    assert (got[1].status_id, got[1].status_message, got[1].cdr_path, got[1].ack_content) == (4, "0111", "", None)
    assert (got[2].status_id, got[2].status_message, bytes(got[2].ack_content)) == (3, "", b"PK")
    assert got[2].cdr_path == "20100000001/R-r-01-F001-2.zip"
    assert (got[3].status_id, got[3].status_message) == (4, "Respuesta no reconocida")
    assert got[4].status_id == 3


def test_ose_void_send_ticket_and_message(spark):
    iss, vou = frames(spark, [issuer(1, 1)], [
        voucher(1, 1, status=5, path="a/anulaciones/n1.zip"),
        voucher(2, 1, status=5, path="a/anulaciones/n2.zip"),
        voucher(3, 1, status=3, message="Aceptado", path="a/anulaciones/n2.zip"),
    ])
    answers = _answers(spark, [
        dict(response_id=1, voucher_id=1, operation="sendSummary", body="<ns:ticket>123</ns:ticket>"),
        dict(response_id=2, voucher_id=2, operation="sendSummary", body="<message>bad ticket</message>"),
    ])
    ledger = scan_ledger(vou, iss)
    matched = rc.matched_answers(ledger, answers)
    got = {r.voucher_id: r for r in rc.classify_ose_void_sends(matched).collect()}
    assert (got[1].status_id, got[1].status_message, got[1].ticket, got[1].scope) == (6, "Anulando", "123", "id")
    assert (got[2].status_id, got[2].status_message, got[2].scope) == (4, "bad ticket", "path")
    after = {r.voucher_id: r for r in rc.apply_updates(vou, rc.all_updates(ledger, matched)).collect()}
    assert (after[1].status_id, after[1].ticket) == (6, "123")
    assert (after[2].status_id, after[3].status_id, after[3].status_message) == (4, 4, "bad ticket")


def test_void_poll_content_accepts(spark):
    iss, vou = frames(spark, [issuer(1, 1)], [voucher(1, 1, status=6, message="Anulando", ticket="T1", path="a/anulaciones/n.zip")])
    answers = _answers(spark, [dict(response_id=1, operation="getStatus", ticket="T1", body="<content>UEs=</content>")])
    got = rc.classify_ose_void_polls(rc.matched_answers(scan_ledger(vou, iss), answers)).collect()
    assert [(r.status_id, r.status_message, r.cdr_path) for r in got] == [(6, "Anulacion Aceptada", "20100000001/anulaciones/R-n.zip")]


def test_apply_updates_keeps_rows_and_is_idempotent(spark):
    iss, vou = frames(spark, [issuer(1, 2)], [voucher(i, 1, path=f"p/{i}.xml") for i in range(1, 6)] + [voucher(9, 7)])
    answers = _answers(spark, [dict(response_id=i, voucher_id=i, success=True, cdr_code="0") for i in (1, 2)])
    ledger = scan_ledger(vou, iss)
    once = rc.apply_updates(vou, rc.all_updates(ledger, rc.matched_answers(ledger, answers)))
    assert once.count() == vou.count()
    again_ledger = scan_ledger(once, iss)
    twice = rc.apply_updates(once, rc.all_updates(again_ledger, rc.matched_answers(again_ledger, answers)))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def _submission(sid, entry, file_name, channel=2, ruc="20100000001", payload=b"a|b|", payload_2=None, reason=None,
                at=dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)):
    return (sid, at, channel, entry, ruc, file_name, payload, payload_2, reason)


def test_payload_decoding_per_entry_point(spark):
    subs = spark.createDataFrame([
        _submission(1, "standard", "x.txt", payload=bytes([0x4E, 0x49, 0xD1, 0x4F])),
        _submission(2, "credit", "x.txt", payload=b"D'A", payload_2=b"B"),
        _submission(3, "credit", "x.txt", channel=1, payload=b"D'A", payload_2=b"B"),
        _submission(4, "void_portal", "x.txt", payload=b"k|v|", reason="sin stock "),
        _submission(5, "void_portal", "x.txt", channel=1, payload=b"k|v|", reason=None),
        _submission(6, "void", "x.txt", payload=bytes([0xFF, 0xFE])),
        _submission(7, "void", "x.txt", payload=b""),
    ], SUBMISSIONS)
    got = {r.submission_id: r.text for r in it.normalize_submissions(subs).collect()}
    assert got == {1: "NIÑO", 2: "DAB", 3: "DA", 4: "k|v| motivo_de_baja|sin stock |", 5: "k|v|motivo_de_baja||", 6: None, 7: ""}


def test_payload_fields_keep_order_repeats_and_a_lone_key(spark):
    subs = spark.createDataFrame([
        _submission(1, "void", "x.txt", payload=b" a |1|a|2|b"),
        _submission(2, "void", "x.txt", payload=b""),
    ], SUBMISSIONS)
    rows = it.extract_payload_fields(it.normalize_submissions(subs)).orderBy("submission_id", "pos").collect()
    assert [(r.pos, r.key, r.value) for r in rows] == [(1, "a", "1"), (2, "a", "2"), (3, "b", None)]
    js = {r.submission_id: r.json for r in it.payload_json(it.normalize_submissions(subs)).collect()}
    assert js[2] == "[]" and '"value":null' in js[1]


def test_file_names_routes_and_void_targets(spark):
    subs = spark.createDataFrame([
        _submission(1, "standard", "20100000001-04-F001-00012.txt"),
        _submission(2, "standard", "20100000001-04-F001-12.TXT", channel=1),
        _submission(3, "standard", "20100000001-01-F001-1x.txt"),
        _submission(4, "standard", "20100000001-01-F001-1.json"),
        _submission(5, "void", "BAJA-20100000001-02-B001-00000123.txt"),
        _submission(6, "void", "BAJA-20100000001-03-B001-1.txt"),
        _submission(7, "void_portal", "BAJA-20100000001-3-B001-1.txt"),
        _submission(8, "void_portal", "BAJA-20100000001-02-B001-1.txt"),
        _submission(9, "void", "BAJA-20999999999-01-F001-1.txt"),
    ], SUBMISSIONS)
    keyed = {r.submission_id: r for r in it.key_submissions(subs).collect()}
    assert keyed[1].number == 12 and keyed[1].reject_reason is None
    assert keyed[3].reject_reason == "bad_name" and keyed[4].reject_reason == "bad_extension"
    routed = {r.submission_id: r for r in it.route_documents(it.key_submissions(subs)).collect()}
    assert routed[1].route_reject == "unsupported_type" and routed[2].doc_kind == "debit_note"
    voids = {r.submission_id: r for r in it.route_voids(it.key_void_requests(subs)).collect()}
    assert voids[5].number == 123 and voids[5].doc_kind == "receipt"
    assert voids[6].route_reject == "unsupported_type" and voids[7].doc_kind == "receipt"
    assert voids[8].route_reject == "unsupported_type" and voids[9].reject_reason == "issuer_mismatch"
