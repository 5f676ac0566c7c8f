"""Streams equal their batch jobs, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import bag, data_dir
from tributa.operators import intake as it
from tributa.sources.tables import load
from tributa.streaming import activity, intake, reconcile


def _split(df, folder: str, key: str, parts: int, repeat: int = 0):
    """Write ``df`` as ``parts`` files ordered by ``key``; the first ``repeat`` rows are delivered again in the last file."""
    ordered = df.orderBy(key).withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for p in range(1, parts + 1):
        chunk = ordered.filter(F.col("_part") == p).drop("_part")
        if p == parts and repeat:
            chunk = chunk.unionByName(ordered.filter(F.col("_part") == 1).drop("_part").limit(repeat))
        chunk.coalesce(1).write.parquet(f"{folder}/part-{p:03d}")
    return [f"{folder}/part-{p:03d}" for p in range(1, parts + 1)]


def test_stream_intake_equals_batch_after_restart(spark):
    t = load(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="intake-stream-")
    src = f"{work}/all"
    _split(t.submissions, src, "submission_id", 4, repeat=5)
    # First run sees two folders, the restart sees all four.
    first = f"{work}/src"
    import shutil

    shutil.copytree(f"{src}/part-001", f"{first}/part-001")
    shutil.copytree(f"{src}/part-002", f"{first}/part-002")
    intake.run_stream_intake(spark, f"{first}/*", t.issuers, t.vouchers, f"{work}/out", f"{work}/cp", max_files=1)
    shutil.copytree(f"{src}/part-003", f"{first}/part-003")
    shutil.copytree(f"{src}/part-004", f"{first}/part-004")
    got = intake.run_stream_intake(spark, f"{first}/*", t.issuers, t.vouchers, f"{work}/out", f"{work}/cp", max_files=1)
    cols = ["submission_id", "entry", "issuer_id", "status", "reject_reason", "ack"]
    sales = it.judge_sales(t.submissions, t.issuers, t.vouchers).select(*cols)
    voids = it.judge_voids(t.submissions, t.issuers, t.vouchers).select(*cols)
    assert bag(got.select(*cols).collect()) == bag(sales.unionByName(voids).collect())


def test_stream_activity_counts_each_request_once(spark):
    t = load(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="activity-stream-")
    _split(t.submissions, f"{work}/src", "submission_id", 3, repeat=4)
    got = activity.run_issuer_activity(spark, f"{work}/src/*", f"{work}/out", f"{work}/cp", max_files=1)
    want = activity.issuer_activity(t.submissions.dropDuplicates(["submission_id"]))
    assert bag(got.collect()) == bag(want.select(*activity.ACTIVITY_COLUMNS).collect())


# A direct, one-answer-at-a-time replay in plain Python, as the check for the stream.

_POLL = {"summary_poll": (2, 3, "Resumen_Enviado"), "ose_void_poll": (1, 6, "Anulando"), "direct_void_poll": (2, 6, "Anulando")}


def _element(body, tag):
    if body is None:
        return None
    m = re.search(r"<((?:[A-Za-z_][\w.\-]*:)?)" + tag + r">(.*?)</\1" + tag + ">", body, re.S)
    return None if m is None else m.group(2)


def _stem(path):
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name else name


def _send_queue(v, ch, cutoff):
    if ch == 1 and v["status_id"] == 1 and v["issued_at"] >= cutoff:
        return "ose_send"
    if ch == 2 and v["status_id"] == 1 and v["doc_type"] == 1:
        return "direct_invoices"
    if v["status_id"] == 5:
        return {1: "ose_void_send", 2: "direct_void_send"}.get(ch)
    return None


def _classify(queue, v, ruc, r):
    """(status, message, ticket, cdr_path, scope) of one answer for one voucher."""
    path, ok = v["xml_path"], r["success"] is True
    if queue == "direct_invoices":
        if not ok:
            return 4, r["error_code"], None, "", "id"
        text = (r["cdr_code"] or "").strip() if r["cdr_code"] is not None else None
        c = int(text) if text and text.isascii() and text.isdigit() else None
        notes = "; ".join(n for n in (r["notes"] or []) if n is not None) if r["notes"] else None
        cdr = None if path is None else f"{ruc}/R-{_stem(path)}.zip"
        if c == 0:
            return 3, notes or "Aceptado", None, cdr, "id"
        if c is not None and 2000 <= c <= 3999:
            return 2, notes or r["error_code"] or text, None, cdr, "id"
        return 4, "Excepcion", None, cdr, "id"
    body = r["body"]
    if queue == "ose_send":
        fault, ack = _element(body, "faultstring"), _element(body, "applicationResponse")
        if fault is not None:
            return 4, fault, None, "", "id"
        if ack is not None:
            return 3, "", None, None if path is None else f"{ruc}/R-{path.rsplit('/', 1)[-1]}", "id"
        return 4, "Respuesta no reconocida", None, "", "id"
    if queue == "ose_void_send":
        ticket, msg = _element(body, "ticket"), _element(body, "message")
        if ticket is not None:
            return 6, "Anulando", ticket, None, "id"
        return 4, msg if msg is not None else "Respuesta no reconocida", None, None, "path"
    if queue == "direct_void_send":
        if ok and r["ticket"] is not None:
            return 6, "Anulando", r["ticket"], None, "id"
        return 4, r["error_code"] or "", None, None, "path"
    if queue == "ose_void_poll":
        content, msg = _element(body, "content"), _element(body, "message")
        if content is not None:
            return 6, "Anulacion Aceptada", None, None if path is None else f"{ruc}/anulaciones/R-{path.rsplit('/', 1)[-1]}", "id"
        return 4, msg if msg is not None else "Respuesta no reconocida", None, "", "id"
    if queue == "direct_void_poll":
        if ok:
            return 6, "Anulacion Aceptada", None, None if path is None else f"{ruc}/anulaciones/R-{_stem(path)}.zip", "id"
        return 4, "No se pudo consultar el ticket", None, "", "id"
    if ok:
        return 3, "Resumen Aceptado", None, None if path is None else f"{ruc}/R-{_stem(path)}.zip", "id"
    return 4, "No se pudo consultar el ticket", None, None, "id"


def brute_force_reconcile(vouchers, issuers, responses, cutoff=dt.datetime(2024, 10, 2), log=None, failed=None):
    """The ledger after all answers; each change is noted in log. With a list failed, failures go there and change nothing."""
    ledger = {v["voucher_id"]: dict(v) for v in vouchers}
    known = {i["issuer_id"]: i for i in issuers}

    def put(v, status, message, ticket, cdr):
        if failed is not None and status == 4:
            return
        if log is not None:
            log.append((r, dict(v), v))
        for k, val in (("status_id", status), ("status_message", message), ("ticket", ticket), ("cdr_path", cdr)):
            if val is not None:
                v[k] = val
        if log is not None:
            log[-1] = (r, log[-1][1], dict(v))

    for r in sorted(responses, key=lambda x: (x["received_at"], x["response_id"])):
        if r["voucher_id"] is not None and r["operation"] in ("sendBill", "sendSummary"):
            v = ledger.get(r["voucher_id"])
            if v is None or v["issuer_id"] not in known:
                continue
            iss = known[v["issuer_id"]]
            queue = _send_queue(v, iss["channel_id"], cutoff)
            wanted = "sendBill" if queue in ("ose_send", "direct_invoices") else "sendSummary"
            if queue is None or wanted != r["operation"]:
                continue
            status, message, ticket, cdr, scope = _classify(queue, v, iss["ruc"], r)
            if failed is not None and status == 4:
                failed.append((v, r, message))
            if scope == "path" and v["xml_path"] is not None:
                for w in ledger.values():
                    if w["issuer_id"] == v["issuer_id"] and w["xml_path"] == v["xml_path"]:
                        put(w, 4, message, None, None)
            else:
                put(v, status, message, ticket, cdr)
        elif r["operation"] == "getStatus" and r["ticket"] is not None:
            hits = []
            for v in ledger.values():
                iss = known.get(v["issuer_id"])
                if iss is None or v["issuer_id"] != r["issuer_id"] or v["ticket"] != r["ticket"]:
                    continue
                for queue, (ch, st, msg) in _POLL.items():
                    if iss["channel_id"] == ch and v["status_id"] == st and v["status_message"] == msg:
                        hits.append((v, queue, iss["ruc"]))
            for v, queue, ruc in hits:
                status, message, ticket, cdr, _ = _classify(queue, v, ruc, r)
                if failed is not None and status == 4:
                    failed.append((v, r, message))
                put(v, status, message, ticket, cdr)
    return ledger


def test_stream_reconcile_equals_one_by_one_replay_with_late_answers(spark):
    """Answers reach the micro-batches out of order, and the stream stops and resumes."""
    t = load(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="reconcile-stream-")
    for k in (2, 0, 1):
        t.responses.filter(f"response_id % 3 = {k}").coalesce(1).write.parquet(f"{work}/src/part={k}")
        got = reconcile.run_stream_reconcile(spark, f"{work}/src/*", t.vouchers, t.issuers, f"{work}/out", f"{work}/cp", max_files=1)
    responses = [r.asDict() for r in t.responses.collect()]
    for r in responses:
        r["received_at"] = r["received_at"].replace(tzinfo=None)
    want = brute_force_reconcile([v.asDict() for v in t.vouchers.collect()], [i.asDict() for i in t.issuers.collect()], responses)
    cols = ["voucher_id", "status_id", "status_message", "ticket", "cdr_path"]
    assert bag(got.select(*cols).collect()) == bag(tuple(v[c] for c in cols) for v in want.values())
