"""Reconciling the authority's answers with the ledger.

Answers to sends are keyed by voucher_id; answers to polls by (issuer_id,
ticket).  :func:`matched_answers` pairs every queued voucher with the latest
answer to it (one pre-aggregated row per key, so a voucher answered twice
costs one row).  The ``classify_*`` functions turn matched answers into
ledger updates; :func:`apply_updates` writes the latest update of each
voucher into a new ledger.

Update rows carry: voucher_id, issuer_id, status_id, status_message, ticket,
cdr_path (null = leave unchanged, '' is a value), answered_at and
response_id (the answer's arrival order, which settles conflicts).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.functions.keyset import only_asked_for
from tributa.functions.text import base_name, digits_as_long, element_text, file_stem, strip_space
from tributa.operators.queues import DEFAULT_CAP, DEFAULT_CUTOFF, QUEUES, queue_membership
from tributa.sources.schemas import VOUCHER_COLUMNS

# Ledger messages written by reconciliation.
ACCEPTED = "Aceptado"
EXCEPTION = "Excepcion"
SUMMARY_ACCEPTED = "Resumen Aceptado"
VOIDING = "Anulando"
VOID_ACCEPTED = "Anulacion Aceptada"
POLL_FAILED = "No se pudo consultar el ticket"
UNRECOGNISED = "Respuesta no reconocida"

ANSWER_FIELDS = ["response_id", "received_at", "ticket", "success", "error_code", "cdr_code", "notes", "cdr_zip", "body"]
UPDATE_COLUMNS = ["voucher_id", "issuer_id", "status_id", "status_message", "ticket", "cdr_path", "answered_at", "response_id"]
MUTABLE = ["status_id", "status_message", "ticket", "cdr_path"]


def _operation_of_queue() -> Column:
    out = None
    for name, q in QUEUES.items():
        if q.kind == "send":
            out = F.when(F.col("queue") == name, q.operation) if out is None else out.when(F.col("queue") == name, q.operation)
    return out


def _answer_key() -> Column:
    """Key an answer is looked up by: the voucher for sends, the issuer's ticket for polls."""
    return (
        F.when(
            F.col("voucher_id").isNotNull() & F.col("operation").isin("sendBill", "sendSummary"),
            F.concat_ws("|", F.lit("S"), F.col("operation"), F.col("voucher_id").cast("string")),
        )
        .when(
            (F.col("operation") == "getStatus") & F.col("ticket").isNotNull(),
            F.concat_ws("|", F.lit("P"), F.col("issuer_id").cast("string"), F.col("ticket")),
        )
    )


def _member_key() -> Column:
    """The answer key each queued voucher waits for."""
    op = _operation_of_queue()
    poll = F.col("queue").isin(*[n for n, q in QUEUES.items() if q.kind == "poll"])
    return F.when(
        poll & F.col("ticket").isNotNull(),
        F.concat_ws("|", F.lit("P"), F.col("issuer_id").cast("string"), F.col("ticket")),
    ).when(op.isNotNull(), F.concat_ws("|", F.lit("S"), op, F.col("voucher_id").cast("string")))


def latest_answers(responses: DataFrame) -> DataFrame:
    """One row per answer key: how many answers, and the latest one's id (by received_at, then response_id).

    Archives and bodies aren't part of the aggregation; they are fetched for the latest answers only.
    """
    keyed = responses.select(_answer_key().alias("_key"), F.struct("received_at", "response_id").alias("_order"))
    latest = keyed.filter(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.count(F.lit(1)).alias("answers"), F.max("_order").alias("_order")
    )
    return latest.select("_key", "answers", F.col("_order.response_id").alias("response_id"))


def answered_vouchers(
    ledger: DataFrame,
    responses: DataFrame,
    cutoff=DEFAULT_CUTOFF,
    cap: int | None = DEFAULT_CAP,
    queues: list[str] | None = None,
) -> DataFrame:
    """Every queued voucher that has an answer, with the number of answers and the latest one's response_id.

    Sends and polls are matched in one join on a combined key, so the queue
    rows and the answers are each computed once.
    """
    wanted = [n for n in (queues or list(QUEUES)) if QUEUES[n].kind in ("send", "poll")]
    members = queue_membership(ledger, cutoff, cap, wanted).withColumn("_key", _member_key())
    return members.filter(F.col("_key").isNotNull()).join(latest_answers(responses), "_key").drop("_key")


def matched_answers(
    ledger: DataFrame,
    responses: DataFrame,
    cutoff=DEFAULT_CUTOFF,
    cap: int | None = DEFAULT_CAP,
    queues: list[str] | None = None,
) -> DataFrame:
    """The rows of :func:`answered_vouchers` with the latest answer's fields.

    Columns: queue, voucher_id, issuer_id, ruc, channel_id, xml_path, ticket
    (the voucher's), answers, response_id, answer (struct of the response's fields).
    """
    answered = answered_vouchers(ledger, responses, cutoff, cap, queues)
    fields = only_asked_for(responses.select("response_id", F.struct(*ANSWER_FIELDS).alias("answer")), "response_id", answered)
    return answered.join(fields, "response_id")


def match_responses(answered: DataFrame) -> DataFrame:
    return answered.select("queue", "voucher_id", "issuer_id", "response_id", "answers")


def _null() -> Column:
    return F.lit(None)


def _ack_path(folder: str, name: Column) -> Column:
    return F.when(F.col("xml_path").isNotNull(), F.concat(F.col("ruc"), F.lit(folder), name))


def _decoded(b64_text: Column) -> Column:
    """Bytes of base64 text after removing white space; null when not valid base64."""
    return F.try_to_binary(F.regexp_replace(b64_text, r"\s+", ""), F.lit("base64"))


def _reading(prefix: str = "") -> dict[str, Column]:
    """Each value that the rules read from an answer's fields: its flag, code and notes, and the elements of its body."""
    body = F.col(f"{prefix}body")
    code_text = strip_space(F.col(f"{prefix}cdr_code"))
    notes = F.col(f"{prefix}notes")
    return {
        "_ok": F.coalesce(F.col(f"{prefix}success"), F.lit(False)),
        "_code_text": code_text,
        "_code": digits_as_long(code_text),
        "_notes": F.when(F.coalesce(F.size(notes), F.lit(0)) > 0, F.array_join(notes, "; ")),
        **{f"_el_{tag}": element_text(body, tag) for tag in ("faultstring", "applicationResponse", "ticket", "message", "content")},
    }


def _with_names(matched: DataFrame) -> DataFrame:
    return matched.withColumns({"_stem": file_stem(F.col("xml_path")), "_base": base_name(F.col("xml_path"))})


def _prepared(matched: DataFrame) -> DataFrame:
    """Matched rows with each value the rules read computed once: answer elements, code, notes, names."""
    return _with_names(matched.select("*", *[value.alias(name) for name, value in _reading("answer.").items()]))


def short_answer() -> Column:
    """What an answer says, without the archives in it: enough for :func:`judged`, and cheap to move."""
    fields = F.struct("ticket", "error_code", F.lit(None).cast("binary").alias("cdr_zip"))
    said = {n: F.when(v.isNotNull(), "") if n in ("_el_applicationResponse", "_el_content") else v for n, v in _reading().items()}
    return F.struct(fields.alias("answer"), *[v.alias(n) for n, v in said.items()])


def _el(tag: str) -> Column:
    return F.col(f"_el_{tag}")


# Each rule maps a prepared matched row of one queue to the fields of its ledger
# update: status_id, status_message, ticket, cdr_path, scope ('id' or 'path')
# and the acknowledgement bytes to store (ack_content).


def _rule_direct_invoices() -> dict[str, Column]:
    ok, code = F.col("_ok"), F.col("_code")
    rejected = code.between(2000, 3999)
    return {
        "status_id": F.when(~ok, 4).when(code == 0, 3).when(rejected, 2).otherwise(4),
        "status_message": F.when(~ok, F.col("answer.error_code"))
        .when(code == 0, F.coalesce(F.col("_notes"), F.lit(ACCEPTED)))
        .when(rejected, F.coalesce(F.col("_notes"), F.col("answer.error_code"), F.col("_code_text")))
        .otherwise(F.lit(EXCEPTION)),
        "ticket": _null(),
        "cdr_path": F.when(~ok, F.lit("")).otherwise(_ack_path("/R-", F.concat(F.col("_stem"), F.lit(".zip")))),
        "scope": F.lit("id"),
        "ack_content": F.when(ok, F.col("answer.cdr_zip")),
    }


def _rule_ose_documents() -> dict[str, Column]:
    fault = _el("faultstring").isNotNull()
    acked = ~fault & _el("applicationResponse").isNotNull()
    return {
        "status_id": F.when(acked, 3).otherwise(4),
        "status_message": F.when(fault, _el("faultstring")).when(acked, F.lit("")).otherwise(F.lit(UNRECOGNISED)),
        "ticket": _null(),
        "cdr_path": F.when(acked, _ack_path("/R-", F.col("_base"))).otherwise(F.lit("")),
        "scope": F.lit("id"),
        "ack_content": F.when(acked, _decoded(_el("applicationResponse"))),
    }


def _rule_ose_void_sends() -> dict[str, Column]:
    has_ticket = _el("ticket").isNotNull()
    return {
        "status_id": F.when(has_ticket, 6).otherwise(4),
        "status_message": F.when(has_ticket, F.lit(VOIDING)).otherwise(F.coalesce(_el("message"), F.lit(UNRECOGNISED))),
        "ticket": _el("ticket"),
        "cdr_path": _null(),
        "scope": F.when(has_ticket, F.lit("id")).otherwise(F.lit("path")),
        "ack_content": _null(),
    }


def _rule_direct_void_sends() -> dict[str, Column]:
    sent = F.col("_ok") & F.col("answer.ticket").isNotNull()
    return {
        "status_id": F.when(sent, 6).otherwise(4),
        "status_message": F.when(sent, F.lit(VOIDING)).otherwise(F.coalesce(F.col("answer.error_code"), F.lit(""))),
        "ticket": F.when(sent, F.col("answer.ticket")),
        "cdr_path": _null(),
        "scope": F.when(sent, F.lit("id")).otherwise(F.lit("path")),
        "ack_content": _null(),
    }


def _rule_ose_void_polls() -> dict[str, Column]:
    content = _el("content").isNotNull()
    return {
        "status_id": F.when(content, 6).otherwise(4),
        "status_message": F.when(content, F.lit(VOID_ACCEPTED)).otherwise(F.coalesce(_el("message"), F.lit(UNRECOGNISED))),
        "ticket": _null(),
        "cdr_path": F.when(content, _ack_path("/anulaciones/R-", F.col("_base"))).otherwise(F.lit("")),
        "scope": F.lit("id"),
        "ack_content": F.when(content, _decoded(_el("content"))),
    }


def _rule_direct_void_polls() -> dict[str, Column]:
    ok = F.col("_ok")
    return {
        "status_id": F.when(ok, 6).otherwise(4),
        "status_message": F.when(ok, F.lit(VOID_ACCEPTED)).otherwise(F.lit(POLL_FAILED)),
        "ticket": _null(),
        "cdr_path": F.when(ok, _ack_path("/anulaciones/R-", F.concat(F.col("_stem"), F.lit(".zip")))).otherwise(F.lit("")),
        "scope": F.lit("id"),
        "ack_content": F.when(ok, F.col("answer.cdr_zip")),
    }


def _rule_summary_polls() -> dict[str, Column]:
    ok = F.col("_ok")
    return {
        "status_id": F.when(ok, 3).otherwise(4),
        "status_message": F.when(ok, F.lit(SUMMARY_ACCEPTED)).otherwise(F.lit(POLL_FAILED)),
        "ticket": _null(),
        "cdr_path": F.when(ok, _ack_path("/R-", F.concat(F.col("_stem"), F.lit(".zip")))),
        "scope": F.lit("id"),
        "ack_content": F.when(ok, F.col("answer.cdr_zip")),
    }


RULES = {
    "direct_invoices": _rule_direct_invoices,
    "ose_send": _rule_ose_documents,
    "ose_void_send": _rule_ose_void_sends,
    "direct_void_send": _rule_direct_void_sends,
    "ose_void_poll": _rule_ose_void_polls,
    "direct_void_poll": _rule_direct_void_polls,
    "summary_poll": _rule_summary_polls,
}

_FIELD_TYPES = {
    "status_id": "int", "status_message": "string", "ticket": "string", "cdr_path": "string",
    "scope": "string", "ack_content": "binary",
}


def _classified(rows: DataFrame, fields: dict[str, Column]) -> DataFrame:
    return rows.select(
        "voucher_id",
        "issuer_id",
        "ruc",
        "xml_path",
        *[fields[name].cast(t).alias(name) for name, t in _FIELD_TYPES.items()],
        F.col("answer.received_at").alias("answered_at"),
        F.col("answer.response_id").alias("response_id"),
    )


def classify(matched: DataFrame, queue: str) -> DataFrame:
    """Ledger updates for the matched rows of one queue."""
    return _classified(_prepared(matched.filter(F.col("queue") == queue)), RULES[queue]())


def _fields_by_queue() -> dict[str, Column]:
    """The update fields for rows of any queue (a CASE per field)."""
    rules = {q: r() for q, r in RULES.items()}
    fields = {}
    for name in _FIELD_TYPES:
        expr = None
        for q, fields_of_q in rules.items():
            value = fields_of_q[name].cast(_FIELD_TYPES[name])
            expr = F.when(F.col("queue") == q, value) if expr is None else expr.when(F.col("queue") == q, value)
        fields[name] = expr
    return fields


def classify_all(matched: DataFrame) -> DataFrame:
    """Ledger updates for matched rows of every queue in one projection."""
    return _classified(_prepared(matched.filter(F.col("queue").isin(*RULES))), _fields_by_queue())


def judged(matched: DataFrame) -> DataFrame:
    """Queued vouchers with a :func:`short_answer` named ``said``, which gives way to ``new``, the ledger update's fields."""
    rows = _with_names(matched.select("*", "said.*"))
    fields = [value.alias(name) for name, value in _fields_by_queue().items() if name != "ack_content"]
    return rows.select(*[c for c in matched.columns if c != "said"], F.struct(*fields).alias("new"))


def classify_direct_invoices(matched: DataFrame) -> DataFrame:
    return classify(matched, "direct_invoices")


def classify_ose_documents(matched: DataFrame) -> DataFrame:
    return classify(matched, "ose_send")


def classify_ose_void_sends(matched: DataFrame) -> DataFrame:
    return classify(matched, "ose_void_send")


def classify_direct_void_sends(matched: DataFrame) -> DataFrame:
    return classify(matched, "direct_void_send")


def classify_ose_void_polls(matched: DataFrame) -> DataFrame:
    return classify(matched, "ose_void_poll")


def classify_direct_void_polls(matched: DataFrame) -> DataFrame:
    return classify(matched, "direct_void_poll")


def classify_summary_polls(matched: DataFrame) -> DataFrame:
    return classify(matched, "summary_poll")


def spread_failures(ledger: DataFrame, failures: DataFrame) -> DataFrame:
    """Each failed void send moves every ledger row on the same (issuer, path) to state 4.

    Per path only the latest failure counts. A failure without a path applies to
    its own voucher only.
    """
    path = ["issuer_id", "xml_path"]
    cause = ["status_message", "answered_at", "response_id", "source_voucher_id"]
    failed = failures.filter(F.col("scope") == "path").withColumn("source_voucher_id", F.col("voucher_id"))
    latest = failed.filter(F.col("xml_path").isNotNull()).groupBy(*path).agg(
        F.max_by(F.struct(*cause), F.struct("answered_at", "response_id")).alias("_cause")
    )
    on_path = ledger.select("voucher_id", *path).join(latest, path).select("voucher_id", "issuer_id", "_cause.*")
    alone = failed.filter(F.col("xml_path").isNull()).select("voucher_id", "issuer_id", *cause)
    unchanged = F.lit(None).cast("string")
    return on_path.unionByName(alone).select(
        "voucher_id", "issuer_id", F.lit(4).alias("status_id"), "status_message", unchanged.alias("ticket"),
        unchanged.alias("cdr_path"), "answered_at", "response_id", "source_voucher_id",
    )


def id_scoped(updates: DataFrame) -> DataFrame:
    return updates.filter(F.col("scope") == "id")


def updates_of(ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """The ledger updates of classified answers: id-scoped ones as they are, path-scoped void failures spread."""
    return id_scoped(classified).select(*UPDATE_COLUMNS).unionByName(spread_failures(ledger, classified).select(*UPDATE_COLUMNS))


def all_updates(ledger: DataFrame, matched: DataFrame) -> DataFrame:
    """Updates of every queue."""
    return updates_of(ledger, classify_all(matched))


def apply_updates(
    vouchers: DataFrame, updates: DataFrame, fields: list[str] = MUTABLE, change_flag: str | None = None
) -> DataFrame:
    """The ledger with each voucher's latest update applied; non-null ``fields`` replace stored ones.

    Updates are reduced to one row per voucher first (small groups), then
    joined to the ledger on its key; the row count is the ledger's.  Updates
    without an answer order (answered_at, response_id) are taken as is.  With
    ``change_flag`` a boolean column of that name tells whether the row's
    status, message, ticket or acknowledgement path changed.
    """
    joined, new = _updated(vouchers, updates, fields, "left")
    out = [new[c].alias(c) for c in VOUCHER_COLUMNS]
    if change_flag:
        out.append(_differs(vouchers, new, MUTABLE).alias(change_flag))
    return joined.select(*out)


def changed_rows(vouchers: DataFrame, updates: DataFrame, fields: list[str] = MUTABLE) -> DataFrame:
    """The rows of :func:`apply_updates` that differ from the stored ones, without the rest of the ledger.

    Rows without an update are dropped before the join, so ``updates`` is read twice and should be a written table.
    """
    vouchers = only_asked_for(vouchers, "voucher_id", updates)
    joined, new = _updated(vouchers, updates, fields, "inner")
    return joined.filter(_differs(vouchers, new, fields)).select(*[new[c].alias(c) for c in VOUCHER_COLUMNS])


def _updated(vouchers: DataFrame, updates: DataFrame, fields: list[str], how: str) -> tuple[DataFrame, dict[str, Column]]:
    """Vouchers joined to their latest update, and the new value of each column."""
    order = F.struct(
        F.col("answered_at") if "answered_at" in updates.columns else F.lit(None).cast("timestamp"),
        F.col("response_id") if "response_id" in updates.columns else F.lit(None).cast("long"),
    )
    latest = updates.groupBy(F.col("voucher_id").alias("_vid")).agg(F.max_by(F.struct(*fields), order).alias("_u"))
    joined = vouchers.join(latest, vouchers["voucher_id"] == latest["_vid"], how)
    return joined, {c: F.coalesce(F.col(f"_u.{c}"), vouchers[c]) if c in fields else vouchers[c] for c in VOUCHER_COLUMNS}


def _differs(vouchers: DataFrame, new: dict[str, Column], fields: list[str]) -> Column:
    return reduce(Column.__or__, [~new[c].eqNullSafe(vouchers[c]) for c in fields])


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Before and after of each voucher whose state, message, ticket or acknowledgement path changed."""
    a = after.select("voucher_id", *[F.col(c).alias(f"new_{c}") for c in MUTABLE])
    joined = before.select("voucher_id", "issuer_id", *[F.col(c).alias(f"old_{c}") for c in MUTABLE]).join(a, "voucher_id")
    changed = reduce(lambda x, y: x | y, [~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in MUTABLE])
    cols = ["voucher_id", "issuer_id"] + [f"{p}_{c}" for c in MUTABLE for p in ("old", "new")]
    return joined.filter(changed).select(*cols)


def conflicting_answers(ledger: DataFrame, responses: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Queued vouchers whose answers, each taken alone, would put them in different states.

    Every matching answer counts, and the send queue has no cap. ``outcomes`` and ``response_ids`` hold one entry
    per answer, in order of arrival. Only vouchers answered more than once are classified, without archives.
    """
    slim = responses.withColumn("cdr_zip", F.lit(None).cast("binary"))
    keyed = slim.select(_answer_key().alias("_key"), F.struct(*ANSWER_FIELDS).alias("answer")).filter(F.col("_key").isNotNull())
    repeated = latest_answers(responses).filter(F.col("answers") > 1).select("_key")
    members = queue_membership(ledger, cutoff, None).withColumn("_key", _member_key()).join(repeated, "_key", "left_semi")
    outcomes = classify_all(members.join(only_asked_for(keyed, "_key", members), "_key"))
    each = F.sort_array(F.collect_list(F.struct("answered_at", "response_id", "status_id")))
    found = outcomes.groupBy("voucher_id", "issuer_id").agg(each.alias("_each"), F.min("status_id").alias("_low"), F.max("status_id").alias("_high"))
    return found.filter("_low != _high").join(members.select("voucher_id", "queue"), "voucher_id").select(
        "queue", "voucher_id", "issuer_id", F.size("_each").cast("long").alias("answers"),
        F.col("_each.status_id").alias("outcomes"), F.col("_each.response_id").alias("response_ids"),
    )


def unanswered_requests(ledger: DataFrame, matched: DataFrame, cutoff=DEFAULT_CUTOFF, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Per queue and issuer: queued vouchers without an answer and the oldest one's issue time.

    All nine queues count; the summary and receipt-void queues get no direct
    answers, so all of their vouchers are waiting.
    """
    members = queue_membership(ledger, cutoff, cap, list(QUEUES))
    answered = matched.select("queue", "voucher_id")
    return (
        members.join(answered, ["queue", "voucher_id"], "left_anti")
        .groupBy("queue", "issuer_id")
        .agg(F.count(F.lit(1)).alias("unanswered"), F.min("issued_at").alias("oldest_issued_at"))
    )


# Reference SQL for tests.

MATCH_RESPONSES_SQL = """
WITH l AS (SELECT v.*, i.channel_id FROM vouchers v JOIN issuers i USING (issuer_id)),
m AS (
  SELECT 'ose_send' AS queue, voucher_id, issuer_id, ticket, 'sendBill' AS op FROM (
    SELECT *, row_number() OVER (PARTITION BY issuer_id ORDER BY voucher_id) AS rk FROM l
    WHERE channel_id = 1 AND status_id = 1 AND issued_at >= TIMESTAMP '2024-10-02 00:00:00') WHERE rk <= 80
  UNION ALL SELECT 'direct_invoices', voucher_id, issuer_id, ticket, 'sendBill' FROM l
    WHERE channel_id = 2 AND doc_type = 1 AND status_id = 1
  UNION ALL SELECT 'ose_void_send', voucher_id, issuer_id, ticket, 'sendSummary' FROM l WHERE channel_id = 1 AND status_id = 5
  UNION ALL SELECT 'direct_void_send', voucher_id, issuer_id, ticket, 'sendSummary' FROM l WHERE channel_id = 2 AND status_id = 5
  UNION ALL SELECT 'summary_poll', voucher_id, issuer_id, ticket, NULL FROM l
    WHERE channel_id = 2 AND status_id = 3 AND status_message = 'Resumen_Enviado'
  UNION ALL SELECT 'ose_void_poll', voucher_id, issuer_id, ticket, NULL FROM l
    WHERE channel_id = 1 AND status_id = 6 AND status_message = 'Anulando'
  UNION ALL SELECT 'direct_void_poll', voucher_id, issuer_id, ticket, NULL FROM l
    WHERE channel_id = 2 AND status_id = 6 AND status_message = 'Anulando'
),
sends AS (
  SELECT operation, voucher_id, count(*) AS answers,
         arg_max(response_id, struct_pack(t := received_at, r := response_id)) AS response_id
  FROM responses WHERE voucher_id IS NOT NULL AND operation IN ('sendBill', 'sendSummary') GROUP BY operation, voucher_id
),
polls AS (
  SELECT issuer_id, ticket, count(*) AS answers,
         arg_max(response_id, struct_pack(t := received_at, r := response_id)) AS response_id
  FROM responses WHERE operation = 'getStatus' AND ticket IS NOT NULL GROUP BY issuer_id, ticket
)
SELECT m.queue, m.voucher_id, m.issuer_id, s.response_id, s.answers
FROM m JOIN sends s ON m.op = s.operation AND m.voucher_id = s.voucher_id
UNION ALL
SELECT m.queue, m.voucher_id, m.issuer_id, p.response_id, p.answers
FROM m JOIN polls p ON m.op IS NULL AND m.issuer_id = p.issuer_id AND m.ticket = p.ticket
"""

_MATCHED_ANSWERS_SQL = f"""(
  SELECT mr.queue, mr.voucher_id, mr.issuer_id, i.ruc, v.xml_path,
         regexp_replace(regexp_extract(v.xml_path, '([^/]*)$', 1), '\\.[^.]*$', '') AS stem,
         r.success, r.error_code, r.cdr_code, r.notes, r.ticket AS answer_ticket
  FROM ({MATCH_RESPONSES_SQL}) mr JOIN responses r USING (response_id)
  JOIN vouchers v ON v.voucher_id = mr.voucher_id JOIN issuers i ON i.issuer_id = mr.issuer_id)"""

CLASSIFY_DIRECT_INVOICES_SQL = f"""
WITH x AS (
  SELECT *, coalesce(success, false) AS ok, regexp_replace(cdr_code, '^\\s+|\\s+$', '', 'g') AS code_text,
         CASE WHEN len(notes) > 0 THEN array_to_string(notes, '; ') END AS notes_msg
  FROM {_MATCHED_ANSWERS_SQL} WHERE queue = 'direct_invoices'
), y AS (
  SELECT *, CASE WHEN regexp_full_match(code_text, '[0-9]+') THEN TRY_CAST(TRY_CAST(code_text AS DECIMAL(38,0)) AS BIGINT) END AS code
  FROM x
)
SELECT voucher_id, issuer_id,
       CASE WHEN NOT ok THEN 4 WHEN code = 0 THEN 3 WHEN code BETWEEN 2000 AND 3999 THEN 2 ELSE 4 END AS status_id,
       CASE WHEN NOT ok THEN error_code WHEN code = 0 THEN coalesce(notes_msg, 'Aceptado')
            WHEN code BETWEEN 2000 AND 3999 THEN coalesce(notes_msg, error_code, code_text) ELSE 'Excepcion' END AS status_message,
       CASE WHEN NOT ok THEN '' WHEN xml_path IS NOT NULL THEN ruc || '/R-' || stem || '.zip' END AS cdr_path
FROM y
"""

CLASSIFY_DIRECT_VOID_SENDS_SQL = f"""
SELECT voucher_id, issuer_id,
       CASE WHEN coalesce(success, false) AND answer_ticket IS NOT NULL THEN 6 ELSE 4 END AS status_id,
       CASE WHEN coalesce(success, false) AND answer_ticket IS NOT NULL THEN 'Anulando' ELSE coalesce(error_code, '') END AS status_message,
       CASE WHEN coalesce(success, false) AND answer_ticket IS NOT NULL THEN answer_ticket END AS ticket,
       CASE WHEN coalesce(success, false) AND answer_ticket IS NOT NULL THEN 'id' ELSE 'path' END AS scope
FROM {_MATCHED_ANSWERS_SQL} WHERE queue = 'direct_void_send'
"""

CLASSIFY_DIRECT_VOID_POLLS_SQL = f"""
SELECT voucher_id, issuer_id,
       CASE WHEN success THEN 6 ELSE 4 END AS status_id,
       CASE WHEN success THEN 'Anulacion Aceptada' ELSE 'No se pudo consultar el ticket' END AS status_message,
       CASE WHEN success THEN CASE WHEN xml_path IS NOT NULL THEN ruc || '/anulaciones/R-' || stem || '.zip' END ELSE '' END AS cdr_path
FROM {_MATCHED_ANSWERS_SQL} WHERE queue = 'direct_void_poll'
"""

CLASSIFY_SUMMARY_POLLS_SQL = f"""
SELECT voucher_id, issuer_id,
       CASE WHEN success THEN 3 ELSE 4 END AS status_id,
       CASE WHEN success THEN 'Resumen Aceptado' ELSE 'No se pudo consultar el ticket' END AS status_message,
       CASE WHEN success AND xml_path IS NOT NULL THEN ruc || '/R-' || stem || '.zip' END AS cdr_path
FROM {_MATCHED_ANSWERS_SQL} WHERE queue = 'summary_poll'
"""
