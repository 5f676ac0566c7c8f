"""Intake of incoming requests: decode, parse, validate, route and judge.

Requests arrive on four entry points per channel: ``standard`` and
``credit`` sales documents, ``void`` and ``void_portal`` void requests.  Each
step below adds columns to the request table; the two ``intake_*`` jobs
combine them into one verdict per request (accepted with an
acknowledgement label, or rejected with its first reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.functions.keyset import only_asked_for
from tributa.functions.sequence import number_rows
from tributa.functions.text import digits_as_long, lima_time, split_extension, strip_space, token
from tributa.sources.schemas import VOUCHERS

ENTRIES = ["standard", "credit", "void", "void_portal"]
SALES_ENTRIES = ["standard", "credit"]
VOID_ENTRIES = ["void", "void_portal"]

# Acknowledgement labels returned to the sender, by channel (1 intermediary, 2 direct).
SALES_ACK = {1: "Procesando OSE", 2: "Proceso-Aceptado"}
VOID_ACK = {1: "Anulado OSE", 2: "Por Anular"}

# Sales routes: (channel_id, entry, type code) -> (document kind, whether a PDF is made).
SALES_ROUTES = {
    (2, "standard", 1): ("invoice", True),
    (2, "standard", 2): ("receipt", True),
    (2, "standard", 3): ("credit_note", True),
    (1, "standard", 1): ("invoice", True),
    (1, "standard", 2): ("receipt", True),
    (1, "standard", 3): ("credit_note", True),
    (1, "standard", 4): ("debit_note", True),
    (2, "credit", 1): ("credit_sale", False),
    (2, "credit", 2): ("receipt", True),
    (1, "credit", 1): ("credit_sale", True),
}

# Void routes: (entry, type code) -> kind of the voided document; the same on both channels.
VOID_ROUTES = {
    ("void", 1): "invoice",
    ("void", 2): "receipt",
    ("void_portal", 1): "invoice",
    ("void_portal", 3): "receipt",
}

# Ledger doc_type of each sales type code, and of each voided document kind.
SALES_DOC_TYPE = {1: 1, 2: 3, 3: 7, 4: 8}
VOID_DOC_TYPE = {"invoice": 1, "receipt": 3}

VOID_REASON_KEY = "motivo_de_baja"


def _lookup(expr_by_key: dict, key: Column, default=None) -> Column:
    out = None
    for k, v in expr_by_key.items():
        cond = key == F.lit(k)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out.otherwise(default) if default is not None else out


# Reading ---------------------------------------------------------------------


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission_id; repeated deliveries are identical copies."""
    return submissions.dropDuplicates(["submission_id"])


def read_submissions(submissions: DataFrame) -> DataFrame:
    well_formed = (
        F.col("entry").isin(*ENTRIES)
        & F.col("channel_id").isin(1, 2)
        & (F.length("file_name") > 0)
    )
    return distinct_submissions(submissions).withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))


# Payload text ----------------------------------------------------------------


def _utf8(b: Column) -> Column:
    """Bytes read as UTF-8 text; null when they are not valid UTF-8."""
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def payload_text(channel: Column, entry: Column) -> Column:
    """Each entry point's clean-up of the payload into text."""
    payload = F.col("payload")
    latin1 = F.decode(payload, "ISO-8859-1")
    utf8 = _utf8(payload)
    second = F.when(F.col("payload_2").isNull(), F.lit("")).otherwise(_utf8(F.col("payload_2")))
    reason = F.concat(F.lit(VOID_REASON_KEY + "|"), F.coalesce(F.col("void_reason"), F.lit("")), F.lit("|"))
    text = (
        F.when(entry == "standard", latin1)
        .when((entry == "credit") & (channel == 2), F.replace(F.concat(utf8, second), F.lit("'"), F.lit("")))
        .when((entry == "credit") & (channel == 1), F.replace(utf8, F.lit("'"), F.lit("")))
        .when(entry == "void", utf8)
        .when((entry == "void_portal") & (channel == 2), F.concat(utf8, F.lit(" "), reason))
        .when((entry == "void_portal") & (channel == 1), F.concat(utf8, reason))
    )
    return F.when(payload.isNotNull() & channel.isin(1, 2), text)


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    return distinct_submissions(submissions).select(
        "submission_id", "channel_id", "entry", payload_text(F.col("channel_id"), F.col("entry")).alias("text")
    )


def payload_pieces(text: Column) -> Column:
    """Pieces of a pipe-separated text; a final empty piece (after the closing '|') is dropped."""
    pieces = F.split(text, r"\|", -1)
    return F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def payload_pairs(pieces: Column) -> Column:
    """array<struct<pos, key, value>> from the pieces of a key/value payload.

    Keys are trimmed of white space, values kept as written; a last key without
    a partner has a null value.  Order and repeated keys are kept.
    """
    keys = F.filter(pieces, lambda x, i: i % 2 == 0).alias("k")
    values = F.filter(pieces, lambda x, i: i % 2 == 1).alias("v")
    return F.transform(
        F.arrays_zip(keys, values),
        lambda p, j: F.struct((j + 1).cast("int").alias("pos"), strip_space(p["k"]).alias("key"), p["v"].alias("value")),
    )


def _with_pieces(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col("text").isNotNull()).select(
        "submission_id", payload_pieces(F.col("text")).alias("_pieces")
    )


def extract_payload_fields(normalized: DataFrame) -> DataFrame:
    return _with_pieces(normalized).select("submission_id", F.inline(payload_pairs(F.col("_pieces"))))


def payload_json(normalized: DataFrame) -> DataFrame:
    pairs = F.transform(
        payload_pairs(F.col("_pieces")), lambda p: F.struct(p["key"].alias("key"), p["value"].alias("value"))
    )
    return _with_pieces(normalized).select(
        "submission_id", F.to_json(pairs, {"ignoreNullFields": "false"}).alias("json")
    )


def first_fields(normalized: DataFrame, names: list[str]) -> DataFrame:
    """submission_id and, for each name, the value of the payload's first field of that name (null without one)."""
    pairs = _with_pieces(normalized).select("submission_id", payload_pairs(F.col("_pieces")).alias("_pairs"))
    first = lambda name: F.get(F.filter("_pairs", lambda p: p["key"] == name), F.lit(0))["value"]
    return pairs.select("submission_id", *[first(name).alias(name) for name in names])


# File names --------------------------------------------------------------------


def _name_parts(df: DataFrame) -> DataFrame:
    extension, stem = split_extension(F.col("file_name"))
    return df.withColumn("extension", extension).withColumn("stem", stem).withColumn(
        "_tokens", F.split(F.col("stem"), "-", -1)
    )


def _bad_extension() -> Column:
    return F.coalesce(F.lower(F.col("extension")) != "txt", F.lit(True))


def key_submissions(submissions: DataFrame) -> DataFrame:
    """Extension, stem, type code, series and number of each sales request's file name."""
    rows = _name_parts(distinct_submissions(submissions).filter(F.col("entry").isin(*SALES_ENTRIES)))
    rows = rows.select(
        "*",
        token(F.col("_tokens"), 2).alias("type_code"),
        token(F.col("_tokens"), 3).alias("series"),
        digits_as_long(token(F.col("_tokens"), 4)).alias("number"),
    )
    reason = (
        F.when(_bad_extension(), "bad_extension")
        .when((F.size("_tokens") < 4) | F.col("number").isNull(), "bad_name")
    )
    return rows.withColumn("reject_reason", reason).drop("_tokens")


def key_void_requests(submissions: DataFrame) -> DataFrame:
    """Target tax id, type code, series and number of each void request's file name."""
    rows = _name_parts(distinct_submissions(submissions).filter(F.col("entry").isin(*VOID_ENTRIES)))
    rows = rows.select(
        "*",
        token(F.col("_tokens"), 2).alias("target_ruc"),
        token(F.col("_tokens"), 3).alias("type_code"),
        token(F.col("_tokens"), 4).alias("series"),
        digits_as_long(token(F.col("_tokens"), 5)).alias("number"),
    )
    sender = strip_space(F.col("ruc"))
    reason = (
        F.when(_bad_extension(), "bad_extension")
        .when((F.size("_tokens") < 5) | F.col("number").isNull(), "bad_name")
        .when(sender.isNull() | ~F.col("target_ruc").eqNullSafe(sender), "issuer_mismatch")
    )
    return rows.withColumn("reject_reason", reason).drop("_tokens")


# Routing -------------------------------------------------------------------------


def _route_key(*parts: Column) -> Column:
    return F.concat_ws("|", *[p.cast("string") for p in parts])


def route_documents(keyed: DataFrame) -> DataFrame:
    """doc_kind, wants_pdf and ack of each sales request, from a declared route table."""
    code = digits_as_long(F.col("type_code"))
    key = _route_key(F.col("channel_id"), F.col("entry"), code)
    kinds = {f"{c}|{e}|{t}": F.lit(k) for (c, e, t), (k, _) in SALES_ROUTES.items()}
    pdfs = {f"{c}|{e}|{t}": F.lit(p) for (c, e, t), (_, p) in SALES_ROUTES.items()}
    acks = {str(c): F.lit(a) for c, a in SALES_ACK.items()}
    doc_kind = F.when(code.isNotNull(), _lookup(kinds, key))
    return keyed.select(
        "*",
        doc_kind.alias("doc_kind"),
        F.when(doc_kind.isNotNull(), _lookup(pdfs, key)).alias("wants_pdf"),
        F.when(doc_kind.isNotNull(), _lookup(acks, F.col("channel_id").cast("string"))).alias("ack"),
        F.when(doc_kind.isNull(), F.lit("unsupported_type")).alias("route_reject"),
    )


def route_voids(keyed: DataFrame) -> DataFrame:
    code = digits_as_long(F.col("type_code"))
    key = _route_key(F.col("entry"), code)
    kinds = {f"{e}|{t}": F.lit(k) for (e, t), k in VOID_ROUTES.items()}
    acks = {str(c): F.lit(a) for c, a in VOID_ACK.items()}
    doc_kind = F.when(code.isNotNull() & F.col("channel_id").isin(1, 2), _lookup(kinds, key))
    return keyed.select(
        "*",
        doc_kind.alias("doc_kind"),
        F.when(doc_kind.isNotNull(), _lookup(acks, F.col("channel_id").cast("string"))).alias("ack"),
        F.when(doc_kind.isNull(), F.lit("unsupported_type")).alias("route_reject"),
    )


# Validation against the issuers and the ledger -------------------------------------


def validate_issuers(submissions: DataFrame, issuers: DataFrame) -> DataFrame:
    """issuer_id of each request's sender (tax id stripped of white space), or 'unknown_issuer'.

    The issuers side is a small dimension; Spark broadcasts it when its size
    is under the broadcast threshold.
    """
    known = issuers.select(F.col("ruc").alias("ruc_clean"), "issuer_id")
    return (
        submissions.withColumn("ruc_clean", strip_space(F.col("ruc")))
        .join(known, "ruc_clean", "left")
        .withColumn("issuer_reject", F.when(F.col("issuer_id").isNull(), F.lit("unknown_issuer")))
    )


DOCUMENT_KEY = ["issuer_id", "doc_type", "series", "number"]


def named_documents(vouchers: DataFrame, requested: DataFrame, *values: str) -> DataFrame:
    """The ledger rows whose document a request may name: document key, series stripped, and ``values``.

    The scan drops all others by a coarse filter on the key, so what is aggregated and joined
    afterwards follows the requests, not the ledger.
    """
    key = F.struct(*DOCUMENT_KEY).alias("_key")
    rows = vouchers.select("issuer_id", "doc_type", strip_space(F.col("series")).alias("series"), "number", *values)
    return only_asked_for(rows.select("*", key), "_key", requested.select(key)).drop("_key")


def flag_duplicates(checked: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Sales requests for a document already in the ledger ('ledger') or requested earlier ('batch').

    ``checked`` is the output of key_submissions + validate_issuers.  Requests for
    one document are few, so the earliest-request window runs per document key.
    """
    code = digits_as_long(F.col("type_code"))
    doc_type = _lookup({k: F.lit(v) for k, v in SALES_DOC_TYPE.items()}, code)
    rows = checked.filter(
        F.col("issuer_id").isNotNull() & F.col("reject_reason").isNull() & code.between(1, 4)
    ).select(
        "submission_id", "received_at", "issuer_id", doc_type.alias("doc_type"),
        strip_space(F.col("series")).alias("series"), "number",
    )
    key = ["issuer_id", "doc_type", "series", "number"]
    first = F.min(F.struct("received_at", "submission_id")).over(Window.partitionBy(*key))
    rows = rows.withColumn("_first", first)
    in_ledger = named_documents(vouchers, rows).distinct().withColumn("_in_ledger", F.lit(True))
    rows = rows.join(in_ledger, key, "left")
    duplicate_of = F.when(F.col("_in_ledger"), "ledger").when(
        F.col("_first") != F.struct("received_at", "submission_id"), "batch"
    )
    return rows.select(
        "submission_id", *key, duplicate_of.isNotNull().alias("is_duplicate"), duplicate_of.alias("duplicate_of")
    )


def resolve_void_targets(routed: DataFrame, vouchers: DataFrame) -> DataFrame:
    """The ledger voucher each valid void request names (lowest id on repeats), or 'target_not_found'.

    ``routed`` is key_void_requests + validate_issuers + route_voids.  The
    ledger side is reduced to one row per document key before the join.
    """
    doc_type = _lookup({k: F.lit(v) for k, v in VOID_DOC_TYPE.items()}, F.col("doc_kind"))
    rows = routed.filter(
        F.col("issuer_id").isNotNull() & F.col("reject_reason").isNull() & F.col("doc_kind").isNotNull()
    ).select("submission_id", "issuer_id", doc_type.alias("doc_type"), strip_space(F.col("series")).alias("series"), "number")
    targets = (
        named_documents(vouchers, rows, "voucher_id", "status_id")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min(F.struct("voucher_id", "status_id")).alias("_t"))
    )
    joined = rows.join(targets, ["issuer_id", "doc_type", "series", "number"], "left")
    return joined.select(
        "submission_id", "issuer_id",
        F.col("_t.voucher_id").alias("voucher_id"),
        F.col("_t.status_id").alias("target_status_id"),
        F.when(F.col("_t").isNull(), F.lit("target_not_found")).alias("reject_reason"),
    )


# Accepted sales as ledger rows ---------------------------------------------------------


def new_vouchers(accepted: DataFrame, submissions: DataFrame, issuers: DataFrame, last_id: int) -> DataFrame:
    """A pending voucher for each accepted sales request, numbered after ``last_id`` in order of arrival.

    Date, customer and total come from the payload; a missing or invalid date is
    the request's arrival, an invalid total is null.
    """
    rows = accepted.select("submission_id", "issuer_id", "received_at", "document.*")
    rows = number_rows(rows, [], ["received_at", "submission_id"], "_k", [F.date_trunc("hour", "received_at")])
    requests = submissions.join(rows.select("submission_id"), "submission_id", "left_semi")
    fields = first_fields(normalize_submissions(requests), ["fecha_emision", "hora_emision", "cliente_doc", "total"])
    stated = F.when(
        F.col("fecha_emision").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col("hora_emision").rlike(r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.concat_ws(" ", "fecha_emision", "hora_emision").try_cast("timestamp_ntz"),
    )
    total = F.when(F.col("total").rlike(r"\A[0-9]{1,16}(\.[0-9]{1,2})?\z"), F.col("total").try_cast("decimal(18,2)"))
    voucher_id = F.lit(last_id) + F.col("_k")
    values = {
        "voucher_id": voucher_id, "issued_at": F.coalesce(stated, lima_time("received_at")), "customer_id": F.col("cliente_doc"),
        "total": total, "status_id": F.lit(1),
        "xml_path": F.concat("ruc", F.lit("/"), "ruc", F.lit("-"), F.format_string("%02d", "doc_type"), F.lit("-id"), voucher_id, F.lit(".xml")),
    }
    values |= {name: F.col(name) for name in ("issuer_id", "doc_type", "series", "number")}
    return rows.join(fields, "submission_id", "left").join(issuers.select("issuer_id", "ruc"), "issuer_id").select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in VOUCHERS.fields]
    )


# End-to-end verdicts -----------------------------------------------------------------


def judge_sales(submissions: DataFrame, issuers: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Verdict per distinct sales request; first reason wins, in validation order.

    ``document`` is the ledger key of an accepted request's document, within its issuer.
    """
    keyed = validate_issuers(key_submissions(submissions), issuers)
    routed = route_documents(keyed)
    dups = flag_duplicates(keyed, vouchers).select(
        "submission_id", "is_duplicate", F.struct("doc_type", "series", "number").alias("document")
    )
    judged = routed.join(dups, "submission_id", "left")
    reason = F.coalesce(
        F.col("issuer_reject"), F.col("reject_reason"), F.col("route_reject"),
        F.when(F.col("is_duplicate"), F.lit("duplicate")),
    )
    accepted = reason.isNull()
    return judged.select(
        "submission_id", "received_at", "entry", "ruc", "file_name", "issuer_id",
        F.when(accepted, F.col("doc_kind")).alias("doc_kind"),
        F.when(accepted, F.col("wants_pdf")).alias("wants_pdf"),
        F.when(accepted, F.col("ack")).alias("ack"),
        F.when(accepted, "accepted").otherwise("rejected").alias("status"),
        reason.alias("reject_reason"),
        F.when(accepted, F.col("document")).alias("document"),
    )


def intake_sales_documents(submissions: DataFrame, issuers: DataFrame, vouchers: DataFrame) -> DataFrame:
    return judge_sales(submissions, issuers, vouchers).select(
        "submission_id", "issuer_id", "doc_kind", "wants_pdf", "ack", "status", "reject_reason"
    )


def judge_voids(submissions: DataFrame, issuers: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Verdict per distinct void request, with gap-free numbers for accepted ones.

    Numbers continue each issuer's stored counter in arrival order (received_at,
    then submission_id); the numbering is split across tasks, so one large
    issuer does not gather in one task.
    """
    routed = route_voids(validate_issuers(key_void_requests(submissions), issuers))
    targets = resolve_void_targets(routed, vouchers).select(
        "submission_id", "voucher_id", F.col("reject_reason").alias("target_reject")
    )
    judged = routed.join(targets, "submission_id", "left")
    reason = F.coalesce(F.col("issuer_reject"), F.col("reject_reason"), F.col("route_reject"), F.col("target_reject"))
    judged = judged.select(
        "submission_id", "received_at", "entry", "ruc", "file_name", "issuer_id", "voucher_id",
        "doc_kind", "ack", reason.alias("reject_reason"),
    )
    accepted = judged.filter(F.col("reject_reason").isNull()).select("submission_id", "issuer_id", "received_at")
    numbered = number_rows(accepted, ["issuer_id"], ["received_at", "submission_id"], "_k", [F.to_date("received_at")])
    counters = issuers.select("issuer_id", F.coalesce("void_counter", F.lit(0)).alias("_counter"))
    numbers = numbered.join(counters, "issuer_id").select(
        "submission_id", (F.col("_counter") + F.col("_k")).alias("void_no")
    )
    ok = F.col("reject_reason").isNull()
    return judged.join(numbers, "submission_id", "left").select(
        "submission_id", "received_at", "entry", "ruc", "file_name", "issuer_id",
        F.when(ok, F.col("voucher_id")).alias("voucher_id"),
        F.when(ok, F.col("doc_kind")).alias("doc_kind"),
        F.when(ok, F.col("ack")).alias("ack"),
        "void_no",
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        "reject_reason",
    )


def intake_void_requests(submissions: DataFrame, issuers: DataFrame, vouchers: DataFrame) -> DataFrame:
    return judge_voids(submissions, issuers, vouchers).select(
        "submission_id", "issuer_id", "voucher_id", "doc_kind", "ack", "void_no", "status", "reject_reason"
    )


QUARANTINE_COLUMNS = ["submission_id", "entry", "ruc", "file_name", "received_at", "reject_reason"]


def rejected_submissions(sales_verdicts: DataFrame, void_verdicts: DataFrame) -> DataFrame:
    """The quarantine: every rejected request with its first reason."""
    return (
        sales_verdicts.filter(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)
        .unionByName(void_verdicts.filter(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS))
    )


# Reference SQL for tests.

_DISTINCT_SUBMISSIONS_SQL = "(SELECT DISTINCT ON (submission_id) * FROM submissions)"

VALIDATE_ISSUERS_SQL = f"""
SELECT s.submission_id, regexp_replace(s.ruc, '^\\s+|\\s+$', '', 'g') AS ruc_clean, i.issuer_id,
       CASE WHEN i.issuer_id IS NULL THEN 'unknown_issuer' END AS reject_reason
FROM {_DISTINCT_SUBMISSIONS_SQL} s
LEFT JOIN issuers i ON i.ruc = regexp_replace(s.ruc, '^\\s+|\\s+$', '', 'g')
"""

_NAMES_SQL = f"""(
  SELECT *, string_split(stem, '-') AS tokens FROM (
    SELECT *,
           CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '\\.([^.]*)$', 1) END AS extension,
           CASE WHEN strpos(file_name, '.') > 0 THEN regexp_replace(file_name, '\\.[^.]*$', '') ELSE file_name END AS stem
    FROM {_DISTINCT_SUBMISSIONS_SQL}))"""


def _number_sql(token: str) -> str:
    return f"CASE WHEN regexp_full_match({token}, '[0-9]+') THEN TRY_CAST(TRY_CAST({token} AS DECIMAL(38,0)) AS BIGINT) END"


KEY_SUBMISSIONS_SQL = f"""
SELECT submission_id, extension, stem, tokens[2] AS type_code, tokens[3] AS series, {_number_sql('tokens[4]')} AS number,
       CASE WHEN extension IS NULL OR lower(extension) <> 'txt' THEN 'bad_extension'
            WHEN len(tokens) < 4 OR {_number_sql('tokens[4]')} IS NULL THEN 'bad_name' END AS reject_reason
FROM {_NAMES_SQL} WHERE entry IN ('standard', 'credit')
"""

KEY_VOID_REQUESTS_SQL = f"""
SELECT submission_id, tokens[2] AS target_ruc, tokens[3] AS type_code, tokens[4] AS series,
       {_number_sql('tokens[5]')} AS number,
       CASE WHEN extension IS NULL OR lower(extension) <> 'txt' THEN 'bad_extension'
            WHEN len(tokens) < 5 OR {_number_sql('tokens[5]')} IS NULL THEN 'bad_name'
            WHEN ruc IS NULL OR tokens[2] IS DISTINCT FROM regexp_replace(ruc, '^\\s+|\\s+$', '', 'g') THEN 'issuer_mismatch'
       END AS reject_reason
FROM {_NAMES_SQL} WHERE entry IN ('void', 'void_portal')
"""

ROUTE_DOCUMENTS_SQL = f"""
WITH routes(channel_id, entry, code, doc_kind, wants_pdf) AS (VALUES
  (2, 'standard', 1, 'invoice', true), (2, 'standard', 2, 'receipt', true), (2, 'standard', 3, 'credit_note', true),
  (1, 'standard', 1, 'invoice', true), (1, 'standard', 2, 'receipt', true), (1, 'standard', 3, 'credit_note', true),
  (1, 'standard', 4, 'debit_note', true), (2, 'credit', 1, 'credit_sale', false), (2, 'credit', 2, 'receipt', true),
  (1, 'credit', 1, 'credit_sale', true)),
n AS (SELECT submission_id, channel_id, entry, {_number_sql('tokens[2]')} AS code FROM {_NAMES_SQL}
      WHERE entry IN ('standard', 'credit'))
SELECT n.submission_id, r.doc_kind, r.wants_pdf,
       CASE WHEN r.doc_kind IS NOT NULL THEN CASE n.channel_id WHEN 1 THEN 'Procesando OSE' WHEN 2 THEN 'Proceso-Aceptado' END END AS ack,
       CASE WHEN r.doc_kind IS NULL THEN 'unsupported_type' END AS reject_reason
FROM n LEFT JOIN routes r ON r.channel_id = n.channel_id AND r.entry = n.entry AND r.code = n.code
"""

ROUTE_VOIDS_SQL = f"""
WITH routes(entry, code, doc_kind) AS (VALUES
  ('void', 1, 'invoice'), ('void', 2, 'receipt'), ('void_portal', 1, 'invoice'), ('void_portal', 3, 'receipt')),
n AS (SELECT submission_id, channel_id, entry, {_number_sql('tokens[3]')} AS code FROM {_NAMES_SQL}
      WHERE entry IN ('void', 'void_portal'))
SELECT n.submission_id, r.doc_kind,
       CASE WHEN r.doc_kind IS NOT NULL THEN CASE n.channel_id WHEN 1 THEN 'Anulado OSE' WHEN 2 THEN 'Por Anular' END END AS ack,
       CASE WHEN r.doc_kind IS NULL THEN 'unsupported_type' END AS reject_reason
FROM n LEFT JOIN routes r ON r.entry = n.entry AND r.code = n.code AND n.channel_id IN (1, 2)
"""

_LEDGER_KEYS_SQL = """(SELECT DISTINCT issuer_id, doc_type, regexp_replace(series, '^\\s+|\\s+$', '', 'g') AS series, number
  FROM vouchers)"""

FLAG_DUPLICATES_SQL = f"""
WITH k AS ({KEY_SUBMISSIONS_SQL}),
v AS ({VALIDATE_ISSUERS_SQL}),
s AS (SELECT DISTINCT ON (submission_id) submission_id, received_at FROM submissions),
rows AS (
  SELECT k.submission_id, s.received_at, v.issuer_id,
         CASE {_number_sql('k.type_code')} WHEN 1 THEN 1 WHEN 2 THEN 3 WHEN 3 THEN 7 WHEN 4 THEN 8 END AS doc_type,
         regexp_replace(k.series, '^\\s+|\\s+$', '', 'g') AS series, k.number
  FROM k JOIN v USING (submission_id) JOIN s USING (submission_id)
  WHERE v.issuer_id IS NOT NULL AND k.reject_reason IS NULL AND {_number_sql('k.type_code')} BETWEEN 1 AND 4
),
ranked AS (
  SELECT rows.*, row_number() OVER (PARTITION BY issuer_id, doc_type, series, number ORDER BY received_at, submission_id) AS rn,
         EXISTS (SELECT 1 FROM {_LEDGER_KEYS_SQL} l WHERE l.issuer_id = rows.issuer_id AND l.doc_type = rows.doc_type
                 AND l.series = rows.series AND l.number = rows.number) AS in_ledger
  FROM rows
)
SELECT submission_id, issuer_id, doc_type, series, number,
       (in_ledger OR rn > 1) AS is_duplicate,
       CASE WHEN in_ledger THEN 'ledger' WHEN rn > 1 THEN 'batch' END AS duplicate_of
FROM ranked
"""

RESOLVE_VOID_TARGETS_SQL = f"""
WITH k AS ({KEY_VOID_REQUESTS_SQL}),
v AS ({VALIDATE_ISSUERS_SQL}),
r AS ({ROUTE_VOIDS_SQL}),
rows AS (
  SELECT k.submission_id, v.issuer_id, CASE r.doc_kind WHEN 'invoice' THEN 1 WHEN 'receipt' THEN 3 END AS doc_type,
         regexp_replace(k.series, '^\\s+|\\s+$', '', 'g') AS series, k.number
  FROM k JOIN v USING (submission_id) JOIN r USING (submission_id)
  WHERE v.issuer_id IS NOT NULL AND k.reject_reason IS NULL AND r.doc_kind IS NOT NULL
),
targets AS (
  SELECT issuer_id, doc_type, regexp_replace(series, '^\\s+|\\s+$', '', 'g') AS series, number,
         min(voucher_id) AS voucher_id, arg_min(status_id, voucher_id) AS target_status_id
  FROM vouchers GROUP BY ALL
)
SELECT rows.submission_id, rows.issuer_id, t.voucher_id, t.target_status_id,
       CASE WHEN t.voucher_id IS NULL THEN 'target_not_found' END AS reject_reason
FROM rows LEFT JOIN targets t USING (issuer_id, doc_type, series, number)
"""

INTAKE_SALES_DOCUMENTS_SQL = f"""
WITH k AS ({KEY_SUBMISSIONS_SQL}), v AS ({VALIDATE_ISSUERS_SQL}), r AS ({ROUTE_DOCUMENTS_SQL}),
d AS ({FLAG_DUPLICATES_SQL}),
j AS (
  SELECT k.submission_id, v.issuer_id, r.doc_kind, r.wants_pdf, r.ack,
         coalesce(v.reject_reason, k.reject_reason, r.reject_reason, CASE WHEN d.is_duplicate THEN 'duplicate' END) AS reason
  FROM k JOIN v USING (submission_id) JOIN r USING (submission_id) LEFT JOIN d USING (submission_id)
)
SELECT submission_id, issuer_id,
       CASE WHEN reason IS NULL THEN doc_kind END AS doc_kind,
       CASE WHEN reason IS NULL THEN wants_pdf END AS wants_pdf,
       CASE WHEN reason IS NULL THEN ack END AS ack,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason AS reject_reason
FROM j
"""

INTAKE_VOID_REQUESTS_SQL = f"""
WITH k AS ({KEY_VOID_REQUESTS_SQL}), v AS ({VALIDATE_ISSUERS_SQL}), r AS ({ROUTE_VOIDS_SQL}),
t AS ({RESOLVE_VOID_TARGETS_SQL}),
s AS (SELECT DISTINCT ON (submission_id) submission_id, received_at FROM submissions),
j AS (
  SELECT k.submission_id, s.received_at, v.issuer_id, t.voucher_id, r.doc_kind, r.ack,
         coalesce(v.reject_reason, k.reject_reason, r.reject_reason, t.reject_reason) AS reason
  FROM k JOIN v USING (submission_id) JOIN r USING (submission_id) JOIN s USING (submission_id)
  LEFT JOIN t USING (submission_id)
),
n AS (
  SELECT j.submission_id,
         coalesce(i.void_counter, 0) + row_number() OVER (PARTITION BY j.issuer_id ORDER BY j.received_at, j.submission_id) AS void_no
  FROM j JOIN issuers i USING (issuer_id) WHERE j.reason IS NULL
)
SELECT j.submission_id, j.issuer_id,
       CASE WHEN reason IS NULL THEN voucher_id END AS voucher_id,
       CASE WHEN reason IS NULL THEN doc_kind END AS doc_kind,
       CASE WHEN reason IS NULL THEN ack END AS ack,
       n.void_no,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason AS reject_reason
FROM j LEFT JOIN n USING (submission_id)
"""

REJECTED_SUBMISSIONS_SQL = f"""
WITH verdicts AS (
  SELECT submission_id, reject_reason FROM ({INTAKE_SALES_DOCUMENTS_SQL}) WHERE status = 'rejected'
  UNION ALL
  SELECT submission_id, reject_reason FROM ({INTAKE_VOID_REQUESTS_SQL}) WHERE status = 'rejected'
)
SELECT s.submission_id, s.entry, s.ruc, s.file_name, s.received_at, verdicts.reject_reason
FROM verdicts JOIN {_DISTINCT_SUBMISSIONS_SQL} s USING (submission_id)
"""
