"""Work queues over the ledger.

Each queue is a predicate on a ledger row and its issuer's channel, declared
once in :data:`QUEUES`.  All queues start from :func:`scan_ledger`, so the
status, type and message filters reach the Parquet scan and the issuer
lookup is a broadcast join of a small dimension.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.functions.sequence import id_block, number_rows

OSE = 1
DIRECT = 2

DEFAULT_CUTOFF = dt.datetime(2024, 10, 2, 0, 0, 0)
DEFAULT_CAP = 80

# Ledger messages that drive the queues; compared exactly.
SUMMARY_SENT = "Resumen_Enviado"
SUMMARY_ACCEPTED = "Resumen Aceptado"
VOIDING = "Anulando"


@dataclass(frozen=True)
class Queue:
    name: str
    channel_id: int
    status_id: int
    doc_type: int | None = None
    message: str | None = None
    kind: str = "send"  # 'send' answers come by voucher_id, 'poll' answers by (issuer_id, ticket)
    operation: str = "sendBill"

    def predicate(self) -> Column:
        return (F.col("channel_id") == self.channel_id) & self.stored_predicate()

    def stored_predicate(self) -> Column:
        """The part of the predicate on the voucher's own columns, which the scan of the ledger can apply."""
        p = F.col("status_id") == self.status_id
        if self.doc_type is not None:
            p = p & (F.col("doc_type") == self.doc_type)
        if self.message is not None:
            p = p & (F.col("status_message") == self.message)
        return p


QUEUES: dict[str, Queue] = {
    q.name: q
    for q in [
        Queue("ose_send", OSE, 1),
        Queue("direct_invoices", DIRECT, 1, doc_type=1),
        Queue("direct_receipts", DIRECT, 1, doc_type=3, kind="summary"),
        Queue("summary_poll", DIRECT, 3, message=SUMMARY_SENT, kind="poll", operation="getStatus"),
        Queue("receipt_voids", DIRECT, 5, message=SUMMARY_ACCEPTED, kind="notice"),
        Queue("ose_void_send", OSE, 5, operation="sendSummary"),
        Queue("direct_void_send", DIRECT, 5, operation="sendSummary"),
        Queue("ose_void_poll", OSE, 6, message=VOIDING, kind="poll", operation="getStatus"),
        Queue("direct_void_poll", DIRECT, 6, message=VOIDING, kind="poll", operation="getStatus"),
    ]
}

# Queues whose vouchers receive answers from the authority.
ANSWERED_QUEUES = [n for n, q in QUEUES.items() if q.kind in ("send", "poll")]


def queue_rows(ledger: DataFrame, name: str) -> DataFrame:
    return ledger.filter(QUEUES[name].predicate())


def capped_ose_send(ledger: DataFrame, cutoff=DEFAULT_CUTOFF, cap: int = DEFAULT_CAP) -> DataFrame:
    """Pending ose documents on or after ``cutoff``, the ``cap`` lowest ids per issuer, with ``rank``.

    ``row_number() <= cap`` is planned as a partial WindowGroupLimit before the
    shuffle, so a large issuer ships at most ``cap`` rows per map task.
    """
    rows = queue_rows(ledger, "ose_send").filter(F.col("issued_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    w = Window.partitionBy("issuer_id").orderBy("voucher_id")
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= cap)


def queue_ose_send(ledger: DataFrame, cutoff=DEFAULT_CUTOFF, cap: int = DEFAULT_CAP) -> DataFrame:
    return capped_ose_send(ledger, cutoff, cap).select("issuer_id", "ruc", "voucher_id", "xml_path")


def cap_per_issuer(ledger: DataFrame, n: int = DEFAULT_CAP, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return capped_ose_send(ledger, cutoff, n).select("issuer_id", "voucher_id", F.col("rank").cast("int"))


def queue_direct_invoices(ledger: DataFrame) -> DataFrame:
    rows = queue_rows(ledger, "direct_invoices").select("issuer_id", "ruc", "voucher_id", "xml_path")
    return number_rows(rows, [], ["issuer_id", "voucher_id"], "position", [F.col("issuer_id"), id_block("voucher_id")])


def queue_direct_receipts(ledger: DataFrame) -> DataFrame:
    return queue_rows(ledger, "direct_receipts").select(
        "issuer_id",
        "ruc",
        "voucher_id",
        F.to_date("issued_at").alias("issue_date"),
        "series",
        "number",
        "customer_id_type",
        "customer_id",
        "total",
    )


def queue_summary_poll(ledger: DataFrame) -> DataFrame:
    """One row per (issuer, ticket) of sent summaries; tickets per issuer are few, so the
    numbering window runs on the grouped rows."""
    grouped = (
        queue_rows(ledger, "summary_poll")
        .groupBy("issuer_id", "ruc", "ticket")
        .agg(
            F.sort_array(F.collect_list("voucher_id")).alias("voucher_ids"),
            F.min_by("xml_path", "voucher_id").alias("xml_path"),
        )
    )
    w = Window.partitionBy("issuer_id").orderBy(F.col("ticket").asc_nulls_last())
    return grouped.select(
        "issuer_id", "ruc", "ticket", "voucher_ids", "xml_path", F.row_number().over(w).cast("int").alias("position")
    )


def queue_receipt_voids(ledger: DataFrame) -> DataFrame:
    return queue_rows(ledger, "receipt_voids").select(
        "issuer_id", "ruc", "voucher_id", "doc_type", "series", "number", "issued_at", "voided_at"
    )


def queue_ose_void_send(ledger: DataFrame) -> DataFrame:
    return queue_rows(ledger, "ose_void_send").select("issuer_id", "ruc", "voucher_id", "xml_path")


def queue_direct_void_send(ledger: DataFrame) -> DataFrame:
    rows = queue_rows(ledger, "direct_void_send").select("issuer_id", "ruc", "voucher_id", "xml_path")
    numbered = number_rows(rows, ["issuer_id"], ["voucher_id"], "position", [id_block("voucher_id")])
    return numbered.withColumn("position", F.col("position").cast("int"))


def queue_ose_void_poll(ledger: DataFrame) -> DataFrame:
    return queue_rows(ledger, "ose_void_poll").select("issuer_id", "ruc", "voucher_id", "xml_path", "ticket")


def queue_direct_void_poll(ledger: DataFrame) -> DataFrame:
    return queue_rows(ledger, "direct_void_poll").select("issuer_id", "ruc", "voucher_id", "xml_path", "ticket")


def queue_names(names: list[str]) -> Column:
    """Array of the queue names whose predicate the row satisfies."""
    flags = F.array(*[F.when(QUEUES[n].predicate(), F.lit(n)) for n in names])
    return F.filter(flags, lambda x: x.isNotNull())


def issuers_with_work(ledger: DataFrame) -> DataFrame:
    """Issuers with at least one voucher per queue (ose_send without the date cutoff).

    One pass over the ledger: each row is expanded to the queues it belongs to
    and counted with a partial (map-side) aggregation.
    """
    names = list(QUEUES)
    return (
        ledger.select("issuer_id", "ruc", F.explode(queue_names(names)).alias("queue"))
        .groupBy("queue", "issuer_id", "ruc")
        .agg(F.count(F.lit(1)).alias("pending"))
        .select("queue", "issuer_id", "ruc", "pending")
    )


def queue_membership(
    ledger: DataFrame, cutoff=DEFAULT_CUTOFF, cap: int | None = DEFAULT_CAP, queues: list[str] | None = None
) -> DataFrame:
    """(queue, voucher_id, issuer_id, ruc, ticket, ...) for the answered queues, ose_send capped.

    ``cap=None`` applies the cutoff but no per-issuer cap.
    """
    names = queues or ANSWERED_QUEUES
    cols = ["voucher_id", "issuer_id", "ruc", "channel_id", "ticket", "xml_path", "issued_at"]
    others = [n for n in names if n != "ose_send"]
    parts = []
    if others:
        stored = reduce(Column.__or__, [QUEUES[n].stored_predicate() for n in others])
        parts.append(ledger.filter(stored).select(*cols, F.explode(queue_names(others)).alias("queue")))
    if "ose_send" in names:
        if cap is None:
            rows = queue_rows(ledger, "ose_send").filter(F.col("issued_at") >= F.lit(cutoff).cast("timestamp_ntz"))
        else:
            rows = capped_ose_send(ledger, cutoff, cap)
        parts.append(rows.select(*cols, F.lit("ose_send").alias("queue")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dispatch_order(ledger: DataFrame, pending_days: DataFrame) -> DataFrame:
    """Hand-out order of invoices, summaries and summary polls."""
    invoices = queue_rows(ledger, "direct_invoices").select(
        F.lit("invoices").alias("queue"), "issuer_id", F.col("voucher_id").cast("string").alias("item"),
        F.col("voucher_id").alias("_order_long"), F.lit(None).cast("string").alias("_order_text"),
    )
    invoices = number_rows(invoices, ["issuer_id"], ["_order_long"], "position", [id_block("_order_long")])
    days = pending_days.select(
        F.lit("summaries").alias("queue"), "issuer_id", F.date_format("issue_date", "yyyy-MM-dd").alias("item")
    )
    days = days.withColumn("position", F.row_number().over(Window.partitionBy("issuer_id").orderBy("item")))
    polls = (
        queue_rows(ledger, "summary_poll")
        .filter(F.col("ticket").isNotNull())
        .select(F.lit("summary_polls").alias("queue"), "issuer_id", F.col("ticket").alias("item"))
        .distinct()
    )
    polls = polls.withColumn("position", F.row_number().over(Window.partitionBy("issuer_id").orderBy("item")))
    items = invoices.select("queue", "issuer_id", "item", "position").unionByName(days).unionByName(polls)
    # Ranks of issuers within each queue: at most one row per (queue, issuer).
    issuer_order = F.when(F.col("queue") == "summaries", -F.col("issuer_id")).otherwise(F.col("issuer_id"))
    ranks = (
        items.select("queue", "issuer_id").distinct()
        .withColumn("issuer_rank", F.dense_rank().over(Window.partitionBy("queue").orderBy(issuer_order)))
    )
    return items.join(ranks, ["queue", "issuer_id"]).select(
        "queue", "issuer_id", "item", F.col("issuer_rank").cast("int"), F.col("position").cast("int")
    )


# Reference SQL for tests: the same queues stated over the input tables.

_LEDGER_SQL = "(SELECT v.*, i.ruc, i.channel_id FROM vouchers v JOIN issuers i USING (issuer_id))"

SCAN_LEDGER_SQL = f"""
SELECT voucher_id, issuer_id, ruc, channel_id, doc_type, series, number, issued_at, voided_at,
       customer_id_type, customer_id, total, status_id, status_message, ticket, xml_path, cdr_path
FROM {_LEDGER_SQL}
"""

QUEUE_OSE_SEND_SQL = f"""
SELECT issuer_id, ruc, voucher_id, xml_path FROM (
  SELECT *, row_number() OVER (PARTITION BY issuer_id ORDER BY voucher_id) AS rk
  FROM {_LEDGER_SQL} WHERE channel_id = 1 AND status_id = 1 AND issued_at >= TIMESTAMP '2024-10-02 00:00:00'
) WHERE rk <= 80
"""

CAP_PER_ISSUER_SQL = f"""
SELECT issuer_id, voucher_id, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY issuer_id ORDER BY voucher_id) AS rk
  FROM {_LEDGER_SQL} WHERE channel_id = 1 AND status_id = 1 AND issued_at >= TIMESTAMP '2024-10-02 00:00:00'
) WHERE rk <= 80
"""

QUEUE_DIRECT_INVOICES_SQL = f"""
SELECT issuer_id, ruc, voucher_id, xml_path, row_number() OVER (ORDER BY issuer_id, voucher_id) AS position
FROM {_LEDGER_SQL} WHERE channel_id = 2 AND doc_type = 1 AND status_id = 1
"""

QUEUE_DIRECT_RECEIPTS_SQL = f"""
SELECT issuer_id, ruc, voucher_id, CAST(issued_at AS DATE) AS issue_date, series, number,
       customer_id_type, customer_id, total
FROM {_LEDGER_SQL} WHERE channel_id = 2 AND doc_type = 3 AND status_id = 1
"""

QUEUE_SUMMARY_POLL_SQL = f"""
SELECT issuer_id, ruc, ticket, list_sort(list(voucher_id)) AS voucher_ids,
       arg_min(xml_path, voucher_id) AS xml_path,
       CAST(row_number() OVER (PARTITION BY issuer_id ORDER BY ticket NULLS LAST) AS INTEGER) AS position
FROM {_LEDGER_SQL} WHERE channel_id = 2 AND status_id = 3 AND status_message = 'Resumen_Enviado'
GROUP BY issuer_id, ruc, ticket
"""

QUEUE_RECEIPT_VOIDS_SQL = f"""
SELECT issuer_id, ruc, voucher_id, doc_type, series, number, issued_at, voided_at
FROM {_LEDGER_SQL} WHERE channel_id = 2 AND status_id = 5 AND status_message = 'Resumen Aceptado'
"""

QUEUE_OSE_VOID_SEND_SQL = f"""
SELECT issuer_id, ruc, voucher_id, xml_path FROM {_LEDGER_SQL} WHERE channel_id = 1 AND status_id = 5
"""

QUEUE_DIRECT_VOID_SEND_SQL = f"""
SELECT issuer_id, ruc, voucher_id, xml_path,
       CAST(row_number() OVER (PARTITION BY issuer_id ORDER BY voucher_id) AS INTEGER) AS position
FROM {_LEDGER_SQL} WHERE channel_id = 2 AND status_id = 5
"""

QUEUE_OSE_VOID_POLL_SQL = f"""
SELECT issuer_id, ruc, voucher_id, xml_path, ticket
FROM {_LEDGER_SQL} WHERE channel_id = 1 AND status_id = 6 AND status_message = 'Anulando'
"""

QUEUE_DIRECT_VOID_POLL_SQL = f"""
SELECT issuer_id, ruc, voucher_id, xml_path, ticket
FROM {_LEDGER_SQL} WHERE channel_id = 2 AND status_id = 6 AND status_message = 'Anulando'
"""

ISSUERS_WITH_WORK_SQL = f"""
WITH l AS {_LEDGER_SQL}, q AS (
  SELECT 'ose_send' AS queue, * FROM l WHERE channel_id = 1 AND status_id = 1
  UNION ALL SELECT 'direct_invoices', * FROM l WHERE channel_id = 2 AND doc_type = 1 AND status_id = 1
  UNION ALL SELECT 'direct_receipts', * FROM l WHERE channel_id = 2 AND doc_type = 3 AND status_id = 1
  UNION ALL SELECT 'summary_poll', * FROM l WHERE channel_id = 2 AND status_id = 3 AND status_message = 'Resumen_Enviado'
  UNION ALL SELECT 'receipt_voids', * FROM l WHERE channel_id = 2 AND status_id = 5 AND status_message = 'Resumen Aceptado'
  UNION ALL SELECT 'ose_void_send', * FROM l WHERE channel_id = 1 AND status_id = 5
  UNION ALL SELECT 'direct_void_send', * FROM l WHERE channel_id = 2 AND status_id = 5
  UNION ALL SELECT 'ose_void_poll', * FROM l WHERE channel_id = 1 AND status_id = 6 AND status_message = 'Anulando'
  UNION ALL SELECT 'direct_void_poll', * FROM l WHERE channel_id = 2 AND status_id = 6 AND status_message = 'Anulando'
)
SELECT queue, issuer_id, ruc, count(*) AS pending FROM q GROUP BY queue, issuer_id, ruc
"""

DISPATCH_ORDER_SQL = f"""
WITH l AS {_LEDGER_SQL},
items AS (
  SELECT 'invoices' AS queue, issuer_id, CAST(voucher_id AS VARCHAR) AS item,
         row_number() OVER (PARTITION BY issuer_id ORDER BY voucher_id) AS position
  FROM l WHERE channel_id = 2 AND doc_type = 1 AND status_id = 1
  UNION ALL
  SELECT 'summaries', issuer_id, strftime(d, '%Y-%m-%d'), row_number() OVER (PARTITION BY issuer_id ORDER BY d)
  FROM (SELECT DISTINCT issuer_id, CAST(issued_at AS DATE) AS d FROM l WHERE channel_id = 2 AND doc_type = 3 AND status_id = 1)
  UNION ALL
  SELECT 'summary_polls', issuer_id, ticket, row_number() OVER (PARTITION BY issuer_id ORDER BY ticket)
  FROM (SELECT DISTINCT issuer_id, ticket FROM l
        WHERE channel_id = 2 AND status_id = 3 AND status_message = 'Resumen_Enviado' AND ticket IS NOT NULL)
)
SELECT queue, issuer_id, item,
       CAST(dense_rank() OVER (PARTITION BY queue ORDER BY CASE WHEN queue = 'summaries' THEN -issuer_id ELSE issuer_id END) AS INTEGER) AS issuer_rank,
       CAST(position AS INTEGER) AS position
FROM items
"""
