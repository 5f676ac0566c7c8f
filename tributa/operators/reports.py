"""Back-office reports over the ledger: status board, anomalies and sizing figures.

All are aggregations with map-side partial aggregation; none gathers a
group's rows in one place except where the report lists them (duplicate ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributa.functions.sequence import id_block
from tributa.functions.text import strip_space
from tributa.operators.queues import DEFAULT_CUTOFF, OSE, queue_rows

SUM_TYPE = "decimal(28,2)"


def ledger_state_counts(vouchers: DataFrame) -> DataFrame:
    return vouchers.groupBy("issuer_id", "doc_type", "status_id", "status_message").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("total").cast(SUM_TYPE).alias("total_amount"),
        F.min("issued_at").alias("oldest_issued_at"),
    )


def stranded_before_cutoff(ledger: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return (
        queue_rows(ledger, "ose_send")
        .filter(F.col("issued_at") < cut)
        .select(
            "issuer_id", "ruc", "voucher_id", "issued_at",
            F.datediff(F.to_date(cut), F.to_date("issued_at")).cast("int").alias("days_before_cutoff"),
        )
    )


def ledger_duplicate_documents(vouchers: DataFrame) -> DataFrame:
    """Document keys held by two or more vouchers.  A key's copies are few, so
    listing their ids is bounded by the copies, not by the ledger."""
    keyed = vouchers.select("issuer_id", "doc_type", strip_space(F.col("series")).alias("series"), "number",
                            "voucher_id", "status_id")
    return (
        keyed.groupBy("issuer_id", "doc_type", "series", "number")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list(F.struct("voucher_id", "status_id"))).alias("_c"))
        .filter(F.col("copies") >= 2)
        .select(
            "issuer_id", "doc_type", "series", "number", "copies",
            F.transform("_c", lambda s: s["voucher_id"]).alias("voucher_ids"),
            F.transform("_c", lambda s: s["status_id"]).alias("statuses"),
        )
    )


def missing_document_numbers(vouchers: DataFrame) -> DataFrame:
    """One row per unbroken run of numbers that a document series skips.

    A series can hold a large share of the ledger, so neighbours are compared
    within blocks of numbers, and then the ends of neighbouring blocks, of
    which a series has few.
    """
    series = ["issuer_id", "doc_type", "series"]
    numbers = (
        vouchers.select("issuer_id", "doc_type", strip_space(F.col("series")).alias("series"), "number", "issued_at")
        .groupBy(*series, "number")
        .agg(F.max("issued_at").alias("latest"), F.min("issued_at").alias("earliest"))
        .withColumn("block", id_block("number"))
    )
    here, after = F.struct("number", "latest"), F.struct("number", "earliest")
    inside = numbers.select(
        *series, here.alias("low"), F.lead(after).over(Window.partitionBy(*series, "block").orderBy("number")).alias("high")
    )
    ends = numbers.groupBy(*series, "block").agg(F.max(here).alias("low"), F.min(after).alias("first"))
    between = ends.select(*series, "low", F.lead("first").over(Window.partitionBy(*series).orderBy("block")).alias("high"))
    first, last = F.col("low.number") + 1, F.col("high.number") - 1
    return inside.unionByName(between).filter(first <= last).select(
        *series, first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        F.col("low.latest").alias("issued_before"), F.col("high.earliest").alias("issued_after"),
    )


def shared_path_groups(vouchers: DataFrame) -> DataFrame:
    kind = (
        F.when(F.col("xml_path").contains("-RC-"), "summary")
        .when(F.col("xml_path").contains("/anulaciones/"), "void_notice")
        .otherwise("document")
    )
    return (
        vouchers.filter(F.col("xml_path").isNotNull())
        .groupBy("issuer_id", "xml_path")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set("status_id")).alias("states"),
            F.count_if(F.col("status_id") == 5).alias("pending_void"),
        )
        .filter(F.col("rows") >= 2)
        .select("issuer_id", "xml_path", "rows", "states", "pending_void", kind.alias("kind"))
    )


def _bases_per_voucher(voucher_totals: DataFrame) -> DataFrame:
    """Per voucher, the sums over its distinct totals rows (exact repeats once)."""
    return (
        voucher_totals.distinct()
        .groupBy("voucher_id")
        .agg(
            F.sum("taxed").alias("taxed"),
            F.sum("exempt").alias("exempt"),
            F.sum(F.coalesce("unaffected", F.lit(0).cast("decimal(18,2)"))).alias("unaffected"),
            F.sum("igv").alias("igv"),
        )
    )


def issuer_monthly_sales(vouchers: DataFrame, voucher_totals: DataFrame) -> DataFrame:
    month = F.trunc("issued_at", "month").alias("month")
    bases = _bases_per_voucher(voucher_totals)
    zero = F.lit(0).cast(SUM_TYPE)
    joined = vouchers.select("voucher_id", "issuer_id", month, "doc_type", "status_id", "total").join(
        bases, "voucher_id", "left"
    )
    return joined.groupBy("issuer_id", "month", "doc_type", "status_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("total").cast(SUM_TYPE), zero).alias("total"),
        *[F.coalesce(F.sum(c).cast(SUM_TYPE), zero).alias(c) for c in ("taxed", "exempt", "unaffected", "igv")],
    )


def totals_mismatch(vouchers: DataFrame, voucher_totals: DataFrame) -> DataFrame:
    distinct_rows = voucher_totals.distinct()
    # Struct ordering compares field by field with nulls first, as the report requires.
    per_voucher = distinct_rows.groupBy("voucher_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(F.struct("taxed", "exempt", "unaffected", "igv")).alias("_first"),
    )
    parts = (
        F.col("_first.taxed") + F.col("_first.exempt")
        + F.coalesce(F.col("_first.unaffected"), F.lit(0).cast("decimal(18,2)")) + F.col("_first.igv")
    ).cast("decimal(20,2)")
    joined = vouchers.select("voucher_id", "issuer_id", "total").join(per_voucher, "voucher_id").withColumn("parts", parts)
    diff = (F.col("total") - F.col("parts")).cast("decimal(21,2)")
    return joined.filter(
        F.col("total").isNull() | (F.col("total") != F.col("parts")) | (F.col("distinct_rows") >= 2)
    ).select("voucher_id", "issuer_id", "total", "parts", diff.alias("difference"), "distinct_rows")


def top_error_messages(vouchers: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (status, message) pairs among rejected and failed documents.

    The window runs over the aggregated groups only; ``row_number() <= k`` is
    planned as a group limit, so each task keeps at most k groups.
    """
    groups = (
        vouchers.filter(F.col("status_id").isin(2, 4) & F.col("status_message").isNotNull())
        .groupBy("status_id", "status_message")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("issuer_id").alias("issuers"))
    )
    w = Window.orderBy(F.col("documents").desc(), F.col("status_id").asc(),
                       F.col("status_message").asc())
    return (
        groups.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), "status_id", "status_message", "documents", "issuers")
    )


NO_CUSTOMER = ["", "-", "0", "00000000"]


def approx_distinct_customers(vouchers: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct customers per issuer and month.

    The DataSketches HLL sketch keeps exact hash coupons while a group is
    small and switches to 2^lg_k registers beyond (about 0.8% relative error
    at lg_k 14).  Sketches merge map-side, so a large issuer-month costs one
    fixed-size sketch per task.
    """
    customer = strip_space(F.col("customer_id"))
    customer = F.when(~customer.isin(*NO_CUSTOMER), customer)
    return vouchers.groupBy("issuer_id", F.trunc("issued_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(customer, lg_k)), F.lit(0)).cast("double").alias("customers_estimate"),
    )


def response_delay_quantiles(ledger: DataFrame, responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 of answer delay, issued_at read as Lima local time.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large group
    costs no more memory than a small one; rank error is about 1/accuracy.
    """
    issued = ledger.select("voucher_id", "channel_id", "issued_at")
    joined = responses.select("voucher_id", "operation", "received_at").join(issued, "voucher_id")
    issued_utc = F.convert_timezone(F.lit("America/Lima"), F.lit("UTC"), F.col("issued_at"))
    received_utc = F.convert_timezone(None, F.lit("UTC"), F.col("received_at"))
    delay = F.timestamp_diff("MICROSECOND", issued_utc, received_utc) / F.lit(1_000_000.0)
    return joined.withColumn("delay", delay).groupBy("operation", "channel_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.percentile_approx("delay", 0.5, accuracy).cast("double").alias("p50_seconds"),
        F.percentile_approx("delay", 0.95, accuracy).cast("double").alias("p95_seconds"),
    )


def unmatched_responses(vouchers: DataFrame, responses: DataFrame) -> DataFrame:
    ids = vouchers.select("voucher_id")
    tickets = vouchers.filter(F.col("ticket").isNotNull()).select("issuer_id", "ticket").distinct()
    unknown_voucher = (
        responses.filter(F.col("voucher_id").isNotNull())
        .join(ids, "voucher_id", "left_anti")
        .withColumn("reason", F.lit("unknown_voucher"))
    )
    polls = responses.filter(F.col("voucher_id").isNull() & (F.col("operation") == "getStatus"))
    unknown_ticket = polls.join(tickets, ["issuer_id", "ticket"], "left_anti").withColumn("reason", F.lit("unknown_ticket"))
    no_key = responses.filter(F.col("voucher_id").isNull() & (F.col("operation") != "getStatus")).withColumn(
        "reason", F.lit("no_key")
    )
    cols = ["response_id", "issuer_id", "operation", "received_at", "reason"]
    return unknown_voucher.select(*cols).unionByName(unknown_ticket.select(*cols)).unionByName(no_key.select(*cols))


# Reference SQL for tests.

LEDGER_STATE_COUNTS_SQL = """
SELECT issuer_id, doc_type, status_id, status_message, count(*) AS documents,
       CAST(sum(total) AS DECIMAL(28,2)) AS total_amount, min(issued_at) AS oldest_issued_at
FROM vouchers GROUP BY issuer_id, doc_type, status_id, status_message
"""

STRANDED_BEFORE_CUTOFF_SQL = """
SELECT v.issuer_id, i.ruc, v.voucher_id, v.issued_at,
       CAST(date_diff('day', CAST(v.issued_at AS DATE), DATE '2024-10-02') AS INTEGER) AS days_before_cutoff
FROM vouchers v JOIN issuers i USING (issuer_id)
WHERE i.channel_id = 1 AND v.status_id = 1 AND v.issued_at < TIMESTAMP '2024-10-02 00:00:00'
"""

LEDGER_DUPLICATE_DOCUMENTS_SQL = """
SELECT issuer_id, doc_type, s AS series, number, count(*) AS copies,
       list(voucher_id ORDER BY voucher_id) AS voucher_ids, list(status_id ORDER BY voucher_id) AS statuses
FROM (SELECT *, regexp_replace(series, '^\\s+|\\s+$', '', 'g') AS s FROM vouchers)
GROUP BY issuer_id, doc_type, s, number HAVING count(*) >= 2
"""

SHARED_PATH_GROUPS_SQL = """
SELECT issuer_id, xml_path, count(*) AS rows, list_sort(list(DISTINCT status_id)) AS states,
       count(*) FILTER (WHERE status_id = 5) AS pending_void,
       CASE WHEN xml_path LIKE '%-RC-%' THEN 'summary' WHEN xml_path LIKE '%/anulaciones/%' THEN 'void_notice'
            ELSE 'document' END AS kind
FROM vouchers WHERE xml_path IS NOT NULL GROUP BY issuer_id, xml_path HAVING count(*) >= 2
"""

ISSUER_MONTHLY_SALES_SQL = """
WITH b AS (
  SELECT voucher_id, sum(taxed) AS taxed, sum(exempt) AS exempt, sum(coalesce(unaffected, 0)) AS unaffected, sum(igv) AS igv
  FROM (SELECT DISTINCT * FROM voucher_totals) GROUP BY voucher_id
)
SELECT v.issuer_id, CAST(date_trunc('month', v.issued_at) AS DATE) AS month, v.doc_type, v.status_id,
       count(*) AS documents,
       CAST(coalesce(sum(v.total), 0) AS DECIMAL(28,2)) AS total,
       CAST(coalesce(sum(b.taxed), 0) AS DECIMAL(28,2)) AS taxed,
       CAST(coalesce(sum(b.exempt), 0) AS DECIMAL(28,2)) AS exempt,
       CAST(coalesce(sum(b.unaffected), 0) AS DECIMAL(28,2)) AS unaffected,
       CAST(coalesce(sum(b.igv), 0) AS DECIMAL(28,2)) AS igv
FROM vouchers v LEFT JOIN b USING (voucher_id)
GROUP BY ALL
"""

TOTALS_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM voucher_totals),
f AS (
  SELECT voucher_id, count(*) AS distinct_rows,
         first(struct_pack(t := taxed, e := exempt, u := unaffected, i := igv)
               ORDER BY taxed NULLS FIRST, exempt NULLS FIRST, unaffected NULLS FIRST, igv NULLS FIRST) AS first
  FROM d GROUP BY voucher_id
)
SELECT v.voucher_id, v.issuer_id, v.total,
       CAST(f.first.t + f.first.e + coalesce(f.first.u, 0) + f.first.i AS DECIMAL(20,2)) AS parts,
       CAST(v.total - (f.first.t + f.first.e + coalesce(f.first.u, 0) + f.first.i) AS DECIMAL(21,2)) AS difference,
       f.distinct_rows
FROM vouchers v JOIN f USING (voucher_id)
WHERE v.total IS NULL OR v.total <> f.first.t + f.first.e + coalesce(f.first.u, 0) + f.first.i OR f.distinct_rows >= 2
"""

TOP_ERROR_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY documents DESC, status_id, status_message COLLATE "binary") AS INTEGER) AS rank,
       status_id, status_message, documents, issuers
FROM (SELECT status_id, status_message, count(*) AS documents, count(DISTINCT issuer_id) AS issuers
      FROM vouchers WHERE status_id IN (2, 4) AND status_message IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 20
"""

UNMATCHED_RESPONSES_SQL = """
SELECT response_id, issuer_id, operation, received_at, 'unknown_voucher' AS reason FROM responses r
WHERE voucher_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vouchers v WHERE v.voucher_id = r.voucher_id)
UNION ALL
SELECT response_id, issuer_id, operation, received_at, 'unknown_ticket' FROM responses r
WHERE voucher_id IS NULL AND operation = 'getStatus'
  AND NOT EXISTS (SELECT 1 FROM vouchers v WHERE v.issuer_id = r.issuer_id AND v.ticket = r.ticket)
UNION ALL
SELECT response_id, issuer_id, operation, received_at, 'no_key' FROM responses
WHERE voucher_id IS NULL AND operation <> 'getStatus'
"""

MISSING_DOCUMENT_NUMBERS_SQL = """
WITH n AS (
  SELECT issuer_id, doc_type, regexp_replace(series, '^\\s+|\\s+$', '', 'g') AS series, number,
         max(issued_at) AS latest, min(issued_at) AS earliest
  FROM vouchers GROUP BY ALL
), p AS (
  SELECT *, lead(number) OVER w AS next, lead(earliest) OVER w AS next_issued
  FROM n WINDOW w AS (PARTITION BY issuer_id, doc_type, series ORDER BY number)
)
SELECT issuer_id, doc_type, series, number + 1 AS first_missing, next - 1 AS last_missing, next - number - 1 AS missing,
       latest AS issued_before, next_issued AS issued_after
FROM p WHERE next > number + 1
"""
