"""Status messages: legacy spellings that hide documents from their queue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.operators.queues import QUEUES

SPELLED = {name: q for name, q in QUEUES.items() if q.message is not None}
"""The queues that read only documents with one exact message."""


def _same_words(message: str) -> Column:
    """Whether a stored message has the letters of ``message``, whatever its case, accents, white space and underscores."""
    letters = lambda text: F.regexp_replace(text, r"(?U)[\s_]", "")
    # the collation ignores case and accents, in composed and decomposed form, but also forms such as full width
    latin = letters(F.col("status_message")).rlike(r"\A[A-Za-zÀ-ɏḀ-ỿ\p{Mn}]+\z")
    return latin & (F.collate(letters(F.col("status_message")), "UNICODE_CI_AI") == F.collate(letters(F.lit(message)), "UNICODE_CI_AI"))


def hidden_by_spelling(ledger: DataFrame) -> DataFrame:
    """Documents that a queue would take but for the spelling of their message, with the spelling it expects."""
    queue = reduce(
        lambda out, q: F.when(
            (F.col("channel_id") == q.channel_id) & (F.col("status_id") == q.status_id) & (F.col("status_message") != q.message) & _same_words(q.message),
            q.name,
        ).otherwise(out),
        SPELLED.values(), F.lit(None).cast("string"),
    )
    states = sorted({q.status_id for q in SPELLED.values()})
    expected = reduce(lambda out, q: F.when(F.col("queue") == q.name, q.message).otherwise(out), SPELLED.values(), F.lit(None).cast("string"))
    found = ledger.filter(F.col("status_id").isin(states) & F.col("status_message").isNotNull()).withColumn("queue", queue)
    return found.filter(F.col("queue").isNotNull()).select(
        "queue", "issuer_id", "voucher_id", F.col("status_message").alias("old_message"), expected.alias("new_message")
    )


# Reference SQL for tests.

HIDDEN_BY_SPELLING_SQL = r"""
WITH q(queue, channel_id, status_id, message) AS (VALUES
  ('summary_poll', 2, 3, 'Resumen_Enviado'), ('receipt_voids', 2, 5, 'Resumen Aceptado'),
  ('ose_void_poll', 1, 6, 'Anulando'), ('direct_void_poll', 2, 6, 'Anulando'))
SELECT q.queue, v.issuer_id, v.voucher_id, v.status_message AS old_message, q.message AS new_message
FROM vouchers v JOIN issuers i USING (issuer_id) JOIN q ON q.channel_id = i.channel_id AND q.status_id = v.status_id
WHERE v.status_message <> q.message
  AND strip_accents(lower(regexp_replace(v.status_message, '[\s_\x{0B}\x{85}\x{A0}\x{2000}-\x{200A}\x{3000}]', '', 'g')))
      = lower(regexp_replace(q.message, '[\s_]', '', 'g'))
"""
