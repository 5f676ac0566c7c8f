"""Exact duplicates by content-defined chunk recipes.

Each normalised text is cut where its content says so, at the first sentence mark after a
least length, so equal passages give equal chunks wherever they stand. Every distinct chunk
crosses the network once, to verify that its identifier stands for one text. From then on a
document is its recipe, the ordered list of its chunk identifiers: documents are equal if and
only if their recipes are, and long texts aren't moved again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.llm.storage import small_side, written

BLANKS = r"[\x20\x09-\x0D]+"
CHUNK = r"(?s).{512,4094}?[.,;:!?|] |.{1,4096}"
"""512 characters and on to the next mark before a space; without one, 4096 characters."""


def normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def clashing_identifiers(texts: DataFrame, bits: int) -> dict[int, list[str]]:
    """The chunk hashes that stand for several texts, with the digests of those texts.

    With 64 bits, n distinct chunks give n * n / 2**65 such hashes: a few hundred for 100 TB
    of text, none for most corpora. Only they reach Spark's driver.
    """
    distinct = (
        texts.select(F.explode(chunks(F.col("norm"))).alias("chunk"))
        .select(_hash(F.col("chunk"), bits).alias("hash"), "chunk")
        .distinct()
    )
    clashes = (
        distinct.select("hash", F.sha2("chunk", 256).alias("digest"))
        .groupBy("hash")
        .agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("n > 1")
        .select("hash")
    )
    found = clashes.collect()
    if not found:
        return {}
    rows = (
        distinct.where(F.col("hash").isin([r.hash for r in found]))
        .select("hash", F.sha2("chunk", 256).alias("digest"))
        .collect()
    )
    table: dict[int, list[str]] = {}
    for r in sorted(rows):
        table.setdefault(r.hash, []).append(r.digest)
    return table


def _hash(chunk: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(chunk), 64 - bits)


def recipe(text: Column, clashes: dict[int, list[str]], bits: int) -> Column:
    """The ordered chunk identifiers of a text: hashes, and a digest where a hash isn't unique."""
    if not clashes:
        return F.transform(chunks(text), lambda c: _hash(c, bits).cast("string"))
    shared = F.array(*(F.lit(h) for h in clashes))
    return F.transform(
        chunks(text),
        lambda c: F.when(F.array_contains(shared, _hash(c, bits)), F.sha2(c, 256)).otherwise(
            _hash(c, bits).cast("string")
        ),
    )


def exact_duplicates(docs: DataFrame, bits: int = 64) -> DataFrame:
    """One row per row of docs (doc_id, text) with the document that stays for its text.

    keep_id is the smallest doc_id among equal texts, group_size their number of rows, kept
    whether this row's doc_id is keep_id, text_sha256 the digest of the normalised text.
    Null texts are empty texts. Rows without doc_id are kept only if no equal text has one;
    rows that repeat both doc_id and text all carry the same decision.
    bits: width of the chunk hashes.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("norm"))
    clashes = clashing_identifiers(texts, bits)
    recipes = written(
        texts.select("doc_id", F.sha2("norm", 256).alias("text_sha256"), recipe(F.col("norm"), clashes, bits).alias("recipe")),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay, with all their columns: one for each distinct text."""
    found = written(exact_duplicates(docs.select("doc_id", "text")), "duplicates")
    again = found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").select("doc_id", "text_sha256")
    again = written(again, "repeated")
    drop = written(found.where("not kept").select("doc_id", "text_sha256").distinct().union(again), "dropped")
    keyed = docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))
    same = lambda other: keyed["doc_id"].eqNullSafe(other["doc_id"]) & (keyed["text_sha256"] == other["text_sha256"])
    kept = keyed.join(small_side(drop), same(drop), "left_anti")
    if not again.isEmpty():  # rows that repeat a doc_id with its text
        kept = kept.unionByName(keyed.join(small_side(again), same(again), "left_semi").dropDuplicates(["doc_id", "text_sha256"]))
    return kept.select(*docs.columns)
