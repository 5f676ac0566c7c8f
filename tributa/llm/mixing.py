"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken target / size times. The documents are laid
end to end with these expected copies as lengths, one random offset is added per source, and a
document is taken once for every whole number that it crosses. Documents stand in order of size,
so the words taken come near the target although only whole documents are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.llm.storage import written

UNIT = 1 << 26
"""Expected copies are whole multiples of 1 / UNIT, so prefix sums are exact."""
SLICES = 64
"""Parts of each (source, size class); one window partition sorts one of them."""


def n_words(text: Column) -> Column:
    """The number of runs of characters other than blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """The words to take from each source: (source, source_size, target).

    sizes has a row per source (source, source_size). Sources in order of name, null last, have
    the weights in turn. They share `share` of all words by weight; where that is above `most`
    times a source's words, the excess goes to the others by weight, until none is above.

    All sources that stay below their limit get the same amount for each unit of weight. With
    sources in order of limit / weight, that level follows from running sums.
    """
    everything = Window.partitionBy()
    turn = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    limit, weight = F.col("limit"), F.col("weight")
    running = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = running.rowsBetween(Window.unboundedPreceding, -1)
    after = running.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("turn", F.row_number().over(turn) - 1)
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        # the level if this source and those after it stay below their limits, those before are at theirs
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(weight).over(after))
        .withColumn("level", F.max(F.when(F.col("level") * weight <= limit, F.col("level"))).over(everything))
        .select("source", "source_size", F.least(limit, F.coalesce(F.col("level") * weight, limit)).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """How often each row of docs (doc_id, text, source) is taken into the mix.

    Returns doc_id, source, size (words), source_size, target, copies and taken (copies * size).
    Equal inputs give equal mixes. Documents without words count as such: they are as likely to
    be taken as any other, and add nothing. A source without words has target 0 and is left out.
    """
    sized = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    # The place of a document: its size class, then a slice by hash, then size and id.
    place = ["class", "slice"]
    placed = sized.withColumn("class", F.length(F.bin("size"))).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")
    )
    parts = placed.groupBy("source", *place).agg(F.count("*").alias("rows"))
    upto = Window.partitionBy("source").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", *place, F.coalesce(F.sum("rows").over(upto), F.lit(0)).alias("start"))
    offsets = targets.select(
        F.col("source").alias("t_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long").alias("each"),
        F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(UNIT)).alias("offset"),
    )
    starts = starts.join(offsets, F.col("source").eqNullSafe(F.col("t_source"))).select(
        F.col("source").alias("s_source"), F.col("class").alias("s_class"), F.col("slice").alias("s_slice"),
        "start", "source_size", "target", "each", "offset",
    )
    inside = Window.partitionBy("source", *place).orderBy("size", "doc_id")
    numbered = placed.withColumn("nth", F.row_number().over(inside))
    found = numbered.join(
        starts, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("class") == F.col("s_class")) & (F.col("slice") == F.col("s_slice"))
    ).withColumn("n", F.col("start") + F.col("nth"))
    return found.withColumn("copies", F.expr(f"(n * each + offset) div {UNIT} - ((n - 1) * each + offset) div {UNIT}")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of docs, each as often as the mix takes it; rows that share a doc_id, all as often as one of them."""
    mix = mix_sources(docs, **settings).where("copies > 0")
    copies = mix.groupBy(F.col("doc_id").alias("m_doc_id")).agg(F.max("copies").alias("copies"))
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("m_doc_id")))
        .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(*docs.columns)
    )
