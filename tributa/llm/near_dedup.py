"""Near duplicates by MinHash bands and sequential Bayesian verification.

Texts with equal sets of word shingles are one class, of which only one text goes on. Texts that
agree in all hashes of a band are linked to the first of them, and the clusters that these links
form hold every pair worth a comparison. Within a cluster, signatures are compared batch by batch: a
pair is dropped as soon as the posterior chance that it is similar enough falls below the chosen
miss probability (BayesLSH; Satuluri and Parthasarathy, 2012). What survives is decided on the full
sets. Large clusters are dealt into blocks. Their texts are compared with a few hubs first, and those
that this connects aren't compared with each other again; the others are compared with all texts, as
pairs of blocks in many tasks, which return no more links than it takes to connect their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.llm.components import connected_components
from tributa.llm.storage import small_side, written
from tributa.llm.words import mixed, slices, word_hashes

ROWS = 6
"""Hashes in a band."""
BATCH, BATCHES = 32, 4
"""Hashes that are compared at once, and how often before the full sets are."""
BLOCK_TEXTS, BLOCK_SHINGLES = 128, 1 << 20
"""About how many texts, and shingles, of a large cluster make a block."""
HUBS = 16
"""Texts of a large cluster that all its texts are compared with first."""


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of the distinct runs of `size` words of each value.

    A shorter text has one run of all its words; a text without words has none.
    """
    words, ends = word_hashes(column)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs = mixed(runs + words[i : i + len(runs)])
    out = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a >= size or a == b:
            out.append(np.unique(runs[a : max(a, b - size + 1)]))
        else:
            run = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                run = mixed(run + words[i])
            out.append(run)
    return out


def signatures(sets: list[np.ndarray], n: int) -> np.ndarray:
    """n MinHash values of each set; those of an empty set mean nothing."""
    factors = np.random.default_rng(11).integers(1, 1 << 32, n, np.uint64).astype(np.uint32) | np.uint32(1)
    shifts = np.random.default_rng(12).integers(1, 1 << 32, n, np.uint64).astype(np.uint32)
    out = np.zeros((len(sets), n), np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        values = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        for k in range(n):
            x = (values ^ shifts[k]) * factors[k]
            out[full, k] = np.minimum.reduceat(x ^ (x >> np.uint32(15)), starts)
    return out


def n_bands(percent: int, miss: float) -> int:
    """Bands that a pair with the least similarity shares none of with probability `miss`."""
    return ceil(log(miss) / log(1 - (percent / 100) ** ROWS))


def least_matches(percent: int, miss: float) -> list[int]:
    """After each batch, the fewest equal hashes with which a pair is still similar enough with probability `miss`.

    With a uniform prior and m of n hashes equal, the similarity is Beta(m + 1, n - m + 1)
    distributed; it is at least t with the probability of at most m successes in n + 1 trials.
    """
    t, out = percent / 100, []
    for n in range(BATCH, BATCH * BATCHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def similar_links(sets: list[np.ndarray], side: np.ndarray, percent: int, miss: float) -> list[tuple[int, int]]:
    """Links between similar sets that connect all sets which similar pairs connect.

    side: 0 or 1 for each set. If both occur only pairs across are compared, else all.
    """
    signature, least = signatures(sets, BATCH * BATCHES), least_matches(percent, miss)
    across = side.min() != side.max()
    root, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        others = np.flatnonzero(side > side[i]) if across else np.arange(i + 1, len(sets))
        equal = np.zeros(len(others), np.int64)
        for batch, enough in enumerate(least):
            at = slice(batch * BATCH, (batch + 1) * BATCH)
            equal += (signature[others, at] == signature[i, at]).sum(1)
            others, equal = others[equal >= enough], equal[equal >= enough]
        for j in others[np.argsort(-equal, kind="stable")].tolist():
            if root[i] == root[j]:
                continue
            a, b = sorted((sets[i], sets[j]), key=len)
            if 100 * len(a) < percent * len(b):
                continue
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * common >= percent * (len(a) + len(b) - common):
                root[root == root[j]] = root[i]
                links.append((i, j))
    return links


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two texts are linked if their sets of `shingle`-word runs, without regard to the case of A-Z,
    have a Jaccard similarity of `percent` % or more. component_id is the smallest doc_id that links
    lead to, the row's own included; kept tells whether it is the row's own. Texts that are null or
    have no word are linked with nothing. Rows that share a doc_id are one document with several
    texts. Rows without doc_id are linked with nothing, have no component_id, and are kept.
    miss: the probability to miss a link at the least similarity, once for the bands, once for the batches.
    """
    bands, kind = n_bands(percent, miss), docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), shingle)
                signature = signatures(sets, bands * ROWS).astype(np.uint64).reshape(len(sets), bands, ROWS)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
                for row in range(ROWS):
                    keys = mixed(keys + signature[:, :, row])
                whole = [[int(mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole[0], pa.int64()), pa.array(whole[1], pa.int64()),
                     pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "one", "two", "bands"],
                )

    signed = written(
        docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, one long, two long, bands array<long>"), "signatures"
    )
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    classes = worded.groupBy("one", "two").agg(F.min("doc_id").alias("first"))
    members = written(worded.join(classes, ["one", "two"]).select("doc_id", "first", "n_shingles", F.when(F.col("doc_id") == F.col("first"), F.col("bands")).alias("bands")), "classes")

    banded = members.where("bands is not null").select("first", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first").alias("hub"), F.max("first").alias("other")).where("hub != other")
    clusters = connected_components(banded.join(shared, "band").select(F.col("first").alias("a"), F.col("hub").alias("b")))

    links = _verified_links(docs, members.where("bands is not null").select("first", "n_shingles"), clusters, kind, shingle, percent, miss)
    found = connected_components(links)
    parts = members.select("doc_id", "first").distinct().join(found, F.col("first") == F.col("node"), "left")
    parts = parts.groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    return signed.join(parts, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _verified_links(docs: DataFrame, firsts: DataFrame, clusters: DataFrame, kind: str, shingle: int, percent: int, miss: float) -> DataFrame:
    """Links (a, b) that connect the similar texts of each cluster; firsts: first, n_shingles.

    In a cluster of several blocks, all texts are compared with a few hubs first. The largest group
    that this connects, the core, needs no comparisons within itself any more.
    """

    def verify(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        table = table.combine_chunks()
        text, ids = table.column("text").combine_chunks(), table.column("first").combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        side = (table.column("block").to_numpy() == high).astype(int)
        links = similar_links(shingle_sets(text, shingle), side, percent, miss) if low == high or 0 < side.sum() < len(side) else []
        take = lambda n: ids.take(pa.array([x[n] for x in links], pa.int64()))
        return pa.table({"a": take(0), "b": take(1)})

    def compared(pairs: DataFrame) -> DataFrame:
        """The links between blocks low and high; pairs has each text of both, with its own block."""
        texts = docs.select(F.col("doc_id").alias("first"), "text").join(small_side(written(pairs, "pairs")), "first")
        return texts.groupBy("component", "low", "high").applyInArrow(verify, f"a {kind}, b {kind}")

    sized = firsts.groupBy("first").agg(F.max("n_shingles").alias("n_shingles")).join(clusters, F.col("first") == F.col("node"))
    sized = written(sized.select("first", "component", "n_shingles", F.lit(False).alias("core")), "clusters")
    large = _placed(sized).where("rest_blocks > 1")
    if large.isEmpty():
        return compared(_block_pairs(_placed(sized)))

    nth = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("first"), "first"))
    hubs = large.withColumn("nth", nth).where(F.col("nth") <= HUBS)
    hubs = hubs.select("first", "component", F.lit(-1).cast("long").alias("low"), F.explode(_numbers(F.col("rest_blocks"))).alias("high"), F.lit(-1).cast("long").alias("block"))
    to_hubs = written(compared(large.select("first", "component", F.lit(-1).cast("long").alias("low"), F.col("block").alias("high"), "block").union(hubs)), "hub_links")
    groups = connected_components(to_hubs).select(F.col("node").alias("first"), F.col("component").alias("group"))
    grouped = sized.drop("core").join(groups, "first", "left")
    largest = grouped.where("group is not null").groupBy("component", "group").count().groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    cored = grouped.join(largest, "component", "left").select("first", "component", "n_shingles", F.coalesce(F.col("group") == F.col("largest"), F.lit(False)).alias("core"))
    return to_hubs.union(compared(_block_pairs(_placed(written(cored, "cores")))))


def _numbers(n: Column) -> Column:
    """0 to n - 1, for n above 0."""
    return F.sequence(F.lit(0).cast("long"), n - 1)


def _placed(sized: DataFrame) -> DataFrame:
    """Deals each cluster's texts into blocks: those outside the core into the first rest_blocks, the core into the others.

    sized: first, component, n_shingles, core.
    """
    blocks = lambda core: F.ceil(F.greatest(F.count_if(core) / BLOCK_TEXTS, F.sum(F.when(core, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES))
    counts = sized.groupBy("component").agg(blocks(~F.col("core")).alias("rest_blocks"), blocks(F.col("core")).alias("core_blocks"))
    dealt = lambda n: F.pmod(F.xxhash64("first"), F.greatest(F.col(n), F.lit(1)))
    return sized.join(counts, "component").withColumn(
        "block", F.when(F.col("core"), F.col("rest_blocks") + dealt("core_blocks")).otherwise(dealt("rest_blocks"))
    )


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Every pair of blocks, and every block with itself, but for pairs within the core."""
    others = F.col("rest_blocks") + F.when(F.col("core"), 0).otherwise(F.col("core_blocks"))
    return placed.where("rest_blocks > 0").withColumn("other", F.explode(_numbers(others))).select(
        "first", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs, with all their columns, that stay: one document of each group of near duplicates."""
    dropped = near_duplicates(docs, shingle, percent).where("not kept").select("doc_id").distinct()
    return docs.join(small_side(written(dropped, "dropped")), "doc_id", "left_anti").select(*docs.columns)
