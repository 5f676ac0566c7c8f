"""All similar texts by their sets of word shingles, exactly, with a token-group matrix.

Texts with equal sets are one class, of which one text goes on. Similar texts are put into groups
first: texts that share shingles are compared with the one among them that has the fewest shingles of
its own, as near copies of a text are most similar to the least changed one. What this links is dealt
into groups of limited size. The token-group matrix tells which shingles occur in which group. Every
text then is a query: it opens only groups outside its own component whose token union has enough of
its shingles, as no member can share more with it than the union does.

Of a set, only the first shingles in a common order enter the matrix, frequent ones last. The sizes
of two sets tell how many shingles those prefixes share at least if the sets are similar (see needed),
and how early the first shared one comes in both (see reach), so no link is lost. The frequent
shingles are counted over all texts; which ones are found only changes the cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.llm.components import connected_components
from tributa.llm.near_dedup import shingle_sets
from tributa.llm.storage import small_side, written
from tributa.llm.words import mixed, slices

SHARED = 12
"""Shingles that the prefixes of two similar sets share at least, or all that a smaller set needs."""
FREQUENT = 1 << 19
"""The most frequent shingles that are known to every task: 8 MB."""
SLICE = 8 << 20
"""Bytes of text in which repeated shingles are counted at once."""
SHORT_ROWS = 1_000_000
"""Rows of a few numbers each, 100 MB at most, that are broadcast rather than moving texts or postings to them."""
TEXTS, SHINGLES = 128, 1 << 20
"""About how many texts, and shingles, a group has, and how many queries open it at once."""


def frequent_shingles(docs: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most texts have, in order, and how many.

    Counted are those that several texts of the same SLICE have, so a shingle of a single text costs
    nothing. At most FREQUENT reach Spark's driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found, n = np.unique(np.concatenate(shingle_sets(part.column("text"), shingle)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    counts = written(docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "frequent")
    upto = F.sum("count").over(Window.orderBy(F.desc("n")))  # few distinct counts
    least = counts.groupBy("n").count().withColumn("upto", upto).where(F.col("upto") <= FREQUENT).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= F.lit(least)).toPandas()
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy(np.int64)[order]


def heats(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each shingle was counted; 0 if it isn't a frequent one."""
    known, counts = frequent
    if not len(known):
        return np.zeros(len(shingles), np.int64)
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    return np.where(known[at] == shingles, counts[at], 0)


def prefix(shingles: np.ndarray, heat: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a sorted set in the common order: as many as a similar set can lack, and SHARED more."""
    size = len(shingles) + (-percent * len(shingles)) // 100 + SHARED
    return shingles[np.argsort(heat, kind="stable")[:size]]


def reach(n: Column, place: Column, percent: int) -> Column:
    """The size of the largest set that can be similar to one with n shingles if they share none before place.

    They share n - place shingles at most then, and similar sets share percent * (n + m) / (100 + percent).
    """
    return F.floor((100 * n - (100 + percent) * place) / percent)


def needed(n: Column, m: Column, percent: int) -> Column:
    """Shingles that the prefixes of similar sets with n and m shingles share at least.

    Similar sets share percent * (n + m) / (100 + percent). Of the set whose prefix ends first in the
    common order, every shared shingle in the prefix is in the other prefix too, so only the shingles
    after it can be missing.
    """
    after = lambda size: F.greatest(F.lit(0), F.ceil(size * percent / 100) - SHARED)
    return F.ceil((n + m) * percent / (100 + percent)) - F.greatest(after(n), after(m))


def opened(members: list[np.ndarray], query: np.ndarray, percent: int) -> int | None:
    """A member that is similar to the query, if any. members: a group of sets; see Group for the bound."""
    tokens = np.concatenate(members)
    at = np.minimum(np.searchsorted(query, tokens), len(query) - 1)
    sizes = np.array([len(m) for m in members])
    common = np.add.reduceat(query[at] == tokens, np.cumsum(sizes) - sizes, dtype=np.int64)
    found = np.flatnonzero(100 * common >= percent * (sizes + len(query) - common))
    return int(found[0]) if len(found) else None


def group_links(docs: DataFrame, members: DataFrame, queries: DataFrame, kind: str, shingle: int, percent: int) -> DataFrame:
    """A link (a, b) from each query to a similar member of each group that it opens, if there is one.

    members, queries: group, first (a doc_id), n (its shingles). Many queries of a group are dealt to
    several tasks, each with all members.
    """

    def search(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets, asks = [s for c in table.column("text").chunks for s in shingle_sets(c, shingle)], table.column("asks").to_numpy()
        inside = [i for i in np.flatnonzero(~asks) if len(sets[i])]
        union = np.unique(np.concatenate([sets[i] for i in inside])) if inside else np.zeros(0, np.uint64)
        links = []
        for i in np.flatnonzero(asks) if inside else []:
            at = np.minimum(np.searchsorted(union, sets[i]), len(union) - 1)
            if len(sets[i]) and 100 * np.count_nonzero(union[at] == sets[i]) >= percent * len(sets[i]):
                member = opened([sets[j] for j in inside], sets[i], percent)
                if member is not None:
                    links.append((i, inside[member]))
        ids = table.column("first").combine_chunks()
        return pa.table({name: ids.take(pa.array([x[n] for x in links], pa.int64())) for n, name in enumerate("ab")})

    parts = queries.groupBy("group").agg(_blocks().alias("parts"))
    asked = queries.join(parts, "group").select("group", _dealt("parts").alias("part"), "first", F.lit(True).alias("asks"))
    asked = asked.union(members.join(parts, "group").select("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), "first", F.lit(False)))
    texts = docs.select(F.col("doc_id").alias("first"), "text").join(small_side(written(asked, "opened"), SHORT_ROWS), "first")
    return written(texts.groupBy("group", "part").applyInArrow(search, f"a {kind}, b {kind}"), "links")


def _blocks() -> Column:
    return F.ceil(F.greatest(F.count("*") / TEXTS, F.sum("n") / SHINGLES))


def _dealt(parts: str) -> Column:
    return F.pmod(F.xxhash64("first"), F.col(parts))


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_shingles, component_id.

    Two texts are linked if their sets of `shingle`-word runs, without regard to the case of A-Z, have a
    Jaccard similarity of `percent` % or more. component_id is the smallest doc_id that links lead to,
    the row's own included. A text with fewer words has one run of all; texts that are null or have no
    word are linked with nothing. Rows that share a doc_id are one document with several texts. Rows
    without doc_id are linked with nothing and have no component_id.
    """
    kind, frequent = docs.schema["doc_id"].dataType.simpleString(), frequent_shingles(docs, shingle)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33  # below the share of own shingles, so the least row has the fewest
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), shingle)
                heat = [heats(s, frequent) for s in sets]
                own = np.array([1023 * np.count_nonzero(h == 0) // max(1, len(h)) for h in heat], np.int64)
                whole = [[int(mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((own << 53) + np.arange(row, row + part.num_rows)), part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(w, pa.int64()) for w in whole), pa.array([prefix(s, h, percent).view(np.int64) for s, h in zip(sets, heat, strict=True)], pa.list_(pa.int64()))],
                    ["row", "doc_id", "n", "one", "two", "tokens"],
                )
                row += part.num_rows

    signed = written(docs.select("doc_id", "text").mapInArrow(sign, f"row long, doc_id {kind}, n long, one long, two long, tokens array<long>"), "sets")
    worded = signed.where("n > 0 and doc_id is not null")
    classes = worded.groupBy("one", "two").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    members = written(
        worded.drop("tokens").join(classes, ["one", "two"]).select("doc_id", "n", F.col("first.doc_id").alias("first"), (F.col("row") == F.col("first.row")).alias("stands"), "row"), "classes"
    )
    sizes = members.where("stands").select("row", "first", "n")

    # one shuffle: a shingle that a single text has is dropped where it arrives
    copies = small_side(members.where("not stands").select("row"), SHORT_ROWS)
    tokens = signed.where("doc_id is not null").join(copies, "row", "left_anti").select("row", F.posexplode("tokens").alias("place", "token"))
    same = Window.partitionBy("token")
    posted = tokens.withColumns({"hub": F.min("row").over(same), "last": F.max("row").over(same)}).where("hub != last")
    posted = written(posted.select("token", "row", "place", "hub"), "postings")

    pairs = posted.where("row != hub").groupBy("row", "hub").agg(F.count("*").alias("shared"))
    hubs = sizes.select(F.col("row").alias("hub"), F.col("first").alias("group"), F.col("n").alias("m"))
    stars = pairs.join(sizes, "row").join(hubs, "hub").where(F.col("shared") >= needed(F.col("n"), F.col("m"), percent))
    stars = written(stars.where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).select("group", "m", "first", "n"), "stars")
    near = group_links(docs, stars.select("group", F.col("group").alias("first"), F.col("m").alias("n")).distinct(), stars.drop("m"), kind, shingle, percent)

    grouped = _groups(posted.select("row").distinct().join(sizes, "row"), connected_components(near))
    far = group_links(docs, grouped.select("group", "first", "n"), _qualifying(posted.drop("hub"), grouped, percent), kind, shingle, percent)

    found = connected_components(near.union(far))
    parts = members.select("doc_id", "first").distinct().join(found, F.col("first") == F.col("node"), "left")
    parts = parts.groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    return signed.join(parts, "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _groups(firsts: DataFrame, found: DataFrame) -> DataFrame:
    """Deals the texts of each component into groups: row, first, n, size and component, group."""
    placed = firsts.join(found, F.col("first") == F.col("node"), "left").select("row", "first", "n", F.coalesce("component", "first").alias("component"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("size"), _blocks().alias("groups"))
    return written(placed.join(sizes, "component").select("row", "first", "n", "size", "component", F.struct("component", _dealt("groups").alias("nth")).alias("group")), "groups")


def _qualifying(posted: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """The groups that may have a text similar to one of a smaller component: group, first, n.

    A shingle's largest component asks nothing, so a large component costs no comparisons within itself.
    The first shingle that two similar sets share reaches the other's size in both, and in the smaller
    set it reaches that set's own size too: it is early there. So texts in which a shingle comes late are
    not matched with each other, however many they are.
    """
    same, own = Window.partitionBy("token"), F.struct("size", "component")
    placed = posted.join(small_side(grouped.select("row", "n", "size", "component", "group.nth"), SHORT_ROWS), "row")
    placed = placed.withColumn("reach", reach(F.col("n"), F.col("place"), percent)).where(100 * F.col("reach") >= percent * F.col("n"))
    placed = placed.withColumns({"low": F.min(own).over(same), "top": F.max(own).over(same), "early": F.col("reach") >= F.col("n")}).where("low != top")
    placed = written(placed.select("token", "row", "n", "reach", "early", "size", "component", "nth", (own < F.col("top")).alias("asks")), "placed")

    matrix = placed.groupBy("token", own.alias("other"), "nth").agg(F.min("n").alias("least"), F.max("reach").alias("most"), F.max("early").alias("early"))
    # late shingles of a query are looked up among early ones only
    matrix = matrix.withColumn("early", F.explode(F.when(F.col("early"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    asking = placed.where("asks").select("token", "early", "row", "n", "reach", own.alias("own"))
    pairs = asking.join(matrix, ["token", "early"]).where("own < other and least <= reach and n <= most")
    pairs = pairs.select("row", F.struct("other.component", "nth").alias("group")).distinct()
    return written(pairs.join(grouped.select("row", "first", "n"), "row").select("group", "first", "n"), "queries")
