"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

Vectors are whole numbers, so scores are exact. Rows and queries are dealt into blocks, and each
pair of blocks is one task: it sorts the block's rows by every dimension, reads these lists from
the end that a query's sign favours, scores each row when it first appears, and stops as soon as
the best score that an unseen row could still reach is below the k-th best found. A query's best
rows of each block are then merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_DEPTH = 16
EXACT = float(1 << 53)


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.coalesce(bad, F.lit(True)), None).otherwise(F.transform(numbers, lambda x: F.floor(x * scale)))


def threshold_search(rows: np.ndarray, row_ids: np.ndarray, query: np.ndarray, query_id: int, k: int,
                     order: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row ids and scores of the k best rows for a query, ties to smaller ids, without its own id.

    order, ranked: per dimension the row numbers and values from the highest to the lowest.
    """
    n = len(rows)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    seen = np.zeros(n, bool)
    ids, scores = np.zeros(0, np.int64), np.zeros(0, rows.dtype)
    low, high = 0, min(FIRST_DEPTH, n)
    while True:
        fresh = np.zeros(n, bool)
        fresh[order[low:high, up]] = True
        fresh[order[n - high : n - low, down]] = True
        if high == n:
            fresh[:] = True
        fresh &= ~seen
        seen |= fresh
        new = np.flatnonzero(fresh)
        new = new[row_ids[new] != query_id]
        ids, scores = np.concatenate([ids, row_ids[new]]), np.concatenate([scores, rows[new] @ query])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
        if high == n:
            return ids, scores
        bound = ranked[high - 1, up] @ query[up] + ranked[n - high, down] @ query[down]
        if len(ids) == k and bound < scores[-1]:
            return ids, scores
        low, high = high, min(2 * high, n)


def _search_block(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    asked = pdf["asks"].to_numpy()
    none = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="int64")})
    if not asked.any() or asked.all() or not len(pdf["vector"].iloc[0]):
        return none
    vectors, ids = np.stack(pdf["vector"].to_numpy()), pdf["vec_id"].to_numpy()
    top = np.abs(vectors.astype(float)).max()
    if top * top * vectors.shape[1] < EXACT:  # then sums of products are exact as doubles, and much faster
        vectors = vectors.astype(float)
    rows, row_ids = vectors[~asked], ids[~asked]
    order = np.argsort(-rows, axis=0, kind="stable")
    ranked = np.take_along_axis(rows, order, axis=0)
    out = []
    for query, query_id in zip(vectors[asked], ids[asked], strict=True):
        found, scores = threshold_search(rows, row_ids, query, query_id, k, order, ranked)
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores.astype(np.int64)}))
    return pd.concat([none, *out])


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
            row_block: int = 8192, query_block: int = 1024) -> DataFrame:
    """The k rows with the highest score for each query: query_id, rank, vec_id, score.

    rows, queries: vec_id, embedding. The score is the inner product of floor(scale * x), equal
    scores rank by vec_id, rows with the query's own vec_id don't count. Vectors that are null,
    or hold a null or non-finite component, and rows without vec_id take no part; vectors of
    different lengths aren't compared. Of queries that share a vec_id the one with the smallest
    vector is asked; rows that share a vec_id are ranked each for itself.
    """
    take = lambda df: df.select("vec_id", whole_components(F.col("embedding"), scale).alias("vector")).where(
        "vec_id is not null and vector is not null"
    )
    data, asks = take(rows), take(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    row_blocks = max(1, ceil(data.count() / row_block))
    query_blocks = max(1, ceil(asks.count() / query_block))
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    sides = data.select("*", F.lit(False).alias("asks"), block(row_blocks, 1).alias("r"), every(query_blocks).alias("q")).union(
        asks.select("*", F.lit(True).alias("asks"), every(row_blocks).alias("r"), block(query_blocks, 2).alias("q"))
    )
    found = sides.groupBy("r", "q", F.size("vector")).applyInPandas(
        lambda pdf: _search_block(pdf, k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
