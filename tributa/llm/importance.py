"""Importance resampling towards a target distribution, with bit-sliced weights.

Words are hashed to buckets. A bucket's gain tells how much more frequent it is in the target texts
than in the corpus, and a document's weight is the sum of its words' gains. Its bucket counts are
written as bit planes: plane k has a bit for each bucket, the k-th binary digit of the count. The gains
have such planes too, one set for positive and one for negative ones. The buckets that plane k and
gain plane j have in common each add 2**(k + j), so AND, popcount and a sum of powers of two give the
weight exactly. Documents are then drawn without replacement by the Gumbel top-k trick.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributa.llm.storage import written
from tributa.llm.words import FOLDED, Memo, slices, text_bytes, word_spans

BUCKETS = 10_000
PLANE = -(-BUCKETS // 64)
"""64-bit numbers in a plane."""
ALNUM = FOLDED.copy()
"""Of ASCII only letters and digits belong to words."""
ALNUM[[b for b in range(128) if not chr(b).isalnum()]] = 0
ROWS = 256
"""Documents whose planes are made at once."""


@lru_cache(maxsize=1)
def _buckets() -> Memo:
    return Memo(lambda words: [[zlib.crc32(w.lower()) % BUCKETS] for w in words])


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words in order, and the n + 1 offsets of each text's words."""
    data, ends = text_bytes(column)
    first, last = word_spans(data, ends, ALNUM)
    return _buckets().look_up(data, first, last)[0], np.searchsorted(first, ends, "left")


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many words of texts (text) fall into each bucket. One number for each bucket reaches Spark's driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(word_buckets(part.column("text"))[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    out[[r.bucket for r in rows]] = [r.n for r in rows]
    return out


def planes(row: np.ndarray, bucket: np.ndarray, number: np.ndarray, rows: int) -> np.ndarray:
    """The binary digits of the number at each row and bucket, from the lowest on: digit, row, 64-bit parts of the plane."""
    digits = max(1, int(number.max(initial=0)).bit_length())
    out = np.zeros((digits, rows, PLANE * 8), np.uint8)
    for k in range(digits):
        has = number >> k & 1 > 0
        bits = np.zeros((rows, PLANE * 64), bool)
        bits[row[has], bucket[has]] = True
        out[k] = np.packbits(bits, axis=1)
    return out.view(np.uint64)


@dataclass
class Gains:
    """The gain planes of both signs."""

    up: np.ndarray
    down: np.ndarray

    @staticmethod
    def between(target: np.ndarray, corpus: np.ndarray) -> Gains:
        """From the bucket counts of both: thousandths of the log ratio of the smoothed shares, rounded down."""
        t, s = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
        gain = np.array([floor(1000 * log((a + 1) * s / ((b + 1) * t))) for a, b in zip(target.tolist(), corpus.tolist(), strict=True)])
        each = np.arange(BUCKETS)
        return Gains(*(planes(each * 0, each, np.maximum(x, 0), 1) for x in (gain, -gain)))

    def weights(self, bucket: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The sum of gains of each text; bucket and ends from word_buckets."""
        out = np.zeros(len(ends) - 1, np.int64)
        for at in range(0, len(out), ROWS):
            some = ends[at : at + ROWS + 1]
            row = np.repeat(np.arange(len(some) - 1), np.diff(some))
            cell, count = np.unique(row * BUCKETS + bucket[some[0] : some[-1]], return_counts=True)
            for k, plane in enumerate(planes(cell // BUCKETS, cell % BUCKETS, count, len(some) - 1)):
                busy = np.flatnonzero(plane.any(1))  # few texts have the higher digits
                for sign, gain in ((1, self.up), (-1, self.down)):
                    for j, mask in enumerate(gain):
                        out[at + busy] += sign * (np.bitwise_count(plane[busy] & mask).sum(1, dtype=np.int64) << (k + j))
        return out


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least: int = 20, seed: str = "2024") -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_features, weight, score, rank.

    n_features: its words; a word has letters, digits and characters beyond ASCII. weight: the sum of
    their gains towards target (text), in thousandths. score: the weight plus Gumbel noise that seed
    and doc_id decide. Of the documents with at least `least` words, the `percent` % with the highest
    scores are drawn and ranked from 1, ties to the smaller doc_id; rank is null for all others.
    Null texts have no words. Rows that repeat a doc_id are drawn each for itself; a doc_id that is
    null is the empty text in the seed and comes first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    gains = Gains.between(count_buckets(target), count_buckets(docs))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bucket, ends = word_buckets(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(ends)), pa.array(gains.weights(bucket, ends))], ["doc_id", "n_features", "weight"])

    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long")
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "scores")
    drawn = scored.where(F.col("n_features") >= least).count() * percent // 100
    return ranked(scored, F.col("n_features") >= least, drawn)


def gumbel(key: Column, seed: str) -> Column:
    """Thousandths of a Gumbel distributed number that seed and key decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def ranked(scored: DataFrame, eligible: Column, most: int) -> DataFrame:
    """scored with the rank of its `most` highest eligible scores; ties to the smaller doc_id.

    The rows are dealt by ranges of the order and counted by range, so that no task ranks them all.
    """
    order = ["out", F.desc("score"), "doc_id"]
    dealt = scored.withColumn("out", ~eligible).repartitionByRange(*order).sortWithinPartitions(*order)
    # the id has the partition in its upper bits and the place in the partition, from 0, in the lower 33
    placed = written(dealt.withColumn("id", F.monotonically_increasing_id()), "ranks")
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + place + 1
    return placed.join(F.broadcast(starts), part == F.col("part")).select(
        *scored.columns, F.when(~F.col("out") & (rank <= most), rank).alias("rank")
    )
