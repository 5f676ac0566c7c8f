"""A hashed maximum-entropy language model.

A word is predicted from features of the words before it: the last word, the word before that (a
skip), and the two as a pair. Features are hashed to rows of weights. The
softmax is factored into classes within classes: a tree in which each node chooses among 16 branches
and each known word is a leaf, frequent words near the root. A prediction so costs a few short rows
of outputs, about as many as the word carries information. Words beyond the known ones share one leaf,
in which their smoothed counts decide. Every word, also an unknown one, so has a probability, and they
sum to one.

Training is distributed: tasks start from common weights, make gradient updates on their own share of
the examples, and their weights are averaged, each by how much its task has learnt about it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributa.llm.storage import written
from tributa.llm.words import mixed, slices, word_hashes

END = np.uint64(0x5DEECE66D1CE5EED)
"""Stands for the end of a text, which is a token of its own."""
BRANCHES = 16
FEATURES = 3
BATCH = 4096
UNSEEN = 1e-2
"""The squared gradients that each row of weights starts with."""


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' tokens, each text's words and then END, and the n + 1 offsets of the texts."""
    words, ends = word_hashes(column)
    return np.insert(words, ends[1:], END), ends + np.arange(len(ends))


def contexts(token: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashed features of each token: one row for each; what lies before a text counts as END."""
    place = np.arange(len(token)) - np.repeat(ends[:-1], np.diff(ends))
    back = [np.where(place >= n, np.roll(token, n), END) for n in (1, 2)]
    features = [back[0], mixed(back[1] + np.uint64(1)), mixed(back[0] + mixed(back[1]))]
    return np.column_stack([(f >> np.uint64(33)).astype(np.int64) for f in features])


def choice_tree(mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A tree with the least expected number of choices for leaves of these frequencies (Huffman's code).

    Returns each leaf's path, its choices as node * BRANCHES + branch, filled up with -1, and the log
    shares of each node's branches.
    """
    spare = max(BRANCHES - len(mass), -(len(mass) - 1) % (BRANCHES - 1))
    heap = [(m, i) for i, m in enumerate([*mass.tolist(), *[0.0] * spare])]
    leaves, nodes = len(heap), []
    heapq.heapify(heap)
    above = np.zeros(leaves + leaves // (BRANCHES - 1) + 1, np.int64)
    while len(heap) > 1:
        lightest = [heapq.heappop(heap) for _ in range(BRANCHES)]
        above[[i for _, i in lightest]] = len(nodes) * BRANCHES + np.arange(BRANCHES)
        heapq.heappush(heap, (sum(m for m, _ in lightest), leaves + len(nodes)))
        nodes.append([m for m, _ in lightest])
    root, at, paths = leaves + len(nodes) - 1, np.arange(len(mass)), []
    while (at != root).any():
        paths.append(np.where(at != root, above[at], -1))
        at = np.where(at != root, leaves + above[at] // BRANCHES, root)
    share = np.array(nodes) / np.sum(nodes, axis=1, keepdims=True)
    return np.column_stack(paths).astype(np.int32), np.log(share + 1e-12).astype(np.float32)


@dataclass
class Weights:
    """rows: one row of BRANCHES weights for each hashed pair of a feature and a node; their number is a power of two."""

    rows: np.ndarray
    paths: np.ndarray
    bias: np.ndarray

    def predict(self, context: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All choices on the way to each token: the token's place, the branch taken, the rows used, and all branches' chances."""
        path = self.paths[rank]
        there = path >= 0
        token, choice = np.nonzero(there)[0], path[there].astype(np.int64)
        node = choice // BRANCHES
        used = (context[token] + (node * 0x9E3779B1)[:, None]) & (len(self.rows) - 1)
        chance = self.bias.take(node, 0)
        for i in range(FEATURES):
            chance += self.rows.take(used[:, i], 0)
        np.exp(np.clip(chance, -60, 60, out=chance), out=chance)
        chance /= (chance @ np.ones(BRANCHES, np.float32))[:, None]
        return token, choice % BRANCHES, used, chance

    def log10(self, context: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """log10 of the chance of each token's leaf."""
        out = np.zeros(len(rank))
        for at in range(0, len(rank), BATCH):
            r = rank[at : at + BATCH]
            token, branch, _, chance = self.predict(context[at : at + BATCH], r)
            taken = np.log10(np.maximum(chance[np.arange(len(branch)), branch], 1e-30))
            out[at : at + BATCH] = np.bincount(token, taken, len(r))
        return out

    def update(self, context: np.ndarray, rank: np.ndarray, seen: np.ndarray, rate: float = 0.5) -> None:
        """One pass of gradient updates over the examples, in batches.

        seen: the squared gradients of each row of weights so far, which set its step size (AdaGrad).
        """
        for at in range(0, len(rank), BATCH):
            _, branch, used, slope = self.predict(context[at : at + BATCH], rank[at : at + BATCH])
            slope[np.arange(len(branch)), branch] -= 1
            row, total = _sums(used, slope)
            seen[row] += np.einsum("ij,ij->i", total, total)
            total *= (rate / np.sqrt(seen[row]))[:, None]
            whole = f"V{self.rows.itemsize * BRANCHES}"  # rows as single values are written twice as fast
            np.put(self.rows.view(whole), row, (self.rows.take(row, 0) - total).view(whole))


def _sums(used: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in use, and for each the sum of the slopes of the choices that use it."""
    flat = used.ravel()
    order = np.sort(flat << 32 | np.arange(len(flat)))  # faster than an argsort
    row, choice = order >> 32, (order & 0xFFFFFFFF) // FEATURES
    start = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(start, append=len(row))
    total, often = slope.take(choice[start], 0), size > 1
    if often.any():  # most rows are used once, and need no sum
        n = size[often]
        total[often] = np.add.reduceat(slope.take(choice[np.repeat(often, size)], 0), np.cumsum(n) - n, axis=0)
    return row[start], total


@dataclass
class LanguageModel:
    known: np.ndarray
    """The hashes of the most frequent tokens in order, and their counts and ranks by frequency."""
    counts: np.ndarray
    ranks: np.ndarray
    n_tokens: int
    n_distinct: int
    weights: Weights

    def look_up(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count and the rank of each token; 0 and the rank after all others if it isn't known here."""
        if not len(self.known):
            return np.zeros(len(token), np.int64), np.zeros(len(token), np.int64)
        at = np.minimum(np.searchsorted(self.known, token), len(self.known) - 1)
        found = self.known[at] == token
        return np.where(found, self.counts[at], 0), np.where(found, self.ranks[at], len(self.known))

    @property
    def base_mass(self) -> float:
        """What smoothed counts are divided by: half a count more for each token, and for unknown ones."""
        return self.n_tokens + 0.5 * (self.n_distinct + 1)

    @property
    def other_mass(self) -> float:
        """The same for the tokens that aren't known here."""
        return self.n_tokens - int(self.counts.sum()) + 0.5 * (self.n_distinct - len(self.known) + 1)


def count_tokens(docs: DataFrame) -> DataFrame:
    """token (a hash) and n, how often it occurs in the texts of docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                distinct, n = np.unique(tokens(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def learn_language(docs: DataFrame, counts: DataFrame, rounds: int = 1, known: int = 1 << 18, rows: int = 1 << 18,
                   task_examples: int = 1 << 21) -> LanguageModel:
    """A model of the texts of docs; counts: their tokens, from count_tokens.

    Every token of every text is an example in each round. known: the most tokens that are predicted
    from their context, the most frequent ones. rows: the most rows of weights; smaller corpora have one
    for every 8 tokens. task_examples: about how many examples a training task has at least.
    """
    n_distinct, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # the least count with which at most `known` tokens are left; there are few distinct counts
    rarer = Window.orderBy(F.desc("n"))
    least = counts.groupBy("n").count().withColumn("upto", F.sum("count").over(rarer)).where(F.col("upto") <= known).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= F.lit(least)).toPandas().sort_values(["n", "token"], ascending=[False, True])
    hashes, n = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    model = LanguageModel(hashes[order], n[order], np.arange(len(n))[order], n_tokens, n_distinct, None)
    size = min(rows, max(1 << 12, 1 << (n_tokens // 8).bit_length()))
    model.weights = Weights(np.zeros((size, BRANCHES), np.float32), *choice_tree(np.append(n, model.other_mass)))

    share = docs.select("text").coalesce(max(1, n_tokens // task_examples))
    for _ in range(rounds):
        _train_round(share, model)
    return model


def _train_round(docs: DataFrame, model: LanguageModel) -> None:
    """Replaces the weights by the average of what each partition makes of them.

    Where a task has seen more of a row's features, its weights count for more.
    """
    chunk, start = 4096, model.weights

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Weights(start.rows.copy(), start.paths, start.bias)
        seen = np.full(len(own.rows), UNSEEN, np.float32)
        for batch in batches:
            for part in slices(batch, "text"):
                token, ends = tokens(part.column("text"))
                own.update(contexts(token, ends), model.look_up(token)[1], seen)
        for at in range(0, len(seen), chunk):
            rows, learnt = own.rows[at : at + chunk].astype(np.float16), seen[at : at + chunk] - np.float32(UNSEEN)
            if learnt.any():
                yield pa.RecordBatch.from_pydict({"part": [at], "rows": [rows.tobytes()], "learnt": [learnt.tobytes()]})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = 0.0, 1e-9
        for batch in batches:
            for at, rows, learnt in zip(*batch.to_pydict().values(), strict=True):
                own = np.frombuffer(learnt, np.float32)[:, None]
                total = total + np.frombuffer(rows, np.float16).reshape(len(own), -1) * own
                weight = weight + own
        yield pa.RecordBatch.from_pydict({"part": [at], "rows": [(total / weight).astype(np.float32).tobytes()]})

    trained = docs.mapInArrow(train, "part long, rows binary, learnt binary").groupBy("part").applyInArrow(average, "part long, rows binary")
    for r in trained.collect():  # as many weights as the model has, for any corpus
        start.rows[r.part : r.part + chunk] = np.frombuffer(r.rows, np.float32).reshape(-1, BRANCHES)


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """The probability of each text of docs (doc_id, text), by the model and by token counts alone.

    Returns doc_id, n_tokens, n_known (tokens that occur in counts), base_score (the sum of log10 of
    the tokens' smoothed shares of all tokens) and score (log10 of the model's probability of the
    text). Null texts are empty and have one token, their end. Rows that repeat a doc_id are scored
    each for itself.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                token, ends = tokens(part.column("text"))
                n, rank = model.look_up(token)
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
                there = n > 0
                base = np.where(there, np.log10((n + 0.5) / model.base_mass), 0.0)
                own = model.weights.log10(contexts(token, ends), rank)
                rest = np.flatnonzero(~there)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), pa.array(np.diff(ends)), pa.array(sums(there)),
                     pa.array(sums(base)), pa.array(sums(own)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, ends), pa.int32()), pa.array(token[rest].view(np.int64)))],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rest"],
                )
                row += part.num_rows

    scored = written(
        docs.select("doc_id", "text").mapInArrow(
            score, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rest array<long>"
        ), "scores",
    )
    n = F.coalesce("n", F.lit(0))
    share = lambda mass: F.sum(F.log10((n + 0.5) / F.lit(mass)))
    rest = (
        scored.select("row", F.explode("rest").alias("token")).join(counts, "token", "left").groupBy("row")
        .agg(F.count("n").alias("r_known"), share(model.base_mass).alias("r_base"), share(model.other_mass).alias("r_score"))
    )
    more = lambda name, other: (F.col(name) + F.coalesce(F.col(other), F.lit(0))).alias(name)
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", more("n_known", "r_known"), more("base_score", "r_base"), more("score", "r_score")
    )
