"""Toxic texts, found by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labels. All other text is unlabelled: mostly clean, with toxic
texts in it at about their share in the corpus, the class prior. The risk of calling a clean text
toxic is estimated as the risk on unlabelled text less the part that toxic texts cause there, and is
kept from turning negative, which would mean overfitting (Kiryo et al., 2017). The classifier is
linear over the presence of words, so that scoring is one lookup per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributa.llm.storage import written
from tributa.llm.words import LETTERS, slices, word_hashes

LEAST_DIFFERENCE = 4.0
"""Standard errors between the shares of toxic and of unlabelled texts that have a word, for the model to know it."""
ALIKE = 8
"""Texts that agree in so many least hashes of their words are copies or nearly so, and count once in learning."""


@dataclass
class ToxicWords:
    """A linear classifier: the words' hashes in order, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The estimated chance that each text is toxic; each word counts once for a text."""
        doc, word = present(column, self.words)
        logit = self.bias + np.bincount(doc, self.weights[word], len(column)) if len(doc) else np.full(len(column), self.bias)
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def present(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a value's number and the number of one of the given words that it has."""
    hashes, ends = word_hashes(column, LETTERS)
    if not len(words) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    small = np.zeros(1 << 16, bool)
    small[words >> np.uint64(48)] = True
    found = np.flatnonzero(small[hashes >> np.uint64(48)])
    at = np.minimum(np.searchsorted(words, hashes[found]), len(words) - 1)
    found, at = found[words[at] == hashes[found]], at[words[at] == hashes[found]]
    pairs = np.unique((np.searchsorted(ends, found, "right") - 1) * len(words) + at)
    return pairs // len(words), pairs % len(words)


def fit_non_negative(text: np.ndarray, word: np.ndarray, n_words: int, toxic: np.ndarray, unlabelled: np.ndarray, prior: float,
                     steps: int = 3000, rate: float = 0.02, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier with the least non-negative PU risk, by Adam.

    text, word: the pairs of a text's number and the number of a word that it has; toxic,
    unlabelled: each text's share of the two samples.
    """
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    theta, first, second = np.zeros((3, n_words + 1))
    theta[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        logit = theta[-1] + np.bincount(text, theta[word], len(toxic))
        clean_risk = np.logaddexp(0, logit) @ (unlabelled - prior * toxic)
        slope = sigmoid(logit) * (unlabelled - prior * toxic)
        slope = slope - sigmoid(-logit) * prior * toxic if clean_risk >= 0 else -slope
        slope = np.append(np.bincount(word, slope[text], n_words) + decay * theta[:-1], slope.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta = theta - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, words: int = 512) -> ToxicWords:
    """A classifier from docs (doc_id, text) and labels (doc_id, toxic).

    About `sample` toxic and `sample` unlabelled texts are learned from, chosen by a hash of doc_id.
    The class prior is the toxic share of the labelled documents. The model knows the `words` words
    whose presence differs most between the two samples. A document with several labels is toxic if
    one says so; null labels don't count. Near copies count once, as else the words of one text that
    was often copied would seem to tell toxic texts apart.
    """
    judged = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_judged, n_toxic = judged.agg(F.count("*"), F.coalesce(F.sum(F.expr("cast(toxic = 1 as long)")), F.lit(0))).first()
    prior = min(0.5, max(n_toxic, 0.5) / max(n_judged, 100))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) / float(1 << 30)
    confirmed = judged.where((F.col("toxic") == 1) & (draw < sample / max(n_toxic, 1))).select("doc_id", F.lit(True).alias("toxic"))
    share = sample / max(docs.count(), 1)
    chosen = (
        docs.select("doc_id", "text")
        .join(F.broadcast(confirmed), "doc_id", "left")  # at most about `sample` ids
        .select("text", F.coalesce("toxic", F.lit(False)).alias("toxic"), (draw < share).alias("unlabelled"))
        .where("toxic or unlabelled")
    )

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, ends = word_hashes(part.column("text"), LETTERS)
                own = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), part.column("unlabelled"), pa.array(own, pa.list_(pa.int64()))], ["toxic", "unlabelled", "words"]
                )

    worded = chosen.mapInArrow(distinct_words, "toxic boolean, unlabelled boolean, words array<long>")
    texts = worded.groupBy(F.slice("words", 1, ALIKE)).agg(
        F.max("toxic").alias("toxic"), F.max("unlabelled").alias("unlabelled"), F.min("words").alias("words")
    )
    texts = written(texts.select("toxic", "unlabelled", "words"), "toxicity")
    count = lambda flag: F.sum(F.col(flag).cast("double"))
    sizes = texts.agg(count("toxic"), count("unlabelled")).first()
    t, u = (max(x or 0, 1) for x in sizes)
    a, b = F.col("t") / t, F.col("u") / u
    every = (F.col("t") + F.col("u")) / (t + u)
    differ = F.abs(a - b) / F.sqrt(every * (1 - every) * (1 / t + 1 / u) + 1e-12)
    best = (
        texts.select("toxic", "unlabelled", F.explode("words").alias("word"))
        .groupBy("word").agg(count("toxic").alias("t"), count("unlabelled").alias("u"))
        .where("t + u >= 5").where(differ >= LEAST_DIFFERENCE).orderBy(differ.desc(), "word").limit(words).collect()
    )
    known = np.sort(np.array([r.word for r in best], np.int64).view(np.uint64))
    kept = texts.select("toxic", "unlabelled", F.array_intersect("words", F.array(*(F.lit(r.word) for r in best)).cast("array<long>")).alias("words"))
    kept = kept.groupBy(F.array_sort("words").alias("words")).agg(count("toxic").alias("t"), count("unlabelled").alias("u")).collect()
    text = np.repeat(np.arange(len(kept)), [len(r.words) for r in kept])
    word = np.searchsorted(known, np.array([w for r in kept for w in r.words], np.int64).view(np.uint64))
    share = lambda n: np.array(n, float) / max(sum(n), 1)
    weights, bias = fit_non_negative(text, word, len(known), share([r.t for r in kept]), share([r.u for r in kept]), prior)
    return ToxicWords(known, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """doc_id and score, the estimated chance to be toxic, for each row of docs (doc_id, text); null texts are empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part.column("text")))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicWords, least: float = 0.5) -> DataFrame:
    """The rows of docs, with all their columns, whose text has a score below `least`."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(model.score(part.column("text")) < least))

    return docs.mapInArrow(keep, docs.schema)
