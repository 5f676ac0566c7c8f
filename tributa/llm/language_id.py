"""Language identification with language-bitmask Bloom filters.

One table of bitmasks holds a Bloom filter per language, sliced by bit: a lookup of an n-gram's
cells, joined by AND, gives the set of languages that it is typical of: those that use it at least
half as often as the language where it is most frequent. A text's n-grams are counted for each language in these sets, the counts are corrected for the filters' false positives, and the
language with the highest count wins. The cost doesn't grow with the number of languages' n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.llm.words import slices, text_bytes

UNDETERMINED = "und"
CELLS = 1 << 20
LEAST_COUNT = 3
"""How often the sampled texts of a language must have an n-gram."""
LEAST_RATIO = 0.5
"""How frequent an n-gram must be in a language, against the language where it is most frequent."""


def _folded() -> np.ndarray:
    """Bytes as n-grams see them: A-Z as a-z, ASCII other than letters as blanks."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] = table[97:123]
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


FOLDED = _folded()


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte n-grams of each value, with blanks around it, and the n + 1 offsets of the values' n-grams.

    N-grams with fewer than two bytes of letters are left out.
    """
    data, ends = text_bytes(column)
    spaced = np.insert(FOLDED[data], np.repeat(ends, 3), 32)  # three blanks: no n-gram spans two values
    code = spaced[:-3].astype(np.uint32)
    letters = (spaced != 32).view(np.uint8)
    for i in (1, 2, 3):
        code |= spaced[i : len(spaced) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
    kept = np.flatnonzero(letters[:-3] + letters[1:-2] + letters[2:-1] + letters[3:] >= 2)
    return code[kept], np.searchsorted(kept, ends + 3 * np.arange(len(ends)), "left")


def cells(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of the filter table that an n-gram sets."""
    x = code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (x >> np.uint64(44)).astype(np.int64), ((x >> np.uint64(20)) & np.uint64(CELLS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray
    """A row of cells for each 64 languages; bit i of a cell in row w is that cell of the Bloom filter of language 64 w + i."""

    def false_positives(self) -> np.ndarray:
        """The chance that an unknown n-gram is found, for each language."""
        return np.array([np.mean((self.masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) ** 2 for i in range(len(self.languages))])

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each value, and its share of all languages' corrected counts."""
        code, ends = grams(column)
        one, two = cells(code)
        counts = np.zeros((len(column), len(self.languages)))
        for i in range(len(self.languages)):
            if i % 64 == 0:
                found = self.masks[i // 64][one] & self.masks[i // 64][two]
            total = np.concatenate([[0], np.cumsum((found >> np.uint64(i % 64)) & np.uint64(1))])
            counts[:, i] = total[ends[1:]] - total[ends[:-1]]
        chance = self.false_positives()
        counts = np.maximum(0, (counts - chance * np.diff(ends)[:, None]) / (1 - chance))
        best = counts.argmax(1)
        score = counts.max(1) / np.maximum(counts.sum(1), 1e-9)
        data, at = text_bytes(column)
        ascii_letters = np.concatenate([[0], np.cumsum((FOLDED[data] < 128) & (FOLDED[data] != 32))])
        lettered = ascii_letters[at[1:]] > ascii_letters[at[:-1]]
        for i in np.flatnonzero(~lettered):
            lettered[i] = any(map(str.isalpha, column[int(i)].as_py() or ""))
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)], np.where(lettered, score, 0.0)


def learn_languages(docs: DataFrame, sample: int = 3000) -> LanguageFilters:
    """Filters for the languages of docs (doc_id, text, lang), from about `sample` texts of each.

    The texts are chosen by a hash of doc_id. Rows without text or lang are ignored.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([UNDETERMINED], np.zeros((1, CELLS), np.uint64))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(draw < F.coalesce(F.try_element_at(share, F.col("lang")), F.lit(0.0))).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                code, ends = grams(part.column("text"))
                which = np.array([languages.index(x) for x in part.column("lang").to_pylist()], np.uint64)
                pairs, n = np.unique(code.astype(np.uint64) | (np.repeat(which, np.diff(ends)) << np.uint64(32)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counted = (
        chosen.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    ).toPandas()  # the n-grams of a bounded sample
    pair, n = counted["pair"].to_numpy(np.uint64), counted["n"].to_numpy(float)
    which, code = (pair >> np.uint64(32)).astype(int), pair & np.uint64(0xFFFFFFFF)
    rate = n / np.maximum(np.bincount(which, n, len(languages)), 1)[which]
    distinct, at = np.unique(code, return_inverse=True)
    most = np.zeros(len(distinct))
    np.maximum.at(most, at, rate)
    used = rate >= LEAST_RATIO * most[at]
    masks = np.zeros((-(-len(languages) // 64), CELLS), np.uint64)
    for cell in cells(code[used]):
        np.bitwise_or.at(masks, (which[used] // 64, cell), np.uint64(1) << (which[used] % 64).astype(np.uint64))
    return LanguageFilters(languages, masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row of docs (doc_id, text).

    Texts that are null or have no letter are `und` with score 0. A text whose n-grams are all
    unknown gets the first language with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                languages, score = filters.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(languages, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document for held-out tests: crc32 of its id as text, modulo folds."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds, F.lit(0))
