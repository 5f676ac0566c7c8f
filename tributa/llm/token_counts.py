"""Counts of byte-level BPE tokens, by merging with a heap and a linked list.

A word starts as one symbol per byte, linked to its neighbours. The adjacent pair with the lowest
rank is merged, again and again, until no pair has a rank; the number of tokens is the number of
symbols less the number of merges, so no identifier is looked up or stored. Texts are cut where a
token can't reach across, and each distinct piece is merged once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tributa.llm.words import FOLDED, Memo, slices, text_bytes

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, other bytes for characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class TokenCounter:
    """Counts tokens as a tokenizer file of the `tokenizers` library (byte-level BPE) makes them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        merges = [m if isinstance(m, list) else m.split(" ") for m in tokenizer["model"]["merges"]]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [t["content"] for t in tokenizer["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.memo = Memo(lambda spans: [[self.count(s.decode())] for s in spans])

    def merged(self, word: bytes) -> int:
        """The number of tokens of one piece of text."""
        symbols = [self.symbols[b] for b in word]
        n, rank = len(symbols), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
        heapify(heap)
        while heap:
            _, i, left, right = heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue  # a neighbour was merged meanwhile
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            n -= 1
            if k < len(symbols):
                before[k] = i
                if (r := rank((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (r, i, symbols[i], symbols[k]))
            if (h := before[i]) >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
                heappush(heap, (r, h, symbols[h], symbols[i]))
        return n

    def count(self, text: str) -> int:
        """The number of tokens of a text; a special token's string is one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self.merged(piece.encode()) for part in parts for piece in PIECES.findall(part))

    def count_all(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each value; nulls have none."""
        data, ends = text_bytes(column)
        if not len(data):
            return np.zeros(len(column), np.int64)
        first = cuts(data, ends)
        counts, _ = self.memo.look_up(data, first, np.append(first[1:], len(data)))
        total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return np.diff(total[np.searchsorted(first, ends, "left")])


def cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: at values' starts, and before blanks after other characters.

    Where the character before might be a non-ASCII blank, the text isn't cut.
    """
    blank = FOLDED[data] == 0
    at = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    back = lambda n: data[np.maximum(at - n, 0)]
    unsure = (back(1) >= 128) & ((back(2) == 0xC2) | (np.isin(back(3), (0xE1, 0xE2, 0xE3)) & np.isin(back(2), (0x80, 0x81, 0x9A))))
    return np.unique(np.concatenate([at[~unsure], ends[:-1][ends[:-1] < len(data)]]))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter for each worker process, with what it has counted so far."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens for each row of docs (doc_id, text); null texts are empty.

    path: the tokenizer's file, on every executor. No begin, end or padding tokens are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                text = part.column("text")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(text_bytes(text)[1])), pa.array(counter.count_all(text))],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
