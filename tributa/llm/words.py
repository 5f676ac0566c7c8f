"""Hashes of the words in Arrow text columns, computed with numpy on the raw UTF-8 bytes.

A hash is the sum, modulo 2**64, of a random value for each byte times a random factor for its place
in the word, so no Python string is made, and case folding and separators cost one table lookup.
Both are drawn without regard to the text, so that two different words, however alike or regular,
share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
"""Bytes that are hashed at once."""
BLANK = b" \t\n\v\f\r"


@lru_cache(maxsize=4)
def _factors(size: int) -> np.ndarray:
    """A random odd factor for each place in a word below size; longer tables begin with the shorter ones."""
    return mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _values() -> np.ndarray:
    """A random coefficient for each byte."""
    return np.random.default_rng(20_240_701).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


EXACT = _values()
FOLDED = EXACT.copy()
"""A-Z count as a-z, blanks separate words."""
FOLDED[65:91] = FOLDED[97:123]
FOLDED[list(BLANK)] = 0
LETTERS = FOLDED.copy()
"""All of ASCII but letters separates words."""
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all bits of the result (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its values; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, ends: np.ndarray, table: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; separators are the bytes with coefficient 0, and the ends of values."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (table != 0)[data]
    first = np.flatnonzero(inside[1:] & ~inside[:-1])
    last = np.flatnonzero(inside[:-1] & ~inside[1:])
    meet = np.unique(ends)
    meet = meet[inside[meet] & inside[meet + 1]]  # values that meet without a separator
    if len(meet):
        first, last = np.sort(np.concatenate([first, meet])), np.sort(np.concatenate([last, meet]))
    return first, last


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, table: np.ndarray = FOLDED) -> np.ndarray:
    """The hashes of the spans from first to last, which are in order and don't overlap."""
    out, at = np.zeros(len(first), np.uint64), 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(last, first[at] + BLOCK, "right")))
        begin, end = first[at:to] - first[at], last[at:to] - first[at]
        place = np.arange(end[-1]) - np.repeat(begin, np.diff(np.append(begin, end[-1])))
        factors = _factors(1 << max(10, int(place.max(initial=0)).bit_length()))
        total = np.zeros(len(place) + 1, np.uint64)
        np.cumsum(table[data[first[at] : last[to - 1]]] * factors[place], out=total[1:])
        out[at:to] = total[end] - total[begin]
        at = to
    return mixed(out)


def word_hashes(column: pa.Array, table: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the n + 1 offsets of each value's words."""
    data, ends = text_bytes(column)
    first, last = word_spans(data, ends, table)
    return span_hashes(data, first, last, table), np.searchsorted(first, ends, "left")


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about size bytes of text each, one value at least."""
    _, ends = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()


class Memo:
    """Lists of numbers by the hash of a span of text, made once for each distinct span.

    make gets the distinct new spans as bytes and returns a list of numbers for each. Beyond
    `limit` spans the memory starts anew.
    """

    def __init__(self, make: Callable[[list[bytes]], list[list[int]]], limit: int = 1 << 20):
        self.make, self.limit = make, limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.numbers = np.zeros(0, np.int32)

    def _made(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers each new span has, and all of them; a few thousand spans at a time."""
        sizes, numbers = [], []
        for at in range(0, len(first), 4096):
            made = self.make([data[a:b].tobytes() for a, b in zip(first[at : at + 4096], last[at : at + 4096], strict=True)])
            sizes.append(np.fromiter(map(len, made), np.int64, len(made)))
            numbers.append(np.fromiter(chain.from_iterable(made), np.int32))
        return np.concatenate(sizes), np.concatenate(numbers)

    def look_up(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all spans, end to end, and how many each span has."""
        hashes = span_hashes(data, first, last, EXACT)
        distinct, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.forget()
        place = np.searchsorted(self.keys, distinct)
        new = np.append(self.keys, np.uint64(0))[place] != distinct
        new |= place == len(self.keys)
        if new.any():
            sizes, numbers = self._made(data, first[where[new]], last[where[new]])
            self.keys = np.insert(self.keys, place[new], distinct[new])
            self.starts = np.insert(self.starts, place[new], len(self.numbers) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, place[new], sizes)
            self.numbers = np.concatenate([self.numbers, numbers])
        at = np.searchsorted(self.keys, distinct)[inverse]
        sizes = self.sizes[at]
        total = np.cumsum(sizes)
        return self.numbers[np.repeat(self.starts[at] - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)], sizes
