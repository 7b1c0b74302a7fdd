"""Vectorized words and word windows of Arrow text columns.

Texts are split and hashed with NumPy over the UTF-8 bytes of a whole slice
of a batch at once, never word by word. A word's hash is a polynomial over
its bytes modulo 2**64, taken from one prefix sum over the slice; a window's
hash is the same over the hashes of its words. Both are mixed at the end, so
equal hashes stand for equal words up to chance collisions of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
#: Text bytes handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, kept for the next call."""
    have = known.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = known[base] = np.multiply.accumulate(factors)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, independent of where the span stands."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(values) + 1)[starts] + length)


@dataclass(frozen=True)
class WordRules:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    separators: bytes = WHITESPACE
    lower: bool = False

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.ones(256, dtype=bool)
        inside[list(self.separators)] = False
        values = _BYTE_VALUES.copy()
        if self.lower:
            values[65:91] = values[97:123]
        return inside, values


#: Words are runs without ASCII white space.
SPACED = WordRules()
SPACED_LOWER = WordRules(lower=True)
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC_LOWER = WordRules(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


@dataclass
class Texts:
    """A slice of a text column: rows first..last, their bytes and row borders."""

    first: int
    last: int
    data: np.ndarray
    borders: np.ndarray


@dataclass
class Words:
    """The words of a slice of texts; row i has words[rows[i]:rows[i + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all windows of n consecutive words of one row, and their hashes."""
        at = np.arange(len(self.hashes), dtype=np.int64)
        at = at[at + n <= np.repeat(self.rows[1:], self.counts())]
        return at, _span_hashes(self.hashes, at, at + n)


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Rows of a text column in slices of about ``most`` bytes; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + most, side="right")) - 1)
        yield Texts(first, last, data[borders[first]:borders[last]], borders[first:last + 1] - borders[first])
        first = last


def prefixed_words(texts: Texts, rules: WordRules, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and, for words of more bytes, of its first ``size`` bytes."""
    words = split_words(texts, rules)
    row = words.row_of()
    long = words.ends - words.starts > size
    starts = words.starts[long]
    prefixes = _span_hashes(rules.tables()[1][texts.data], starts, starts + size)
    return np.concatenate([row, row[long]]), np.concatenate([words.hashes, prefixes])


def split_words(texts: Texts, rules: WordRules) -> Words:
    """The words of each row of a slice, in order, with their byte positions."""
    is_word, values = rules.tables()
    inside = is_word[texts.data]
    n = len(inside)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = texts.borders[(texts.borders > 0) & (texts.borders < n)]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_span_hashes(values[texts.data], starts, ends), starts, ends, np.searchsorted(starts, texts.borders))


def split_lines(texts: Texts) -> Words:
    """The lines of each row of a slice, split at line feeds and taken as they are; an empty text has one empty line."""
    closes = np.flatnonzero(texts.data == 10)
    rows = np.searchsorted(closes, texts.borders) + np.arange(len(texts.borders))
    ends = np.insert(closes, np.searchsorted(closes, texts.borders[1:]), texts.borders[1:])
    starts = np.insert(closes + 1, np.searchsorted(closes, texts.borders[:-1]), texts.borders[:-1])
    return Words(_span_hashes(_BYTE_VALUES[texts.data], starts, ends), starts, ends, rows)


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles of each row, as sorted hashes, and how many each row has.

    A row of fewer words has its whole sequence as its only shingle, a row
    without words none.
    """
    counts = words.counts()
    at = np.arange(len(words.hashes), dtype=np.int64)
    length = np.minimum(n, counts)
    ends = at + np.repeat(length, counts)
    fits = ends <= np.repeat(words.rows[1:], counts)
    found = _span_hashes(words.hashes, at[fits], ends[fits])
    borders = np.concatenate([[0], np.cumsum(counts - length + (counts > 0))])
    for first, last in zip(borders[:-1], borders[1:], strict=True):
        found[first:last].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    new[borders[:-1][np.diff(borders) > 0]] = True
    sums = np.concatenate([[0], np.cumsum(new)])
    return found[new], np.diff(sums[borders])


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """A list column from its flat values and the length of each list."""
    borders = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=borders[1:])
    return pa.ListArray.from_arrays(pa.array(borders), values if isinstance(values, pa.Array) else pa.array(values, type=kind))
