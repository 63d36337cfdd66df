"""Texts of an Arrow batch as flat NumPy arrays: words, their hashes and their documents.

The operators that look at every word of every text work on these arrays, so
that a batch costs a few NumPy passes over its bytes and no Python loop over
words.  Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SLICE_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED = _BYTES[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits of `x`."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1); the longest row so far is kept for later calls."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        known[0] = 1
        _POWERS[int(base)] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTES) -> np.ndarray:
    """A hash of the bytes of each range, the same wherever the bytes stand."""
    terms = values[data]
    terms *= _powers(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])


@dataclass
class Texts:
    """Some texts of a batch: rows `first` and on, their bytes, and where each text ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words in order: the text each stands in, its byte range, and a hash of its bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about `limit` bytes (null: empty text)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Texts(first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def words(texts: Texts, lower: bool = True, separators: np.ndarray = SPACE) -> Words:
    """All words of `texts`; with `lower`, A-Z hash like a-z.

    `separators` marks the bytes between words; given line ends, the words are lines.
    """
    data, bounds = texts.data, texts.bounds
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= separators[data[:-1]]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= separators[data[1:]]
    cuts = bounds[1:][bounds[1:] > 0] - 1
    last[cuts] = inside[cuts]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = range_hashes(data, start, end, _LOWERED if lower else _BYTES)
    counts = np.diff(np.searchsorted(start, bounds))
    return Words(np.repeat(np.arange(texts.rows), counts), start, end, hashes)


def shingles(found: Words, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct `width`-word shingles of each text, as (text, hash), sorted by both.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    order = np.arange(1, width + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    factors = mix(order) | np.uint64(1)
    n = len(found.hash) - width + 1
    parts = []
    if n > 0:
        inner = found.text[:n] == found.text[width - 1 :]
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total += found.hash[k : k + n] * factors[k]
        parts.append((found.text[:n][inner], mix(total[inner])))
    counts = np.bincount(found.text, minlength=rows)
    short = (counts > 0) & (counts < width)
    if short.any():
        firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        of_short = short[found.text]
        text = found.text[of_short]
        place = np.flatnonzero(of_short) - firsts[text]
        total = np.zeros(rows, np.uint64)
        np.add.at(total, text, found.hash[of_short] * factors[place])
        rest = np.flatnonzero(short)
        parts.append((rest, mix(total[rest] + counts[rest].astype(np.uint64))))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text, value = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    if len(parts) > 1:
        order = np.argsort(text, kind="stable")
        text, value = text[order], value[order]
    cuts = np.searchsorted(text, np.arange(rows + 1))
    for k in range(rows):
        value[cuts[k] : cuts[k + 1]].sort()
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]
