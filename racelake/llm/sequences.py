"""Word boundaries, rolling hashes and anchors of many texts at once, in numpy.

Texts are handled as UTF-8 bytes. Hashes are polynomials modulo 2^64 over
random 64-bit symbols, finished by a bit mixer, so equal ranges hash equally
in every process and at every position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed together up to this size, which keeps arrays in the cache.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

_WHITE = (0x20, *range(0x09, 0x0E))
#: Which bytes belong to a word that white space ends.
SPACED = np.array([b not in _WHITE for b in range(256)])
#: Which bytes belong to a word of lower-case letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80 for b in range(256)])
#: Lower case of A-Z; other bytes stay.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _geometric(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = known = np.cumprod(steps)
    return known[:n]


class RangeHashes:
    """Hashes of any ranges of one sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _geometric(_BASE, len(symbols)), out=self._sums[1:])
        self._shift = _geometric(_INVERSE, len(symbols) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])

    def windows(self, n: int) -> np.ndarray:
        """Hashes of all ranges of n symbols, by start."""
        if len(self._sums) <= n:
            return np.zeros(0, np.uint64)
        return mix((self._sums[n:] - self._sums[:-n]) * self._shift[: len(self._sums) - n])


@dataclass
class Words:
    """Words of several texts: byte range of each word in data, and for each
    text the number of words before it (one entry more than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return RangeHashes(_BYTES[self.data]).of(self.starts, self.ends)


def split_words(texts: list[bytes], members: np.ndarray = SPACED, lower: bool = False) -> Words:
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if lower:
        data = LOWER[data]
    edges = np.flatnonzero(np.diff(members[data].view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A symbol for each byte, and the number of bytes before each text."""
    return _BYTES[np.frombuffer(b"".join(texts), np.uint8)], np.cumsum([0, *map(len, texts)])


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A symbol for each white-space word, and the number of words before each text."""
    words = split_words(texts)
    return words.hashes(), words.first


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of texts that hold up to limit bytes, or one longer text."""
    return _ranges([len(text) for text in texts], limit)


def sliced_texts(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, list[bytes]]]:
    """The same ranges of a column, with their texts. Only one range at a time is
    copied out of the column, which can hold many megabytes."""
    for part in _ranges(pc.binary_length(column).to_pylist(), limit):
        yield part, column[part].to_pylist()


def _ranges(sizes: list[int], limit: int) -> Iterator[slice]:
    start = size = 0
    for i, more in enumerate(sizes):
        if size and size + more > limit:
            yield slice(start, i)
            start, size = i, 0
        size += more
    if start < len(sizes):
        yield slice(start, len(sizes))


def owners(first: np.ndarray) -> np.ndarray:
    """For each symbol, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Starts of all windows of n symbols that lie in one text."""
    last = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(len(last)) + n <= last)


@dataclass
class Runs:
    """Consecutive windows that share an anchor: start of the first window,
    number of windows, position of the anchor and its hash."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def anchor_runs(hashes: RangeHashes, first: np.ndarray, window: int, gram: int) -> Runs:
    """The anchor of a window is its gram of symbols with the smallest hash,
    the leftmost of equals, so equal windows have it at the same place."""
    starts = window_starts(first, window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64))
    grams = hashes.windows(gram)
    places = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    width, span = window - gram + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    anchors = (least[starts] & places).astype(np.int64)
    begins = np.flatnonzero(np.diff(anchors, prepend=-1))
    return Runs(starts[begins], np.diff(begins, append=len(starts)), anchors[begins], grams[anchors[begins]])
