"""Words and word hashes of whole Arrow text columns, computed in numpy.

The operators of this package that work on words share one representation:
a slice of a text column as one byte buffer, the byte ranges of its words and
a 64-bit hash per word.  Texts are UTF-8 and every separator is an ASCII
byte, so byte tables decide word membership without decoding.  A slice holds
whole texts and about ``SLICE_BYTES`` bytes, so memory is bounded by the
longest text, not by the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _cached_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > 2 * SLICE_BYTES:  # one very long text: not worth keeping
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if len(_cache.get("up", ())) <= n:
        size = 1 << n.bit_length()
        _cache["up"], _cache["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _cache["up"], _cache["down"]


@dataclass
class TextSlice:
    """Consecutive texts of a column: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts; null counts as empty."""
    first = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = pc.fill_null(part.cast(pa.large_string()), "")
        _, ends, data = part.buffers()
        offsets = np.frombuffer(ends, np.int64)[part.offset : part.offset + len(part) + 1] if len(part) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        low = 0
        while low < len(part):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
            yield TextSlice(first + low, raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            low = high
        first += len(part)


class RangeHash:
    """Hashes of any byte ranges of a buffer from one pass over it (a rolling
    polynomial hash modulo 2**64, read off its prefix sums)."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        up, self._down = _cached_powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Word byte ranges of a slice; text i has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def runs(part: TextSlice, member: np.ndarray) -> Words:
    """Maximal runs of bytes that ``member`` (a table of 256 booleans) accepts; runs end with their text."""
    inside = member[part.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, part.offsets))


def table(members: bytes = b"", but: bytes | None = None) -> np.ndarray:
    """A table of the given bytes, or of all but some."""
    out = np.full(256, but is not None)
    out[list(members if but is None else but)] = but is None
    return out


NON_SPACE = table(but=WHITESPACE)


def grams(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` consecutive words inside a text.

    Returns each run's hash and the index of its first word, in text order.
    """
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for j in range(1, k):
        total = total * _BASE + hashes[j : j + n]
    ends = np.repeat(bounds[1:], np.diff(bounds))[:n]
    first = np.flatnonzero(np.arange(n) + k <= ends)
    return mix(total[first]), first
