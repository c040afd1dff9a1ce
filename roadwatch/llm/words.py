"""Words of whole text columns as numpy arrays, with 64-bit hashes of words and word sequences.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. All functions work on the UTF-8 bytes of many
texts at once, so a task spends its time in numpy, not in a loop over words.

Hashes are 64 bits wide: among ``n`` different sequences about ``n * n / 2**65``
pairs collide, which is far below one for billions of sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 384 << 10
SLICE_ROWS = 4096
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(folded: bool) -> np.ndarray:
    """A random value for each byte. Folded: letters A-Z as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if folded:
        values[65:91] = values[97:123]
    return values


EXACT = _byte_values(folded=False)
LOWER = _byte_values(folded=True)
LOOSE = LOWER.copy()
LOOSE[48:58] = LOOSE[48]


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: np.uint64) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(1 << max(16, int(n).bit_length()), base)
        known[0] = 1
        _POWERS[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def placed(values: np.ndarray) -> np.ndarray:
    """Values weighted by their position, so that a sum over a range tells order."""
    return values * powers(len(values), _STEP)


def range_hashes(weighted: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each non-empty range of ``placed`` values, of content and order but not position; ranges ascend."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    edges = np.empty(2 * len(starts), dtype=np.int64)
    edges[::2], edges[1::2] = starts, ends
    sums = np.add.reduceat(weighted, edges[:-1] if ends[-1] == len(weighted) else edges)[::2]
    return mix(sums * powers(len(weighted), _BACK)[starts])


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of ``values[starts[i]:starts[i + 1]]`` for each i."""
    return range_hashes(placed(values), starts, np.append(starts[1:], len(values)))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive values; shorter input has none."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = values[:n].copy()
    for k in range(1, width):
        total *= _STEP
        total += values[k : k + n]
    return mix(total)


@dataclass
class Texts:
    """The bytes of some texts, one after the other; ``offsets`` has one more entry than there are texts."""

    raw: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Texts of a string column; null counts as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_string())
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(raw[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        word = ~_SPACE[self.raw]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.raw))]
        joined = word[1:] & word[:-1]
        joined[inner - 1] = False
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~joined
        ends[:-1] &= ~joined
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @property
    def starts(self) -> np.ndarray:
        """Position of the first byte of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        """Position after the last byte of each word."""
        return self._edges[1]

    @cached_property
    def first(self) -> np.ndarray:
        """Number of words before each text, and in all."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def words(self, values: np.ndarray = EXACT) -> np.ndarray:
        """A hash of each word; ``values`` says which bytes count as equal."""
        return range_hashes(placed(values[self.raw]), self.starts, self.ends)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Number of marked bytes of each text."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]``, 0 for empty ranges."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return running[offsets[1:]] - running[offsets[:-1]]


def slices(data: pa.RecordBatch | pa.Table, text: str = "text") -> Iterator[pa.RecordBatch | pa.Table]:
    """Pieces of a few megabytes of text each, so numpy's work arrays stay small. No text is cut."""
    if not data.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(data.column(text)), 0))
    piece = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = {0, data.num_rows, *(np.flatnonzero(np.diff(piece)) + 1).tolist()}
    cuts |= set(range(0, data.num_rows, SLICE_ROWS))
    edges = sorted(cuts)
    for a, b in zip(edges, edges[1:]):
        yield data.slice(a, b - a)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column of ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
