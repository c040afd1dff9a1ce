"""Terms of many texts counted in numpy, with short terms packed into integers.

A term is a maximal run of letters: A-Z (as a-z), a-z and every character beyond ASCII. A term
of up to 8 bytes fills one unsigned 64-bit integer and one of up to 16 bytes two, in an order
that a radix sort by 16-bit digits keeps. Longer terms go to buckets of similar length and
are sorted as bytes. Equal terms then lie side by side and are counted as runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadwatch.llm.words import Texts

#: Bytes of text that are sorted at a time; a longer text is a piece of its own.
PIECE_BYTES = 4 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def term_places(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and text of each term."""
    letter = np.concatenate([_LETTER[texts.raw], [False]])
    before = np.concatenate([[False], letter[:-1]])
    # A text's first byte begins a term even if the text before it ends with one.
    first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before[first] = False
    starts = np.flatnonzero(letter & ~before)
    after = ~letter
    after[first] = True
    stops = np.flatnonzero(after)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    return starts, ends - starts, np.searchsorted(texts.offsets, starts, side="right") - 1


def radix_order(columns: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """``order`` sorted by unsigned 64-bit ``columns``, the first one being the most significant; ties keep their order."""
    for column in reversed(columns):
        for shift in range(0, 64, 16):
            digit = (column >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(lower: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one integer, the first byte on top and zeros after the last."""
    eight = np.ndarray(len(lower) - 7, ">u8", lower, strides=(1,))
    spare = ((8 - np.minimum(lengths, 8)) * 8).astype(np.uint64)
    return eight[starts].astype(np.uint64) >> spare << spare


def _buckets(lower: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Places of the terms of one size class, with the columns that tell them apart, most significant first."""
    short, middle = np.flatnonzero(lengths <= 8), np.flatnonzero((lengths > 8) & (lengths <= 16))
    yield short, [_packed(lower, starts[short], lengths[short])]
    yield middle, [_packed(lower, starts[middle], lengths[middle]), _packed(lower, starts[middle] + 8, lengths[middle] - 8)]
    size = np.where(lengths > 16, np.ceil(np.log2(np.maximum(lengths, 1))), 0).astype(np.int64)
    for power in np.unique(size[size > 0]):
        at = np.flatnonzero(size == power)
        yield at, [np.array([lower[a : a + n].tobytes() for a, n in zip(starts[at], lengths[at])], f"S{1 << power}")]


def count_terms(texts: Texts, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and texts that hold it, for every term of every group; ``groups`` numbers each text's group."""
    starts, lengths, owner = term_places(texts)
    lower = np.concatenate([_LOWER[texts.raw], np.zeros(16, np.uint8)])
    found = []
    for at, columns in _buckets(lower, starts, lengths):
        if not len(at):
            continue
        text, group = owner[at], groups[owner[at]]
        order = radix_order([group.astype(np.uint64)], np.arange(len(at)))
        order = radix_order(columns, order) if columns[0].dtype == np.uint64 else order[np.argsort(columns[0][order], kind="stable")]
        text, group = text[order], group[order]
        fresh = np.ones(len(at), bool)
        fresh[1:] = group[1:] != group[:-1]
        for column in columns:
            fresh[1:] |= column[order[1:]] != column[order[:-1]]
        heads = np.flatnonzero(fresh)
        fresh[1:] |= text[1:] != text[:-1]
        found.append((group[heads], at[order[heads]], np.diff(np.append(heads, len(at))), np.add.reduceat(fresh, heads, dtype=np.int64)))
    if not found:
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    group, example, occurrences, holders = (np.concatenate(column) for column in zip(*found))
    ends = np.cumsum(lengths[example])
    letters = lower[np.arange(ends[-1]) + np.repeat(starts[example] - ends + lengths[example], lengths[example])]
    terms = pa.Array.from_buffers(pa.large_string(), len(example), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(letters)])
    return group, terms.cast(pa.string()), occurrences, holders


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``PIECE_BYTES`` of text each."""
    piece = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0)), dtype=np.int64) // PIECE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
