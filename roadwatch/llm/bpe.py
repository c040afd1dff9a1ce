"""Byte-level byte-pair tokens of whole texts, with the vocabularies of public tokenizers.

Two operators share the way a text is split. ``token_counts`` only counts, by popping the
lowest-ranked pair from a heap over a linked list of symbols. ``encoded`` gives the ids, by
merging all new pieces of a batch at once in padded matrices, and ``decoded`` turns ids back
into text. A null text counts as empty and has no tokens.

Most texts are made of words they share with others, so each Python worker keeps what it
found for recent words. That memory is bounded, and a forgotten word is computed again.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How the vocabularies' makers split a text before merging; white space as Unicode defines it.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Where a text can't be split at its single spaces first.
UNEVEN = regex.compile(rf" (?:[{SPACE}]|$)")
REMEMBERED = 800_000
WIDEST = 2048


class Remembered(dict):
    """Results by word, made on demand and forgotten when there are too many."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, word: str):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.make(word)
        return value


def merged(symbols: list, rank: Callable) -> list:
    """``symbols`` after joining the lowest-ranked neighbours, leftmost first, until none has a rank."""
    symbols = list(symbols)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (r := rank(symbols[i], symbols[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue
        symbols[i], symbols[j] = left + right, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank(symbols[i], symbols[k])) is not None:
                heapq.heappush(heap, (r, i, symbols[i], symbols[k]))
        h = before[i]
        if h >= 0 and (r := rank(symbols[h], symbols[i])) is not None:
            heapq.heappush(heap, (r, h, symbols[h], symbols[i]))
    return [s for s in symbols if s is not None]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in JSON vocabularies: printable ones for themselves, others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Counter:
    """Counts tokens by the merges of a JSON tokenizer file."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        ranks = {(left, right): i for i, (left, right) in enumerate(pairs)}
        self.rank = lambda left, right: ranks.get((left, right))
        self.letters = byte_letters()
        special = [t["content"] for t in model.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.of_piece = Remembered(self._piece)
        self.after_space = Remembered(lambda word: self._pieces(" " + word))

    def _piece(self, piece: str) -> int:
        return len(merged([self.letters[b] for b in piece.encode()], self.rank))

    def _pieces(self, text: str) -> int:
        return sum(map(self._piece, PIECE.findall(text)))

    def _plain(self, text: str) -> int:
        if UNEVEN.search(text):
            return sum(map(self.of_piece.__getitem__, PIECE.findall(text)))
        first, *rest = text.split(" ")
        return self._pieces(first) + sum(map(self.after_space.__getitem__, rest))

    def count(self, text: str) -> int:
        """Number of tokens; a special token's string in the text is one token."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        return sum(map(self._plain, parts)) + len(parts) - 1


class PairTable:
    """Looks up what two neighbouring tokens join to, for arrays of pairs, in an open-addressed hash table."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, pairs: np.ndarray, joined: np.ndarray):
        self.bits = max(4, int(4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, self.NONE, dtype=np.int32)
        self.probes, left = 0, np.arange(len(pairs))
        while len(left):
            slot = self._slot(pairs[left], self.probes)
            free = self.keys[slot] == -1
            self.keys[slot[free]] = pairs[left[free]]
            landed = self.keys[slot] == pairs[left]
            self.values[slot[landed]] = joined[left[landed]]
            left, self.probes = left[~landed], self.probes + 1

    def _slot(self, pairs: np.ndarray, probe: int) -> np.ndarray:
        spread = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((spread >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined token's id, which is also its rank, or ``NONE``. Negative ids join with nothing."""
        pairs = (left.astype(np.int64) << 32) | right
        pairs[(left < 0) | (right < 0)] = -2
        out = np.full(pairs.shape, self.NONE, dtype=np.int32)
        for probe in range(self.probes):
            slot = self._slot(pairs, probe)
            hit = self.keys[slot] == pairs
            out[hit] = self.values[slot[hit]]
        return out


class Codec:
    """Encodes and decodes with a file of base64 tokens and ranks."""

    def __init__(self, definition: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, definition.splitlines()) if t}
        pairs = [
            (self.ranks[t[:i]] << 32 | self.ranks[t[i:]], r)
            for t, r in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        table = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        self.table = PairTable(table[:, 0], table[:, 1])
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids (32-bit integers, as bytes) of each piece."""
        out, lengths = {}, {}
        for piece in pieces:
            if piece in self.ranks:
                out[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > WIDEST:
                symbols = merged([bytes([b]) for b in piece], lambda a, b: self.ranks.get(a + b))
                out[piece] = np.array([self.ranks[s] for s in symbols], np.int32).tobytes()
            else:
                lengths.setdefault((len(piece) + 3) // 4 * 4 if len(piece) < 64 else 1 << len(piece).bit_length(), []).append(piece)
        for width, group in lengths.items():
            rows = max(1, (1 << 20) // width)
            for i in range(0, len(group), rows):
                out |= self._matrix(group[i : i + rows], width)
        return out

    def _matrix(self, pieces: list[bytes], width: int) -> dict[bytes, bytes]:
        """Each round joins, in every row, the leftmost pair of lowest rank, and closes the gap."""
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        sizes = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < sizes[:, None], self.of_byte[raw], -1)
        ranks = self.table.join(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), {}
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), PairTable.NONE)
            done = best == PairTable.NONE
            for row, line, n in zip(rows[done].tolist(), ids[done], sizes[done].tolist()):
                out[pieces[row]] = line[:n].tobytes()
            ids, ranks, rows, sizes, at, best = (x[~done] for x in (ids, ranks, rows, sizes, at, best))
            if not len(rows):
                break
            each, columns = np.arange(len(rows)), np.arange(ids.shape[1])
            ids[each, at] = best
            ids = ids[columns != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(rows), -1)
            sizes = sizes - 1
            left, right = at > 0, at < ranks.shape[1]
            ranks[each[left], at[left] - 1] = self.table.join(ids[each[left], at[left] - 1], ids[each[left], at[left]])
            ranks[each[right], at[right]] = self.table.join(ids[each[right], at[right]], ids[each[right], at[right] + 1])
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text (32-bit integers, as bytes)."""
        split = []
        for text in texts:
            if UNEVEN.search(text):
                split.append(PIECE.findall(text))
            else:
                first, *rest = text.split(" ")
                split.append([first, *(" " + w for w in rest)] if rest else [first])
        new = {w for words in split for w in words} - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = {w for words in split for w in words}
        pieces = {w: [p.encode() for p in PIECE.findall(w)] for w in new}
        ids = self.merge(list({p for parts in pieces.values() for p in parts}))
        self.known |= {w: b"".join([ids[p] for p in parts]) for w, parts in pieces.items()}
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def counter(definition: bytes) -> Counter:
    """This process's counter for a tokenizer file."""
    return Counter(definition)


@lru_cache(maxsize=1)
def codec(definition: bytes) -> Codec:
    """This process's codec for a file of ranks."""
    return Codec(definition)


def _shared(documents: DataFrame, path: str):
    """A vocabulary file (one or two megabytes) for all tasks."""
    with open(path, "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def _extended(documents: DataFrame, more: str, without: str = "") -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != without] + [more])


def _pieces(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ``n_tokens``: tokens of ``text`` by a byte-level JSON tokenizer file, none added."""
    documents = documents.drop("n_tokens")
    definition = _shared(documents, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(definition.value)
        for batch in batches:
            found = [tokens.count(t) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "n_tokens"])

    return documents.mapInArrow(count, _extended(documents, "n_tokens long"))


def encoded(documents: DataFrame, ranks: str) -> DataFrame:
    """``documents`` with ``ids`` in place of ``text``, by a file of tokens and ranks, without special tokens."""
    documents = documents.drop("ids")
    definition = _shared(documents, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(definition.value)
        for part in (p for batch in batches for p in _pieces(batch)):
            ids = tokens.encode([t or "" for t in part.column("text").to_pylist()])
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            names = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), column], [*names, "ids"])

    return documents.mapInArrow(encode, _extended(documents, "ids array<int>", without="text"))


def decoded(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that the column ``ids`` stands for."""
    tokens = tokens.drop("decoded")
    definition = _shared(tokens, ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(definition.value)
        for part in (p for batch in batches for p in _pieces(batch)):
            ids = part.column("ids")
            flat = np.asarray(ids.flatten())
            ends = np.concatenate([[0], np.cumsum(known.lengths[flat])])
            offsets = ends[np.asarray(ids.offsets) - ids.offsets[0].as_py()].astype(np.int32)
            column = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(known.decode(flat))])
            yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "decoded"])

    return tokens.mapInArrow(decode, _extended(tokens, "decoded binary"))
