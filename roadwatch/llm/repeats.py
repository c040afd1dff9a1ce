"""Removal of long passages that an earlier document already holds, found by recompression.

Every text is rewritten in two rounds. A round folds runs of one symbol into that symbol,
then joins neighbours into pairs where the first symbol's name falls in the left half of
all names and the second one's in the right half. Names are hashes of what they stand for,
so all tasks name alike, and equal passages get equal symbols except near their ends. A
repeated passage of ``width`` words therefore shows as a stretch of symbols that other
documents hold too. Only windows whose inner symbols are all shared are compared, by their
words, with the windows of all other documents.

Why no repeat is missed: after two rounds the symbols of two equal windows can differ only
where they cover one of the three outer words at either end, unless a run reaches over an
end. A window that holds a run is compared directly.

Windows of a null document id neither remove words elsewhere nor lose any. Rows that share
a document id do not remove each other's words. Null and empty texts have no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.lookup import PACKET, SHARE, answered, distinct, facts_of, in_shares, packets, range_count, share_count
from roadwatch.llm.words import Texts, mix, slices, totals, window_hashes

WIDTH = 13
MARGIN = 3
_NEVER = np.iinfo(np.int64).max


def compress(names: np.ndarray, owner: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: new names, and the first old symbol of each. Symbols of different texts never join."""
    n = len(names)
    if not n:
        return names, np.zeros(0, np.int64)
    begins = np.ones(n, dtype=bool)
    begins[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(begins)
    names, owner = names[first], owner[first]
    right = (names >> np.uint64(11 + level)) & np.uint64(1) == 1
    joins = ~right[:-1] & right[1:] & (owner[1:] == owner[:-1])
    head = np.ones(len(names), dtype=bool)
    head[1:] = ~joins
    pair = np.append(joins, False)
    names = names.copy()
    joined = np.flatnonzero(pair)
    names[joined] = mix(names[joined] * np.uint64(0x9E3779B97F4A7C15) + names[joined + 1])
    return names[head], first[head]


class Passages:
    """Symbols and windows of some texts."""

    def __init__(self, texts: Texts, width: int):
        words, owner = texts.words(), texts.owner
        n = len(words)
        ones, at_one = compress(words, owner, 0)
        twos, at_two = compress(ones, owner[at_one], 1)
        self.symbols = twos
        begins = at_one[at_two]
        self.symbol_owner = owner[begins]
        self.symbol_of = np.repeat(np.arange(len(twos)), np.diff(np.append(begins, n)))
        self.windows = window_hashes(words, width)
        self.owner = owner[: len(self.windows)]
        self.whole = self.owner == owner[width - 1 :] if len(self.windows) else np.zeros(0, bool)
        # Runs, of words or of first-round symbols, as a count before each word.
        run = np.zeros(n + 1, dtype=np.int64)
        if n:
            run[1:n] += (words[1:] == words[:-1])
            same = np.flatnonzero(ones[1:] == ones[:-1]) + 1
            run[at_one[same]] += 1
        self.runs_before = np.cumsum(run)
        self.width = width

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Windows that may recur in another document, given which symbols do."""
        m = len(self.windows)
        if not m:
            return np.zeros(0, np.int64)
        lone = np.concatenate([[0], np.cumsum(~shared)])
        inner, last = self.symbol_of[MARGIN : MARGIN + m], self.symbol_of[self.width - 1 - MARGIN :][:m]
        open_ = lone[last + 1] == lone[inner]
        # The symbol before a run's end may start outside the window, so a run is looked for one symbol wider.
        runs = self.runs_before[self.width - 1 : self.width - 1 + m] > self.runs_before[:m]
        return np.flatnonzero(self.whole & (open_ | runs))


def _ids(part: pa.Table, id_column: str) -> np.ndarray:
    return np.asarray(part.column(id_column).cast(pa.int64()).fill_null(_NEVER))


def _symbols(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct symbols of one share, and 1 or 2 for held by one document or more."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros((0, 1), np.uint8)]
    for part in slices(table):
        found = Passages(Texts.of(part.column("text")), width)
        owner = found.symbol_owner.astype(np.int64)
        one, ends = distinct(found.symbols, np.stack([owner, -owner], 1), np.minimum)
        keys.append(one)
        counts.append((1 + (ends[:, :1] != -ends[:, 1:])).astype(np.uint8))
    keys, counts = distinct(np.concatenate(keys), np.concatenate(counts), np.add)
    return keys, np.minimum(counts, 2).astype(np.uint8)


def _windows(table: pa.Table, width: int, id_column: str, shared: np.ndarray) -> list[tuple]:
    """For each part of a share: the part, its passages, and its candidate windows."""
    known = _symbols(table, width)[0]
    out = []
    for part in slices(table):
        found = Passages(Texts.of(part.column("text")), width)
        at = found.candidates(shared[np.searchsorted(known, found.symbols)])
        out.append((part, found.windows[at], at, _ids(part, id_column)[found.owner[at]]))
    return out


def _earliest(windows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.zeros(0, np.uint64), *(w[1] for w in windows)])
    ids = np.concatenate([np.zeros(0, np.int64), *(w[3] for w in windows)])
    return distinct(keys, ids.reshape(-1, 1), np.minimum)


def _without(texts: Texts, removed: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The texts less the removed words and the white space after each; and the kept words joined by one space."""
    raw, starts, ends, owner = texts.raw, texts.starts, texts.ends, texts.owner
    change = np.zeros(len(raw) + 1, dtype=np.int8)
    change[starts[removed]] += 1
    after = np.append(starts[1:], len(raw))
    last = np.ones(len(owner), dtype=bool)
    last[:-1] = owner[1:] != owner[:-1]
    after[last] = texts.offsets[owner[last] + 1]
    change[after[removed]] -= 1
    rest = np.cumsum(change[:-1], dtype=np.int8) == 0

    kept = np.flatnonzero(~removed)
    spans = np.zeros(len(raw) + 1, dtype=np.int8)
    spans[starts[kept]] += 1
    follows = np.zeros(len(kept), dtype=bool)
    follows[:-1] = owner[kept][1:] == owner[kept][:-1]
    gaps = ends[kept][follows]
    spans[ends[kept]] -= 1
    words = np.cumsum(spans[:-1], dtype=np.int8) > 0
    words[gaps] = True
    spaced = raw.copy()
    spaced[gaps] = 32

    def column(data: np.ndarray, mask: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.cumsum(mask))[texts.offsets].astype(np.int32)
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[mask]))

    return column(raw, rest), column(spaced, words)


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """Words of each row of ``documents`` (a ``text`` column and an integer id) that earlier documents hold.

    A word goes when a window of ``width`` words over it also starts in a document with a
    smaller id; windows are judged on the input. Returns the input columns, with ``text`` less
    the removed words, and ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined
    by one space). Input columns of these names are replaced.
    """
    documents = documents.drop("n_words", "n_removed", "kept_text")
    dealt = in_shares(documents, shares := share_count(documents))
    ranges = range_count(shares)
    names = documents.columns

    def ask_symbols(key: tuple, table: pa.Table) -> pa.Table:
        return packets(key[0].as_py(), *_symbols(table, width), ranges)

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = facts_of(answers, np.uint8, 1)[:, 0] > 0
        return packets(key[0].as_py(), *_earliest(_windows(table, width, id_column, shared)), ranges)

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        of_symbols = pc.equal(answers.column("about"), 0)
        shared = facts_of(answers.filter(of_symbols), np.uint8, 1)[:, 0] > 0
        windows = _windows(table, width, id_column, shared)
        keys, own = _earliest(windows)
        first = own[:, 0] - facts_of(answers.filter(pc.invert(of_symbols)), np.int64, 1)[:, 0]
        out = []
        for part, window, at, ids in windows:
            texts = Texts.of(part.column("text"))
            again = at[(first[np.searchsorted(keys, window)] < ids) & (ids != _NEVER)] if len(at) else at
            cover = np.zeros(len(texts.starts) + 1, dtype=np.int64)
            cover[again] += 1
            cover[again + width] -= 1
            removed = np.cumsum(cover[:-1]) > 0
            rest, kept = _without(texts, removed)
            columns = {n: part.column(n) for n in names} | {"text": rest}
            columns["n_words"] = pa.array(np.diff(texts.first).astype(np.int64))
            columns["n_removed"] = pa.array(totals(removed, texts.first))
            out.append(pa.table(columns | {"kept_text": kept}))
        return pa.concat_tables(out)

    shared = answered(dealt.groupBy(SHARE).applyInArrow(ask_symbols, PACKET), np.uint8, 1, np.add, lambda _, n: (n > 1).astype(np.uint8))
    first = answered(
        dealt.groupBy(SHARE).cogroup(shared.groupBy(SHARE)).applyInArrow(ask_windows, PACKET),
        np.int64, 1, np.minimum, lambda own, whole: own - whole,
    )
    both = shared.withColumn("about", F.lit(0)).unionByName(first.withColumn("about", F.lit(1)))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    schema = ", ".join([*fields, "n_words long, n_removed long, kept_text string"])
    return dealt.groupBy(SHARE).cogroup(both.groupBy(SHARE)).applyInArrow(remove, schema)
