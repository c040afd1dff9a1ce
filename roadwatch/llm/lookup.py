"""Corpus-wide facts about millions of keys per task, brought back to the texts that hold the keys.

Texts are dealt into *shares* of a few megabytes by a hash of the row, so no source,
length or copy group makes one share large. Each share names its distinct keys once,
packed by key range into *packets*; packets of one range from all shares meet in one
task, which combines the values of equal keys and answers every packet in its own order.
A key that every text holds costs one entry per share, so frequent keys are not hot.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Column that names a row's share.
SHARE = "text_share"
#: Keys that one step of a lookup combines; more are taken in several steps, which bounds a task's memory.
STEP_KEYS = 1 << 19
PACKET = f"{SHARE} int, key_range int, keys binary, facts binary"
ANSWER = f"{SHARE} int, key_range int, facts binary"


def share_count(frame: DataFrame) -> int:
    """One share for each of the session's shuffle partitions, whose number is sized for the input."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_count(shares: int) -> int:
    """Key ranges for so many shares: few, as each share sends a packet to each, yet a range still fits a task."""
    return shares // 2 + 1


def in_shares(frame: DataFrame, shares: int, text: str = "text") -> DataFrame:
    """``frame`` with a column ``SHARE``, rows of one share in one partition."""
    share = F.pmod(F.xxhash64(*[c for c in frame.columns if c != text], text), F.lit(shares)).cast("int")
    return frame.withColumn(SHARE, share).repartition(shares, SHARE)


def planes(facts: np.ndarray) -> bytes:
    """Rows of whole numbers written byte by byte: all first bytes, all second ones, and so on.

    Most numbers here are small, so the higher bytes are long runs of zeros, which shuffles compress away.
    """
    return np.ascontiguousarray(facts).view(np.uint8).reshape(len(facts), -1).T.tobytes()


def from_planes(data: bytes, dtype: type, width: int) -> np.ndarray:
    """Rows that ``planes`` wrote."""
    size = np.dtype(dtype).itemsize * width
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).reshape(-1, width)


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which have fewer bytes that are not zero."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def _from_steps(data: bytes) -> np.ndarray:
    """Keys that ``_steps`` wrote."""
    return np.cumsum(from_planes(data, np.uint64, 1)[:, 0], dtype=np.uint64)


def distinct(keys: np.ndarray, facts: np.ndarray, combine: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the combined facts (one row per key) of each, in the type that ``facts`` has."""
    if not len(keys):
        return keys, facts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], combine.reduceat(facts[order], first, axis=0, dtype=facts.dtype)


def packets(share: int, keys: np.ndarray, facts: np.ndarray, ranges: int) -> pa.Table:
    """Rows of ``PACKET`` for sorted distinct ``keys`` (64-bit hashes) with their facts."""
    edges = [(r << 64) // ranges for r in range(1, ranges)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, dtype=np.uint64)).tolist(), len(keys)]
    full = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.table(
        {
            SHARE: pa.array([share] * len(full), pa.int32()),
            "key_range": pa.array([r for r, _, _ in full], pa.int32()),
            "keys": pa.array([_steps(keys[a:b]) for _, a, b in full], pa.binary()),
            "facts": pa.array([planes(facts[a:b]) for _, a, b in full], pa.binary()),
        }
    )


def answered(
    asked: DataFrame, dtype: type, width: int, combine: np.ufunc, reply: Callable | None = None, summary: Callable | None = None
) -> DataFrame:
    """For each packet the combined facts of its keys over all packets.

    ``reply(own, whole)`` turns a packet's own and the combined facts into what is sent
    back; by default that is the combined facts. ``summary(keys, whole)`` gives whole numbers
    that describe distinct keys; their sums over each range are sent to share -1.
    """

    def meet(table: pa.Table) -> pa.Table:
        keys = [_from_steps(x.as_py()) for x in table.column("keys")]
        facts = [from_planes(x.as_py(), dtype, width) for x in table.column("facts")]
        longest, steps = max(keys, key=len), sum(map(len, keys)) // STEP_KEYS + 1
        edges = longest[np.arange(1, steps) * len(longest) // steps]
        cuts = [[0, *np.searchsorted(x, edges).tolist(), len(x)] for x in keys]
        found, sums = [[] for _ in keys], []
        for step in range(steps):
            ours = [slice(c[step], c[step + 1]) for c in cuts]
            asked_for = np.concatenate([x[at] for x, at in zip(keys, ours)])
            own = np.concatenate([x[at] for x, at in zip(facts, ours)]).astype(np.int64)
            known, whole = distinct(asked_for, own, combine)
            answer = whole[np.searchsorted(known, asked_for)]
            answer = answer if reply is None else reply(own, answer)
            for parts, part in zip(found, np.split(answer, np.cumsum([at.stop - at.start for at in ours])[:-1])):
                parts.append(part.copy())
            if summary is not None:
                sums.append(summary(known, whole))
        shares, out = table.column(SHARE).to_pylist(), [planes(np.concatenate(parts)) for parts in found]
        if summary is not None:
            shares, out = [*shares, -1], [*out, np.sum(sums, 0, dtype=np.int64).tobytes()]
        key_range = pa.array([table.column("key_range")[0].as_py()] * len(out), pa.int32())
        return pa.table({SHARE: pa.array(shares, pa.int32()), "key_range": key_range, "facts": pa.array(out, pa.binary())})

    return asked.groupBy("key_range").applyInArrow(meet, ANSWER)


def facts_of(answers: pa.Table, dtype: type, width: int) -> np.ndarray:
    """Facts of all keys of one share, in the order of its sorted distinct keys."""
    ranges, facts = answers.column("key_range").to_pylist(), answers.column("facts").to_pylist()
    parts = [from_planes(facts[i], dtype, width) for i in sorted(range(len(ranges)), key=ranges.__getitem__)]
    return np.concatenate([np.zeros((0, width), dtype), *parts])
