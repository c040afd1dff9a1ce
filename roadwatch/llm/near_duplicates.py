"""Groups of near-duplicate documents by a chosen-path set similarity join.

A document's set is its distinct word triples (lower-case A-Z). Documents are linked when
their sets' intersection is at least ``percent`` of the union, and a group is everything
reachable over links.

1. Documents with equal sets become one class, so exact copies cost one row.
2. In each of several independent trees a class follows a path: at every level it goes to
   the node named by its smallest triple under that level's hash. Similar sets tend to go
   the same way. Only nodes above ``LEAF`` classes branch again. A last node that is still
   large is dealt into parts, and every two parts meet.
3. Classes that meet in a node are compared exhaustively by sketches. Likely pairs join
   loose clusters; a pair at the threshold is missed only when it meets in no tree and no
   chain of likely pairs connects it.
4. Within a cluster, links are confirmed on the full sets, for all pairs that are not
   connected yet. A cluster too large for a task is compared block by block.

Odd rows: texts without words have an empty set and link with nothing; with fewer than
three words the whole text is one element; rows with a null id stay alone, with a null
component, and are kept. Rows that repeat an id share the smallest id they reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import components
from roadwatch.llm.stored import stored
from roadwatch.llm.words import LOWER, Texts, mix, run_hashes, slices, window_hashes

PERCENT = 85
WIDTH = 3
LEVELS, LEAF = 4, 256
SKETCH = 64
#: Chance that a pair at the threshold meets in no tree.
MISSED = 0.00065
#: Set elements that one task compares at a time, and table bytes up to which classes are broadcast.
BLOCK = 2_000_000
SMALL = 32 << 20
#: Sets that are compared with each other without a look at their rare elements first.
FEW = 16
_HASHES = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def trees(percent: int) -> int:
    """Trees in which all but ``MISSED`` of the pairs at the threshold meet, as far as the sketch has places for them."""
    apart = 1 - (percent / 100) ** LEVELS
    return SKETCH // LEVELS if apart >= 1 else max(1, min(SKETCH // LEVELS, int(np.ceil(np.log(MISSED) / np.log(max(apart, 1e-9))))))


def likely_share(percent: int) -> float:
    """Share of equal sketch places from which two sets may reach the threshold: four standard deviations below it."""
    share = percent / 100
    return share - 4 * (share * (1 - share) / SKETCH) ** 0.5


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted elements of every text's set, one text after the other, and the offsets between texts."""
    words, n = texts.words(LOWER), len(texts)
    windows = window_hashes(words, width)
    whole = texts.owner[: len(windows)] == texts.owner[width - 1 :] if len(windows) else np.zeros(0, bool)
    sizes = np.diff(texts.first)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    filled = np.flatnonzero(sizes > 0)
    alone = run_hashes(words, texts.first[filled])[np.isin(filled, short)]
    owner = np.concatenate([texts.owner[: len(windows)][whole], short]).astype(np.uint64)
    # A slice has at most 4096 texts: 12 bits for the text, 52 for the element.
    keys = np.unique(owner << np.uint64(52) | np.concatenate([windows[whole], alone]) >> np.uint64(12))
    begins = np.searchsorted(keys, np.arange(n, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), np.append(begins, len(keys))


def set_keys(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash that names each set; 0 for an empty one."""
    out = np.zeros(len(offsets) - 1, dtype=np.uint64)
    filled = np.flatnonzero(np.diff(offsets) > 0)
    if len(filled):
        out[filled] = mix(np.add.reduceat(mix(elements), offsets[filled])) | np.uint64(1)
    return out


def sketch(elements: np.ndarray, offsets: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """The smallest element's hash under each of ``size`` hash functions, per set."""
    out = np.zeros((len(offsets) - 1, size), dtype=np.uint32)
    filled = np.flatnonzero(np.diff(offsets) > 0)
    spread = mix(elements)
    for k in range(size if len(filled) else 0):
        out[filled, k] = np.minimum.reduceat((spread * _HASHES[k]) >> np.uint64(32), offsets[filled])
    return out


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            elements, offsets = shingle_sets(Texts.of(part.column("text")), width)
            columns = {
                "id": part.column("id"),
                "n_shingles": pa.array(np.diff(offsets).astype(np.int64)),
                "set_key": pa.array(set_keys(elements, offsets).view(np.int64)),
                "mins": pa.array([row.tobytes() for row in sketch(elements, offsets)], pa.binary()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _paths(n_trees: int):
    """The node of each class at every level of every tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mins = np.frombuffer(b"".join(batch.column("mins").to_pylist()), np.uint32).reshape(-1, SKETCH).astype(np.uint64)
            for tree in range(n_trees):
                node, levels = np.full(len(mins), np.uint64(tree + 1)), []
                for level in range(LEVELS):
                    node = mix(node * np.uint64(0x9E3779B97F4A7C15) + mins[:, tree * LEVELS + level])
                    levels.append(node.view(np.int64))
                nodes = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(levels, 1).ravel()), LEVELS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("set_key"), nodes], ["set_key", "nodes"])

    return run


def _meeting(classes: DataFrame, n_trees: int) -> DataFrame:
    """``(set_key, node)`` of classes that share a node: the first of their path that is small, or the last."""
    active = classes.mapInArrow(_paths(n_trees), "set_key long, nodes array<long>")
    found = []
    for level in range(LEVELS):
        at = active.withColumn("node", F.col("nodes")[level])
        sizes = at.groupBy("node").agg(F.count("*").alias("members")).filter("members > 1")
        at = stored(at.join(sizes, "node"), "nodes")
        last = level == LEVELS - 1
        if last:
            # A node for every two parts, so that no task holds a large node and yet all its classes meet.
            parts = F.ceil(F.col("members") / (16 * LEAF))
            dealt = at.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("set_key", "node"), "parts"))
            dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            dealt = dealt.filter("parts = 1 or other <> part")
            found.append(dealt.select("set_key", F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node")))
            break
        found.append(at.filter(F.col("members") <= LEAF).select("set_key", "node"))
        active = at.filter(F.col("members") > LEAF).select("set_key", "nodes")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _likely_pairs(table: pa.Table, percent: int) -> pa.Table:
    """For whole nodes: each class with the first one that it resembles, and the first with each other one it does."""
    node = np.asarray(table.column("node"))
    order = np.argsort(node, kind="stable")
    node, keys = node[order], np.asarray(table.column("set_key"))[order]
    size = np.asarray(table.column("n_shingles"))[order]
    places = np.frombuffer(b"".join(table.column("mins").to_pylist()), np.uint32).reshape(-1, SKETCH)[order].astype(np.uint8)
    # ``root`` points to an earlier resembling class, so a node's pairs shrink to a forest.
    root, pairs = np.arange(len(node)), []
    step = 1
    at = np.flatnonzero(node[1:] == node[:-1]) if len(node) > 1 else np.zeros(0, np.int64)
    while len(at):
        there = at + step
        near = 100 * np.minimum(size[at], size[there]) >= percent * np.maximum(size[at], size[there])
        near &= root[at] != root[there]
        some = np.flatnonzero(near)
        alike = (places[at[some]] == places[there[some]]).mean(axis=1) >= likely_share(percent)
        a, b = at[some[alike]], there[some[alike]]
        pairs.append(np.stack([keys[a], keys[b]], 1))
        np.minimum.at(root, b, root[a])
        while len(b) and (root != root[root]).any():
            root = root[root]
        step += 1
        at = at[at + step < len(node)]
        at = at[node[at + step] == node[at]]
    found = np.concatenate([np.zeros((0, 2), np.int64), *pairs])
    return pa.table({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})


def sharing_rare(places: np.ndarray, times: np.ndarray, offsets: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    """A function that marks the sets that may reach the threshold with the i-th one.

    Two sets at the threshold have so much in common that they share one of the rarest elements of each,
    which leaves out pages that have only their template in common.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    ranked = places[np.lexsort((places, times[places], owner))]
    rare = np.arange(len(places)) - offsets[owner] <= (sizes + -percent * sizes // 100)[owner]
    ranked, owner = ranked[rare], owner[rare]
    own = np.searchsorted(owner, np.arange(n + 1))
    holders = owner[np.argsort(ranked, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(ranked, minlength=len(times)))])

    def marked(i: int) -> np.ndarray:
        marks = np.zeros(n, dtype=bool)
        for place in ranked[own[i] : own[i + 1]]:
            marks[holders[begins[place] : begins[place + 1]]] = True
        return marks

    return marked


def linked(elements: np.ndarray, offsets: np.ndarray, percent: int, new: int = 0) -> np.ndarray:
    """For each set the first set of its group, by exact intersections; sets before ``new`` are compared with later ones only."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    _, places, times = np.unique(elements, return_inverse=True, return_counts=True)
    possible = sharing_rare(places, times, offsets, percent) if n > FEW else None
    held = np.zeros(places.max(initial=0) + 1, dtype=bool)
    group = np.arange(n)
    for i in range(new or n):
        start = max(i + 1, new)
        others = np.flatnonzero((group[start:] != group[i]) & (100 * np.minimum(sizes[start:], sizes[i]) >= percent * np.maximum(sizes[start:], sizes[i]))) + start
        if possible is not None and len(others) > FEW:
            others = others[possible(i)[others]]
        if not len(others):
            continue
        own = places[offsets[i] : offsets[i + 1]]
        held[own] = True
        if len(others) * 3 > n - start:
            both = np.add.reduceat(held[places[offsets[start] :]], offsets[start:-1] - offsets[start], dtype=np.int64)[others - start]
        else:
            both = np.array([np.count_nonzero(held[places[offsets[j] : offsets[j + 1]]]) for j in others])
        held[own] = False
        for g in np.unique(group[others[100 * both >= percent * (sizes[others] + sizes[i] - both)]]):
            low, high = sorted((g, group[i]))
            group[group == high] = low
    return group


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``id_column``, ``n_shingles``, ``component_id`` (smallest linked id) and ``kept`` for every row of ``documents``."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), "text")
    rows = stored(texts.mapInArrow(_sketches(width), "id long, n_shingles long, set_key long, mins binary"), "sketches")
    usable = rows.filter("n_shingles > 0 and id is not null")
    first = F.min(F.struct("id", "n_shingles", "mins")).alias("first")
    classes = stored(usable.groupBy("set_key").agg(first).select("set_key", F.col("first.id").alias("first_id"), "first.n_shingles", "first.mins"), "classes")
    firsts = classes.select("set_key", "first_id")

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = _meeting(classes, trees(percent)).join(classes, "set_key").withColumn("part", F.pmod("node", F.lit(parts)))
    likely = meeting.groupBy("part").applyInArrow(lambda table: _likely_pairs(table, percent), "a long, b long")
    clusters = stored(components(likely).toDF("set_key", "cluster").join(classes.drop("mins"), "set_key"), "clusters")

    # Whole sets go to their cluster once; a large cluster goes to every pair of its blocks.
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    members = stored(clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.hash("set_key"), "blocks")), "members")
    wanted = members.select(F.col("first_id").alias("id"), F.col("set_key").alias("own_key"), "cluster", "block", "blocks")
    count, total = members.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    if count * 40 <= SMALL:
        wanted = F.broadcast(wanted)
    # Most clusters are a few sets, so many of them go to a task's table at once.
    tables = 4 * total // BLOCK + 1

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            elements, offsets = shingle_sets(Texts.of(part.column("text")), width)
            right = set_keys(elements, offsets).view(np.int64) == np.asarray(part.column("own_key"))
            data = [elements[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            names = ["own_key", "cluster", "block", "blocks"]
            batch = pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(data, pa.binary())], [*names, "elements"])
            yield batch.filter(pa.array(right))

    def confirm(key: tuple, table: pa.Table) -> pa.Table:
        block, cluster, names = (np.asarray(table.column(n)) for n in ("block", "cluster", "own_key"))
        _, at = np.unique(names, return_index=True)
        at = at[np.lexsort((block[at], cluster[at]))]
        sets = table.column("elements").take(pa.array(at)).to_pylist()
        offsets = np.cumsum([0, *(len(s) // 8 for s in sets)])
        elements, group = np.frombuffer(b"".join(sets), np.uint64), np.arange(len(at))
        edges = [0, *(np.flatnonzero(np.diff(cluster[at])) + 1).tolist(), len(at)]
        for a, b in zip(edges, edges[1:]):
            blocks = block[at[a:b]]
            new = int(np.searchsorted(blocks, blocks.max())) if key[1].as_py() != key[2].as_py() else 0
            group[a:b] = a + linked(elements[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], percent, new)
        return pa.table({"a": pa.array(names[at]), "b": pa.array(names[at][group])})

    sets = texts.join(wanted, "id").mapInArrow(full_sets, "own_key long, cluster long, block int, blocks int, elements binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = sets.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    dealt = paired.withColumn("dealt", F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(tables))))
    links = dealt.drop("other", "blocks").groupBy("dealt", "low", "high").applyInArrow(confirm, "a long, b long")

    groups = components(links).toDF("set_key", "component")
    named = firsts.join(groups, "set_key")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = firsts.join(named.join(smallest, "component").select("set_key", "component_id"), "set_key", "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id")
    )
    lone = F.col("n_shingles") == 0
    return (
        rows.drop("mins")
        .join(of_set, "set_key", "left")
        .withColumn("component_id", F.when(lone | F.col("id").isNull(), F.col("id")).otherwise(F.col("component_id")))
        .select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
