import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import roadwatch.llm.near_duplicates as near
from roadwatch.llm.components import components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def by_hand(rows):
    """Smallest linked id per row, from every pair of rows."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if rows[i][0] is None or rows[j][0] is None or not sets[i] or not sets[j]:
            continue
        if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted([(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)], key=str)


def versions():
    """Made-up texts in groups whose versions differ by more and more words."""
    rng, rows = random.Random(5), []
    for group in range(40):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.choice([1, 2, 6, 20])):
            words = list(base)
            for _ in range(rng.randrange(max(1, len(base) // 25) + 1)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(9999)}"
            rows.append((len(rows) * 3 % 1009, " ".join(words).upper() if group % 3 else " ".join(words)))
    return rows + [(2000, ""), (2001, None), (2002, "one"), (2003, "One"), (2004, "one two"), (None, rows[0][1]), (1, rows[9][1])]


def found(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = near.near_duplicate_groups(frame).collect()
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)
    return sorted([(r.doc_id, r.n_shingles, r.component_id) for r in got], key=str)


def test_groups_match_every_pair_compared(spark):
    rows = versions()
    assert found(spark, rows) == by_hand(rows)


def test_large_clusters_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 300)
    rows = versions()
    assert found(spark, rows) == by_hand(rows)


def test_duplicates_among_many_pages_of_one_template_are_found(spark, monkeypatch):
    # Made-up pages, about 0.82 alike through their template; every second one has a copy that is 0.9 alike.
    monkeypatch.setattr(near, "LEAF", 2)
    template, rows = [f"t{i}" for i in range(180)], []
    for page in range(300):
        own = [f"p{page}x{i}" for i in range(18)]
        rows.append((len(rows), " ".join(template + own)))
        if page % 2:
            rows.append((len(rows), " ".join(template + own[:9] + [f"c{page}x{i}" for i in range(9)])))
    assert found(spark, rows) == by_hand(rows)


def test_all_classes_of_a_large_node_meet(spark, monkeypatch):
    monkeypatch.setattr(near, "LEAF", 1)
    alike = bytes(np.arange(near.SKETCH, dtype=np.uint32))
    nodes = near._meeting(spark.createDataFrame([(key, alike) for key in range(100)], "set_key long, mins binary"), 1)
    members = nodes.groupBy("node").agg(F.collect_set("set_key").alias("keys")).collect()
    assert {pair for r in members for pair in combinations(sorted(r["keys"]), 2)} == set(combinations(range(100), 2))
    assert max(len(r["keys"]) for r in members) < 60


def test_pages_that_share_only_a_template_are_not_compared():
    # Made-up sets: 100 common elements and 40 own ones; the last set is a copy of the first but for one element.
    rows = [np.append(np.arange(100), 1000 * page + np.arange(40)) for page in range(1, 200)]
    rows.append(np.append(rows[0][:-1], 999_999))
    elements, offsets = np.concatenate(rows).astype(np.uint64), np.arange(201) * 140
    _, places, times = np.unique(elements, return_inverse=True, return_counts=True)
    marked = near.sharing_rare(places, times, offsets, 85)
    assert [np.flatnonzero(marked(i)).tolist() for i in (0, 1, 199)] == [[0, 199], [1], [0, 199]]
    assert near.linked(elements, offsets, 85).tolist() == [*range(199), 0]


def test_empty_table(spark):
    assert found(spark, []) == []


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1050)] + [(3, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1050)]}
