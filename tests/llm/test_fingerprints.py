import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

import roadwatch.llm.fingerprints as prints
from roadwatch.llm.golay import near_codewords


def by_hand(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values):
    """Smallest linked value of each value, from every pair."""
    group = {v: v for v in values}
    for a, b in combinations(sorted(group), 2):
        if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {v: low if g == high else g for v, g in group.items()}
    return group


def signed(value):
    return value - (value >> 63 << 64)


def test_words_up_to_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = np.concatenate([[0, (1 << 23) - 1], rng.integers(0, 1 << 23, 3000)])
    keys, owner = near_codewords(words)
    held = [set(keys[owner == i].tolist()) for i in range(len(words))]
    assert {len(h) for h in held} == {1, 6}
    for flips in [[(a,) for a in range(23)], list(combinations(range(23), 2))]:
        for places in flips[:: max(1, len(flips) // 60)]:
            keys, owner = near_codewords(words ^ sum(1 << p for p in places))
            assert len({o for k, o in zip(keys.tolist(), owner.tolist()) if k in held[o]}) == len(words)


@pytest.mark.parametrize("crowded", [1000, 3])
def test_links_match_every_pair_compared(spark, monkeypatch, crowded):
    monkeypatch.setattr(prints, "CROWDED", crowded)
    rng, values = random.Random(3), {0, 1, 3, (1 << 64) - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            values.add(value)
            for _ in range(rng.randrange(4)):
                value ^= 1 << rng.randrange(64)
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in prints.fingerprint_links(frame).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    group = {v: v for v in values}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {v: low if g == high else g for v, g in group.items()}
    assert group == groups(values)


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(prints, "PIECE", 7)
    rng, rows = random.Random(4), [(900, None), (901, ""), (902, " \n"), (903, "Éa"), (904, "éa b"), (905, "EIN\x0bwort"), (906, "ein Wort")]
    for base in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 40, 400]))]
        for _ in range(6):
            words[rng.randrange(len(words))] = "X"
            rows.append((len(rows) * 7 % 101, " ".join(words)))
    rows += [(None, rows[9][1]), (2, rows[20][1]), (2, rows[20][1])]
    frame = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, fingerprint int, component string")
    got = prints.fingerprint_groups(frame).collect()
    marks = [by_hand(text) for _, text in rows]
    group, least = groups(marks), {}
    for (doc, _), mark in zip(rows, marks):
        if doc is not None:
            least[group[mark]] = min(least.get(group[mark], doc), doc)
    assert sorted([tuple(r) for r in got], key=str) == sorted([(doc, signed(m), least[group[m]]) for (doc, _), m in zip(rows, marks)], key=str)
    assert prints.fingerprint_groups(frame.limit(0)).collect() == []
