import random
from collections import Counter

import pytest

import roadwatch.llm.spellings as spellings
from roadwatch.llm.spellings import letter_runs, spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def by_hand(words):
    """The result from every pair of words."""
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, []
    for word, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if one_edit(word, v))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows.append((word, n, len(near)))
    out = []
    for word, n, n_near in rows:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, n_near, counts.get(forms[word])))
    return sorted(out)


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "abcdefghijklmnopqrstuvwxyzßü"])
def test_variants_match_every_pair_compared(spark, letters):
    rng, words = random.Random(len(letters)), []
    for _ in range(150):
        word = "".join(rng.choices(letters, k=rng.choice([4, 5, 5, 6, 7, 9, 14])))
        for step in range(rng.choice([1, 2, 4])):
            words += [word] * (rng.choice([3, 50]) >> step)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1 :]
    frame = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string")
    assert sorted(map(tuple, spelling_variants(frame).collect())) == by_hand(words)


def test_no_table_of_words_is_gathered_for_a_broadcast(spark, monkeypatch):
    plans, stored = [], spellings.stored

    def planned(frame, name):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return stored(frame, name)

    monkeypatch.setattr(spellings, "stored", planned)
    frame = spark.createDataFrame([(w,) for w in ["letter"] * 9 + ["leter"] * 4 + ["lettre"] * 3], "word string")
    found = spelling_variants(frame)
    assert {r.word: r.root for r in found.collect()} == {"letter": "letter", "leter": "letter", "lettre": "lettre"}
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_runs_of_texts(spark):
    rows = [(1, "Straße, STRASSE x2y", "w"), (2, None, "w"), (None, "Ärger İstanbul", "w"), (3, "12", "w"), (3, "ab" * 100_000, "w")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = sorted(((r.doc_id, r.word) for r in letter_runs(frame).collect()), key=str)
    assert got == sorted([(1, "straße"), (1, "strasse"), (1, "x"), (1, "y"), (None, "Ärger"), (None, "stanbul"), (3, "ab" * 100_000)], key=str)


def test_empty_table_and_short_words(spark):
    frame = spark.createDataFrame([], "word string")
    assert spelling_variants(frame).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(frame, min_length=3)
