import random

import pytest

from roadwatch.llm.repeats import repeated_passages


def by_hand(rows, width):
    """Kept words per row, from every window of every document."""
    first = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            if doc is not None and first[tuple(words[i : i + width])] < doc:
                gone |= set(range(i, i + width))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def found(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n_words string, share int")
    got = repeated_passages(frame.select("doc_id", "text")).collect()
    return sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got], key=str)


@pytest.mark.parametrize("letters", [2, 6, 400])
def test_removed_words_match_every_window_compared(spark, letters):
    rng = random.Random(letters)
    passages = [[f"é{rng.randrange(letters)}" for _ in range(rng.choice([13, 14, 20, 60]))] for _ in range(12)]
    rows = []
    for doc in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages)[rng.randrange(3) :] if rng.random() < 0.6 else [f"é{rng.randrange(letters)}" for _ in range(rng.randrange(30))]
            words += [words[-1]] * rng.choice([0, 0, 3, 20]) if words else []
        rows.append((doc, "".join(w + rng.choice([" ", "\n", "  \t"]) for w in words)))
    rows += [(5, rows[5][1]), (None, rows[6][1]), (90, None), (91, ""), (92, " \n")]
    assert found(spark, rows) == by_hand(rows, 13)


def test_text_keeps_its_layout(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    frame = spark.createDataFrame([(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\n\n d  e ")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_passages(frame).collect()} == {1: f"a\n{passage}\nb", 2: "c\nd  e "}
    assert repeated_passages(frame.limit(0)).count() == 0
