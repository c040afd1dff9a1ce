import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import roadwatch.llm.language_model as model
from roadwatch.llm.language_model import language_scores
from roadwatch.llm.lookup import PACKET, facts_of, packets


def texts(n, seed=1):
    """Made-up texts in which each word depends on the one before."""
    rng, out = random.Random(seed), []
    for i in range(n):
        word, words = 0, []
        for _ in range(rng.randrange(40)):
            word = (word * 7 + rng.choice([1, 1, 1, 2, 3, rng.randrange(50)])) % 60
            words.append(rng.choice("Ww") + str(word))
        out.append((i, " ".join(words) if i % 50 else None, "x"))
    return out + [(n, "zzz yyy", "x"), (n + 1, "", "x")]


def test_scores_against_plain_counts(spark):
    rows = texts(900)
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = language_scores(frame, F.col("doc_id") % 7 == 2).collect()
    tokens = {i: [*(t or "").lower().split(), "</s>"] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    total, known = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 7 == 2, len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held), "word pairs tell more than words"


def test_unseen_words_and_pairs_keep_a_chance(spark):
    words = [f"w{i}" for i in range(60)]
    rows = texts(400) + [(100_000 + i, f"w5 {w}", "x") for i, w in enumerate(words)] + [(200_000, "w5", "x"), (200_001, "w5 unseen", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in language_scores(frame, F.col("doc_id") >= 100_000).collect()}
    assert np.isfinite(list(got.values())).all()
    assert language_scores(frame.limit(0), F.lit(False)).count() == 0


def test_scores_mix_the_estimates_by_the_learned_weights(spark, monkeypatch):
    weights = np.array([[0, 0.5, 0.5]] + [[0.9 - b / 100, 0.06 + b / 100, 0.04] for b in range(1, model.BUCKETS)])
    monkeypatch.setattr(model, "learn", lambda *_: weights)
    rows = texts(300)
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    tokens = {i: ["</s>", *(t or "").lower().split(), "</s>"] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws[1:])
    pairs = Counter(p for i, ws in tokens.items() if i % 7 != 2 for p in zip(ws, ws[1:]))
    total, known = sum(counts.values()), len(counts)
    for r in language_scores(frame, F.col("doc_id") % 7 == 2).collect():
        score = 0
        for before, word in zip(tokens[r.doc_id], tokens[r.doc_id][1:]):
            seen = counts[before]
            w = weights[seen.bit_length()]
            score += math.log10(w[0] * pairs[before, word] / max(seen, 1) + w[1] * counts[word] / total + w[2] / (known + 1))
        assert math.isclose(r.score, score, rel_tol=1e-9)


def test_words_that_one_text_repeats_often_count_in_full(spark):
    rows = [(0, "often " * 70_000, "x"), (1, "often rare", "x"), (2, "Rare " * 300, "x")]
    got = {r.doc_id: r for r in language_scores(spark.createDataFrame(rows, "doc_id long, text string, score string"), F.lit(False)).collect()}
    total = 70_001 + 3 + 301
    assert {r.train_tokens for r in got.values()} == {total}
    expected = sum(math.log10((n + 1) / (total + 4)) for n in (70_001, 301, 3))
    assert math.isclose(got[1].base_score, expected, rel_tol=1e-9)


def test_counts_of_frequent_words_do_not_overflow(spark):
    # Two made-up shares in which one word is seen two billion times each.
    keys, facts = np.array([3, 9], np.uint64), np.array([[2_000_000_000, 5], [7, 0]], np.int32)
    asked = [packets(share, keys, facts, 1).to_pylist()[0] for share in (0, 1)]
    answers = model.whole_counts(spark.createDataFrame([tuple(a.values()) for a in asked], PACKET)).filter("text_share = 1").toArrow()
    assert facts_of(answers, np.int64, 2).tolist() == [[4_000_000_000, 10], [14, 0]]
