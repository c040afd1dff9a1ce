"""Scores of texts under a word-pair language model with deleted interpolation.

The chance of a word mixes three estimates: how often it followed the word before it, how
often it occurs at all, and an even share for every word, known or not. The mixture weights
depend on how often the word before was seen. They are learned by expectation-maximisation
on a tenth of the training texts, whose own counts are deleted from the estimates meanwhile;
afterwards all training texts count.

Counts of all words and pairs of the corpus are looked up share by share (see ``lookup``), so
the vocabulary may grow with the corpus and is held nowhere as a whole.

Words are compared with A-Z as a-z; every text ends with one end mark, which is a token and
also stands before the first word. A null text counts as empty: one end mark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from roadwatch.llm.lookup import PACKET, SHARE, answered, distinct, facts_of, packets, share_count
from roadwatch.llm.words import LOWER, Texts, mix, slices

#: Contexts are told apart by the octave of their count; estimates are tallied in eighths of one.
BUCKETS, FINENESS = 40, 8
DELETED_PART = 10
_END = np.uint64(0x5851F42D4C957F2D)
SCORES = pa.schema(
    [("held_out", pa.bool_()), *((n, pa.int64()) for n in ("n_tokens", "n_known", "train_tokens")), ("base_score", pa.float64()), ("score", pa.float64())]
)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens and of each token with the one before it, and the token offsets of the texts."""
    n = len(texts)
    offsets = texts.first + np.arange(n + 1)
    tokens = np.full(offsets[-1], _END)
    tokens[np.arange(len(texts.owner)) + texts.owner] = texts.words(LOWER)
    before = np.append(_END, tokens[:-1]) if len(tokens) else tokens
    return tokens | np.uint64(1), mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & ~np.uint64(1), offsets


def learn(tally: np.ndarray, tokens: float, words: float, steps: int = 60) -> np.ndarray:
    """Mixture weights per bucket from rows of (bucket, pair estimate, word count, times seen)."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    for bucket in range(BUCKETS):
        rows = tally[tally[:, 0] == bucket]
        chances = np.stack([rows[:, 1], rows[:, 2] / max(tokens, 1), np.full(len(rows), 1 / (words + 1))], 1)
        for _ in range(steps if len(rows) else 0):
            parts = chances * weights[bucket]
            shares = (parts / parts.sum(1, keepdims=True) * rows[:, 3:]).sum(0) + 0.01 * (weights[bucket] > 0)
            weights[bucket] = shares / shares.sum()
    return weights


def language_scores(documents: DataFrame, held_out: Column, id_column: str = "doc_id") -> DataFrame:
    """Base-10 log chance of every text, learned from the rows where ``held_out`` is not true.

    Returns ``id_column``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training
    texts), ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(DELETED_PART)) == 0
    role = F.when(F.coalesce(held_out, F.lit(False)), 2).when(part, 1).otherwise(0)
    rows = documents.select(F.col(id_column).alias("id"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = share_count(documents)
    # Words and pairs make twice as many keys as other lookups have, so shares are half as large.
    # Deleted texts have shares of their own, as only they are read to learn the weights. There are
    # more of these than a tenth, so that one text with very many copies does not overfill them.
    shares = 2 * share_count(documents)
    every = shares + shares // 4
    place = F.xxhash64("id", "text")
    share = F.when(F.col("role") == 1, shares + F.pmod(place, F.lit(every - shares))).otherwise(F.pmod(place, F.lit(shares)))
    dealt = rows.withColumn(SHARE, share.cast("int")).repartition(every, SHARE)

    def keyed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all tokens of a share, then those of all pairs, and the token offsets of its texts."""
        words, pairs, lengths = [], [], []
        for part in slices(table):
            of_words, of_pairs, offsets = _tokens(Texts.of(part.column("text")))
            words.append(of_words)
            pairs.append(of_pairs)
            lengths.append(np.diff(offsets))
        return np.concatenate(words + pairs), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        keys, offsets = keyed(table)
        role = np.tile(np.repeat(np.asarray(table.column("role")), np.diff(offsets)), 2)
        return packets(key[0].as_py(), *distinct(keys, np.stack([role < 2, role == 1], 1).astype(np.int32), np.add), ranges)

    def looked_up(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
        """Token offsets of a share's texts, and counts (in all, deleted) of each token, its context and the pair."""
        keys, offsets = keyed(table)
        places = np.unique(keys, return_inverse=True)[1]
        facts = facts_of(answers, np.int64, 2)
        # Most shares hold no word that is too frequent for half the memory.
        facts = facts.astype(np.int32) if facts.max(initial=0) < 1 << 31 else facts
        word, pair = np.split(facts[places], 2)
        # The first word's context is the end mark, which closes every text.
        return offsets, word, np.concatenate([word[offsets[1] - 1 : offsets[1]], word[:-1]]), pair

    def tally(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """How often deleted texts show each combination of estimates, rounded to fractions of an octave.

        Share -1 has the sizes of the vocabulary, whose sums become a row of bucket -1.
        """
        names = ["bucket", "pair", "word", "times"]
        if key[0].as_py() < 0:
            sizes = sum(np.frombuffer(x.as_py(), np.int64) for x in answers.column("facts"))
            return pa.table([[-1], *sizes[:, None]], names)
        if key[0].as_py() < shares:
            return pa.table([np.zeros(0, np.int64)] * 4, names)
        word, context, pair = (x[:, 0] - x[:, 1] for x in looked_up(table, answers)[1:])
        fine = [np.where(x > 0, np.round(FINENESS * np.log2(np.maximum(x, 1e-9))), -9999) for x in (pair / np.maximum(context, 1), word)]
        cells, times = np.unique(np.stack([_bucket(context), *fine], 1).astype(np.int64), axis=0, return_counts=True)
        return pa.table([*cells.T, times], names)

    def model(key: tuple, table: pa.Table) -> pa.Table:
        data = {n: np.asarray(table.column(n)) for n in ("bucket", "pair", "word", "times")}
        sums = data["bucket"] < 0
        tokens, deleted, words = (float(data[n][sums].sum()) for n in ("pair", "word", "times"))
        value = lambda x: np.where(x == -9999, 0, 2.0 ** (x / FINENESS))
        rows = np.stack([data["bucket"], value(data["pair"]), value(data["word"]), data["times"]], 1)[~sums]
        out = np.concatenate([[tokens, words], learn(rows, tokens - deleted, words).ravel()])
        return pa.table({"model": pa.array([out.tobytes()], pa.binary())})

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return SCORES.empty_table().add_column(0, "id", table.column("id"))
        learned = np.frombuffer(answers.column("model")[0].as_py(), np.float64)
        tokens, words, weights = learned[0], learned[1], learned[2:].reshape(BUCKETS, 3)
        offsets, *counts = looked_up(table, answers)
        word, context, pair = (x[:, 0] for x in counts)
        bucket = _bucket(context)
        chance = weights[bucket, 0] * pair / np.maximum(context, 1)
        chance += weights[bucket, 1] * word / max(tokens, 1)
        chance += weights[bucket, 2] / (words + 1)
        sums = lambda x: np.add.reduceat(x, offsets[:-1])
        role = np.asarray(table.column("role"))
        return pa.table({
            "id": table.column("id"), "held_out": role == 2, "n_tokens": np.diff(offsets), "n_known": sums((word > 0).astype(np.int64)),
            "train_tokens": np.full(len(role), int(tokens)), "base_score": sums(np.log10((word + 1) / (tokens + words + 1))), "score": sums(np.log10(chance)),
        })

    asked = dealt.groupBy(SHARE).applyInArrow(ask, PACKET)
    # Dealt once here; both steps below read the same shuffle.
    counts = whole_counts(asked).repartition(every, SHARE)
    cells = "bucket long, pair long, word long, times long"
    tallied = dealt.groupBy(SHARE).cogroup(counts.groupBy(SHARE)).applyInArrow(tally, cells)
    tallied = tallied.groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times"))
    learned = tallied.groupBy(F.lit(0).alias("one")).applyInArrow(model, "model binary")
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *from_arrow_schema(SCORES)])
    given = counts.withColumn("model", learned.scalar())
    scored = dealt.groupBy(SHARE).cogroup(given.groupBy(SHARE)).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", id_column)


def whole_counts(asked: DataFrame) -> DataFrame:
    """Counts over all shares, as 64-bit numbers, from those of each share, which fit into 32."""
    return answered(asked, np.int32, 2, np.add, summary=_vocabulary)


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the octave of its count."""
    return np.where(context > 0, np.minimum(np.floor(np.log2(np.maximum(context, 1))) + 1, BUCKETS - 1), 0).astype(np.int64)


def _vocabulary(keys: np.ndarray, whole: np.ndarray) -> list[int]:
    """Training tokens, deleted ones among them, and distinct training words."""
    word = keys & np.uint64(1) == 1
    return [int(whole[word, 0].sum()), int(whole[word, 1].sum()), int((whole[word, 0] > 0).sum())]
