"""Groups spelling variants: links each word to a much more frequent one that is a single edit away.

Words at one inserted, deleted or replaced character are found by an index of grams of variable length.

1. A gram starts at every place of a word (with its end marks) and has two characters, or
   more, up to ``LONGEST``, while what it has so far is frequent among all words. The frequent
   beginnings are the dictionary, at most ``DICTIONARY`` of each length.
2. An edit changes only the grams that cover its place. A word's bound is the largest number of its
   grams over one place, so two near words agree in all but that many grams. It is enough
   that a word is listed under that many of its rarest grams and one more.
3. What stands before or after a gram that both words have is also equal, so a gram's list is
   split by that text. Words that meet in a list are compared, and only near ones leave the join.

A word's form is the near word with the most occurrences, if it has at least twice as many as the word.
Its root is where the forms lead in the end; counts double at every step, so that is near.

Odd rows: null texts and texts without letters have no words; repeated rows count again; ties go to the word that is
first in code-point order. Words have no longest size, though only those of ``min_length`` or more take part.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.stored import stored

SHORTEST, LONGEST = 2, 4
DICTIONARY = 20_000
#: Occurrences from which a gram may be made longer.
FREQUENT = 8
FIRST, LAST = "\x02", "\x03"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every run of Latin letters in the texts, with A-Z as a-z: one row ``(id_column, word)`` per occurrence."""
    runs = F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    return documents.select(id_column, F.explode(runs).alias("word")).withColumn("word", F.translate("word", _CAPITALS, _SMALL))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams that may be made longer, with the number of their places in all ``words``."""
    marked = words.select(F.concat(F.lit(FIRST), "word", F.lit(LAST)).alias("word"))
    known = {}
    for size in range(SHORTEST, LONGEST):
        places = F.sequence(F.lit(1), F.length("word") - size + 1)
        grams = marked.select(F.explode(F.transform(places, lambda at: F.substring("word", at, F.lit(size)))).alias("gram"))
        counts = grams.groupBy("gram").count()
        total = words.agg(F.sum(F.length("word") + 3 - size)).first()[0] or 0
        known |= dict(map(tuple, counts.filter(F.col("count") > max(FREQUENT, total // DICTIONARY)).collect()))
    return known


def grams_of(word: str, known: dict[str, int]) -> list[tuple[int, str]]:
    """Place and text of each gram of a word that has its end marks."""
    found = []
    for at in range(len(word) - 1):
        end = at + SHORTEST
        while end < min(len(word), at + LONGEST) and word[at:end] in known:
            end += 1
        found.append((at, word[at:end]))
    return found


def listed_grams(word: str, known: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams of a marked word: one more than an edit can change."""

    def rarity(gram: tuple[int, str]) -> tuple[int, str, int]:
        at, text = gram
        return known.get(text, min(known.get(text[:-1], 0), known.get(text[1:], 0))), text, at

    grams = grams_of(word, known)
    changed = [0] * len(word)
    for at, text in grams:
        for place in range(at, at + len(text)):
            changed[place] += 1
    return sorted(grams, key=rarity)[: max(changed[1:-1]) + 1]


def _lists(known: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                marked = FIRST + word + LAST
                sides = {side for at, gram in listed_grams(marked, known) for side in (marked[: at + len(gram)], marked[at:])}
                keys += sides
                rows += [row] * len(sides)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(column.take(pa.array(rows, pa.int64())) for column in batch.columns)], ["key", "word", "n"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(word, n, near, near_n)``, in both directions, of the distinct ``words`` (word, n) that are one edit apart."""
    lists = words.mapInArrow(_lists(frequent_grams(words)), "key string, word string, n long")
    # Lists are many times as large as the words, which Spark's size estimate does not know: never gather them for a broadcast.
    others = lists.toDF("near_key", "near", "near_n").hint("merge")
    alike = (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = stored(lists.join(others, (F.col("key") == F.col("near_key")) & alike).select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each word of ``forms`` (word, form): follow forms to the last, twice as far each time."""
    now = stored(forms.toDF("word", "root"), "roots")
    while True:
        ahead = now.toDF("root", "next").hint("merge")
        now = stored(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.filter("moved").isEmpty():
            return now.drop("moved")
        now = now.drop("moved")


def spelling_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that is long and frequent enough.

    ``occurrences`` has one row per occurrence, in column ``word``.
    """
    if min_length < LONGEST:
        raise ValueError(f"words need {LONGEST} characters or more, so that near ones are sure to share a gram")
    counts = occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counts.filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    taken = -F.col("best.minus_n") >= 2 * F.col("n")
    near = stored(near.select("word", "n_near", F.when(taken, F.col("best.form")).alias("form"), F.when(taken, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = _roots(near.filter("form is not null").select("word", "form"))
    found = words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
