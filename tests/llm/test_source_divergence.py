import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import roadwatch.llm.source_divergence as divergence
from conftest import tables_dir
from roadwatch.llm.jobs import source_vocabularies
from roadwatch.llm.terms import count_terms
from roadwatch.llm.words import Texts


def stated(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return sorted(connection.execute(divergence.reference_statement()).fetchall())


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_result_matches_its_statement(spark, tables):
    folder = tables_dir(tables)
    with duckdb.connect() as connection:
        documents = connection.sql(f"SELECT * FROM read_parquet('{os.path.join(folder, 'documents.parquet')}')").to_arrow_table()
    assert sorted(map(tuple, source_vocabularies(spark, folder).collect())) == stated(documents)


def test_odd_rows(spark):
    # Made-up rows: nulls, a source and a language without terms, long terms, repeated rows.
    rng = random.Random(2)
    long = ["ü" * 9, "abcdefgh", "abcdefghi", "x" * 16, "x" * 17, "y" * 40, "漢字" * 30]
    rows = [(i, " 1".join(rng.choices([*long, "The", "the", "of"], k=rng.randrange(12))), rng.choice(["de", None]), rng.choice(["a", "b", "c", None])) for i in range(150)]
    rows += [(0, None, "de", "empty"), (1, "12 3", "none", "a"), (2, "", "none", "b"), (3, "z" * 50_000, "de", "a")] + rows[:3]
    frame = spark.createDataFrame([(*r, 0, "q") for r in rows], "doc_id long, text string, lang string, source string, n int, term string")
    table = pa.table(dict(zip(["doc_id", "text", "lang", "source"], map(list, zip(*rows)))))
    assert sorted(map(tuple, divergence.source_divergence(frame).collect())) == stated(table)
    assert divergence.source_divergence(frame.limit(0)).collect() == []


def test_counts_beyond_the_largest_product_stay_exact(spark):
    frame = spark.createDataFrame([(n, total, 7) for n, total in [(0, 0), (1, 9), (10**12, 10**15), (9 * 10**17, 10**18)]], "n long, total long, terms long")
    got = frame.select("n", "total", divergence._share("n", "total", "terms").alias("p")).collect()
    assert [r.p for r in got] == [1 + 10**9 * (r.n + 2) // (r.total + 14) for r in got]


def test_terms_side_by_side_in_two_texts_stay_apart():
    group, terms, occurrences, holders = count_terms(Texts.of(pa.array(["ab", "cd Ab", None, "", "ab ab"])), np.array([0, 0, 1, 1, 1]))
    assert sorted(zip(group.tolist(), terms.to_pylist(), occurrences.tolist(), holders.tolist())) == [(0, "ab", 2, 2), (0, "cd", 1, 1), (1, "ab", 2, 1)]
