"""How far the vocabulary of each text source lies from that of the other sources of its language.

1. Tasks count the terms of their texts per language and source (``terms``); Spark adds the counts.
2. A language keeps the terms that at least ``MIN_DOCUMENTS`` of its documents hold.
3. Every source, and the language as a whole, gives each kept term a share p in billionths,
   smoothed by two occurrences. Two shares diverge by (p - q)^2 / (p + q), rounded down.

A source lacks most terms of its language, and all of these have the same share there. So
only terms that a source has are kept as rows, only terms that two sources have meet in a join,
and the others are added as a product.

Odd rows: null text, language and source count as empty text. A source whose documents have
no terms keeps its rows. Repeated rows are documents of their own. No text or term has a longest size.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.stored import stored
from roadwatch.llm.terms import count_terms, pieces
from roadwatch.llm.words import Texts

MIN_DOCUMENTS = 10
TOP = 10
SCALE = 1_000_000_000


def reference_statement() -> str:
    """The result of ``source_divergence`` as a DuckDB statement over ``documents``, from every source and term."""
    return Path(__file__).with_suffix(".sql").read_text()


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "documents"]
    for part in (piece for batch in batches for piece in pieces(batch)):
        lang, source = (pc.dictionary_encode(part.column(name)) for name in names[:2])
        both = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
        known, groups = np.unique(both, return_inverse=True)
        group, terms, occurrences, holders = count_terms(Texts.of(part.column("text")), groups)
        langs = lang.dictionary.take(pa.array(known[group] // len(source.dictionary)))
        sources = source.dictionary.take(pa.array(known[group] % len(source.dictionary)))
        yield pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(occurrences), pa.array(holders)], names)


def _share(count: str | Column, total: str, terms: str) -> Column:
    """1 + SCALE * (count + 2) / (total + 2 * terms), rounded down; exact for any count."""
    wide = F.col(count) if isinstance(count, str) else count
    over = F.lit(SCALE).cast("decimal(10,0)") * (wide + 2).cast("decimal(20,0)")
    return F.call_function("div", over, (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)")) + 1


def _apart(p: str, q: str) -> Column:
    """(p - q)^2 / (p + q), rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP) -> DataFrame:
    """Per ``lang`` and ``source``: its distance to each other source (part ``pair``) and its ``top`` most typical terms (part ``term``)."""
    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    partial = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, documents long")
    counts = stored(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")

    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = of_lang.filter(F.col("documents") >= min_documents).drop("documents")
    held = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    # A language's totals follow from its kept terms, each of which some source holds.
    lang_sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = texts.select("lang", "source").distinct().join(lang_sizes, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = stored(sources.fillna(0, ["terms", "lang_total", "total"]).withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms"))), "sources")

    shares = stored(
        held.join(sources, ["lang", "source"])
        .withColumn("p", _share("n", "total", "terms"))
        .withColumn("q", _share("lang_n", "lang_total", "terms"))
        .select("lang", "source", "term", "p", "q", "none"),
        "shares",
    )
    one, other = sources.select("lang", "source", "none", "terms"), sources.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    pairs = one.join(other, "lang").filter("source <> item")

    # Terms that only the first source is sure to have, as if the other had none of them.
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    alone = levels.join(pairs, ["lang", "source"]).withColumn("more", F.col("times") * (_apart("p", "other_none") - _apart("none", "other_none")))
    mine = shares.select("lang", "term", "source", "p", "none")
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("r"), F.col("none").alias("other_none"))
    both = mine.join(theirs, ["lang", "term"]).filter("source < item")
    both = both.withColumn("more", _apart("p", "r") - _apart("p", "other_none") - _apart("none", "r") + _apart("none", "other_none"))
    both = both.groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    turned = ["lang", F.col("item").alias("source"), F.col("source").alias("item"), "more"]
    alone = alone.groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    base = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * _apart("none", "other_none"), F.lit(0)).alias("more"))
    parts = base.union(alone).union(alone.select(*turned)).union(both).union(both.select(*turned))
    distances = parts.groupBy("lang", "source", "item").agg(F.sum("more").alias("value")).withColumn("part", F.lit("pair"))

    typical = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), _apart("p", "q").alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = distances.withColumn("rank", F.row_number().over(order)).unionByName(typical.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
