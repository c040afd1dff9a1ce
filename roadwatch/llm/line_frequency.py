"""Quality rules: text statistics of each document, and lines that too many documents of a host share.

Lines are compared after normalising (A-Z as a-z, every digit alike, white space as
one space). A line is boilerplate of its host when more than ``max_documents``
distinct documents hold it. Copies of one document must not make its own lines
look like boilerplate, so a group of near-duplicates, confirmed on whole texts, counts
as one document; all others are distinct, however much boilerplate they hold.
Boilerplate lines are removed, and a document that keeps less than ``min_left`` of its
words is depleted and rejected.

Defined results for odd rows: a null text is an empty one and fails the basic rules;
documents with a null host form a host of their own; repeated rows and ids each keep
their own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.near_duplicates import near_duplicate_groups
from roadwatch.llm.stored import stored
from roadwatch.llm.words import (
    EXACT,
    LOOSE,
    Texts,
    lists,
    mix,
    placed,
    range_hashes,
    run_hashes,
    slices,
    totals,
    window_hashes,
)

MAX_DOCUMENTS = 10
MIN_LEFT = 0.3
MIN_WORDS = 50
MAX_REPEATED = 50
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINES = "lines array<long>, line_words array<int>, line_numbers array<int>"
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def repeated_words(words: np.ndarray, owner: np.ndarray, width: int = 3) -> np.ndarray:
    """Which words lie in a window of ``width`` words that occurs twice or more in its text."""
    covered = np.zeros(len(words), dtype=bool)
    windows = window_hashes(words, width)
    n = len(windows)
    whole = owner[:n] == owner[width - 1 :] if n else np.zeros(0, bool)
    keys = mix(windows + owner[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[whole]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        at = np.flatnonzero(whole)[np.isin(keys, twice)]
        for k in range(width):
            covered[at + k] = True
    return covered


def line_statistics(part: pa.RecordBatch, carried: tuple[str, ...]) -> pa.RecordBatch:
    """For each text its statistics, and its lines' hashes and word counts."""
    texts = Texts.of(part.column("text"))
    n, raw, starts = len(texts), texts.raw, texts.starts

    # Lines that hold a word: a new one begins where a text or a line feed lies before the word.
    feeds = np.flatnonzero(raw == 10) + 1
    line = np.searchsorted(feeds, starts, side="right")
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(line) > 0) | (np.diff(texts.owner) > 0)
    at = np.flatnonzero(new)
    line_owner = texts.owner[at]
    loose = texts.words(LOOSE)
    normal = run_hashes(loose, at)
    sizes = np.diff(np.append(at, len(starts)))

    # Equal lines: hashes of the lines' bytes, white space included.
    begins = np.unique(np.concatenate([texts.offsets[:-1], feeds]))
    weighted = placed(EXACT[raw])
    begins = begins[np.searchsorted(begins, starts[at], side="right") - 1]
    ends = np.append(feeds - 1, len(raw))[np.searchsorted(feeds, starts[at], side="right")]
    exact = range_hashes(weighted, begins, np.minimum(ends, texts.offsets[line_owner + 1]))
    alike = mix(exact + line_owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, earliest = np.unique(alike, return_index=True)
    duplicate = np.ones(len(at), dtype=bool)
    duplicate[earliest] = False
    line_offsets = np.searchsorted(line_owner, np.arange(n + 1))

    columns = {name: part.column(name) for name in part.schema.names if name in carried or name in ("line_host", "line_text")} | {
        "n_words": pa.array(np.diff(texts.first).astype(np.int64)),
        "word_chars": pa.array(totals(texts.ends - starts, texts.first) - texts.count((raw & 0xC0) == 0x80)),
        "n_symbols": pa.array(texts.count(_SYMBOL[raw])),
        "n_dup_lines": pa.array(totals(duplicate, line_offsets)),
        "n_repeat_words": pa.array(totals(repeated_words(range_hashes(weighted, starts, texts.ends), texts.owner), texts.first)),
        "lines": lists(normal.view(np.int64), line_offsets),
        "line_words": lists(sizes.astype(np.int32), line_offsets),
        "line_numbers": lists(
            (line[at] - np.searchsorted(feeds, texts.offsets[line_owner], side="right")).astype(np.int32), line_offsets
        ),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def frequent_lines(lines: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Boilerplate of each host, from rows of (host, line, document): columns host, line, documents."""
    held = lines.select("host", "line", "document").distinct()
    return held.groupBy("host", "line").agg(F.count("*").alias("documents")).filter(F.col("documents") > max_documents)


def line_rules(
    documents: DataFrame,
    host: str = "source",
    carried: tuple[str, ...] = ("doc_id",),
    max_documents: int = MAX_DOCUMENTS,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """Verdict on each row of ``documents``, which has a ``text`` column.

    Returns the columns of ``carried``, the text statistics, ``base_failed``,
    ``n_removed_words`` (in boilerplate lines), ``removed_lines`` (their numbers from 0
    among the text's lines) and ``kept``. When ``carried`` holds ``text``, the returned
    text is without the removed lines.
    """
    types = dict(documents.dtypes)
    passed = [c for c in carried if c != "text"]
    narrow = documents.select(*passed, F.coalesce(F.col(host).cast("string"), F.lit("")).alias("line_host"), "text")
    # Names a row by its values, since ids can be null or repeated.
    narrow = narrow.select(*passed, "line_host", F.xxhash64(*passed, "line_host", "text").alias("line_text"), "text")
    order = [*passed, "line_host", "line_text", *["text"] * ("text" in carried)]
    types["line_text"] = "bigint"
    schema = ", ".join([f"`{c}` {types.get(c, 'string')}" for c in order] + [STATISTICS, LINES])

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield line_statistics(part, carried)

    found = stored(
        narrow.mapInArrow(statistics, schema).withColumn("line_row", F.monotonically_increasing_id()),
        "line-statistics",
    )
    copies = near_duplicate_groups(narrow.select("line_text", "text"), "line_text").filter("not kept")
    lines = found.join(copies.select("line_text", "component_id").distinct(), "line_text", "left").select(
        "line_row", F.col("line_host").alias("host"), F.coalesce("component_id", "line_text").alias("document"),
        F.explode(F.arrays_zip("lines", "line_words", "line_numbers")).alias("at"),
    ).select("line_row", "host", "document", F.col("at.lines").alias("line"), "at.line_words", "at.line_numbers")
    removed = (
        lines.select("line_row", "host", "line", "line_words", "line_numbers")
        .join(frequent_lines(lines, max_documents), ["host", "line"])
        .groupBy("line_row")
        .agg(F.sum("line_words").alias("n_removed_words"), F.collect_list("line_numbers").alias("removed_lines"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = (
        found.join(removed, "line_row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_removed_words") >= min_left * F.col("n_words")))
    )
    if "text" in carried:
        rest = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("removed_lines", i))
        judged = judged.withColumn("text", F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
    names = [c.split()[0] for c in STATISTICS.split(", ")]
    return judged.select(*carried, *names, "base_failed", "n_removed_words", "removed_lines", "kept")
