"""Near-duplicate documents by 64-bit similarity fingerprints, matched through Golay-code keys.

A fingerprint has a bit set if more than half of the document's word triples have it set in
their hash, so texts that share most triples differ in few bits. Documents are linked when
their fingerprints differ in two bits or fewer.

1. Equal fingerprints become one row.
2. A fingerprint is cut into three segments. Two differing bits leave one segment equal, so a
   key holds one whole segment and a codeword near the next one (``golay``): 3 to 18 keys each.
3. Fingerprints that share a key are compared; only linked pairs leave the join.
4. A key of more than ``CROWDED`` fingerprints is not joined. Its fingerprints meet at the
   values one flipped bit away from them: two that are linked share such a value, and at most
   65 can, all of them linked. So no group grows with the data, and no link is lost.

Odd rows: a text without words, or null, has fingerprint zero and links like any other; with one
or two words the whole text is hashed. A row with a null id never names a group, but gets
the smallest id that its fingerprint reaches. Repeated rows stay, in one group. A very long text
is hashed in pieces of ``PIECE`` triples.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import components
from roadwatch.llm.golay import near_codewords
from roadwatch.llm.stored import stored

SEED = 42
APART = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CROWDED = 1000
PIECE = 1 << 16
#: Bytes of crowded keys up to which they are broadcast.
SMALL = 32 << 20


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, k, None) for k in range(width))) if len(words) >= width else iter([words])
    ones, n = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in islice(runs, PIECE)), np.dtype("<u8"))):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(text.as_py()) for text in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.asarray(batch.column("fingerprint")).view(np.uint64)
        parts = [(prints >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64) for low, bits in SEGMENTS]
        for k, equal in enumerate(parts):
            codewords, owner = near_codewords(parts[(k + 1) % len(parts)])
            key = (k << 22 | equal[owner]) << 12 | codewords
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[owner].view(np.int64))], ["key", "fingerprint"])


def _around(prints: DataFrame) -> DataFrame:
    """Linked pairs among ``prints``, found at the values that are one flipped bit away."""
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)))
    at = prints.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at"))
    met = at.groupBy("at").agg(F.collect_list("fingerprint").alias("met")).filter(F.size("met") > 1)
    return met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).filter("a <> b")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that connect all of the distinct fingerprints in ``prints`` that differ in two bits or fewer."""
    keys = prints.mapInArrow(_keys, "key long, fingerprint long")
    crowded = stored(keys.groupBy("key").count().filter(F.col("count") > CROWDED).select("key"), "crowded-keys")
    known = F.broadcast(crowded) if crowded.count() * 16 <= SMALL else crowded
    left = keys.join(known, "key", "left_anti")
    right = left.toDF("key", "other")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= APART
    pairs = left.join(right, (left["key"] == right["key"]) & (F.col("fingerprint") < F.col("other")) & near)
    rest = keys.join(known, "key", "left_semi").select("fingerprint").distinct()
    return pairs.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).union(_around(rest))


def fingerprint_groups(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``fingerprint`` (64 bits as a long) and ``component_id`` (smallest linked id) for every row of ``documents``."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(_fingerprints, "id long, fingerprint long"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = components(fingerprint_links(prints.select("fingerprint"))).toDF("fingerprint", "component")
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
