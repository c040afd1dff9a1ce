"""Nearest neighbours by windows along shifted Hilbert curves.

Each of ``CURVES`` orderings projects the vectors onto a few random directions, shifts them,
and lays a Hilbert curve through the projected space. Every ordering is cut into ``BLOCKS``
ranges (fewer for a small table); a query is compared, by exact distances, with the vectors of its own range and of the
two beside it, and the best of all orderings are merged. The ranges' limits are fitted on at
most ``SAMPLE`` vectors, drawn by hash; every vector is indexed.

Equal vectors are indexed once and named again at the end, so a vector that fills a third of
the table does not crowd a window. Vectors that are null, zero, of another length than most,
or hold a null or non-finite component take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.hilbert import hilbert_positions
from roadwatch.llm.stored import stored

CURVES, BLOCKS = 20, 40
#: Distinct vectors in a range at least; a small table has fewer ranges.
RANGE_ROWS = 100
DIRECTIONS, BITS = 8, 4
SAMPLE = 10_000
TILE_ROWS = 50_000


class Curves:
    """Random projections with the position ranges of a sample."""

    def __init__(self, sample: np.ndarray, ranges: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        self.planes = [np.linalg.qr(rng.normal(size=(max(width, DIRECTIONS), DIRECTIONS)))[0][:width] for _ in range(CURVES)]
        self.scales = [np.maximum((sample @ p).std(0), 1e-12) for p in self.planes]
        self.middles = [(sample @ p).mean(0) for p in self.planes]
        self.shifts = rng.uniform(0, 1, (CURVES, DIRECTIONS))
        self.limits = [np.quantile(self.positions(sample, c), np.arange(1, ranges) / ranges, method="nearest") for c in range(CURVES)]

    def positions(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        places = (vectors @ self.planes[curve] - self.middles[curve]) / self.scales[curve] + self.shifts[curve]
        cells = np.clip((places + 4) / 9 * (1 << BITS), 0, (1 << BITS) - 1)
        return hilbert_positions(cells.astype(np.int64), BITS)

    def blocks(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        """The range of each vector, from 0."""
        return np.searchsorted(self.limits[curve], self.positions(vectors, curve), side="right")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found of ``vectors`` for each row of ``queries``, leaving out the query's own id.

    Both have ``vec_id`` (long) and ``embedding`` (an array of numbers). Returns query_id, rank
    (from 1), vec_id and score, the Euclidean distance; ties go to the smaller id.
    """

    def usable(frame: DataFrame) -> DataFrame:
        found = frame.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return found.filter(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))

    rows = usable(vectors)
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths.width if widths else 1
    # The k + 1 smallest ids of equal vectors are enough for any query's k nearest.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    members = stored(
        rows.filter(F.size("embedding") == width).distinct().withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k + 1)
        .withColumn("first_id", F.min("vec_id").over(Window.partitionBy("embedding"))), "vectors",
    )
    firsts = members.filter("place = 1").select("vec_id", "embedding")
    sample = firsts.orderBy(F.xxhash64("vec_id")).select("embedding").limit(SAMPLE).toArrow()
    distinct = firsts.count()
    ranges = max(1, min(BLOCKS, distinct // RANGE_ROWS))
    curves = Curves(_matrix(sample.column("embedding")) if sample.num_rows else np.zeros((1, width)), ranges)
    tiles = 1 + distinct // (BLOCKS * TILE_ROWS)

    def indexed(reach: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _matrix(batch.column("embedding"))
                for curve in range(CURVES if len(points) else 0):
                    blocks = curves.blocks(points, curve)
                    for step in range(-reach, reach + 1):
                        at = np.flatnonzero((blocks + step >= 0) & (blocks + step < ranges))
                        out = batch.take(pa.array(at))
                        place = pa.array((curve * BLOCKS + blocks[at] + step).astype(np.int32))
                        yield pa.RecordBatch.from_arrays([*out.columns, place], [*out.schema.names, "range"])

        return run

    schema = "vec_id long, embedding array<double>, range int"
    index = firsts.mapInArrow(indexed(0), schema).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)))
    asked = usable(queries).filter(F.size("embedding") == width).distinct().mapInArrow(indexed(1), schema)
    asked = asked.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))

    def compare(key: tuple, table: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if table.num_rows and queries.num_rows:
            ids, points = np.asarray(table.column("vec_id")), _matrix(table.column("embedding"))
            for query, point in zip(np.asarray(queries.column("vec_id")), _matrix(queries.column("embedding"))):
                distance = np.sqrt(((points - point) ** 2).sum(axis=1))
                best = np.lexsort((ids, distance))[: k + 1]
                found.append(np.stack([np.full(len(best), query), ids[best], distance[best].view(np.int64)], 1))
        found = np.concatenate([np.zeros((0, 3), np.int64), *found])
        return pa.table([found[:, 0], found[:, 1], np.ascontiguousarray(found[:, 2]).view(np.float64)], ["query_id", "first_id", "score"])

    near = index.groupBy("range", "tile").cogroup(asked.groupBy("range", "tile")).applyInArrow(compare, "query_id long, first_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "first_id")
    merged = near.distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1).drop("n")
    named = merged.join(members.select("first_id", "vec_id"), "first_id").filter("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).cast("int")
    return named.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
