"""Re-emit counted rows without piling a large count onto one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies emitted by one task for one counted row before the rest moves elsewhere.
DEFAULT_CHUNK = 1 << 20


def repeat_rows(
    df: DataFrame,
    count_col: str,
    copy_col: str = "_copy",
    spread: Sequence[str] = (),
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Emit each row ``count_col`` times, numbering the copies 0..n-1 in ``copy_col``.

    A count is cut into chunks of at most ``chunk`` copies and the chunks are
    hash-partitioned on ``spread`` plus the chunk number before they are
    expanded, so a row that stands for a third of the data is expanded by many
    tasks in parallel. Rows whose count is not positive emit nothing.
    """
    n = F.col(count_col)
    last_part = F.floor((n - 1) / F.lit(chunk)).cast("long")
    parts = F.when(n > 0, F.sequence(F.lit(0).cast("long"), last_part)).otherwise(
        F.array().cast("array<long>")
    )
    x = df.withColumn("_part", F.explode(parts))
    x = x.repartition(*[F.col(c) for c in spread], F.col("_part"))
    lo = F.col("_part") * F.lit(chunk)
    hi = F.least(n, lo + F.lit(chunk)) - 1
    x = x.withColumn(copy_col, F.explode(F.sequence(lo, hi)))
    return x.drop("_part")
