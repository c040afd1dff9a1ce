"""Intermediate tables written once to the cluster's shared folder and read again.

This cuts the lineage: a lost executor costs the tasks it ran since the last
written table, and two uses of a table do not compute it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadwatch.streaming.workdir import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as written to a fresh folder below ``spark.checkpoint.dir``."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
