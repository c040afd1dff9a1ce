"""Tell late readings from others as they arrive, whatever the trigger sizes.

Each micro-batch compares its readings with those before them, in it and in earlier micro-batches; of
these only the greatest bucket is kept, one row per micro-batch. All tables take a
micro-batch that runs again as a new attempt, so stops and reruns change nothing.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.time import bucket_ms
from roadwatch.plans.lateness import LATENESS_BOUND_S, late_readings, with_lateness
from roadwatch.schema import READINGS
from roadwatch.streaming.sinks import BATCH_ID, batch_writer, read_batches

ARRIVALS = T.StructType([*READINGS.fields, T.StructField("late_s", T.LongType())])
DROPPED = T.StructType(
    [*READINGS.fields, T.StructField("batch_ts", T.TimestampType()), T.StructField("late_s", T.LongType())]
)
_NEWEST = T.StructType([T.StructField("newest_ms", T.LongType())])


def lateness_writer(root: str, bound_s: int = LATENESS_BOUND_S) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes all readings with their lateness to ``root/arrivals`` and the late ones to ``root/dropped``."""
    arrivals, dropped, newest = (posixpath.join(root, name) for name in ("arrivals", "dropped", "newest"))
    write_arrivals, write_dropped, write_newest = map(batch_writer, (arrivals, dropped, newest))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_batches(spark, newest, _NEWEST, only=batch_id - 1).agg(F.max("newest_ms")).first()[0]
        write_arrivals(with_lateness(batch, before), batch_id)
        arrived = read_batches(spark, arrivals, ARRIVALS, only=batch_id).drop(BATCH_ID)
        write_dropped(late_readings(arrived, bound_s), batch_id)
        so_far = F.greatest(F.max(bucket_ms("ts_ms")), F.lit(before).cast("long"))
        write_newest(arrived.agg(so_far.alias("newest_ms")), batch_id)

    return write
