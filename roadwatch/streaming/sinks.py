"""Idempotent micro-batch sinks and readers of the tables they write.

A store table is a parquet folder partitioned by micro-batch id and write
attempt. Writes only ever add files: each write of a micro-batch lands as a
new attempt, and readers see only the latest
attempt of each batch. A batch that Spark runs again after a failure
therefore leaves what readers see as it was, and no write removes anything.
Attempts are ordered by a number that every start of a writer claims anew, not by a clock, so
after a failover the new process always wins over the old one.
The current contents of a keyed store are the last write per key, with the
batch id ordering writes; ``roadwatch.operators.tables.latest_by_key``
computes them on read. A table may also be partitioned by the hour of its rows, so that a
correction reads the hours it needs and no others.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.operators.tables import latest_by_key
from roadwatch.streaming.workdir import child_folders, claim_number, path_exists

BATCH_ID = "batch_id"
ATTEMPT = "attempt"
HOUR = "hour"
# Folder of the numbers that starts of a table's writers have claimed; readers of the table skip it.
STARTS = "_starts"

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def hour_of(ts: str | Column, hours: int = 1) -> Column:
    """Number of the hour since the epoch that holds a timestamp, or of the first of the ``hours`` that lie in one folder with it."""
    hour = F.floor(F.unix_seconds(ts) / 3600).cast("long")
    return hour - F.pmod(hour, F.lit(int(hours)))


def batch_writer(path: str, hour: Column | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that adds each micro-batch as a new attempt of its batch id, below its ``hour`` if given."""
    claimed: list[int] = []
    folders = [BATCH_ID, ATTEMPT] if hour is None else [HOUR, BATCH_ID, ATTEMPT]

    def write(batch: DataFrame, batch_id: int) -> None:
        if not claimed:
            claimed.extend([claim_number(batch.sparkSession, posixpath.join(path, STARTS)), 0])
        claimed[1] += 1
        # Few files per hour, but no hour in one task if it is large.
        rows = batch if hour is None else batch.withColumn(HOUR, hour).hint("rebalance", HOUR)
        (
            rows.withColumn(BATCH_ID, F.lit(int(batch_id)).cast("long"))
            .withColumn(ATTEMPT, F.lit(f"{claimed[0]:010d}-{claimed[1]:010d}"))
            .write.mode("append")
            .partitionBy(*folders)
            .parquet(path)
        )

    return write


def cassandra_writer(
    keyspace: str, table: str, ttl_s: int | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that upserts each micro-batch into a Cassandra table.

    Needs the Cassandra connector on the cluster; a store keyed by the
    table's primary key makes a replayed batch an idempotent upsert.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.format(CASSANDRA_FORMAT).mode("append")
        w = w.option("keyspace", keyspace).option("table", table)
        if ttl_s is not None:
            w = w.option("ttl", str(int(ttl_s)))
        w.save()

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType, since_hour: int | None = None, only: int | None = None) -> DataFrame:
    """Every row of the latest attempt of each batch written to a table, with its ``batch_id``; none before the first write.

    ``since_hour`` leaves earlier hours of a table that is partitioned by hour unread and unlisted; ``only``
    does so with all batches but one of a table that is not.
    """
    full = T.StructType(
        [
            *schema.fields,
            T.StructField(BATCH_ID, T.LongType()),
            T.StructField(ATTEMPT, T.StringType()),
        ]
    )
    wanted = path if only is None else posixpath.join(path, f"{BATCH_ID}={only}")
    folders = [wanted] if path_exists(spark, wanted) else []
    if since_hour is not None:
        hours = sorted(int(name.partition("=")[2]) for name in child_folders(spark, path) if name.startswith(f"{HOUR}="))
        # The last folder that begins before may hold the hour as well.
        first = max((hour for hour in hours if hour <= since_hour), default=since_hour)
        folders = [posixpath.join(path, f"{HOUR}={hour}") for hour in hours if hour >= first]
    if not folders:
        return spark.createDataFrame([], T.StructType([*schema.fields, full[BATCH_ID]]))
    writes = spark.read.schema(full).option("basePath", path).parquet(*folders).select(*full.fieldNames())
    # A row per batch. A join by shuffle would bring all rows of a batch to one task.
    last = F.broadcast(writes.groupBy(BATCH_ID).agg(F.max(ATTEMPT).alias(ATTEMPT)))
    return writes.join(last, [BATCH_ID, ATTEMPT], "left_semi").drop(ATTEMPT)


def current_rows(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Last write per key of a batch-partitioned table: later batches win, then greater ``order``."""
    writes = read_batches(spark, path, schema)
    return latest_by_key(writes, keys, [BATCH_ID, *order], columns=schema.fieldNames())
