"""Stream sources: the message log, reading streams, and ordered replay of landed history.

In production the messages come from a Kafka topic. Offline, and for
backfills through the live code path, a landed table can be replayed as a
file stream: it is cut into time slices written one after another, and the
file source takes one slice per trigger in the order they were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.schema import MESSAGES, READINGS, TOPIC

#: Messages one trigger takes from the log unless the caller says otherwise.
MAX_OFFSETS_PER_TRIGGER = 10_000_000


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "kafka",
    topic: str = TOPIC,
    **options: str,
) -> DataFrame:
    """Stream of raw messages from the earliest offset.

    ``fmt="kafka"`` subscribes to ``topic`` on the brokers named by ``source``
    (needs the Kafka connector on the cluster); ``fmt="parquet"`` reads a
    folder of message files with the message-log columns. A trigger takes at most
    ``maxOffsetsPerTrigger`` messages, so that a first start works through the backlog in steps.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
            .option("maxOffsetsPerTrigger", str(MAX_OFFSETS_PER_TRIGGER))
        )
        df = reader.options(**options).load()
        return df.select(*MESSAGES.fieldNames())
    return spark.readStream.schema(MESSAGES).options(**options).format(fmt).load(source)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = READINGS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of the parquet files landing in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(path)


#: Partition column of staged slices.
SLICE = "_replay_slice"


def slice_bounds(df: DataFrame, order: Column, slices: int) -> list[float]:
    """Values of ``order`` that cut ``df`` into ``slices`` parts of about equal size."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    keyed = df.select(order.cast("double").alias("_order"))
    return sorted(set(keyed.approxQuantile("_order", probs, 0.001)))


def stage_slices(df: DataFrame, path: str, order: Column, bounds: list[float]) -> None:
    """Write ``df`` once, partitioned by the slice (cut at ``bounds`` of ``order``) that each row belongs to."""
    key = order.cast("double")
    number = F.lit(0)
    for bound in bounds:
        number = number + F.coalesce(key >= bound, F.lit(False)).cast("int")
    df.withColumn(SLICE, number).write.partitionBy(SLICE).parquet(path)


def land_slice(spark: SparkSession, staged: str, number: int, schema: T.StructType, folder: str) -> None:
    """Append one staged slice to the folder that a stream reads."""
    kept = T.StructType([*schema.fields, T.StructField(SLICE, T.IntegerType())])
    rows = spark.read.schema(kept).parquet(staged).filter(F.col(SLICE) == number).drop(SLICE)
    rows.write.mode("append").parquet(folder)
