"""Decode registry-framed Avro messages into readings.

A message value is one zero byte, a 4-byte big-endian schema id, and one
binary-encoded Avro record of the wire schema (``roadwatch.schema.WIRE_FIELDS``):
five strings, a long and two doubles. The frame checks (null value, magic
byte, header length) are Spark expressions; only the record body goes to an
Arrow UDF, which reads each of the eight fields of this one fixed schema
for a whole batch of records at once. Decoding is stateless, so it runs the same on a table and a stream.

When the cluster has the ``spark-avro`` package, ``from_avro`` over
``substring(value, 6)`` does the same job on the JVM; the UDF keeps the
application free of that dependency.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.operators.tables import one_per_key
from roadwatch.schema import READING_COLUMNS

HEADER_BYTES = 5

# Ship this module's decoder to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECODED = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("fuel_level", T.DoubleType()),
    ]
)

_TYPES = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.DoubleType(): pa.float64()}


class _Records:
    """Reads the same field of many records at a time; ``ok`` marks those that are well-formed so far."""

    def __init__(self, bodies: pa.Array):
        given = bodies.is_valid()
        bodies = bodies.cast(pa.large_binary()).fill_null(b"")
        _, ends, data = bodies.buffers()
        offsets = np.frombuffer(ends, np.int64)[bodies.offset : bodies.offset + len(bodies) + 1] if len(bodies) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        # Spare bytes, so that a record which has dropped out can be read as if it lay at the start.
        self.raw = np.append(raw, np.zeros(8, np.uint8))
        self.at, self.end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        self.ok = given.to_numpy(zero_copy_only=False).astype(bool)

    def long(self) -> np.ndarray:
        """Zig-zag varints of at most 10 bytes and 64 bits."""
        bits, unread = np.zeros(len(self.ok), np.uint64), self.ok.copy()
        for shift in range(0, 70, 7):
            self.ok &= ~unread | (self.at < self.end)
            unread &= self.ok
            byte = np.where(unread, self.raw[np.where(unread, self.at, 0)], 0).astype(np.uint64)
            if shift == 63:
                self.ok &= byte <= 1
            bits |= (byte & np.uint64(127)) << np.uint64(shift)
            self.at = self.at + unread
            unread &= byte > 127
            if not unread.any():
                break
        return (bits >> np.uint64(1)).view(np.int64) ^ -(bits & np.uint64(1)).view(np.int64)

    def double(self) -> np.ndarray:
        self.ok &= self.at + 8 <= self.end
        start = np.where(self.ok, self.at, 0)
        self.at = self.at + 8
        return self.raw[start[:, None] + np.arange(8)].view("<f8")[:, 0]

    def string(self) -> pa.Array:
        size = self.long()
        self.ok &= (size >= 0) & (size <= self.end - self.at)
        size = np.where(self.ok, size, 0)
        ends = np.append(0, np.cumsum(size))
        data = self.raw[np.arange(ends[-1]) + np.repeat(self.at - ends[:-1], size)]
        self.at = self.at + size
        buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
        values = pa.Array.from_buffers(pa.large_binary(), len(size), buffers)
        try:
            return values.cast(pa.string())
        except pa.ArrowInvalid:
            return self._readable(values)

    def _readable(self, values: pa.Array) -> pa.Array:
        """The values that are UTF-8, found by halves; the records of others drop out."""
        keep, parts = np.ones(len(values), bool), [(0, len(values))]
        while parts:
            a, b = parts.pop()
            try:
                values[a:b].cast(pa.string())
            except pa.ArrowInvalid:
                keep[a] = b - a > 1
                parts += [(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > 1 else []
        self.ok &= keep
        return pc.if_else(pa.array(keep), values, pa.scalar(b"", pa.large_binary())).cast(pa.string())


def decode_records(bodies: pa.Array) -> pa.Array:
    """One wire record from each body; ``ok`` is false, and the rest null, where a body is not exactly one record."""
    records = _Records(bodies)
    read = {T.StringType(): records.string, T.LongType(): records.long, T.DoubleType(): records.double}
    fields = [read[f.dataType]() for f in _DECODED.fields[1:]]
    ok = pa.array(records.ok & (records.at == records.end))
    columns = [pc.if_else(ok, pa.array(x), pa.scalar(None, _TYPES[f.dataType])) for x, f in zip(fields, _DECODED.fields[1:])]
    return pa.StructArray.from_arrays([ok, *columns], _DECODED.fieldNames())


# Marked non-deterministic only so that Catalyst keeps the decoded struct in
# one projection: a filter on it is then not pushed below with a second copy
# of the UDF, and each message is decoded once.
_decode_bodies = F.arrow_udf(decode_records, _DECODED).asNondeterministic()


def frame_problem(value: Column) -> Column:
    """Why a value cannot be a framed record, checked on the JVM: null, bad magic byte, short header."""
    first = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when((F.length(value) == 0) | (first != F.unhex(F.lit("00"))), F.lit("bad_magic"))
        .when(F.length(value) < HEADER_BYTES, F.lit("malformed"))
    )


def record_body(value: Column) -> Column:
    """The bytes after the frame header, or null when the frame itself is bad."""
    return F.when(
        frame_problem(value).isNull(), F.call_function("substring", value, F.lit(HEADER_BYTES + 1))
    )


def decoded_record(value: Column) -> Column:
    """The decoded record of a framed value as a struct; ``ok`` is false when it does not decode."""
    return _decode_bodies(record_body(value))


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the value decodes) and the decoded struct ``_rec``."""
    x = messages.withColumn("_problem", frame_problem(F.col("value")))
    x = x.withColumn("_rec", F.when(F.col("_problem").isNull(), decoded_record(F.col("value"))))
    reason = F.coalesce(F.col("_problem"), F.when(~F.col("_rec.ok"), F.lit("malformed")))
    return x.withColumn("reason", reason).drop("_problem")


def _reading_columns(prefix: str = "_rec") -> list[Column]:
    return [F.col(f"{prefix}.{c}").alias(c) for c in READING_COLUMNS if c != "seq"]


def decode_readings(messages: DataFrame) -> DataFrame:
    """One reading per message row that decodes, ``seq`` being the offset; repeats are kept."""
    x = with_decoded(messages).filter(F.col("reason").isNull())
    return x.select(F.col("offset").alias("seq"), *_reading_columns())


def decoded_log(messages: DataFrame) -> DataFrame:
    """Every delivered message decoded, each once: its position and reading, or the reason and bytes of one that does not decode."""
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return with_decoded(messages).select("topic", "partition", "offset", "timestamp", "reason", value, *_reading_columns())


def log_readings(log: DataFrame) -> DataFrame:
    """Readings of a decoded message log, keyed by message position; copies of a message stay."""
    return log.filter(F.col("reason").isNull()).select("topic", "partition", "offset", *[c for c in READING_COLUMNS if c != "seq"])


def log_quarantine(log: DataFrame) -> DataFrame:
    """Positions of a decoded message log that hold no reading, once each, with reason and bytes."""
    return distinct_positions(log.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value"))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One message per (topic, partition, offset); redelivered copies are identical rows."""
    return one_per_key(messages, ["topic", "partition", "offset"])


def quarantine(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Message positions that do not decode: topic, partition, offset, reason, value."""
    x = with_decoded(messages).filter(F.col("reason").isNotNull())
    x = x.select("topic", "partition", "offset", "reason", "value")
    return distinct_positions(x) if dedup else x


def landed_readings(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Decoded readings keyed by message position: one row per (topic, partition, offset) that decodes."""
    m = distinct_positions(messages) if dedup else messages
    x = with_decoded(m).filter(F.col("reason").isNull())
    return x.select("topic", "partition", "offset", *_reading_columns())
