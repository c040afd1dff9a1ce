"""Encode readings as registry-framed Avro messages, a batch at a time.

The inverse of ``roadwatch.sources.avro``: byte 0, a 4-byte schema id, then one record of the wire schema.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import READING_COLUMNS, TOPIC

# Ship the encoder to Python workers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIRE_COLUMNS = tuple(c for c in READING_COLUMNS if c != "seq")


def _long(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag varints of 64-bit integers: all their bytes, and the number of bytes of each."""
    bits = ((values << 1) ^ (values >> 63)).view(np.uint64)
    rest = bits[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)
    more = np.zeros((len(values), 10), bool)
    more[:, :9] = bits[:, None] >> np.arange(7, 70, 7, dtype=np.uint64) > 0
    used = np.column_stack([np.ones(len(values), bool), more[:, :9]])
    return ((rest & np.uint64(127)) | (more * np.uint64(128))).astype(np.uint8)[used], used.sum(axis=1)


def _parts(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The wire form of one field of all records, as pieces of bytes and their lengths."""
    if pa.types.is_floating(column.type):
        return [(column.to_numpy(zero_copy_only=False).astype("<f8").view(np.uint8), np.full(len(column), 8))]
    if pa.types.is_integer(column.type):
        return [_long(column.to_numpy(zero_copy_only=False).astype(np.int64))]
    text = column.cast(pa.large_binary())
    _, ends, data = text.buffers()
    ends = np.frombuffer(ends, np.int64)[text.offset : text.offset + len(text) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return [_long(np.diff(ends)), (raw, np.diff(ends))]


def encode_records(schema_id: int, *fields: pa.Array) -> pa.Array:
    """Framed messages of records whose ``fields``, in wire order, hold no null."""
    count = len(fields[0])
    if not count:
        return pa.array([], pa.binary())
    frame = np.frombuffer(b"\x00" + schema_id.to_bytes(4, "big"), np.uint8)
    parts = [(np.tile(frame, count), np.full(count, len(frame)))]
    for field in fields:
        parts += _parts(field)
    ends = np.append(0, np.cumsum(sum(sizes for _, sizes in parts)))
    out, at = np.zeros(ends[-1], np.uint8), ends[:-1]
    for raw, sizes in parts:
        starts = np.cumsum(sizes) - sizes
        out[np.arange(len(raw)) + np.repeat(at - starts, sizes)] = raw
        at = at + sizes
    return pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)]).cast(pa.binary())


def complete(readings: DataFrame) -> DataFrame:
    """Readings with all fields that the wire schema requires."""
    return readings.dropna(subset=list(WIRE_COLUMNS))


def to_messages(readings: DataFrame, topic: str = TOPIC, schema_id: int = 1) -> DataFrame:
    """Messages of complete readings: seq, topic, key and value. Text goes out as it is."""

    def encode(*fields: pa.Array) -> pa.Array:
        return encode_records(schema_id, *fields)

    value = F.arrow_udf(encode, "binary")(*WIRE_COLUMNS)
    return readings.select("seq", F.lit(topic).alias("topic"), F.encode("vehicle_id", "UTF-8").alias("key"), value.alias("value"))
