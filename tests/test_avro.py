"""Framed-message decoding: the worked frame, round trips, broken frames, and the message table."""

import math
import struct

import pyarrow as pa
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from roadwatch.schema import MESSAGES
from roadwatch.sources.avro import (
    decode_readings,
    decode_records,
    landed_readings,
    quarantine,
)
from roadwatch.sources.tables import read_messages

FRAME = bytes.fromhex(
    "00" "00000001" "0241" "06427573" "0e526f7574652d31" "142d39362e353934323135"
    "1033342e3036343534" "80d08fa59863" "0000000000004940" "0000000000003440"
)
RECORD = (True, "A", "Bus", "Route-1", "-96.594215", "34.06454", 1704067200000, 50.0, 20.0)


def encode_record(fields: tuple, schema_id: int = 1) -> bytes:
    """Frame one wire record: zero byte, big-endian schema id, binary Avro body.

    The inverse of ``decode_records``, field by field.
    """

    def long_bytes(v: int) -> bytes:
        n = (v << 1) ^ (v >> 63)
        n &= (1 << 64) - 1
        out = bytearray()
        while True:
            b = n & 0x7F
            n >>= 7
            if n:
                out.append(b | 0x80)
            else:
                out.append(b)
                return bytes(out)

    body = bytearray(b"\x00" + schema_id.to_bytes(4, "big"))
    for s in fields[:5]:
        raw = s.encode("utf-8")
        body += long_bytes(len(raw)) + raw
    body += long_bytes(int(fields[5]))
    body += struct.pack("<dd", float(fields[6]), float(fields[7]))
    return bytes(body)


def decode(*bodies):
    return [tuple(r.values()) for r in decode_records(pa.array(bodies, pa.binary())).to_pylist()]


def test_worked_frame():
    assert decode(FRAME[5:]) == [RECORD]
    assert encode_record(RECORD[1:]) == FRAME


@pytest.mark.parametrize(
    "rec",
    [
        RECORD[1:],
        ("VEH-Éx" + "j" * 300, "Car", "Route-9", "", "NaN", -5, -1.0, 255.0),
        ("v", "", "", "1e3", " 2 ", 2**62, float("inf"), 0.0),
    ],
)
def test_round_trip(rec):
    assert decode(encode_record(rec)[5:]) == [(True, *rec)]


def test_values_are_exact_beside_malformed_records():
    # Made-up records: a long that no double holds, a speed that is no number, and broken bodies.
    exact = ("v", "é", "", "", "", 2**53 + 1, math.nan, 1.0)
    body = encode_record(exact)[5:]
    long_end = b"\x00" * 5 + b"\xff" * 9
    got = decode(
        body, None, b"", body[:-1], body + b"\x00", body.replace("é".encode(), b"\xc3\xc3"), b"\x01" + body,
        long_end + b"\x01" + bytes(16), long_end + b"\x02" + bytes(16), body,
    )
    for i in (0, 9):
        assert got[i][:7] == (True, *exact[:6]) and math.isnan(got[i][7]) and got[i][8] == 1.0
    assert got[7][:7] == (True, "", "", "", "", "", -(2**63))
    assert [g for i, g in enumerate(got) if i not in (0, 7, 9)] == [(False, *[None] * 8)] * 7
    assert decode() == []


def _messages(spark, values):
    rows = [(None, v, "traffic-data-input", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES).withColumn("timestamp", F.current_timestamp())


def test_broken_frames_are_quarantined_with_a_reason(spark):
    # Made-up broken frames: wrong magic byte, JSON text, truncated body, trailing bytes.
    values = [
        FRAME,
        b"\x01" + FRAME[1:],
        b'{"vehicleId": "A"}',
        FRAME[:-3],
        FRAME + b"\x00",
        None,
        b"",
        b"\x00\x00",
    ]
    df = _messages(spark, values)
    reasons = {r.offset: r.reason for r in quarantine(df).collect()}
    assert reasons == {
        1: "bad_magic", 2: "bad_magic", 3: "malformed", 4: "malformed",
        5: "null_value", 6: "bad_magic", 7: "malformed",
    }
    good = decode_readings(df).collect()
    assert [(r.seq, r.vehicle_id, r.ts_ms) for r in good] == [(0, "A", 1704067200000)]


def test_message_table_positions_split_into_landed_and_quarantined(spark):
    msgs = read_messages(spark, tables_dir("sf0.001"))
    positions = msgs.select("topic", "partition", "offset").distinct().count()
    landed = landed_readings(msgs)
    bad = quarantine(msgs)
    assert landed.count() + bad.count() == positions
    assert landed.select("topic", "partition", "offset").distinct().count() == landed.count()
    keys = ["topic", "partition", "offset"]
    assert landed.join(bad, keys).count() == 0
    assert decode_readings(msgs).count() >= landed.count()
