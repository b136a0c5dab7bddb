"""Builders of small literal inputs shared by the tests."""

import datetime as dt
import struct

from capturelake.sources.messages import MESSAGE_SCHEMA

CAPTURE_TS = 1452596778  # 0x5694DE2A
V4 = bytes.fromhex("000000000000000000000000C0000201")
V6 = bytes.fromhex("20010DB8000000000000000000000001")


def frame(address: bytes, seq: int, tail: bytes = b"", capture_ts: int = CAPTURE_TS) -> bytes:
    return address + struct.pack(">q", capture_ts) + struct.pack(">i", seq) + tail


def chunk(seq: int, payload: bytes, address: bytes = V4, capture_ts: int = CAPTURE_TS) -> bytes:
    return frame(address, seq, payload, capture_ts)


def trailer(count: int, address: bytes = V4, capture_ts: int = CAPTURE_TS) -> bytes:
    return frame(address, -1, struct.pack(">i", count), capture_ts)


def messages(spark, values, topic="capture-chunks", partition=0, start=0):
    """Message rows for ``values`` at consecutive offsets and increasing times."""
    base = dt.datetime(2026, 2, 2, 0, 0, 0)
    rows = [(None, v, topic, partition, start + i, base + dt.timedelta(seconds=start + i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
