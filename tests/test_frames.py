from capturelake.operators.frames import decode_frames, frame_cells, frame_counts, frame_decode, malformed_frames
from helpers import CAPTURE_TS, V4, V6, chunk, frame, messages, trailer


def decoded(spark, values):
    return {r["offset"]: r for r in decode_frames(messages(spark, values)).collect()}


def test_fixture_frames_decode(spark):
    loopback = bytes(15) + b"\x01"
    values = [
        chunk(0, b"abc"),
        trailer(1),
        frame(V6, 0),
        frame(loopback, 0, b"\xff\x00"),
        V4 + struct_ts(),
        frame(V4, -1, b"\x00\x01"),
        None,
        b"\x00" * 10,
    ]
    rows = decoded(spark, values)
    assert rows[0]["sender"] == "192.0.2.1" and rows[0]["seq"] == 0 and rows[0]["payload"] == bytearray(b"abc")
    assert rows[0]["transfer_key"] == f"{CAPTURE_TS}|192.0.2.1" and rows[0]["error"] is None
    assert rows[1]["seq"] == -1 and rows[1]["declared_chunks"] == 1 and rows[1]["payload"] is None
    assert rows[2]["sender"] == "2001:db8:0:0:0:0:0:1" and rows[2]["payload"] == bytearray()
    assert rows[3]["sender"] == "0.0.0.1" and rows[3]["payload"] == bytearray(b"\xff\x00")
    assert rows[4]["error"] == "no_seq" and rows[4]["transfer_key"] is not None and rows[4]["seq"] is None
    assert rows[5]["error"] == "short_trailer" and rows[5]["declared_chunks"] is None
    assert rows[6]["error"] == "no_key" and rows[6]["transfer_key"] is None
    assert rows[7]["error"] == "no_key"


def struct_ts():
    import struct
    return struct.pack(">q", CAPTURE_TS)


def test_negative_and_extreme_integers(spark):
    values = [chunk(-5, b"x", capture_ts=-2), trailer(-3, capture_ts=(1 << 63) - 1)]
    rows = decoded(spark, values)
    assert rows[0]["seq"] == -5 and rows[0]["capture_ts"] == -2
    assert rows[1]["declared_chunks"] == -3 and rows[1]["capture_ts"] == (1 << 63) - 1


def test_repeated_rows_count_once_and_cells(spark):
    msgs = messages(spark, [chunk(0, b"a"), trailer(1)])
    doubled = msgs.unionByName(msgs)
    frames = frame_decode(doubled)
    assert frames.count() == 2
    counts = frame_counts(decode_frames(doubled)).collect()
    assert [(r["transfer_key"], r["n_frames"]) for r in counts] == [(f"{CAPTURE_TS}|192.0.2.1", 2)]
    cells = {r["qualifier"]: r["value"] for r in frame_cells(frames).collect()}
    assert cells == {"0": bytearray(b"a"), "-1": bytearray(b"1")}
    older = {r["qualifier"] for r in frame_cells(frames, trailer_qualifier="65535").collect()}
    assert older == {"0", "65535"}


def test_quarantine_keeps_only_malformed(spark):
    msgs = messages(spark, [chunk(0, b"a"), None, b"\x01" * 25, frame(V4, -1, b"\x00")])
    rows = sorted((r["offset"], r["reason"], r["value_length"]) for r in malformed_frames(msgs).collect())
    assert rows == [(1, "no_key", None), (2, "no_seq", 25), (3, "short_trailer", 29)]
