from capturelake.operators.frames import decode_frames
from capturelake.operators.packets import packet_headers, packet_scan
from capturelake.operators.transfers import late_frames_after_completion
from helpers import chunk, messages, trailer


def test_late_frames_after_completion(spark):
    values = [chunk(0, b"a"), chunk(1, b"b"), trailer(2),
              chunk(1, b"b"), chunk(0, b"A"), chunk(5, b"x"), trailer(2), trailer(3),
              chunk(0, b"q", capture_ts=7), trailer(3, capture_ts=7)]
    rows = sorted((r["offset"], r["seq"], r["changes_content"])
                  for r in late_frames_after_completion(decode_frames(messages(spark, values))).collect())
    assert rows == [(3, 1, False), (4, 0, True), (5, 5, True), (6, -1, False), (7, -1, True)]


def test_late_frames_across_hour_blocks(spark):
    import datetime as dt

    from capturelake.sources.messages import MESSAGE_SCHEMA

    base = dt.datetime(2026, 2, 2)
    values = [chunk(0, b"a"), chunk(1, b"b"), trailer(2), chunk(1, b"B"), trailer(2)]
    hours = [0, 2, 5, 9, 9]
    rows = [(None, v, "capture-chunks", 0, i, base + dt.timedelta(hours=h), 0)
            for i, (v, h) in enumerate(zip(values, hours))]
    frames = decode_frames(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    got = sorted((r["offset"], r["changes_content"]) for r in late_frames_after_completion(frames).collect())
    assert got == [(3, True), (4, False)]
