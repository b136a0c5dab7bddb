"""Frame decoding in Spark against a direct Python reading of the same random bytes."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from capturelake.operators.frames import decode_frames
from helpers import messages


def python_decode(v):
    if v is None or len(v) < 24:
        return dict(sender=None, capture_ts=None, seq=None, payload=None, declared_chunks=None, error="no_key")
    sender = (".".join(str(b) for b in v[12:16]) if v[0] == 0
              else ":".join(format(int.from_bytes(v[i:i + 2], "big"), "x") for i in range(0, 16, 2)))
    ts = struct.unpack(">q", v[16:24])[0]
    if len(v) < 28:
        return dict(sender=sender, capture_ts=ts, seq=None, payload=None, declared_chunks=None, error="no_seq")
    seq = struct.unpack(">i", v[24:28])[0]
    if seq == -1:
        if len(v) < 32:
            return dict(sender=sender, capture_ts=ts, seq=seq, payload=None, declared_chunks=None,
                        error="short_trailer")
        return dict(sender=sender, capture_ts=ts, seq=seq, payload=None,
                    declared_chunks=struct.unpack(">i", v[28:32])[0], error=None)
    return dict(sender=sender, capture_ts=ts, seq=seq, payload=bytes(v[28:]), declared_chunks=None, error=None)


values = st.one_of(
    st.none(),
    st.binary(max_size=40),
    st.builds(lambda a, b, tail: a + b"\xff\xff\xff\xff" + tail,
              st.binary(min_size=16, max_size=16), st.binary(min_size=8, max_size=8), st.binary(max_size=8)),
    st.builds(lambda head, tail: b"\x00" + head + tail, st.binary(min_size=27, max_size=27), st.binary(max_size=6)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(values, min_size=1, max_size=40))
def test_decoder_matches_python(spark, batch):
    rows = {r["offset"]: r for r in decode_frames(messages(spark, batch)).collect()}
    for i, v in enumerate(batch):
        want = python_decode(v)
        got = rows[i]
        for k, w in want.items():
            g = got[k]
            assert (bytes(g) if isinstance(g, (bytes, bytearray)) else g) == w, (v, k)
        key = None if want["sender"] is None else f"{want['capture_ts']}|{want['sender']}"
        assert got["transfer_key"] == key
