import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from capturelake.operators.frames import decode_frames, frame_counts
from capturelake.operators.transfers import (missing_chunk_ranges, ordered_chunks, reassemble_transfers,
                                             transfer_audit)
from helpers import chunk, messages, trailer

# Transfers written as arrival-ordered frames: ("c", seq, payload) or ("t", count).
CASES = [
    ([("c", 0, b"a"), ("c", 1, b"b"), ("c", 2, b"c"), ("t", 3)], 4, "complete", b"abc", b"abc"),
    ([("t", 3), ("c", 2, b"c"), ("c", 0, b"a"), ("c", 1, b"b")], 4, "complete", b"abc", b"abc"),
    ([("c", 0, b"a"), ("c", 1, b"b"), ("c", 1, b"X"), ("c", 2, b"c"), ("t", 3)], 5, "complete", b"aXc", b"aXc"),
    ([("c", 0, b"a"), ("c", 1, b"b"), ("c", 2, b"c")], 3, "no_trailer", None, None),
    ([("c", 0, b"a"), ("c", 2, b"c"), ("t", 3)], 3, "short", None, None),
    ([("c", 0, b"a"), ("c", 1, b"b"), ("c", 2, b"c"), ("t", 2)], 4, "surplus", None, None),
    ([("c", 0, b"a"), ("c", 1, b"b"), ("c", 3, b"d"), ("t", 3)], 4, "gapped", None, b"ab"),
    ([("t", 0)], 1, "complete", b"", b""),
]


def build(spark, cases):
    values = []
    for i, (frames, *_rest) in enumerate(cases):
        ts = 1452596778 + i
        for f in frames:
            values.append(chunk(f[1], f[2], capture_ts=ts) if f[0] == "c" else trailer(f[1], capture_ts=ts))
    return decode_frames(messages(spark, values))


def by_ts(rows, field):
    return {int(r["transfer_key"].split("|")[0]) - 1452596778: r[field] for r in rows}


def test_transfer_table(spark):
    frames = build(spark, CASES)
    counts = by_ts(frame_counts(frames).collect(), "n_frames")
    status = by_ts(transfer_audit(frames).collect(), "status")
    strict = by_ts(reassemble_transfers(frames).collect(), "content")
    loose = by_ts(reassemble_transfers(frames, strict=False).collect(), "content")
    for i, (_, n, st_, want_strict, want_loose) in enumerate(CASES):
        assert counts[i] == n
        assert status[i] == st_
        assert (bytes(strict[i]) if i in strict else None) == want_strict
        assert (bytes(loose[i]) if i in loose else None) == want_loose


def test_numeric_order_and_names(spark):
    parts = [bytes([65 + i]) for i in range(12)]
    values = [chunk(i, parts[i]) for i in reversed(range(12))] + [trailer(12)]
    rows = reassemble_transfers(decode_frames(messages(spark, values))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert bytes(r["content"]) == b"".join(parts)
    assert r["n_chunks"] == 12 and r["n_bytes"] == 12
    assert r["md5"] == hashlib.md5(b"".join(parts)).hexdigest()
    assert r["file_name"] == "1452596778_192_0_2_1.pcap"


def test_chunk_65535_is_an_ordinary_chunk(spark):
    values = [chunk(65535, b"z"), chunk(0, b"a"), trailer(2)]
    audit = transfer_audit(decode_frames(messages(spark, values))).collect()[0]
    assert audit["status"] == "gapped" and audit["max_seq"] == 65535


def test_ordered_chunks_keep_first_arrival(spark):
    values = [chunk(2, b"late"), trailer(3), chunk(0, b"first"), chunk(-7, b"below zero"), chunk(0, b"again")]
    rows = sorted(ordered_chunks(decode_frames(messages(spark, values))).collect(), key=lambda r: r["position"])
    assert [r["seq"] for r in rows] == [-7, -1, 0, 2]
    assert bytes(rows[2]["payload"]) == b"first"


def test_missing_chunk_ranges(spark):
    values = [chunk(1, b"b"), chunk(4, b"e"), chunk(9, b"x"), trailer(8)]
    rows = sorted((r["first_missing"], r["last_missing"], r["n_missing"])
                  for r in missing_chunk_ranges(decode_frames(messages(spark, values))).collect())
    assert rows == [(0, 0, 1), (2, 3, 2), (5, 7, 3)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=5), min_size=1, max_size=6), st.randoms(use_true_random=False),
       st.integers(min_value=0, max_value=5))
def test_any_order_or_duplication_rebuilds_same_bytes(spark, parts, rnd, drop):
    frames = [chunk(i, p) for i, p in enumerate(parts)] + [trailer(len(parts))]
    frames += [chunk(i, p) for i, p in enumerate(parts) if rnd.random() < 0.3]
    rnd.shuffle(frames)
    full = reassemble_transfers(decode_frames(messages(spark, frames))).collect()
    assert [bytes(r["content"]) for r in full] == [b"".join(parts)]
    if len(parts) > 1:
        k = drop % len(parts)
        cut = [f for f in frames if not (f[24:28] == k.to_bytes(4, "big"))]
        status = transfer_audit(decode_frames(messages(spark, cut))).collect()[0]["status"]
        assert status != "complete"


def test_ipv6_file_names_and_unpadded_digest(spark):
    from pyspark.sql import functions as F

    from capturelake.functions.binary import md5_hex
    from helpers import V6

    rows = reassemble_transfers(decode_frames(messages(spark, [chunk(0, b"a", address=V6), trailer(1, address=V6)])))
    r = rows.collect()[0]
    assert r["file_name"] == "1452596778_2001_db8_0_0_0_0_0_1.pcap"
    assert r["md5"] == "0cc175b9c0f1b6a831c399e269772661"
    df = spark.createDataFrame([(bytearray(b"a"),)], "b binary")
    assert df.select(md5_hex(F.col("b"), padded=False)).first()[0] == "cc175b9c0f1b6a831c399e269772661"


def test_streamed_digests_equal_concatenated(spark, data_root):
    from capturelake.operators.transfers import complete_files, reassemble_transfers
    from capturelake.plans import frame_jobs

    frames = frame_jobs.frames(spark, f"{data_root}/sf0.01")
    streamed = complete_files(frames)
    whole = sorted(tuple(r) for r in reassemble_transfers(frames).select(*streamed.columns).collect())
    assert whole == sorted(tuple(r) for r in streamed.collect()) and len(whole) > 0


def test_files_appear_only_once_all_are_written(spark, tmp_path):
    import hashlib

    import pytest
    from pyspark.sql import functions as F

    from capturelake.sources.captures import export_chunk_rows

    out = tmp_path / "out"
    rows = spark.createDataFrame([("a", "a.pcap", 10, b"3"), ("a", "a.pcap", 2, b"2"), ("a", "a.pcap", -1, None), ("b", "b.pcap", -1, None)],
                                 "transfer_key string, file_name string, seq int, part binary").repartition(4, "transfer_key")
    manifest = sorted(tuple(r) for r in export_chunk_rows(rows, str(out)).collect())
    assert manifest == [("a.pcap", 2, hashlib.md5(b"23").hexdigest(), "a", 2), ("b.pcap", 0, hashlib.md5().hexdigest(), "b", 0)]
    assert {p.name: p.read_bytes() for p in out.iterdir()} == {"a.pcap": b"23", "b.pcap": b""}
    # One of the rows cannot be computed, so neither the new file nor the changed one may show.
    broken = rows.unionByName(rows.where("seq = 2").withColumn("transfer_key", F.lit("c")).withColumn("file_name", F.lit("c.pcap")))
    broken = broken.withColumn("part", F.when(F.col("transfer_key") == "b", F.raise_error(F.lit("lost")).cast("binary")).otherwise(b"new"))
    with pytest.raises(Exception, match="lost"):
        export_chunk_rows(broken, str(out))
    assert {p.name: p.read_bytes() for p in out.iterdir()} == {"a.pcap": b"23", "b.pcap": b""}
