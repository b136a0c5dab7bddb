import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from capturelake.operators.frames import decode_frames
from capturelake.operators.transfers import transfer_audit
from capturelake.sources.cells import CellTable
from capturelake.streaming import jobs as sj
from sql_compare import normalised_rows


def split_log(spark, tables, parts=3):
    """The message table written as ``parts`` files, with every message copy kept together."""
    folder = tempfile.mkdtemp(prefix="log-split-")
    msgs = spark.read.parquet(os.path.join(tables, "capture_messages.parquet"))
    for i in range(parts):
        msgs.where(F.pmod(F.col("offset"), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)
    return folder, msgs


def test_audit_and_counts_over_batches_with_restart(spark, small_tables):
    folder, msgs = split_log(spark, small_tables)
    work = tempfile.mkdtemp(prefix="stream-test-")
    first = sj.stream_table(spark, folder, max_files_per_trigger=1)
    sj.stream_transfer_audit(first, f"{work}/audit", f"{work}/ckpt")
    got = sj.audit_view(spark, f"{work}/audit")
    want = transfer_audit(decode_frames(msgs.where(F.col("topic").startswith("capture-chunks"))))
    cols = list(want.columns)
    assert normalised_rows([r.asDict() for r in got.collect()], cols) == \
        normalised_rows([r.asDict() for r in want.collect()], cols)
    # Restarting from the checkpoint with no new files changes nothing.
    sj.stream_transfer_audit(sj.stream_table(spark, folder, 1), f"{work}/audit", f"{work}/ckpt")
    assert sj.audit_view(spark, f"{work}/audit").count() == want.count()

    counts_dir = tempfile.mkdtemp(prefix="stream-counts-")
    sj.stream_frame_counts(sj.stream_table(spark, folder, 1), f"{counts_dir}/out", f"{counts_dir}/ckpt")
    per_batch = spark.read.parquet(f"{counts_dir}/out")
    assert per_batch.select("batch_id").distinct().count() >= 3
    totals = {r["transfer_key"]: r["n"] for r in per_batch.groupBy("transfer_key").agg(F.sum("n_frames").alias("n")).collect()}
    from capturelake.plans.frame_jobs import frame_counts_job
    assert totals == {r["transfer_key"]: r["n_frames"] for r in frame_counts_job(spark, small_tables).collect()}


def test_message_counts_running_total(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="delivery-split-")
    msgs = spark.read.parquet(os.path.join(small_tables, "delivery_messages.parquet"))
    for i in range(2):
        msgs.where(F.pmod(F.col("offset"), F.lit(2)) == i).coalesce(1).write.mode("append").parquet(folder)
    work = tempfile.mkdtemp(prefix="msg-counts-")
    sj.stream_message_counts(sj.stream_table(spark, folder, 1), f"{work}/rows", f"{work}/ckpt")
    view = sj.message_count_view(spark, f"{work}/rows").orderBy("batch_id").collect()
    totals = [r["running_total"] for r in view]
    assert totals == sorted(totals) and len(set(totals)) == len(totals)
    assert totals[-1] == msgs.dropDuplicates(["topic", "partition", "offset"]).count()


def reassemble(spark, folder, work):
    sj.stream_reassemble_transfers(sj.stream_table(spark, folder, 1), f"{work}/out", f"{work}/ckpt")
    return sj.reassembly_view(spark, f"{work}/out")


def test_reassembly_ends_with_the_files_of_the_batch_job(spark, small_tables):
    from capturelake.plans.frame_jobs import complete_files_from_frames_job

    folder, _ = split_log(spark, small_tables)
    work = tempfile.mkdtemp(prefix="stream-rebuild-")
    first = reassemble(spark, folder, work)
    found = {(r.transfer_key, r.md5, r.n_bytes) for r in first.where("status = 'complete'").collect()}
    want = {(r.transfer_key, r.md5, r.n_bytes) for r in complete_files_from_frames_job(spark, small_tables).collect()}
    assert found == want
    assert first.where("status like 'expired_%' and content is null").count() > 0
    # A restart without new messages emits nothing.
    n = spark.read.parquet(f"{work}/out").count()
    reassemble(spark, folder, work)
    assert spark.read.parquet(f"{work}/out").count() == n


def frame_message(offset, seq, body, minute):
    value = bytes(12) + bytes([10, 0, 0, 1]) + (1770000000).to_bytes(8, "big") + seq.to_bytes(4, "big", signed=True) + body
    return (None, value, "capture-chunks", 0, offset, datetime(2026, 2, 2, 3, minute, tzinfo=timezone.utc), 0)


def other_message(offset, minute):
    """A frame of another transfer, which only moves the clock."""
    key, value, *rest = frame_message(offset, 0, b"x", minute)
    return (key, value[:15] + b"\x02" + value[16:], *rest)


def test_late_chunks_complete_and_replace_files(spark, small_tables):
    schema = spark.read.parquet(os.path.join(small_tables, "capture_messages.parquet")).schema
    folder, work = tempfile.mkdtemp(prefix="late-log-"), tempfile.mkdtemp(prefix="late-rebuild-")
    steps = [
        ([frame_message(0, 0, b"ab", 1), frame_message(1, -1, (2).to_bytes(4, "big"), 1)], None, None),
        ([other_message(2, 59)], None, None),
        ([frame_message(3, 1, b"cd", 0)], "complete", b"abcd"),      # late by an hour
        ([frame_message(0, 0, b"ab", 1)], "complete", b"abcd"),      # read again
        ([frame_message(4, 1, b"CD", 5)], "complete", b"abCD"),      # replaced
        ([frame_message(5, 2, b"ef", 6)], "surplus", None),          # one too many
    ]
    for k, (rows, status, content) in enumerate(steps):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        sj.stream_reassemble_transfers(sj.stream_table(spark, folder, 1), f"{work}/out", f"{work}/ckpt", timeout_seconds=1800)
        found = {r.transfer_key: r for r in sj.reassembly_view(spark, f"{work}/out").collect()}.get("1770000000|10.0.0.1")
        if k == 1:
            assert found.status == "expired_short" and found.content is None
        else:
            assert (found and (found.status, found.content)) == (status and (status, content)), k
    assert spark.read.parquet(f"{work}/out").where("transfer_key = '1770000000|10.0.0.1'").count() == 4


def test_live_alerts_equal_those_of_the_batch_job(spark, small_tables):
    from capturelake.plans.capture_jobs import frames_to_alerts_job

    folder, _ = split_log(spark, small_tables, 2)
    work = tempfile.mkdtemp(prefix="live-alerts-")
    rules = spark.read.parquet(os.path.join(small_tables, "signature_rules.parquet"))
    query = sj.live_capture_alerts(sj.stream_table(spark, folder, 1), rules, f"{work}/out", f"{work}/ckpt", seconds=1)
    query.processAllAvailable()
    query.stop()
    found, want = sj.live_alert_view(spark, f"{work}/out"), frames_to_alerts_job(spark, small_tables)
    assert found.columns == want.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect())) != []


def test_ingests_keep_the_cells_of_other_writers(spark, small_tables):
    schema = spark.read.parquet(os.path.join(small_tables, "capture_messages.parquet")).schema
    work = tempfile.mkdtemp(prefix="writers-")
    table = CellTable(spark, f"{work}/cells")
    table.create_if_absent()
    table.append(spark.createDataFrame([("k", "f", "q", datetime(2026, 1, 1), b"v")], "row_key string, family string, qualifier string, cell_ts timestamp, value binary"))
    for k in range(2):  # a new checkpoint each time
        folder = tempfile.mkdtemp(prefix="writer-log-")
        spark.createDataFrame([frame_message(k, k, b"x", k)], schema).write.mode("append").parquet(folder)
        sj.stream_ingest_cells(sj.stream_table(spark, folder), f"{work}/cells", f"{work}/bad-{k}", f"{work}/ckpt-{k}")
    assert sorted(r.qualifier for r in table.read_view().collect()) == ["0", "1", "q"]


def test_ingest_and_windows_over_batches_match_sql(spark, small_tables):
    from capturelake.plans.frame_jobs import STREAM_INGEST_CELLS_SQL, STREAM_SENDER_VOLUME_WINDOWS_SQL
    from sql_compare import compare, duckdb_connection

    folder, _ = split_log(spark, small_tables)
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    for _ in range(2):
        table = sj.stream_ingest_cells(sj.stream_table(spark, folder, 1), f"{work}/cells", f"{work}/quarantine",
                                       f"{work}/ckpt")
    view = table.read_view(order=("cell_ts", "partition", "offset", "batch")).select(
        "row_key", "family", "qualifier", "value")
    con = duckdb_connection(small_tables)
    ok, msg = compare(view, con, STREAM_INGEST_CELLS_SQL)
    assert ok, msg
    assert spark.read.parquet(f"{work}/quarantine").count() > 0

    windows = tempfile.mkdtemp(prefix="stream-windows-")
    sj.stream_sender_volume_windows(sj.stream_table(spark, folder, 1), f"{windows}/rows", f"{windows}/ckpt")
    ok, msg = compare(sj.window_view(spark, f"{windows}/rows"), con, STREAM_SENDER_VOLUME_WINDOWS_SQL)
    assert ok, msg


def test_merge_runs_matches_sets():
    import random

    rnd = random.Random(9)
    runs, seen = [], set()
    for _ in range(50):
        batch = [rnd.randint(-5, 60) for _ in range(rnd.randint(0, 8))]
        runs = sj.merge_runs(runs, batch)
        seen.update(batch)
        expanded = [v for lo, hi in runs for v in range(lo, hi + 1)]
        assert expanded == sorted(seen)
        assert all(b[0] > a[1] + 1 for a, b in zip(runs, runs[1:]))


def test_frame_decode_on_a_stream_keeps_bounded_state(spark, small_tables):
    from capturelake.operators.frames import frame_decode

    folder, msgs = split_log(spark, small_tables)
    stream = frame_decode(sj.stream_table(spark, folder, 1))
    assert stream.isStreaming
    plan = stream._jdf.queryExecution().logical().toString()
    assert "DeduplicateWithinWatermark" in plan and "EventTimeWatermark" in plan
    work = tempfile.mkdtemp(prefix="stream-decode-")
    rows = []
    q = (stream.writeStream.foreachBatch(lambda df, _: rows.append(df.count()))
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    chunk_topics = msgs.where(F.col("topic").isin("capture-chunks", "capture-chunks-replay"))
    want = chunk_topics.dropDuplicates(["topic", "partition", "offset"]).count()
    assert sum(rows) == want


def test_late_messages_count_like_all_others(spark):
    from helpers import chunk, messages, trailer

    log = messages(spark, [chunk(0, b"a"), trailer(2)])
    late = messages(spark, [chunk(1, b"b"), chunk(1, b"b")], start=2).withColumn(
        "timestamp", F.col("timestamp") - F.expr("interval 40 days"))
    folder = tempfile.mkdtemp(prefix="late-log-")
    work = tempfile.mkdtemp(prefix="late-out-")
    for part in (log, late, log):
        part.coalesce(1).write.mode("append").parquet(folder)
        read = lambda: sj.stream_table(spark, folder, 1)
        sj.stream_frame_counts(read(), f"{work}/counts", f"{work}/c1")
        sj.stream_message_counts(read(), f"{work}/messages", f"{work}/c2")
        sj.stream_transfer_audit(read(), f"{work}/audit", f"{work}/c3")
        table = sj.stream_ingest_cells(read(), f"{work}/cells", f"{work}/bad", f"{work}/c4")
    assert spark.read.parquet(f"{work}/counts").agg(F.sum("n_frames")).first()[0] == 4
    assert [r["running_total"] for r in sj.message_count_view(spark, f"{work}/messages").orderBy("batch_id").collect()] == [2, 4]
    assert [r["status"] for r in sj.audit_view(spark, f"{work}/audit").collect()] == ["complete"]
    assert table.read_view().count() == 3


def test_interval_run_reads_the_whole_log(spark, small_tables):
    timed, drained = (sj.stream_frame_counts_job(spark, small_tables, seconds) for seconds in (1, None))
    total = lambda rows: rows.agg(F.sum("n_frames")).first()[0]
    assert total(timed) == total(drained) > 0
