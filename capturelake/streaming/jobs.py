"""Structured Streaming jobs over the message log and over landing capture files.

Every sink here is a Parquet table partitioned by ``batch_id``; each
micro-batch overwrites only its own partition, so a batch replayed after a
failure (or after a restart from the checkpoint) replaces its earlier output
instead of doubling it.  No message is dropped for being late: the ingest and the audit give the
same result however often a message is read, and the counting streams remember the
offsets they have read as runs.  Only event-time windows have a lateness.

Stateful views that Spark's streaming aggregations cannot chain (the transfer
audit needs distinct sequence numbers per transfer) keep their state as a
batch-partitioned table and recompute only the keys a batch touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from capturelake.operators import alerts as al
from capturelake.operators import connections as cn
from capturelake.operators import packets as pk
from capturelake.operators.cells import cell_transfer_audit, rebuild_from_cells
from capturelake.operators.delivery import key_id, missing_message_keys
from capturelake.operators.frames import decode_frames, frame_cells, frame_counts, frame_error, good_frames
from capturelake.operators.transfers import file_name, transfer_status
from capturelake.session import checkpoint_root, shared_dir
from capturelake.sources.cells import CellTable
from capturelake.sources.messages import (CHUNK_TOPICS, DEFAULT_LATENESS, MESSAGE_ID, conform_messages,
                                          distinct_messages, select_topics)
from capturelake.sources.tables import table_path



def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder as a file stream (a single file is matched inside its folder)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def unique_messages(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Each log message once across micro-batches (state bounded by the watermark)."""
    return distinct_messages(stream, lateness)


def first_read(batch: DataFrame, seen_dir: str, batch_id: int) -> DataFrame:
    """The messages of a micro-batch that no earlier one held, each once, however late they are.

    The offsets read are kept per batch as runs within blocks of 65,536 offsets of a topic
    partition, so a log read in order costs one row per block and no window spans a partition.
    """
    block = ["topic", "partition", "block"]
    ids = batch.dropDuplicates(list(MESSAGE_ID)).withColumn("block", F.floor(F.col("offset") / 65536))
    seen = read_batches(batch.sparkSession, seen_dir, "topic string, partition int, block bigint, low bigint, high bigint")
    seen = seen.where(F.col("batch_id") < batch_id).select(*[F.col(c).alias(f"seen_{c}") for c in block], "low", "high")
    known = [F.col(c) == F.col(f"seen_{c}") for c in block]
    new = ids.join(seen, [*known, F.col("offset").between(F.col("low"), F.col("high"))], "left_anti")
    position = F.row_number().over(Window.partitionBy(*block).orderBy("offset"))
    runs = new.select(*block, "offset", (F.col("offset") - position).alias("run")).groupBy(*block, "run").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")).drop("run")
    write_batch(runs, seen_dir, batch_id)
    return new.drop("block")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of ``table_dir`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batches of a sink table (with ``batch_id``), or an empty frame if none was written."""
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id int")


def read_batch(spark: SparkSession, table_dir: str, batch_id: int, schema: str) -> DataFrame:
    """One batch of a sink table, or an empty frame if it was not written."""
    try:
        return spark.read.schema(schema).parquet(f"{table_dir}/batch_id={int(batch_id)}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run(stream: DataFrame, handle, checkpoint: str, seconds: int | None = None):
    """Run ``handle(batch_df, batch_id)`` per micro-batch and return the query.

    Without ``seconds`` the available input is drained first; with it the query goes on at that
    interval until the caller stops it.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if seconds:
        return writer.trigger(processingTime=f"{int(seconds)} seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ----------------------------------------------------------------- message log

def stream_frame_counts(messages: DataFrame, out_dir: str, checkpoint: str, seconds: int | None = None):
    """Messages per transfer in each micro-batch (counts reset every batch); returns the query."""
    chosen = select_topics(conform_messages(messages), CHUNK_TOPICS)

    def handle(batch: DataFrame, batch_id: int):
        write_batch(frame_counts(decode_frames(first_read(batch, f"{out_dir}.seen", batch_id))), out_dir, batch_id)

    return run(chosen, handle, checkpoint, seconds)


def stream_ingest_cells(messages: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                        seconds: int | None = None) -> CellTable:
    """Decode frames continuously and upsert their cells; malformed messages are quarantined."""
    table = CellTable(messages.sparkSession, table_dir)
    table.create_if_absent()
    chosen = select_topics(conform_messages(messages), CHUNK_TOPICS)

    def handle(batch: DataFrame, batch_id: int):
        batch = batch.dropDuplicates(list(MESSAGE_ID)).persist()
        bad = batch.select(*MESSAGE_ID, "timestamp", frame_error(F.col("value")).alias("reason"),
                           F.octet_length("value").alias("value_length"), "value").where(F.col("reason").isNotNull())
        write_batch(bad, quarantine_dir, batch_id)
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.write_batch(frame_cells(decode_frames(batch)), batch_id, query)
        batch.unpersist()

    run(chosen, handle, checkpoint, seconds)
    return table


_AUDIT_STATE = ("declared int, t_ts bigint, t_partition int, t_offset bigint, t_topic string, "
                "run_lo array<int>, run_hi array<int>")
_AUDIT_OUT = "transfer_key string, declared int, received bigint, min_seq int, max_seq int"


def _micros(ts) -> list[int]:
    import pandas as pd

    return (pd.to_datetime(ts, utc=True).astype("int64") // 1000).tolist()


def merge_runs(runs: list[tuple[int, int]], values) -> list[tuple[int, int]]:
    """Union of sorted disjoint runs ``[lo, hi]`` with ``values``, as sorted disjoint runs.

    Adjacent runs are joined, so a transfer whose chunks all arrived is one run
    however many chunks it has.
    """
    merged = []
    for lo, hi in sorted(list(runs) + [(v, v) for v in set(values)]):
        if merged and lo <= merged[-1][1] + 1:
            if hi > merged[-1][1]:
                merged[-1] = (merged[-1][0], hi)
        else:
            merged.append((lo, hi))
    return merged


def _audit_state_update(key, batches, state):
    """Fold new frames into one transfer's latest trailer and runs of chunk numbers."""
    import pandas as pd

    if state.exists:
        declared, t_ts, t_part, t_off, t_topic, run_lo, run_hi = state.get
        runs = list(zip(run_lo, run_hi))
        latest = (t_ts, t_part, t_off, t_topic) if t_ts is not None else None
    else:
        declared, latest, runs = None, None, []
    for pdf in batches:
        chunk = pdf["seq"] != -1
        runs = merge_runs(runs, (int(x) for x in pdf.loc[chunk, "seq"]))
        trailers = pdf.loc[~chunk]
        if len(trailers):
            versions = zip(_micros(trailers["timestamp"]), trailers["partition"], trailers["offset"],
                           trailers["topic"], trailers["declared_chunks"])
            for ts, part, off, topic, count in versions:
                version = (ts, int(part), int(off), topic)
                if latest is None or version > latest:
                    latest, declared = version, int(count)
    t = latest or (None, None, None, None)
    state.update((declared, *t, [lo for lo, _ in runs], [hi for _, hi in runs]))
    received = sum(hi - lo + 1 for lo, hi in runs)
    yield pd.DataFrame({"transfer_key": [key[0]], "declared": [declared], "received": [received],
                        "min_seq": [runs[0][0] if runs else None],
                        "max_seq": [runs[-1][1] if runs else None]})


def stream_transfer_audit(messages: DataFrame, audit_dir: str, checkpoint: str,
                          seconds: int | None = None) -> None:
    """Keep every transfer's audit current, with per-transfer state and no expiry.

    The state of a transfer is its latest trailer and its distinct chunk
    numbers kept as runs, so a transfer that arrives whole is one run however
    many chunks it has; each micro-batch emits the updated counts of the
    transfers it touched, and the status rule is applied to them in Spark.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    frames = good_frames(decode_frames(select_topics(conform_messages(messages), CHUNK_TOPICS)))
    updates = (frames.select("transfer_key", "seq", "declared_chunks", "timestamp", "partition", "offset", "topic")
               .groupBy("transfer_key")
               .applyInPandasWithState(_audit_state_update, _AUDIT_OUT, _AUDIT_STATE, "update",
                                       GroupStateTimeout.NoTimeout))

    def handle(batch: DataFrame, batch_id: int):
        status = transfer_status(F.col("declared"), F.col("received"), F.col("min_seq"), F.col("max_seq"))
        write_batch(batch.withColumn("status", status), audit_dir, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if seconds:
        writer.trigger(processingTime=f"{int(seconds)} seconds").start()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()


def audit_view(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Latest audit row of every transfer."""
    audits = read_batches(spark, audit_dir, "transfer_key string, declared int, received bigint, "
                                            "min_seq int, max_seq int, status string")
    cols = ["declared", "received", "min_seq", "max_seq", "status"]
    return (audits.groupBy("transfer_key").agg(F.max_by(F.struct(*cols), "batch_id").alias("a"))
            .select("transfer_key", *[F.col(f"a.{c}").alias(c) for c in cols]))


def stream_sender_volume_windows(messages: DataFrame, out_dir: str, checkpoint: str,
                                 lateness: str = DEFAULT_LATENESS, seconds: int | None = None) -> None:
    """Frames and chunk bytes per sender in one-minute event-time windows (update mode)."""
    frames = good_frames(decode_frames(unique_messages(select_topics(conform_messages(messages), CHUNK_TOPICS),
                                                       lateness)))
    agg = (frames.groupBy("sender", F.window("timestamp", "1 minute"))
           .agg(F.count(F.lit(1)).alias("n_frames"),
                F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).cast("bigint").alias("payload_bytes"))
           .select("sender", F.col("window.start").alias("window_start"), "n_frames", "payload_bytes"))

    def handle(batch: DataFrame, batch_id: int):
        write_batch(batch, out_dir, batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if seconds:
        writer.trigger(processingTime=f"{int(seconds)} seconds").start()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()


def window_view(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir, "sender string, window_start timestamp, n_frames bigint, payload_bytes bigint")
    return (rows.groupBy("sender", "window_start")
            .agg(F.max_by(F.struct("n_frames", "payload_bytes"), "batch_id").alias("v"))
            .select("sender", "window_start", "v.n_frames", "v.payload_bytes"))


# ----------------------------------------------------------------- delivery check

def stream_message_counts(messages: DataFrame, out_dir: str, checkpoint: str, topics=None,
                          seconds: int | None = None):
    """Messages first read in each non-empty micro-batch; returns the query."""
    chosen = select_topics(conform_messages_delivery(messages), topics)

    def handle(batch: DataFrame, batch_id: int):
        n = first_read(batch, f"{out_dir}.seen", batch_id).count()
        if n:
            write_batch(batch.sparkSession.range(1).select(F.lit(n).cast("bigint").alias("n_messages")),
                        out_dir, batch_id)

    return run(chosen, handle, checkpoint, seconds)


def conform_messages_delivery(messages: DataFrame) -> DataFrame:
    return messages.select("key", "value", "topic", "partition", "offset", "timestamp")


def message_count_view(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = read_batches(spark, out_dir, "n_messages bigint")
    running = F.sum("n_messages").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(F.col("batch_id").cast("bigint").alias("batch_id"), "n_messages",
                         running.cast("bigint").alias("running_total"))


def stream_delivery_check(messages: DataFrame, seen_dir: str, checkpoint: str, seconds: int | None = None) -> None:
    """Keep the set of numbers seen so far, one partition per micro-batch."""
    chosen = conform_messages_delivery(messages)

    def handle(batch: DataFrame, batch_id: int):
        ids = batch.select(key_id(F.col("key")).alias("id")).where(F.col("id").isNotNull()).distinct()
        write_batch(ids, seen_dir, batch_id)

    run(chosen, handle, checkpoint, seconds)


def missing_after_stream(spark: SparkSession, seen_dir: str, n: int | None = None) -> DataFrame:
    """Numbers in [0, n) never seen by the stream."""
    seen = read_batches(spark, seen_dir, "id bigint").select(F.col("id").cast("string").alias("key"))
    return missing_message_keys(seen, n)


# ----------------------------------------------------------------- capture files

def stream_capture_analysis(files: DataFrame, rules: DataFrame | None, out_dir: str, checkpoint: str,
                            seconds: int | None = None) -> None:
    """Connections (and alerts when ``rules`` is given) of capture files as they land.

    A file lies wholly in one micro-batch, so its connections and alerts are
    final once its batch is written.
    """
    def handle(batch: DataFrame, batch_id: int):
        checkpoint_root(batch.sparkSession)
        hdr = pk.packet_headers(pk.packet_scan(batch)).checkpoint()
        write_batch(cn.connections(hdr), f"{out_dir}/connections", batch_id)
        if rules is not None:
            write_batch(al.signature_alerts(hdr, rules), f"{out_dir}/alerts", batch_id)

    run(files.select("path", "content"), handle, checkpoint, seconds)


# ----------------------------------------------------------------- jobs over stored tables

def _work(spark: SparkSession, name: str) -> str:
    return shared_dir(spark, name)


def stream_frame_counts_job(spark: SparkSession, tables_dir: str, seconds: int | None = None) -> DataFrame:
    """Stream the stored log and count each transfer's messages per micro-batch; returns all batches.

    With ``seconds``, batches start at that interval until the stored log is read.
    """
    out = _work(spark, "stream-frame-counts")
    query = stream_frame_counts(stream_table(spark, table_path(tables_dir, "capture_messages")), out, f"{out}.ckpt", seconds)
    if seconds:
        query.processAllAvailable()
        query.stop()
    rows = read_batches(spark, out, "transfer_key string, n_frames bigint")
    return rows.select(F.col("batch_id").cast("bigint").alias("batch_id"), "transfer_key", "n_frames")


def stream_ingest_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored log into a cell table (malformed messages quarantined); returns its read view."""
    out = _work(spark, "stream-cells")
    table = stream_ingest_cells(stream_table(spark, table_path(tables_dir, "capture_messages")),
                                f"{out}/cells", f"{out}/quarantine", f"{out}/ckpt")
    return table.read_view(order=("cell_ts", "partition", "offset", "batch")).select(
        "row_key", "family", "qualifier", "value")


def stream_transfer_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the transfer audit current while streaming the stored log; returns each transfer's last audit."""
    out = _work(spark, "stream-audit")
    stream_transfer_audit(stream_table(spark, table_path(tables_dir, "capture_messages")),
                          f"{out}/audit", f"{out}/ckpt")
    return audit_view(spark, f"{out}/audit")


def stream_sender_volume_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames and chunk bytes per sender and one-minute window of message time, on the stream."""
    out = _work(spark, "stream-windows")
    stream_sender_volume_windows(stream_table(spark, table_path(tables_dir, "capture_messages")),
                                 f"{out}/rows", f"{out}/ckpt")
    return window_view(spark, f"{out}/rows")


def stream_message_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per micro-batch and their running total on the delivery-check stream."""
    out = _work(spark, "stream-message-counts")
    stream_message_counts(stream_table(spark, table_path(tables_dir, "delivery_messages")),
                          f"{out}/rows", f"{out}/ckpt")
    return message_count_view(spark, f"{out}/rows")


def stream_delivery_check_job(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Numbers still missing once the delivery-check stream is drained."""
    out = _work(spark, "stream-delivery")
    stream_delivery_check(stream_table(spark, table_path(tables_dir, "delivery_messages")),
                          f"{out}/seen", f"{out}/ckpt")
    return missing_after_stream(spark, f"{out}/seen", n)


def stream_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections of capture files as they arrive on a stream; returns all connections written."""
    out = _work(spark, "stream-captures")
    stream_capture_analysis(stream_table(spark, table_path(tables_dir, "capture_files")), None,
                            out, f"{out}/ckpt")
    return read_batches(spark, f"{out}/connections", ", ".join(
        ["path string", "protocol int", "src_ip string", "src_port int", "dst_ip string", "dst_port int",
         "ts_ns bigint", "addr_family int", "service int", "n_packets bigint", "payload_len bigint"])).drop("batch_id")


def stream_signature_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signature alerts of capture files as they arrive on a stream, each alert once."""
    out = _work(spark, "stream-alerts")
    rules = spark.read.parquet(table_path(tables_dir, "signature_rules"))
    stream_capture_analysis(stream_table(spark, table_path(tables_dir, "capture_files")), rules,
                            out, f"{out}/ckpt")
    return read_batches(spark, f"{out}/alerts", ", ".join(
        ["path string", "protocol int", "src_ip string", "src_port int", "dst_ip string", "dst_port int",
         "rule_id bigint", "first_ts_ns bigint", "n_packets_matched bigint"])).drop("batch_id")


# ----------------------------------------------------------------- reassembly on the stream

_REASSEMBLED = ("transfer_key string, status string, declared int, received bigint, n_bytes bigint, "
                "md5 string, content binary")
_OPEN = "transfer_key string, last_seen timestamp, status string, declared int, received bigint"


def stream_reassemble_transfers(messages: DataFrame, out_dir: str, checkpoint: str, timeout_seconds: int = 3600,
                                seconds: int | None = None):
    """Emit each transfer's file as soon as it is complete, and the status of those that time out.

    Chunks are kept in a cell table beside ``out_dir``, so neither memory nor stream state grows with
    a file.  A micro-batch adds its cells and looks again at the transfers that it touched:

    * complete, with bytes not emitted before: a row ``complete`` with the file
    * emitted before, but no longer complete: a row with the new status and no file
    * incomplete, and no frame for ``timeout_seconds`` of message time: one row ``expired_<status>``

    Nothing is dropped for being late.  A frame that comes after its transfer expired can still complete
    it, and one that comes after its file was emitted replaces the file if it changes it.  The latest
    row of a transfer holds (``reassembly_view``).  Returns the query.
    """
    return run(select_topics(conform_messages(messages), CHUNK_TOPICS), _reassembly(messages.sparkSession, out_dir, timeout_seconds),
               checkpoint, seconds)


def _reassembly(spark: SparkSession, out_dir: str, timeout_seconds: int):
    """What ``stream_reassemble_transfers`` does with each micro-batch."""
    table = CellTable(spark, f"{out_dir}.cells")
    table.create_if_absent()
    open_dir = f"{out_dir}.open"

    def handle(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        name = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        frames = decode_frames(batch.dropDuplicates(list(MESSAGE_ID))).persist()
        table.write_batch(frame_cells(frames, "chunks", "-1"), batch_id, name)
        touched = good_frames(frames).groupBy("transfer_key").agg(F.max("timestamp").alias("last_seen")).persist()
        keys = touched.agg(F.min("transfer_key"), F.max("transfer_key"), F.max("last_seen")).first()
        cells = table.scan(keys[0] or "", keys[1] or "").join(touched.withColumnRenamed("transfer_key", "row_key"), "row_key", "left_semi")
        order = ("cell_ts", "partition", "offset", "batch")
        files = rebuild_from_cells(cells, trailer_qualifier="-1", order=order)
        status = cell_transfer_audit(cells, trailer_qualifier="-1", order=order).withColumnRenamed("row_key", "transfer_key")
        # Digests emitted by earlier batches; those of this one come from an attempt that failed.
        own = table.batch_number(batch_id, f"{name}.emitted")
        emitted = cells.where((F.col("family") == "emitted") & (F.col("batch") < own)).groupBy(F.col("row_key").alias("transfer_key")).agg(
            F.max_by("value", "batch").cast("string").alias("emitted"))
        found = (status.join(files.select("transfer_key", "n_bytes", "md5", "content"), "transfer_key", "left").join(emitted, "transfer_key", "left")
                 .where(~F.coalesce("md5", F.lit("")).eqNullSafe(F.coalesce("emitted", F.lit("")))))
        columns = [c.split()[0] for c in _REASSEMBLED.split(", ")]

        before = read_batch(spark, open_dir, batch_id - 1, _OPEN)
        # A transfer whose file is withdrawn in this batch has its status reported already.
        incomplete = status.where("status <> 'complete'").join(emitted.where("emitted <> ''"), "transfer_key", "left_anti")
        waiting = before.join(touched, "transfer_key", "left_anti").unionByName(
            touched.join(incomplete, "transfer_key").select("transfer_key", "last_seen", "status", "declared", "received"))
        clock = max([t for t in (keys[2], before.agg(F.max("last_seen")).first()[0]) if t is not None], default=None)
        due = F.coalesce(F.col("last_seen") < F.lit(clock).cast("timestamp") - F.expr(f"interval {int(timeout_seconds)} seconds"), F.lit(False))
        expired = waiting.where(due).select("transfer_key", F.concat(F.lit("expired_"), "status").alias("status"), "declared", "received",
                                            F.lit(None).cast("bigint").alias("n_bytes"), F.lit(None).cast("string").alias("md5"),
                                            F.lit(None).cast("binary").alias("content"))
        write_batch(found.select(*columns).unionByName(expired), out_dir, batch_id)
        write_batch(waiting.where(~due), open_dir, batch_id)
        marks = read_batch(spark, out_dir, batch_id, _REASSEMBLED).where("status not like 'expired_%'")
        table.write_batch(marks.select(F.col("transfer_key").alias("row_key"), F.lit("emitted").alias("family"), F.lit("md5").alias("qualifier"),
                                       F.lit(None).cast("timestamp").alias("cell_ts"), F.coalesce("md5", F.lit("")).cast("binary").alias("value")),
                          batch_id, f"{name}.emitted")
        frames.unpersist()
        touched.unpersist()

    return handle


def reassembly_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest row of each transfer, with the micro-batch that emitted it."""
    rows = read_batches(spark, out_dir, _REASSEMBLED)
    latest = rows.groupBy("transfer_key").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["transfer_key", "batch_id"], "left_semi")


def stream_reassemble_transfers_job(spark: SparkSession, tables_dir: str, timeout_seconds: int = 3600) -> DataFrame:
    """Drain the stored log through the stream; returns the latest state of each transfer that was emitted."""
    out = _work(spark, "stream-reassembly")
    stream_reassemble_transfers(stream_table(spark, table_path(tables_dir, "capture_messages")), f"{out}/emitted", f"{out}/ckpt", timeout_seconds)
    return reassembly_view(spark, f"{out}/emitted").select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "transfer_key", "status", "declared", "received", "n_bytes", "md5")


# ----------------------------------------------------------------- from messages to alerts

_ALERTS = ("path string, protocol int, src_ip string, src_port int, dst_ip string, dst_port int, "
           "rule_id bigint, first_ts_ns bigint, n_packets_matched bigint")


def live_capture_alerts(messages: DataFrame, rules: DataFrame, out_dir: str, checkpoint: str, seconds: int | None = None):
    """Rebuild captures from the message stream and raise signature alerts on them as soon as they are complete.

    A later frame that changes a capture replaces its alerts, and one that makes it incomplete withdraws
    them, however late it comes.  With ``seconds`` the run goes on at that interval until the returned
    query is stopped.  ``live_alert_view`` reads the alerts that hold.
    """
    spark = messages.sparkSession
    rebuild = _reassembly(spark, f"{out_dir}/captures", 3600)

    def handle(batch: DataFrame, batch_id: int):
        rebuild(batch, batch_id)
        files = read_batch(batch.sparkSession, f"{out_dir}/captures", batch_id, _REASSEMBLED).where("status = 'complete'")
        packets = pk.packet_headers(pk.packet_scan(files.select(file_name(F.col("transfer_key")).alias("path"), "content"))).persist()
        write_batch(al.signature_alerts(packets, rules), f"{out_dir}/alerts", batch_id)
        packets.unpersist()

    return run(select_topics(conform_messages(messages), CHUNK_TOPICS), handle, checkpoint, seconds)


def live_alert_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts on the latest version of each capture that is complete."""
    current = reassembly_view(spark, f"{out_dir}/captures").select(file_name(F.col("transfer_key")).alias("path"), "batch_id")
    return read_batches(spark, f"{out_dir}/alerts", _ALERTS).join(current, ["path", "batch_id"], "left_semi").drop("batch_id")


def live_capture_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts on all captures that are complete once the stored log is drained."""
    out = _work(spark, "live-alerts")
    live_capture_alerts(stream_table(spark, table_path(tables_dir, "capture_messages")),
                        spark.read.parquet(table_path(tables_dir, "signature_rules")), out, f"{out}.checkpoint")
    return live_alert_view(spark, out)
