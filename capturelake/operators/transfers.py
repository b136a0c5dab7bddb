"""Transfer-level operators: audit, completeness, rebuild and diagnostics.

A transfer is every frame with one ``transfer_key``.  "Latest" always means the
greatest message version (timestamp, partition, offset) and "earliest" the least.

Two plan shapes are used on purpose:

* Audits and profiles never move payload bytes.  They aggregate
  ``(transfer_key, seq)`` first, which spreads even a hot transfer over many
  tasks, and then aggregate per transfer with map-side partial aggregation.
* The rebuild must put every chunk of a file in one task to concatenate them, so
  it shuffles payloads exactly once, by ``transfer_key``; the per-seq
  deduplication, the audit window and the ordered ``listagg`` all reuse that
  partitioning (one exchange in the physical plan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capturelake.functions.binary import md5_hex
from capturelake.operators.frames import TRAILER_SEQ, good_frames, message_version
from capturelake.operators.gaps import absent_runs, running_aggregates, running_sum

KEY = "transfer_key"

AUDIT_COLUMNS = ("transfer_key", "declared", "received", "min_seq", "max_seq", "status")


def transfer_status(declared: Column, received: Column, min_seq: Column, max_seq: Column) -> Column:
    """First rule that applies: no_trailer, short, surplus, complete, else gapped.

    ``complete`` means a trailer declaring 0, or chunks exactly 0..declared-1.
    """
    d = declared.cast("bigint")
    return (F.when(d.isNull(), F.lit("no_trailer"))
            .when(received < d, F.lit("short"))
            .when(received > d, F.lit("surplus"))
            .when((d == 0) | ((min_seq == 0) & (max_seq.cast("bigint") == d - 1)), F.lit("complete"))
            .otherwise(F.lit("gapped")))


def accepted_statuses(strict: bool) -> list[str]:
    """Statuses that may be rebuilt; ``strict=False`` also accepts gapped numbering."""
    return ["complete"] if strict else ["complete", "gapped"]


def key_capture_ts(transfer_key: Column) -> Column:
    """Text before the first '|' of a transfer key."""
    return F.substring_index(transfer_key, "|", 1)


def key_sender(transfer_key: Column) -> Column:
    """Text after the first '|' of a transfer key."""
    return F.regexp_extract(transfer_key, r"^[^|]*\|(.*)$", 1)


def file_name(transfer_key: Column) -> Column:
    """``<capture_ts>_<sender with '.' and ':' as '_'>.pcap`` from ``<capture_ts>|<sender>``."""
    return F.concat(key_capture_ts(transfer_key), F.lit("_"),
                    F.translate(key_sender(transfer_key), ".:", "__"), F.lit(".pcap"))


def latest_per_seq(frames: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per (transfer_key, seq) of error-free frames, from the latest copy.

    Columns: transfer_key, seq, declared_chunks, len (payload length) and, with
    ``with_payload``, payload.  Copies of one message are identical, so this needs
    no prior deduplication of the log.
    """
    fields = [F.col("declared_chunks"), F.octet_length("payload").alias("len")]
    if with_payload:
        fields.append(F.col("payload"))
    return (good_frames(frames)
            .groupBy(KEY, "seq")
            .agg(F.max_by(F.struct(*fields), message_version()).alias("v"))
            .select(KEY, "seq", "v.*"))


def audit_seq_rows(rows: DataFrame) -> DataFrame:
    """Audit per transfer from :func:`latest_per_seq` rows (partial aggregation)."""
    chunk = F.col("seq") != TRAILER_SEQ
    agg = rows.groupBy(KEY).agg(
        F.max(F.when(~chunk, F.col("declared_chunks"))).alias("declared"),
        F.count(F.when(chunk, True)).alias("received"),
        F.min(F.when(chunk, F.col("seq"))).alias("min_seq"),
        F.max(F.when(chunk, F.col("seq"))).alias("max_seq"))
    return agg.withColumn("status", transfer_status(*[F.col(c) for c in AUDIT_COLUMNS[1:5]]))


def transfer_audit(frames: DataFrame) -> DataFrame:
    """Declared against received chunks per transfer, with a status."""
    return audit_seq_rows(latest_per_seq(frames)).select(*AUDIT_COLUMNS)


def complete_transfers(audit: DataFrame, strict: bool = True) -> DataFrame:
    """Audit rows of transfers that may be rebuilt."""
    return audit.where(F.col("status").isin(accepted_statuses(strict)))


def _rebuild_rows(frames: DataFrame, strict: bool) -> DataFrame:
    """Latest chunk rows of acceptable transfers after the single exchange by transfer.

    Keeps each transfer's trailer row (so transfers declaring 0 chunks survive)
    and marks chunks in 0..declared-1 with ``part``.  Rows stay hash-partitioned
    by transfer and sorted by seq.
    """
    rows = latest_per_seq(good_frames(frames).repartition(KEY), with_payload=True)
    per_key = Window.partitionBy(KEY)
    chunk = F.col("seq") != TRAILER_SEQ
    declared = F.max(F.when(~chunk, F.col("declared_chunks"))).over(per_key)
    audited = rows.select(
        "*",
        declared.alias("declared"),
        F.count(F.when(chunk, True)).over(per_key).alias("received"),
        F.min(F.when(chunk, F.col("seq"))).over(per_key).alias("min_seq"),
        F.max(F.when(chunk, F.col("seq"))).over(per_key).alias("max_seq"))
    status = transfer_status(F.col("declared"), F.col("received"), F.col("min_seq"), F.col("max_seq"))
    kept_in_range = (F.col("seq") != TRAILER_SEQ) & (F.col("seq") >= 0) & (F.col("seq") < F.col("declared"))
    return (audited.where(status.isin(accepted_statuses(strict)) & (kept_in_range | ~chunk))
            .withColumn("part", F.when(kept_in_range, F.col("payload"))))


def _concatenated(kept: DataFrame) -> DataFrame:
    built = kept.groupBy(KEY).agg(
        F.expr("listagg(part, X'') WITHIN GROUP (ORDER BY seq)").alias("content"),
        F.count("part").cast("int").alias("n_chunks"))
    content = F.coalesce(F.col("content"), F.lit(bytearray()))
    return built.select(
        KEY, file_name(F.col(KEY)).alias("file_name"), "n_chunks",
        F.octet_length(content).cast("bigint").alias("n_bytes"),
        md5_hex(content).alias("md5"), content.alias("content"))


def rebuilt_chunk_rows(frames: DataFrame, strict: bool = True) -> DataFrame:
    """In-order chunk rows of every acceptable transfer, with its file name.

    Rows are clustered by transfer (one exchange), for writers that stream a
    file chunk by chunk instead of building it as one value.
    """
    return _rebuild_rows(frames, strict).select(KEY, file_name(F.col(KEY)).alias("file_name"), "seq", "part")


def reassemble_transfers(frames: DataFrame, strict: bool = True) -> DataFrame:
    """Rebuild every acceptable transfer: chunks 0..declared-1 in numeric order.

    Returns transfer_key, file_name, n_chunks, n_bytes, md5 and content.  Absent
    chunk numbers (only possible with ``strict=False``) are skipped; a transfer
    declaring 0 chunks gives empty content.  Content is one binary value, so a
    single file is limited to Spark's 2 GiB per value.
    """
    return _concatenated(_rebuild_rows(frames, strict))


DIGEST_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("n_chunks", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()), T.StructField("md5", T.StringType())])


def _stream_digests(batches):
    """MD5, chunk count and length per transfer from rows sorted by (transfer_key, seq)."""
    import hashlib

    import pyarrow as pa

    schema = pa.schema([(KEY, pa.string()), ("n_chunks", pa.int32()), ("n_bytes", pa.int64()),
                        ("md5", pa.string())])
    out = {KEY: [], "n_chunks": [], "n_bytes": [], "md5": []}
    cur = {"key": None, "md5": None, "n": 0, "size": 0}

    def close():
        if cur["key"] is not None:
            out[KEY].append(cur["key"])
            out["n_chunks"].append(cur["n"])
            out["n_bytes"].append(cur["size"])
            out["md5"].append(cur["md5"].hexdigest())

    for batch in batches:
        keys = batch.column(KEY).to_pylist()
        parts = batch.column("part")
        for i, key in enumerate(keys):
            if key != cur["key"]:
                close()
                cur.update(key=key, md5=hashlib.md5(), n=0, size=0)
            part = parts[i].as_py()
            if part is not None:
                cur["md5"].update(part)
                cur["n"] += 1
                cur["size"] += len(part)
        if out[KEY]:
            yield pa.RecordBatch.from_pydict(out, schema=schema)
            out = {KEY: [], "n_chunks": [], "n_bytes": [], "md5": []}
    close()
    if out[KEY]:
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def file_digests(rows: DataFrame) -> DataFrame:
    """Name, chunk count, length and digest of each rebuilt file, from chunk rows clustered by transfer.

    One pass over the chunks in numeric order holds one chunk at a time, so a
    file of any size can be checked.
    """
    return (rows.select(KEY, "seq", "part").sortWithinPartitions(KEY, "seq").mapInArrow(_stream_digests, DIGEST_SCHEMA)
            .select(KEY, file_name(F.col(KEY)).alias("file_name"), "n_chunks", "n_bytes", "md5"))


def complete_files(frames: DataFrame, strict: bool = True) -> DataFrame:
    """Files that arrived whole, with name, size and digest but without content."""
    return file_digests(_rebuild_rows(frames, strict))


def transfer_sizes(frames: DataFrame, strict: bool = True) -> DataFrame:
    """Rebuilt size of every acceptable transfer, computed without moving payloads.

    For a complete transfer every chunk lies in 0..declared-1, so the size is the
    sum of the latest chunk lengths; gapped transfers (``strict=False``) count only
    in-range chunks, which needs the declared count per row.
    """
    rows = latest_per_seq(frames)
    chunk = F.col("seq") != TRAILER_SEQ
    declared_row = F.max(F.when(~chunk, F.col("declared_chunks"))).over(Window.partitionBy(KEY))
    if strict:
        agg = rows.groupBy(KEY).agg(
            F.max(F.when(~chunk, F.col("declared_chunks"))).alias("declared"),
            F.count(F.when(chunk, True)).alias("received"),
            F.min(F.when(chunk, F.col("seq"))).alias("min_seq"),
            F.max(F.when(chunk, F.col("seq"))).alias("max_seq"),
            F.sum(F.when(chunk, F.col("len"))).alias("n_bytes"))
    else:
        rows = rows.withColumn("d_row", declared_row)
        agg = rows.groupBy(KEY).agg(
            F.max(F.when(~chunk, F.col("declared_chunks"))).alias("declared"),
            F.count(F.when(chunk, True)).alias("received"),
            F.min(F.when(chunk, F.col("seq"))).alias("min_seq"),
            F.max(F.when(chunk, F.col("seq"))).alias("max_seq"),
            F.sum(F.when(chunk & (F.col("seq") >= 0) & (F.col("seq") < F.col("d_row")), F.col("len")))
             .alias("n_bytes"))
    status = transfer_status(F.col("declared"), F.col("received"), F.col("min_seq"), F.col("max_seq"))
    return (agg.where(status.isin(accepted_statuses(strict)))
            .select(KEY, F.coalesce(F.col("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes")))


def ordered_chunks(frames: DataFrame) -> DataFrame:
    """Each transfer's frames by ascending signed seq, keeping the earliest copy per seq."""
    first = (good_frames(frames)
             .groupBy(KEY, "seq")
             .agg(F.min_by(F.struct("payload", "declared_chunks"), message_version()).alias("v"))
             .select(KEY, "seq", "v.*"))
    ranked = running_sum(first.withColumn("_one", F.lit(1)).withColumn("_blk", F.shiftright("seq", 16)),
                         [KEY], ["seq"], "_blk", "_one", "_rank")
    return ranked.select(KEY, "seq", (F.col("_rank") - 1).cast("int").alias("position"), "payload",
                         "declared_chunks")


def duplicate_chunk_conflicts(frames: DataFrame) -> DataFrame:
    """Chunks carried by two or more distinct messages, and whether their bytes differ."""
    chunks = good_frames(frames).where(F.col("seq") != TRAILER_SEQ)
    per_message = (chunks.groupBy(KEY, "seq", "topic", "partition", "offset")
                   .agg(F.any_value("payload").alias("payload"), F.max("timestamp").alias("timestamp")))
    per_seq = per_message.groupBy(KEY, "seq").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("payload").alias("n_payloads"),
        F.max_by(md5_hex(F.col("payload")), message_version()).alias("kept_md5"))
    return (per_seq.where(F.col("n_copies") >= 2)
            .select(KEY, "seq", "n_copies", "n_payloads",
                    (F.col("n_payloads") > 1).alias("conflicting"), "kept_md5"))


def missing_chunk_ranges(frames: DataFrame) -> DataFrame:
    """Runs of chunk numbers in 0..declared-1 that no chunk carries, per transfer."""
    rows = latest_per_seq(frames)
    declared = (rows.where(F.col("seq") == TRAILER_SEQ)
                .select(KEY, F.col("declared_chunks").alias("declared"))
                .where(F.col("declared") > 0))
    chunks = rows.where(F.col("seq") != TRAILER_SEQ).select(KEY, "seq")
    in_range = chunks.join(declared, KEY).where((F.col("seq") >= 0) & (F.col("seq") < F.col("declared")))
    # Sentinels just outside 0..declared-1 turn the edges into ordinary gaps.
    bounds = declared.select(KEY, F.explode(F.array(F.lit(-1), F.col("declared"))).alias("seq"))
    present = in_range.select(KEY, "seq").unionByName(bounds)
    runs = absent_runs(present, [KEY], "seq")
    return runs.select(KEY, F.col("first_missing").cast("int").alias("first_missing"),
                       F.col("last_missing").cast("int").alias("last_missing"),
                       F.col("n_missing").cast("int").alias("n_missing"))


def transfer_chunk_size_profile(frames: DataFrame) -> DataFrame:
    """Chunk count and payload length spread per transfer, from the latest chunk copies."""
    rows = latest_per_seq(frames).where(F.col("seq") != TRAILER_SEQ)
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.min("len").cast("int").alias("min_len"),
        F.max("len").cast("int").alias("max_len"),
        F.sum("len").cast("bigint").alias("total_bytes"))


def _hour(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def _epoch_day(seconds: Column) -> Column:
    days = (seconds - F.pmod(seconds, F.lit(86400))) / 86400
    return F.date_from_unix_date(days.try_cast("int"))


def transfer_arrival_latency(frames: DataFrame) -> DataFrame:
    """Delay from capture time to first frame, and spread from first to last frame."""
    agg = (good_frames(frames).groupBy(KEY).agg(
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
        F.count_distinct("topic", "partition", "offset").alias("n_frames"),
        F.max("capture_ts").alias("capture_ts")))
    start_delay = F.try_subtract(F.unix_millis("first_arrival"), F.try_multiply(F.col("capture_ts"), F.lit(1000)))
    return agg.select(KEY, "first_arrival", "last_arrival", start_delay.alias("start_delay_ms"),
                      (F.unix_millis("last_arrival") - F.unix_millis("first_arrival")).alias("spread_ms"),
                      "n_frames")


def sender_hourly_volume(frames: DataFrame) -> DataFrame:
    """Frames, chunk bytes and transfers per sender and hour of message time."""
    per_message = (good_frames(frames)
                   .groupBy("sender", "topic", "partition", "offset")
                   .agg(F.max("timestamp").alias("timestamp"),
                        F.max(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("len"),
                        F.max(KEY).alias(KEY)))
    return (per_message.groupBy("sender", _hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_frames"),
                 F.sum("len").cast("bigint").alias("payload_bytes"),
                 F.count_distinct(KEY).alias("n_transfers")))


def transfer_status_summary(frames: DataFrame) -> DataFrame:
    """Transfers and received chunks per sender, capture day and status."""
    audit = transfer_audit(frames)
    ts = key_capture_ts(F.col(KEY)).cast("bigint")
    return (audit.select(key_sender(F.col(KEY)).alias("sender"), _epoch_day(ts).alias("capture_date"), "status", "received")
            .groupBy("sender", "capture_date", "status")
            .agg(F.count(F.lit(1)).alias("n_transfers"), F.sum("received").cast("bigint").alias("n_chunks_received")))


def late_frames_after_completion(frames: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Frames that arrived after their transfer first became complete.

    The audit rule is evaluated on every prefix of a transfer's frames in arrival
    order: the running distinct chunk count comes from marking each seq's first
    arrival, and the declared count from the most recent trailer so far.  Running
    values are computed per hour of message time and stitched across hours, so
    a hot transfer is not sorted in one task.  ``changes_content`` flags frames
    that would alter the rebuilt file.
    """
    msgs = (good_frames(frames)
            .groupBy(KEY, "topic", "partition", "offset")
            .agg(F.any_value("seq").alias("seq"), F.any_value("payload").alias("payload"),
                 F.any_value("declared_chunks").alias("declared_chunks"), F.max("timestamp").alias("timestamp")))
    version = message_version()
    order = ["timestamp", "partition", "offset", "topic"]
    chunk = F.col("seq") != TRAILER_SEQ
    first_of_seq = F.row_number().over(Window.partitionBy(KEY, "seq").orderBy(*order)) == 1
    micros = F.unix_micros("timestamp")
    staged = msgs.select("*", version.alias("version"), (chunk & first_of_seq).cast("int").alias("new_seq"),
                         F.floor(micros / (block_seconds * 1_000_000)).alias("_blk"))
    prefix = running_aggregates(staged, [KEY], order, "_blk", [
        ("received", F.col("new_seq"), "sum"),
        ("min_seq", F.when(chunk, F.col("seq")), "min"),
        ("max_seq", F.when(chunk, F.col("seq")), "max"),
        ("declared", F.when(~chunk, F.col("declared_chunks")), "last"),
        ("has_trailer", F.when(~chunk, F.lit(1)), "max"),
    ])
    prefix_status = transfer_status(F.when(F.col("has_trailer") == 1, F.col("declared")),
                                    F.col("received"), F.col("min_seq"), F.col("max_seq"))
    completion = (prefix.where(prefix_status == "complete")
                  .groupBy(KEY).agg(F.min("version").alias("done_at"),
                                    F.min_by("declared", F.col("version")).alias("done_declared")))
    joined = staged.join(completion, KEY)
    before = joined.where(F.col("version") <= F.col("done_at"))
    in_effect = (before.where(chunk).groupBy(KEY, "seq")
                 .agg(F.max_by("payload", F.col("version")).alias("effective")))
    after = joined.where(F.col("version") > F.col("done_at")).join(in_effect, [KEY, "seq"], "left")
    d = F.col("done_declared")
    changes = (F.when(~chunk, F.col("declared_chunks") != d)
               .when((F.col("seq") < 0) | (F.col("seq") >= d), F.lit(True))
               .otherwise(~F.col("payload").eqNullSafe(F.col("effective"))))
    return after.select(KEY, "topic", "partition", "offset", "seq",
                        F.coalesce(changes, F.lit(True)).alias("changes_content"))


def approx_distinct_senders(frames: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates of distinct senders and transfers per capture day."""
    good = good_frames(frames)
    return (good.groupBy(_epoch_day(F.col("capture_ts")).alias("capture_date"))
            .agg(F.approx_count_distinct("sender", rsd).cast("double").alias("senders_est"),
                 F.approx_count_distinct(KEY, rsd).cast("double").alias("transfers_est")))


def approx_transfer_size_quantiles(frames: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of rebuilt file sizes (rank error about 1/accuracy)."""
    sizes = transfer_sizes(frames, strict=True)
    qs = [float(q) for q in quantiles]
    agg = sizes.agg(F.percentile_approx("n_bytes", qs, accuracy).alias("est"),
                    F.count(F.lit(1)).alias("n_transfers"))
    return agg.select(F.posexplode("est").alias("i", "n_bytes_est"), "n_transfers").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("n_bytes_est").cast("bigint").alias("n_bytes_est"), "n_transfers")
