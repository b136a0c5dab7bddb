"""Batch jobs over the capture-chunk message log.

Each ``*_job(spark, tables_dir)`` reads the raw tables under ``tables_dir`` and
returns the job's result DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL (DuckDB dialect, tables as views under their own names);
the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capturelake.operators import frames as fr
from capturelake.operators import transfers as tr
from capturelake.sources.messages import CHUNK_TOPIC_PATTERN, conform_messages, read_frame_messages
from capturelake.sources.tables import read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored message log under the fixed message schema."""
    return conform_messages(read_table(spark, tables_dir, "capture_messages"))


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded frames of the chunk topics (not deduplicated; operators cope)."""
    return fr.decode_frames(fr.select_topics(messages(spark, tables_dir), fr.CHUNK_TOPICS))


def read_frame_messages_job(spark: SparkSession, tables_dir: str, topics=None,
                            pattern: str = CHUNK_TOPIC_PATTERN) -> DataFrame:
    """Messages of the chosen topics under the fixed schema, each message once."""
    return read_frame_messages(messages(spark, tables_dir), topics=topics, pattern=pattern)


def frame_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames of the chosen topics, one row per distinct message (topic, partition, offset)."""
    return fr.frame_decode(messages(spark, tables_dir))


def frame_cells_job(spark: SparkSession, tables_dir: str, family: str = "chunks",
                    trailer_qualifier: str = "-1") -> DataFrame:
    """Cell-store rows of error-free frames, versioned by the message that carried them."""
    return fr.frame_cells(fr.frame_decode(messages(spark, tables_dir)), family, trailer_qualifier)


def frame_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received per transfer, counting each distinct message once."""
    return fr.frame_counts(frames(spark, tables_dir))


def transfer_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against received chunks per transfer, with a status."""
    return tr.transfer_audit(frames(spark, tables_dir))


def complete_transfers_job(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """Audit rows of transfers that may be rebuilt."""
    return tr.complete_transfers(tr.transfer_audit(frames(spark, tables_dir)), strict)


def reassemble_transfers_job(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """Rebuild every acceptable transfer: chunks 0..declared-1 in numeric order."""
    return tr.reassemble_transfers(frames(spark, tables_dir), strict)


def complete_files_from_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived whole, with name, size and digest but without content."""
    return tr.complete_files(frames(spark, tables_dir))


def ordered_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transfer's frames by ascending signed seq, keeping the earliest copy per seq."""
    return tr.ordered_chunks(frames(spark, tables_dir))


def malformed_frame_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined messages, written to their own table and read back."""
    from capturelake.session import shared_dir
    bad = fr.malformed_frames(messages(spark, tables_dir))
    target = out_dir or shared_dir(spark, "quarantine")
    bad.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def duplicate_chunk_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks carried by two or more distinct messages, and whether their bytes differ."""
    return tr.duplicate_chunk_conflicts(frames(spark, tables_dir))


def missing_chunk_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of chunk numbers in 0..declared-1 that no chunk carries, per transfer."""
    return tr.missing_chunk_ranges(frames(spark, tables_dir))


def transfer_chunk_size_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk count and payload length spread per transfer, from the latest chunk copies."""
    return tr.transfer_chunk_size_profile(frames(spark, tables_dir))


def transfer_arrival_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from capture time to first frame, and spread from first to last frame."""
    return tr.transfer_arrival_latency(frames(spark, tables_dir))


def sender_hourly_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames, chunk bytes and transfers per sender and hour of message time."""
    return tr.sender_hourly_volume(frames(spark, tables_dir))


def transfer_status_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and received chunks per sender, capture day and status."""
    return tr.transfer_status_summary(frames(spark, tables_dir))


def late_frames_after_completion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that arrived after their transfer first became complete."""
    return tr.late_frames_after_completion(frames(spark, tables_dir))


def approx_distinct_senders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct senders and transfers per capture day."""
    return tr.approx_distinct_senders(frames(spark, tables_dir))


def approx_transfer_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of rebuilt file sizes (rank error about 1/accuracy)."""
    return tr.approx_transfer_size_quantiles(frames(spark, tables_dir))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB).  FRAMES_SQL decodes every distinct chunk-topic message
# from hex text, independently of the Spark expressions.
# --------------------------------------------------------------------------

FRAMES_SQL = r"""
msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value,
         hex(value) AS h, octet_length(value) AS n
  FROM capture_messages WHERE topic IN ('capture-chunks', 'capture-chunks-replay')
),
raw AS (
  SELECT topic, "partition", "offset", "timestamp", n, h, value,
    CASE WHEN n >= 24 THEN
      CASE WHEN substr(h, 1, 2) = '00' THEN
        concat_ws('.', ('0x' || substr(h, 25, 2))::INT, ('0x' || substr(h, 27, 2))::INT,
                       ('0x' || substr(h, 29, 2))::INT, ('0x' || substr(h, 31, 2))::INT)
      ELSE lower(concat_ws(':',
        coalesce(nullif(ltrim(substr(h, 1, 4), '0'), ''), '0'), coalesce(nullif(ltrim(substr(h, 5, 4), '0'), ''), '0'),
        coalesce(nullif(ltrim(substr(h, 9, 4), '0'), ''), '0'), coalesce(nullif(ltrim(substr(h, 13, 4), '0'), ''), '0'),
        coalesce(nullif(ltrim(substr(h, 17, 4), '0'), ''), '0'), coalesce(nullif(ltrim(substr(h, 21, 4), '0'), ''), '0'),
        coalesce(nullif(ltrim(substr(h, 25, 4), '0'), ''), '0'), coalesce(nullif(ltrim(substr(h, 29, 4), '0'), ''), '0')))
      END END AS sender,
    CASE WHEN n >= 24 THEN (('0x' || substr(h, 33, 16))::UBIGINT::HUGEINT
         - CASE WHEN substr(h, 33, 1) >= '8' THEN 18446744073709551616 ELSE 0 END)::BIGINT END AS capture_ts,
    CASE WHEN n >= 28 THEN (('0x' || substr(h, 49, 8))::BIGINT
         - CASE WHEN substr(h, 49, 1) >= '8' THEN 4294967296 ELSE 0 END)::INT END AS seq
  FROM msg
),
frames AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN sender IS NOT NULL THEN capture_ts::VARCHAR || '|' || sender END AS transfer_key,
    sender, capture_ts, seq,
    CASE WHEN n >= 28 AND seq <> -1 THEN unhex(substr(h, 57)) END AS payload,
    CASE WHEN seq = -1 AND n >= 32 THEN (('0x' || substr(h, 57, 8))::BIGINT
         - CASE WHEN substr(h, 57, 1) >= '8' THEN 4294967296 ELSE 0 END)::INT END AS declared_chunks,
    CASE WHEN value IS NULL OR n < 24 THEN 'no_key' WHEN n < 28 THEN 'no_seq'
         WHEN seq = -1 AND n < 32 THEN 'short_trailer' END AS error
  FROM raw
),
good AS (SELECT * FROM frames WHERE error IS NULL),
latest AS (
  SELECT transfer_key, seq,
         arg_max(declared_chunks, ("timestamp", "partition", "offset", topic)) AS declared_chunks,
         arg_max(hex(payload), ("timestamp", "partition", "offset", topic)) AS payload_hex,
         arg_max(octet_length(payload), ("timestamp", "partition", "offset", topic)) AS len
  FROM good GROUP BY transfer_key, seq
),
audit AS (
  SELECT transfer_key, declared, received, min_seq, max_seq,
    CASE WHEN declared IS NULL THEN 'no_trailer' WHEN received < declared THEN 'short'
         WHEN received > declared THEN 'surplus'
         WHEN declared = 0 OR (min_seq = 0 AND max_seq = declared - 1) THEN 'complete'
         ELSE 'gapped' END AS status
  FROM (
    SELECT transfer_key,
           max(CASE WHEN seq = -1 THEN declared_chunks END) AS declared,
           count(*) FILTER (WHERE seq <> -1) AS received,
           min(seq) FILTER (WHERE seq <> -1) AS min_seq,
           max(seq) FILTER (WHERE seq <> -1) AS max_seq
    FROM latest GROUP BY transfer_key)
)
"""

FRAME_DECODE_SQL = "WITH " + FRAMES_SQL + "SELECT * FROM frames"

FRAME_COUNTS_SQL = "WITH " + FRAMES_SQL + """
SELECT transfer_key, count(*) AS n_frames FROM frames
WHERE transfer_key IS NOT NULL GROUP BY transfer_key"""

TRANSFER_AUDIT_SQL = "WITH " + FRAMES_SQL + "SELECT * FROM audit"

COMPLETE_TRANSFERS_SQL = "WITH " + FRAMES_SQL + "SELECT * FROM audit WHERE status = 'complete'"

COMPLETE_FILES_SQL = "WITH " + FRAMES_SQL + """,
built AS (
  SELECT l.transfer_key, count(*) AS n_chunks, unhex(string_agg(l.payload_hex, '' ORDER BY l.seq)) AS content
  FROM latest l JOIN audit a USING (transfer_key)
  WHERE a.status = 'complete' AND l.seq >= 0 AND l.seq < a.declared
  GROUP BY l.transfer_key
)
SELECT a.transfer_key,
       split_part(a.transfer_key, '|', 1) || '_' ||
         translate(substr(a.transfer_key, strpos(a.transfer_key, '|') + 1), '.:', '__') || '.pcap' AS file_name,
       coalesce(b.n_chunks, 0)::INT AS n_chunks,
       coalesce(octet_length(b.content), 0)::BIGINT AS n_bytes,
       md5(coalesce(b.content, ''::BLOB)) AS md5
FROM audit a LEFT JOIN built b USING (transfer_key)
WHERE a.status = 'complete'"""

MALFORMED_FRAMES_SQL = "WITH " + FRAMES_SQL + """
SELECT f.topic, f."partition", f."offset", f."timestamp", f.error AS reason,
       octet_length(m.value)::INT AS value_length, m.value
FROM frames f JOIN msg m USING (topic, "partition", "offset") WHERE f.error IS NOT NULL"""

TRANSFER_CHUNK_SIZE_PROFILE_SQL = "WITH " + FRAMES_SQL + """
SELECT transfer_key, count(*) AS n_chunks, min(len)::INT AS min_len, max(len)::INT AS max_len,
       sum(len)::BIGINT AS total_bytes
FROM latest WHERE seq <> -1 GROUP BY transfer_key"""

TRANSFER_ARRIVAL_LATENCY_SQL = "WITH " + FRAMES_SQL + """
SELECT transfer_key, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       epoch_ms(min("timestamp")) - max(capture_ts) * 1000 AS start_delay_ms,
       epoch_ms(max("timestamp")) - epoch_ms(min("timestamp")) AS spread_ms,
       count(*) AS n_frames
FROM good GROUP BY transfer_key"""

SENDER_HOURLY_VOLUME_SQL = "WITH " + FRAMES_SQL + """
SELECT sender, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS n_frames, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(DISTINCT transfer_key) AS n_transfers
FROM good GROUP BY 1, 2"""

TRANSFER_STATUS_SUMMARY_SQL = "WITH " + FRAMES_SQL + """
SELECT substr(transfer_key, strpos(transfer_key, '|') + 1) AS sender,
       (DATE '1970-01-01' + (floor(split_part(transfer_key, '|', 1)::BIGINT / 86400.0))::INT) AS capture_date,
       status, count(*) AS n_transfers, sum(received)::BIGINT AS n_chunks_received
FROM audit GROUP BY 1, 2, 3"""

ORDERED_CHUNKS_SQL = "WITH " + FRAMES_SQL + """,
first_copy AS (
  SELECT transfer_key, seq,
         arg_min(payload, ("timestamp", "partition", "offset", topic)) AS payload,
         arg_min(declared_chunks, ("timestamp", "partition", "offset", topic)) AS declared_chunks
  FROM good GROUP BY transfer_key, seq
)
SELECT transfer_key, seq, (row_number() OVER (PARTITION BY transfer_key ORDER BY seq) - 1)::INT AS position,
       payload, declared_chunks
FROM first_copy"""

DUPLICATE_CHUNK_CONFLICTS_SQL = "WITH " + FRAMES_SQL + """
SELECT transfer_key, seq, count(*) AS n_copies, count(DISTINCT payload) AS n_payloads,
       count(DISTINCT payload) > 1 AS conflicting,
       md5(arg_max(payload, ("timestamp", "partition", "offset", topic))) AS kept_md5
FROM good WHERE seq <> -1 GROUP BY transfer_key, seq HAVING count(*) >= 2"""

MISSING_CHUNK_RANGES_SQL = "WITH " + FRAMES_SQL + """,
bounded AS (
  SELECT l.transfer_key, l.seq FROM latest l JOIN audit a USING (transfer_key)
  WHERE l.seq >= 0 AND l.seq < a.declared AND a.declared > 0
  UNION ALL SELECT transfer_key, -1 FROM audit WHERE declared > 0
  UNION ALL SELECT transfer_key, declared FROM audit WHERE declared > 0
),
stepped AS (
  SELECT transfer_key, seq, lag(seq) OVER (PARTITION BY transfer_key ORDER BY seq) AS prev FROM bounded
)
SELECT transfer_key, (prev + 1)::INT AS first_missing, (seq - 1)::INT AS last_missing,
       (seq - prev - 1)::INT AS n_missing
FROM stepped WHERE seq - prev > 1"""

STREAM_INGEST_CELLS_SQL = "WITH " + FRAMES_SQL + """
SELECT transfer_key AS row_key, 'chunks' AS family,
       CASE WHEN seq = -1 THEN '-1' ELSE seq::VARCHAR END AS qualifier,
       arg_max(CASE WHEN seq = -1 THEN encode(declared_chunks::VARCHAR) ELSE payload END,
               ("timestamp", "partition", "offset")) AS value
FROM good GROUP BY 1, 2, 3"""

STREAM_SENDER_VOLUME_WINDOWS_SQL = "WITH " + FRAMES_SQL + """
SELECT sender, date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS n_frames, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM good GROUP BY 1, 2"""

READ_FRAME_MESSAGES_SQL = r"""
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType
FROM capture_messages WHERE regexp_full_match(topic, 'capture-chunks.*')"""

FRAME_CELLS_SQL = "WITH " + FRAMES_SQL + """
SELECT transfer_key AS row_key, 'chunks' AS family,
       CASE WHEN seq = -1 THEN '-1' ELSE seq::VARCHAR END AS qualifier,
       CASE WHEN seq = -1 THEN encode(declared_chunks::VARCHAR) ELSE payload END AS value,
       "timestamp", "partition", "offset", topic
FROM good"""

REASSEMBLE_TRANSFERS_SQL = "WITH " + FRAMES_SQL + """,
built AS (
  SELECT l.transfer_key, count(*) AS n_chunks, unhex(string_agg(l.payload_hex, '' ORDER BY l.seq)) AS content
  FROM latest l JOIN audit a USING (transfer_key)
  WHERE a.status = 'complete' AND l.seq >= 0 AND l.seq < a.declared
  GROUP BY l.transfer_key
)
SELECT a.transfer_key,
       split_part(a.transfer_key, '|', 1) || '_' ||
         translate(substr(a.transfer_key, strpos(a.transfer_key, '|') + 1), '.:', '__') || '.pcap' AS file_name,
       coalesce(b.n_chunks, 0)::INT AS n_chunks,
       coalesce(octet_length(b.content), 0)::BIGINT AS n_bytes,
       md5(coalesce(b.content, ''::BLOB)) AS md5,
       coalesce(b.content, ''::BLOB) AS content
FROM audit a LEFT JOIN built b USING (transfer_key)
WHERE a.status = 'complete'"""
