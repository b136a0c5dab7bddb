"""Batch jobs over the cell store: read views, scans, audits, rebuilds and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from capturelake.operators import cells as cl
from capturelake.operators.frames import frame_cells, frame_decode
from capturelake.operators.replay import frames_of_cells
from capturelake.session import checkpoint_root, shared_dir
from capturelake.functions.binary import be_int32
from capturelake.sources.captures import export_chunk_rows
from capturelake.sources.cells import CellTable
from capturelake.sources.messages import conform_messages, publish_messages
from capturelake.sources.tables import read_table

log = logging.getLogger(__name__)


def chunk_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chunk_cells")


def latest_cell_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every cell: row_key, family, qualifier, cell_ts, value[, n_versions]."""
    return cl.latest_cells(chunk_cells(spark, tables_dir), count_versions=True).select(
        "row_key", "family", "qualifier", "cell_ts", "value", "n_versions")


def key_range_scan_job(spark: SparkSession, tables_dir: str, start_key: str = "1770",
                       stop_key: str = "1771", family: str | None = None,
                       qualifier: str | None = None) -> DataFrame:
    """Latest cells of rows in a half-open key range, optionally one family or one column."""
    return cl.key_range_scan(chunk_cells(spark, tables_dir), start_key, stop_key, family, qualifier)


def replay_stored_transfers_job(spark: SparkSession, tables_dir: str, start_key: str | None = None, stop_key: str | None = None,
                                topic: str = "capture-chunks-replay", bootstrap_servers: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Publish the stored chunks of a key range again as frame messages; returns what was published.

    Messages go to the topic of a Kafka cluster, or else to the table ``out_dir/messages``.  Cells
    that no frame can stand for go to ``out_dir/set_aside``.
    """
    checkpoint_root(spark)
    out = out_dir or shared_dir(spark, "replay")
    found = frames_of_cells(chunk_cells(spark, tables_dir), start_key, stop_key).checkpoint()
    found.where("value is null").select("row_key", "qualifier", "cell_ts", "cell").write.mode("overwrite").parquet(f"{out}/set_aside")
    framed = found.where("value is not null")
    if bootstrap_servers:
        publish_messages(framed, topic, "row_key", "value", bootstrap_servers)
        return framed.select("row_key", "seq", F.lit(topic).alias("topic"), "value")
    # An id holds the number of the task and that of the row in it, which serve as partition and offset.
    place = framed.withColumn("id", F.monotonically_increasing_id())
    conform_messages(place.select(
        F.col("row_key").alias("key"), "value", F.lit(topic).alias("topic"), F.shiftright("id", 33).alias("partition"),
        F.col("id").bitwiseAND((1 << 33) - 1).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))).write.mode("overwrite").parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages").select(
        F.col("key").cast("string").alias("row_key"), be_int32(F.col("value"), 24).alias("seq"), "topic", "value")


_OBSERVED: dict[str, Observation] = {}


def wide_rows_job(spark: SparkSession, tables_dir: str, family: str = "chunks") -> DataFrame:
    """Wide rows of one family, with the number of rows returned observed in the same pass.

    The count is available from :func:`rows_scanned` once the rows have been computed.
    """
    seen = Observation("wide_rows_scanned")
    _OBSERVED["wide_rows"] = seen
    return cl.wide_rows(chunk_cells(spark, tables_dir), family).observe(
        seen, F.count(F.lit(1)).alias("rows_scanned"))


def rows_scanned() -> int | None:
    """Rows returned by the last computed :func:`wide_rows_job`, or None before it ran."""
    seen = _OBSERVED.get("wide_rows")
    if seen is None:
        return None
    count = seen.get.get("rows_scanned")
    log.info("wide rows scanned: %s", count)
    return count


def reassemble_partial_job(spark: SparkSession, tables_dir: str, family: str = "chunks",
                           first_seq: int = 1) -> DataFrame:
    """The older combiner: values of qualifiers first_seq..n_cells-1 concatenated in numeric order."""
    return cl.reassemble_partial(chunk_cells(spark, tables_dir), family, first_seq)


def cell_transfer_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against received chunks per stored transfer, with a status."""
    return cl.cell_transfer_audit(chunk_cells(spark, tables_dir))


def cell_version_compaction_job(spark: SparkSession, tables_dir: str, max_versions: int = 1,
                                table_path: str | None = None) -> DataFrame:
    """Compact a cell table in place; without ``table_path``, a working copy of chunk_cells."""
    if table_path is None:
        table = CellTable(spark, shared_dir(spark, "cell-table"))
        table.write_batch(chunk_cells(spark, tables_dir), 0)
    else:
        table = CellTable(spark, table_path)
    compacted = cl.compact_versions(table.versions(), max_versions, ("cell_ts", "batch", "partition", "offset"))
    table.replace_with(compacted)
    return table.versions().select("row_key", "family", "qualifier", "cell_ts", "value")


def cell_upsert_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the frame cells of the message log onto the stored cells and return the read view.

    A table that is absent is created from the stored cells; the cells of an existing one stay.
    The decoded frames (older layout, trailer under qualifier 65535) become a batch of their own.
    """
    table = CellTable(spark, table_path or shared_dir(spark, "cell-table"))
    if not table.exists():
        table.write_batch(chunk_cells(spark, tables_dir), 0)
    new = frame_cells(frame_decode(read_table(spark, tables_dir, "capture_messages")), "chunks", "65535")
    table.append(new)
    return table.read_view()


def key_range_value_counts_job(spark: SparkSession, tables_dir: str, start_key: str | None = None,
                               stop_key: str | None = None, family: str = "cf", qualifier: str = "so",
                               table_path: str | None = None) -> DataFrame:
    """Counts per value over a key range, also stored as cells (value, cf, count).

    A value that is not UTF-8 text is stored under ``\\x`` and its bytes in hex, so different
    values never share a cell.  Counts of earlier runs stay in the table.
    """
    counts = cl.value_counts(read_table(spark, tables_dir, "record_cells"), start_key, stop_key,
                             family, qualifier)
    table = CellTable(spark, table_path or shared_dir(spark, "value-counts"))
    text = F.col("value").cast("string")
    plain = F.is_valid_utf8(text) & ~text.startswith("\\x")
    key = F.when(plain, text).otherwise(F.concat(F.lit("\\x"), F.hex("value")))
    cells = counts.select(key.alias("row_key"), F.lit(family).alias("family"),
                          F.lit("count").alias("qualifier"), F.current_timestamp().alias("cell_ts"),
                          F.encode(F.col("n_rows").cast("string"), "UTF-8").alias("value"))
    table.create_if_absent()
    table.append(cells)
    return counts


def rebuild_complete_captures_job(spark: SparkSession, tables_dir: str, start_key: str | None = None,
                                  stop_key: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Scan, audit and rebuild stored transfers, write each complete one as a file.

    Returns the manifest of files written (read back from disk), keyed by transfer.
    """
    rows = cl.rebuild_rows_from_cells(chunk_cells(spark, tables_dir), start_key, stop_key)
    manifest = export_chunk_rows(rows, out_dir or shared_dir(spark, "captures"))
    return manifest.select("transfer_key", "file_name", "n_chunks", "n_bytes", "md5")


def store_then_rebuild_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Ingest the log's frames into a cell table, then rebuild complete captures from the stored cells.

    Trailers are stored under qualifier ``-1`` so no chunk number is shadowed;
    versions keep their message position, so equal times resolve as on the
    log.  The result must equal the direct rebuild from the log.
    """
    table = CellTable(spark, table_path or shared_dir(spark, "cell-table"))
    table.create_if_absent()
    cells = frame_cells(frame_decode(read_table(spark, tables_dir, "capture_messages")), "chunks", "-1")
    table.append(cells)
    rebuilt = cl.rebuild_from_cells(table.versions(), trailer_qualifier="-1",
                                    order=("cell_ts", "partition", "offset"))
    return rebuilt.drop("content")


LATEST_CELL_VIEW_SQL = """
SELECT row_key, family, qualifier, max(cell_ts) AS cell_ts, arg_max(value, cell_ts) AS value,
       count(*) AS n_versions
FROM chunk_cells GROUP BY row_key, family, qualifier"""

KEY_RANGE_SCAN_SQL = """
SELECT row_key, family, qualifier, max(cell_ts) AS cell_ts, arg_max(value, cell_ts) AS value
FROM chunk_cells WHERE row_key >= '1770' AND row_key < '1771'
GROUP BY row_key, family, qualifier"""

_CELL_TRANSFERS_SQL = r"""
latest AS (
  SELECT row_key, qualifier, arg_max(value, cell_ts) AS value
  FROM chunk_cells WHERE family = 'chunks' GROUP BY row_key, qualifier
),
t AS (
  SELECT row_key, value,
    CASE WHEN qualifier <> '65535' AND regexp_full_match(qualifier, '-?[0-9]+')
         THEN TRY_CAST(qualifier AS INT) END AS seq,
    CASE WHEN qualifier = '65535' THEN
      CASE WHEN regexp_full_match(regexp_replace(TRY(decode(value)), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
           THEN TRY_CAST(regexp_replace(TRY(decode(value)), '^\s+|\s+$', '', 'g') AS INT) END END AS declared
  FROM latest
),
audit AS (
  SELECT row_key, declared, received, min_seq, max_seq,
    CASE WHEN declared IS NULL THEN 'no_trailer' WHEN received < declared THEN 'short'
         WHEN received > declared THEN 'surplus'
         WHEN declared = 0 OR (min_seq = 0 AND max_seq = declared - 1) THEN 'complete'
         ELSE 'gapped' END AS status
  FROM (SELECT row_key, max(declared) AS declared, count(seq) AS received,
               min(seq) AS min_seq, max(seq) AS max_seq FROM t GROUP BY row_key)
)
"""

CELL_TRANSFER_AUDIT_SQL = "WITH " + _CELL_TRANSFERS_SQL + "SELECT * FROM audit"

REBUILD_COMPLETE_CAPTURES_SQL = "WITH " + _CELL_TRANSFERS_SQL + """,
built AS (
  SELECT t.row_key, count(*) AS n_chunks, unhex(string_agg(hex(t.value), '' ORDER BY t.seq)) AS content
  FROM t JOIN audit a USING (row_key)
  WHERE a.status = 'complete' AND t.seq >= 0 AND t.seq < a.declared GROUP BY t.row_key
)
SELECT a.row_key AS transfer_key,
       split_part(a.row_key, '|', 1) || '_' ||
         translate(substr(a.row_key, strpos(a.row_key, '|') + 1), '.:', '__') || '.pcap' AS file_name,
       coalesce(b.n_chunks, 0)::INT AS n_chunks, coalesce(octet_length(b.content), 0)::BIGINT AS n_bytes,
       md5(coalesce(b.content, ''::BLOB)) AS md5
FROM audit a LEFT JOIN built b USING (row_key) WHERE a.status = 'complete'"""

REASSEMBLE_PARTIAL_SQL = """
WITH latest AS (
  SELECT row_key, qualifier, arg_max(value, cell_ts) AS value
  FROM chunk_cells WHERE family = 'chunks' GROUP BY row_key, qualifier
),
t AS (
  SELECT row_key, value, count(*) OVER (PARTITION BY row_key) AS n_cells,
         CASE WHEN regexp_full_match(qualifier, '-?[0-9]+') THEN TRY_CAST(qualifier AS INT) END AS k
  FROM latest
)
SELECT row_key, max(n_cells)::INT AS n_cells,
       coalesce(unhex(string_agg(CASE WHEN k >= 1 AND k <= n_cells - 1 THEN hex(value) END, '' ORDER BY k)),
                ''::BLOB) AS content
FROM t GROUP BY row_key"""

KEY_RANGE_VALUE_COUNTS_SQL = """
WITH latest AS (
  SELECT row_key, arg_max(value, cell_ts) AS value FROM record_cells
  WHERE family = 'cf' AND qualifier = 'so' GROUP BY row_key
)
SELECT value, count(*) AS n_rows FROM latest GROUP BY value"""

CELL_VERSION_COMPACTION_SQL = """
SELECT row_key, family, qualifier, cell_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC) AS r
  FROM chunk_cells) WHERE r = 1"""


def _cell_upsert_sql() -> str:
    from capturelake.plans.frame_jobs import FRAMES_SQL

    return "WITH " + FRAMES_SQL + """,
newc AS (
  SELECT transfer_key AS row_key, 'chunks' AS family,
         CASE WHEN seq = -1 THEN '65535' ELSE seq::VARCHAR END AS qualifier,
         CASE WHEN seq = -1 THEN encode(declared_chunks::VARCHAR) ELSE payload END AS value,
         "timestamp" AS ts, 1 AS b, "partition", "offset"
  FROM good
),
allc AS (
  SELECT row_key, family, qualifier, value, cell_ts AS ts, 0 AS b, NULL::INT AS "partition", NULL::BIGINT AS "offset"
  FROM chunk_cells
  UNION ALL SELECT * FROM newc
)
SELECT row_key, family, qualifier, arg_max(value, (ts, b, "partition", "offset")) AS value, max(ts) AS version_ts
FROM allc GROUP BY row_key, family, qualifier"""


CELL_UPSERT_SQL = _cell_upsert_sql()
