"""Batch jobs over capture files: listing, packets, connections, files and alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.functions.binary import md5_hex
from capturelake.operators import alerts as al
from capturelake.operators import connections as cn
from capturelake.operators import http as hp
from capturelake.operators import packets as pk
from capturelake.plans.frame_jobs import frames
from capturelake.session import checkpoint_root, shared_dir
from capturelake.sources.captures import capture_bodies, read_capture_folder
from capturelake.sources.tables import read_table

log = logging.getLogger(__name__)


def capture_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The capture listing: a folder read with ``binaryFile``, or the stored listing table."""
    if folder is not None:
        return read_capture_folder(spark, folder)
    return read_table(spark, tables_dir, "capture_files")


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signature_rules")


def packet_table(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Decoded packets of ``files``, materialised once in the shared checkpoint folder.

    For jobs that read the packets along several branches (connections joined
    back to their packets, several output tables), so capture files are walked
    once.  ``with_payload=False`` keeps only each payload's length, which makes
    the materialised copy a small fraction of the captures.
    """
    checkpoint_root(files.sparkSession)
    decoded = pk.packet_headers(pk.packet_scan(files))
    if not with_payload:
        decoded = decoded.withColumn("plen", F.coalesce(F.octet_length("payload"), F.lit(0))).drop("payload")
    return decoded.checkpoint()


def headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded packets for single-pass jobs (not materialised)."""
    return pk.packet_headers(pk.packet_scan(capture_files(spark, tables_dir)))


def shared_headers(spark: SparkSession, tables_dir: str, with_payload: bool = True) -> DataFrame:
    """Decoded packets for jobs that read them on several branches (materialised)."""
    return packet_table(capture_files(spark, tables_dir), with_payload)


def capture_scan_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """path, length and the body after the 24-byte file header (empty when too short)."""
    return capture_bodies(capture_files(spark, tables_dir, folder))


def packet_scan_job(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Packets of every readable capture; files that could not be read go to their own table."""
    files = capture_files(spark, tables_dir)
    unreadable = pk.capture_formats(files).where(F.col("format") != "pcap")
    target = report_dir or shared_dir(spark, "unreadable-captures")
    unreadable.write.mode("overwrite").parquet(target)
    log.info("unreadable capture files: %d (listed in %s)", spark.read.parquet(target).count(), target)
    return pk.packet_scan(files, with_layout=False)


def capture_format_census_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format, byte order, precision, snap length, link type, records and truncation per file."""
    return pk.capture_format_census(capture_files(spark, tables_dir))


def capture_file_digests_job(spark: SparkSession, tables_dir: str, padded: bool = True) -> DataFrame:
    """MD5 and length of every capture file, empty ones included (``padded=False``: no leading zeros)."""
    files = capture_files(spark, tables_dir)
    return files.select("path", F.col("length").cast("bigint").alias("length"),
                        md5_hex(F.col("content"), padded).alias("md5"))


def packet_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ethernet, IPv4/IPv6 and TCP/UDP header fields of every Ethernet packet."""
    return pk.packet_headers(pk.packet_scan(capture_files(spark, tables_dir))).select(*pk.PACKET_HEADER_COLUMNS)


def list_capture_packets_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` packets of each capture; each file's walk stops after ``n`` records."""
    first = pk.packet_scan(capture_files(spark, tables_dir), per_file=n)
    return pk.packet_headers(first).select(
        "path", "packet_no", "ts_ns", "cap_len", "orig_len", "src_ip", "dst_ip", "protocol",
        "src_port", "dst_port")


def connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First time, endpoints, protocol, service, packets and payload bytes per connection."""
    return cn.connections(headers(spark, tables_dir))


def connection_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and per-direction packets and bytes of every connection."""
    return cn.connection_flows(headers(spark, tables_dir))


def flow_sessions_job(spark: SparkSession, tables_dir: str, idle_ns: int = 60 * 1_000_000_000) -> DataFrame:
    """Sessions of each connection separated by idle gaps longer than ``idle_ns``."""
    return cn.flow_sessions(shared_headers(spark, tables_dir, with_payload=False), idle_ns)


def service_hourly_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections, packets and payload bytes per hour, protocol and service."""
    return cn.service_hourly_traffic(headers(spark, tables_dir))


def top_talkers_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` source addresses that sent the most payload bytes (ties by address text)."""
    return cn.top_talkers(headers(spark, tables_dir), k)


def packet_protocol_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets, original and captured bytes per capture, EtherType and IP protocol."""
    return cn.packet_protocol_mix(headers(spark, tables_dir))


def host_contact_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the address graph, labelled by the least address text."""
    return cn.contact_components(headers(spark, tables_dir))


def approx_heavy_connections_job(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Connections carrying at least ``share`` of all conversation packets, with their counts."""
    return cn.heavy_connections(headers(spark, tables_dir), share)


def recovered_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete HTTP response bodies, named from the matching request's target."""
    return hp.recovered_files(headers(spark, tables_dir))


def recovered_file_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovered files grouped by digest: size, copies, captures and distinct names."""
    return hp.recovered_file_digests(hp.recovered_files(headers(spark, tables_dir)))


def http_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every HTTP request with method, target, host and the status of the matching response."""
    return hp.http_transactions(headers(spark, tables_dir))


def signature_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per (connection, rule) whose pattern occurs inside one packet payload."""
    return al.signature_alerts(shared_headers(spark, tables_dir), rules(spark, tables_dir))


def alert_summary_by_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts, captures, sources and first time per rule, rules that never fired included."""
    r = rules(spark, tables_dir)
    return al.alert_summary_by_rule(al.signature_alerts(shared_headers(spark, tables_dir), r), r)


def analyse_files(spark: SparkSession, files: DataFrame, rule_table: DataFrame, out_dir: str) -> DataFrame:
    """Write connection, recovered-file and alert tables for ``files``; return a per-file summary."""
    hdr = packet_table(files)
    cn.connections(hdr).write.mode("overwrite").parquet(f"{out_dir}/connections")
    hp.recovered_files(hdr).write.mode("overwrite").parquet(f"{out_dir}/recovered_files")
    al.signature_alerts(hdr, rule_table).write.mode("overwrite").parquet(f"{out_dir}/alerts")
    counts = [
        spark.read.parquet(f"{out_dir}/connections").groupBy("path").agg(F.count(F.lit(1)).alias("n_connections")),
        spark.read.parquet(f"{out_dir}/recovered_files").groupBy("path").agg(F.count(F.lit(1)).alias("n_files")),
        spark.read.parquet(f"{out_dir}/alerts").groupBy("path").agg(F.count(F.lit(1)).alias("n_alerts")),
    ]
    census = pk.capture_format_census(files).select(
        "path", (F.col("format") == "pcap").alias("readable"), F.col("n_records").alias("n_packets"))
    summary = census
    for c in counts:
        summary = summary.join(c, "path", "left")
    return summary.select("path", "readable", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                for c in ("n_packets", "n_connections", "n_files", "n_alerts")])


def analyse_captures_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write connection, recovered-file and alert tables for ``files``; return a per-file summary."""
    out = out_dir or shared_dir(spark, "analysis")
    return analyse_files(spark, capture_files(spark, tables_dir, folder), rules(spark, tables_dir), out)


def exported_captures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild complete transfers, export them as files, and list the exported folder.

    ``path`` of each listed file is its file name, so results name the transfer.
    """
    from capturelake.operators.transfers import rebuilt_chunk_rows
    from capturelake.sources.captures import export_chunk_rows

    folder = out_dir or shared_dir(spark, "rebuilt-captures")
    export_chunk_rows(rebuilt_chunk_rows(frames(spark, tables_dir)), folder)
    listed = read_capture_folder(spark, folder)
    return listed.withColumn("path", F.regexp_extract("path", r"([^/]*)$", 1))


def frames_to_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First time, endpoints, protocol, service, packets and payload bytes per connection."""
    files = exported_captures(spark, tables_dir)
    return cn.connections(pk.packet_headers(pk.packet_scan(files)))


def frames_to_alerts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild whole captures from the log, export them, and write the signature alerts found in them."""
    files = exported_captures(spark, tables_dir)
    alerts = al.signature_alerts(packet_table(files), rules(spark, tables_dir))
    target = out_dir or shared_dir(spark, "alerts")
    alerts.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


CAPTURE_SCAN_SQL = """
SELECT path, length, unhex(substr(hex(content), 49)) AS body FROM capture_files"""

CAPTURE_FILE_DIGESTS_SQL = "SELECT path, length, md5(content) AS md5 FROM capture_files"
