"""Jobs that look for intruders: behaviour in connection events, known indicators, evidence for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capturelake.operators import behaviour
from capturelake.operators.alerts import signature_alerts
from capturelake.operators.evidence import export_connections
from capturelake.operators.indicators import indicator_matches
from capturelake.operators.packets import packet_headers, packet_scan
from capturelake.plans.capture_jobs import capture_files, rules, shared_headers
from capturelake.session import checkpoint_root, shared_dir
from capturelake.sources.tables import read_table


def beacon_detection_job(spark: SparkSession, tables_dir: str, min_contacts: int = 10, min_regularity: float = 0.8) -> DataFrame:
    """Hosts that contact one service at near-regular intervals, as implants that call home do."""
    return behaviour.beacons(read_table(spark, tables_dir, "connection_events"), min_contacts, min_regularity)


def scan_detection_job(spark: SparkSession, tables_dir: str, window_ns: int = 600 * 1_000_000_000, min_targets: int = 50) -> DataFrame:
    """Hosts that try many addresses or ports in a short time."""
    return behaviour.scans(read_table(spark, tables_dir, "connection_events"), window_ns, min_targets)


def indicator_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections whose addresses, requested hosts or carried files are on the list of threat indicators."""
    return indicator_matches(shared_headers(spark, tables_dir), read_table(spark, tables_dir, "threat_indicators"))


def alert_evidence_captures_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the packets of every alerted connection into a capture file of its own."""
    checkpoint_root(spark)
    packets = packet_headers(packet_scan(capture_files(spark, tables_dir)), with_data=True)
    alerts = signature_alerts(packets, rules(spark, tables_dir)).checkpoint()
    return export_connections(packets, alerts, out_dir or shared_dir(spark, "evidence")).checkpoint()
