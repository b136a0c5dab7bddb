"""The packaged analysis summary agrees with the individual jobs it combines."""

from collections import Counter

from capturelake.operators.alerts import alert_summary_by_rule
from capturelake.operators.http import recovered_file_digests
from capturelake.plans import capture_jobs
from capturelake.sources.captures import qualified_path


def test_analysis_summary_matches_individual_jobs(spark, small_tables, tmp_path):
    summary = {r["path"]: r for r in capture_jobs.analyse_captures_job(spark, small_tables,
                                                                        out_dir=str(tmp_path)).collect()}
    packets = Counter(r["path"] for r in capture_jobs.packet_scan_job(spark, small_tables).collect())
    conns = Counter(r["path"] for r in capture_jobs.connections_job(spark, small_tables).collect())
    files = Counter(r["path"] for r in capture_jobs.recovered_files_job(spark, small_tables).collect())
    alerts = Counter(r["path"] for r in capture_jobs.signature_alerts_job(spark, small_tables).collect())
    listing = [r["path"] for r in capture_jobs.capture_files(spark, small_tables).collect()]
    assert sorted(summary) == sorted(listing)
    for path, row in summary.items():
        assert row["n_packets"] == packets[path] and row["n_connections"] == conns[path]
        assert row["n_files"] == files[path] and row["n_alerts"] == alerts[path]
        if packets[path] > 0:
            assert row["readable"]
        if not row["readable"]:
            assert row["n_packets"] == row["n_connections"] == row["n_files"] == row["n_alerts"] == 0
    for table in ("connections", "recovered_files", "alerts"):
        assert spark.read.parquet(str(tmp_path / table)).count() >= 0


def test_exports_go_to_the_storage_that_spark_reads(spark):
    assert qualified_path(spark, "/exports/captures") == "file:/exports/captures"
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "viewfs://store/")
    settings.set("fs.viewfs.mounttable.store.link./exports", "file:///tmp")
    try:
        assert qualified_path(spark, "/exports/captures") == "viewfs://store/exports/captures"
    finally:
        settings.set("fs.defaultFS", before)


def test_alert_summary_counts_silent_rules_too(spark):
    alerts = spark.createDataFrame([("a", "10.0.0.1", 1, 50), ("a", "10.0.0.2", 1, 40), ("b", "10.0.0.1", 1, 60), ("b", "10.0.0.3", 2, 70)],
                                   "path string, src_ip string, rule_id bigint, first_ts_ns bigint")
    rules = spark.createDataFrame([(1,), (2,), (3,)], "rule_id int")
    found = sorted(tuple(r) for r in alert_summary_by_rule(alerts, rules).collect())
    assert found == [(1, 3, 2, 2, 40), (2, 1, 1, 1, 70), (3, 0, 0, 0, None)]


def test_recovered_files_grouped_by_digest(spark):
    files = spark.createDataFrame([("a", "x", b"one", "m1"), ("a", "x", b"one", "m1"), ("b", "w", b"one", "m1"), ("b", None, b"", "m2")],
                                  "path string, filename string, content binary, md5 string")
    found = sorted(tuple(r) for r in recovered_file_digests(files).collect())
    assert found == [("m1", 3, 3, 2, ["w", "x"]), ("m2", 0, 1, 1, [])]
