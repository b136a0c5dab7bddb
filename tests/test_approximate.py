"""Approximate queries checked against exact answers computed with Spark on the same rows."""

from pyspark.sql import functions as F

from capturelake.operators.frames import good_frames
from capturelake.operators.transfers import approx_distinct_senders, approx_transfer_size_quantiles, transfer_sizes
from capturelake.plans import capture_jobs, frame_jobs


def test_distinct_estimates_within_ten_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    frames = frame_jobs.frames(spark, tables)
    est = {r["capture_date"]: r for r in approx_distinct_senders(frames).collect()}
    exact = (good_frames(frames)
             .groupBy(F.to_date(F.timestamp_seconds("capture_ts")).alias("capture_date"))
             .agg(F.count_distinct("sender").alias("s"), F.count_distinct("transfer_key").alias("t")).collect())
    assert set(est) == {r["capture_date"] for r in exact}
    for r in exact:
        assert abs(est[r["capture_date"]]["senders_est"] - r["s"]) <= 0.1 * r["s"]
        assert abs(est[r["capture_date"]]["transfers_est"] - r["t"]) <= 0.1 * r["t"]


def test_size_quantiles_rank_error(spark, data_root):
    frames = frame_jobs.frames(spark, f"{data_root}/sf0.01")
    sizes = sorted(r["n_bytes"] for r in transfer_sizes(frames).collect())
    rows = approx_transfer_size_quantiles(frames).collect()
    assert {r["q"] for r in rows} == {0.5, 0.9, 0.99}
    n = len(sizes)
    for r in rows:
        assert r["n_transfers"] == n and r["n_bytes_est"] in sizes
        lo = sum(1 for s in sizes if s < r["n_bytes_est"]) / n
        hi = sum(1 for s in sizes if s <= r["n_bytes_est"]) / n
        assert lo - 0.01 <= r["q"] <= hi + 0.01


def test_heavy_connections_bounds(spark, small_tables):
    heavy = {tuple(r[:6]): r["packets_est"] for r in capture_jobs.approx_heavy_connections_job(spark, small_tables).collect()}
    conns = capture_jobs.connections_job(spark, small_tables).collect()
    total = sum(r["n_packets"] for r in conns)
    for r in conns:
        key = tuple(r[:6])
        if r["n_packets"] >= 0.01 * total:
            assert key in heavy and r["n_packets"] <= heavy[key] <= r["n_packets"] + 0.001 * total
        if r["n_packets"] < 0.005 * total:
            assert key not in heavy
