import os

from capturelake.operators.connections import flow_sessions, oriented_packets
from capturelake.operators.packets import packet_headers, packet_scan


def test_flow_sessions_match_brute_force(spark, small_tables):
    files = spark.read.parquet(os.path.join(small_tables, "capture_files.parquet"))
    hdr = packet_headers(packet_scan(files)).checkpoint()
    idle = 2_000_000_000
    got = sorted(tuple(r) for r in flow_sessions(hdr, idle).collect())
    pk = oriented_packets(hdr).toPandas().sort_values(["ts_ns", "packet_no"])
    want = []
    key = ["path", "protocol", "conn_src_ip", "conn_src_port", "conn_dst_ip", "conn_dst_port"]
    for k, g in pk.groupby(key, sort=False):
        session, prev, acc = 0, None, None
        for ts, plen in zip(g["ts_ns"], g["plen"]):
            if prev is not None and ts - prev > idle:
                want.append((*k, session, *acc))
                session += 1
                acc = None
            acc = [ts, ts, 1, plen] if acc is None else [acc[0], ts, acc[2] + 1, acc[3] + plen]
            prev = ts
        want.append((*k, session, *acc))
    assert got == sorted(tuple(int(x) if not isinstance(x, str) else x for x in w) for w in want)
    assert len(got) > 0
