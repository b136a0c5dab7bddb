"""Connection reports against brute-force pandas versions over the same decoded packets."""

import os

import pandas as pd
import pytest

from capturelake.operators import connections as cn
from capturelake.operators.packets import packet_headers, packet_scan

KEY = ["path", "protocol", "src_ip", "src_port", "dst_ip", "dst_port"]


@pytest.fixture(scope="module")
def packets(spark, small_tables):
    files = spark.read.parquet(os.path.join(small_tables, "capture_files.parquet"))
    hdr = packet_headers(packet_scan(files)).checkpoint()
    pdf = hdr.toPandas()
    pdf["plen"] = pdf["payload"].map(lambda b: 0 if b is None else len(b))
    return hdr, pdf


def brute_connections(pdf):
    conv = pdf[pdf["protocol"].isin([6, 17]) & pdf["src_port"].notna() & pdf["dst_port"].notna()].copy()
    conv = conv.sort_values(["ts_ns", "packet_no"])
    out = {}
    for r in conv.itertuples():
        a, b = (r.src_ip, int(r.src_port)), (r.dst_ip, int(r.dst_port))
        canon = (r.path, int(r.protocol), min(a, b), max(a, b))
        if canon not in out:
            out[canon] = dict(path=r.path, protocol=int(r.protocol), src_ip=a[0], src_port=a[1], dst_ip=b[0],
                              dst_port=b[1], ts_ns=int(r.ts_ns), last=int(r.ts_ns), addr_family=int(r.addr_family),
                              n=0, bytes=0, fwd_n=0, fwd_b=0)
        c = out[canon]
        c["n"] += 1
        c["bytes"] += int(r.plen)
        c["last"] = max(c["last"], int(r.ts_ns))
        if a == (c["src_ip"], c["src_port"]):
            c["fwd_n"] += 1
            c["fwd_b"] += int(r.plen)
    return list(out.values())


def service(c):
    for port in (c["dst_port"], c["src_port"]):
        if port in (21, 25, 80, 110, 143):
            return port
    return None


def test_connections_and_flows(packets):
    hdr, pdf = packets
    want = brute_connections(pdf)
    got = sorted(tuple(r) for r in cn.connections(hdr).collect())
    assert got == sorted((c["path"], c["protocol"], c["src_ip"], c["src_port"], c["dst_ip"], c["dst_port"],
                          c["ts_ns"], c["addr_family"], service(c), c["n"], c["bytes"]) for c in want)
    flows = sorted(tuple(r) for r in cn.connection_flows(hdr).collect())
    assert flows == sorted((c["path"], c["protocol"], c["src_ip"], c["src_port"], c["dst_ip"], c["dst_port"],
                            c["last"] - c["ts_ns"], c["fwd_n"], c["fwd_b"], c["n"] - c["fwd_n"],
                            c["bytes"] - c["fwd_b"]) for c in want)


def test_top_talkers_and_protocol_mix(packets):
    hdr, pdf = packets
    sent = pdf[pdf["src_ip"].notna()].groupby("src_ip").agg(b=("plen", "sum"), n=("plen", "size")).reset_index()
    sent = sent.sort_values(["b", "src_ip"], ascending=[False, True]).head(10)
    got = [(r["rank"], r["src_ip"], r["sent_bytes"], r["n_packets"]) for r in cn.top_talkers(hdr).collect()]
    assert sorted(got) == [(i + 1, r.src_ip, int(r.b), int(r.n)) for i, r in enumerate(sent.itertuples())]
    mix = pdf.groupby(["path", "ethertype", "protocol"], dropna=False).agg(
        n=("plen", "size"), o=("orig_len", "sum"), c=("cap_len", "sum")).reset_index()
    want = sorted((r.path, None if pd.isna(r.ethertype) else int(r.ethertype),
                   None if pd.isna(r.protocol) else int(r.protocol), int(r.n), int(r.o), int(r.c))
                  for r in mix.itertuples())
    got = sorted((tuple(r) for r in cn.packet_protocol_mix(hdr).collect()),
                 key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))
    want = sorted(want, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))
    assert got == want


def test_service_hours_and_components(packets):
    hdr, pdf = packets
    conns = brute_connections(pdf)
    hours = {}
    for c in conns:
        hour = (c["ts_ns"] // 1000 - (c["ts_ns"] // 1000) % 3_600_000_000, c["protocol"], service(c))
        h = hours.setdefault(hour, [0, 0, 0])
        h[0] += 1
        h[1] += c["n"]
        h[2] += c["bytes"]
    got = {(int(r["hour"].timestamp() * 1_000_000) if r["hour"].tzinfo else
            int(pd.Timestamp(r["hour"], tz="UTC").value // 1000), r["protocol"], r["service"]):
           [r["n_connections"], r["n_packets"], r["payload_bytes"]] for r in cn.service_hourly_traffic(hdr).collect()}
    assert got == hours
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for c in conns:
        a, b = find(c["src_ip"]), find(c["dst_ip"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for ip in list(parent):
        members.setdefault(find(ip), []).append(ip)
    want = sorted((ip, min(m), len(m)) for m in members.values() for ip in m)
    assert sorted(tuple(r) for r in cn.contact_components(hdr).collect()) == want
