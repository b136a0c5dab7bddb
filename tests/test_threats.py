"""Threat reports and stored-transfer replay against brute force over whole tables and small built rows."""

import hashlib
import os
from collections import defaultdict

import pytest

from capturelake.operators import behaviour
from capturelake.operators.indicators import _bits
from capturelake.operators.packets import packet_scan
from capturelake.operators.replay import frames_of_cells
from capturelake.plans import capture_jobs, cell_jobs, threat_jobs
from capturelake.sources.captures import read_capture_folder
from capturelake.sources.tables import read_table

EVENTS = "ts_ns long, src_ip string, dst_ip string, dst_port int, protocol int"


def brute_beacons(rows, min_contacts=10, min_regularity=0.8):
    times = defaultdict(set)
    for ts, *channel in rows:
        times[tuple(channel)].add(ts)
    out = set()
    for channel, found in times.items():
        found = sorted(found)
        gaps = sorted(b - a for a, b in zip(found, found[1:]))
        if len(found) < min_contacts or not gaps:
            continue
        middle = gaps[(len(gaps) - 1) // 2]
        share = sum(abs(g - middle) * 10 <= middle for g in gaps) / len(gaps)
        if share >= min_regularity:
            out.add((*channel, len(found), found[0], found[-1], middle, share))
    return out


def brute_scans(rows, window, least):
    by_source = defaultdict(set)
    for ts, src, *target in rows:
        by_source[src].add((ts, *target))
    out = set()
    for src, events in by_source.items():
        events = sorted(events, key=lambda e: e[0])
        best, inside, stop = None, defaultdict(int), 0
        for i, (start, *_) in enumerate(events):
            while stop < len(events) and events[stop][0] < start + window:
                inside[events[stop][1:]] += 1
                stop += 1
            if best is None or len(inside) > best[0]:
                best = (len(inside), start, len({t[0] for t in inside}), len({t[1] for t in inside}))
            inside[events[i][1:]] -= 1
            if not inside[events[i][1:]]:
                del inside[events[i][1:]]
        if best[0] >= least:
            out.add((src, best[1], best[0], best[2], best[3]))
    return out


@pytest.fixture(scope="module")
def event_rows(spark, small_tables):
    columns = ("ts_ns", "src_ip", "dst_ip", "dst_port", "protocol")
    return [tuple(r) for r in read_table(spark, small_tables, "connection_events").select(*columns).collect()]


def test_beacons_match_brute_force(spark, small_tables, event_rows):
    found = {tuple(r) for r in threat_jobs.beacon_detection_job(spark, small_tables).collect()}
    assert found and found == brute_beacons(event_rows)
    loose = {tuple(r) for r in threat_jobs.beacon_detection_job(spark, small_tables, 2, 0.0).collect()}
    assert loose == brute_beacons(event_rows, 2, 0.0)


@pytest.mark.parametrize("window, least", [(600_000_000_000, 50), (3_600_000_000_000, 2), (1, 1)])
def test_scans_match_brute_force(spark, small_tables, event_rows, window, least):
    found = {tuple(r) for r in threat_jobs.scan_detection_job(spark, small_tables, window, least).collect()}
    assert found == brute_scans(event_rows, window, least)


def test_missing_port_is_a_value_and_windows_are_half_open(spark):
    rows = [(t * 100, "a", "b", None, 1) for t in range(10)] + [(0, "s", "x", None, 1), (9, "s", "y", 5, 6), (10, "s", "z", 5, 6)]
    events = spark.createDataFrame(rows + rows[:3], EVENTS)
    assert [tuple(r) for r in behaviour.beacons(events).collect()] == [("a", "b", None, 1, 10, 0, 900, 100, 1.0)]
    assert [tuple(r) for r in behaviour.scans(events, 10, 2).collect()] == [("s", 0, 2, 2, 2)]


def test_addresses_compare_by_value():
    assert _bits("2001:db8::1") == _bits("2001:db8:0:0:0:0:0:1")
    assert _bits("10.1.2.3/8") == "4" + "00001010"
    assert [_bits(v) for v in (None, "", "10.0.0", "10.0.0.0/255.0.0.0", "10.0.0.0/", "fe80::1%1", "10.0.0.0/33")] == [None] * 7


def test_indicator_matches_by_plain_comparison(spark, small_tables):
    """Adds a range, a parent domain and a digest taken from the captures to the given list."""
    from capturelake.operators.indicators import indicator_matches

    headers = capture_jobs.shared_headers(spark, small_tables)
    connections = capture_jobs.connections_job(spark, small_tables).collect()
    requests = [r for r in capture_jobs.http_transactions_job(spark, small_tables).collect() if r.host]
    file = capture_jobs.recovered_files_job(spark, small_tables).drop("content").first()
    network = next(c.src_ip for c in connections if "." in c.src_ip)
    domain = requests[0].host.split(":")[0].split(".", 1)[1]
    rows = [(1, "ip", f" {network}/32 "), (2, "host", domain.upper() + "."), (3, "md5", file.md5.upper()), (4, "md5", None),
            (5, "IP", network), (6, "host", domain[1:]), (7, "ip", "::/0")]
    found = {tuple(r) for r in indicator_matches(headers, spark.createDataFrame(rows, "indicator_id long, kind string, value string")).collect()}
    expected = {(*c[:6], 1, "ip") for c in connections if network in (c.src_ip, c.dst_ip)}
    expected |= {(*c[:6], 7, "ip") for c in connections if ":" in c.src_ip}
    expected |= {(*r[:6], 2, "host") for r in requests if ("." + r.host.split(":")[0].lower().rstrip(".")).endswith("." + domain.lower())}
    assert {f for f in found if f[6] != 3} == expected
    assert (*file[:6], 3, "md5") in found


def test_evidence_files_hold_the_connection_packets(spark, small_tables, tmp_path):
    out = str(tmp_path / "evidence")
    rows = threat_jobs.alert_evidence_captures_job(spark, small_tables, out).collect()
    alerts = capture_jobs.signature_alerts_job(spark, small_tables).select("path", "protocol", "src_ip", "src_port", "dst_ip", "dst_port").distinct()
    assert rows and {tuple(r[:6]) for r in rows} == {tuple(r) for r in alerts.collect()}
    counts = {tuple(c[:6]): c.n_packets for c in capture_jobs.connections_job(spark, small_tables).collect()}
    packets = defaultdict(list)
    for p in packet_scan(read_capture_folder(spark, out)).collect():
        packets[os.path.basename(p.path)].append(p)
    source = {(p.path, p.ts_ns, p.orig_len, bytes(p.data)) for p in capture_jobs.packet_scan_job(spark, small_tables).collect()}
    for r in rows:
        content = open(f"{out}/{r.file_name}", "rb").read()
        assert (r.n_bytes, r.md5) == (len(content), hashlib.md5(content).hexdigest())
        assert r.n_packets == len(packets[r.file_name]) == counts[tuple(r[:6])]
        held = sorted(packets[r.file_name], key=lambda p: p.packet_no)
        assert [p.ts_ns for p in held] == sorted(p.ts_ns for p in held)
        assert all((r.path, p.ts_ns, p.orig_len, bytes(p.data)) in source for p in held)


def test_replayed_frames_decode_to_their_cells(spark, small_tables, tmp_path):
    from capturelake.operators.frames import decode_frames

    out = str(tmp_path / "replay")
    rows = cell_jobs.replay_stored_transfers_job(spark, small_tables, out_dir=out).collect()
    sent = spark.read.parquet(f"{out}/messages")
    assert sent.select("partition", "offset").distinct().count() == len(rows)
    back = {(f.transfer_key, f.seq): f for f in decode_frames(sent).collect()}
    assert len(back) == len(rows) and all(f.error is None for f in back.values())
    cells = {(c.row_key, c.qualifier): bytes(c.value) for c in cell_jobs.latest_cell_view_job(spark, small_tables).where("family = 'chunks'").collect()}
    for (key, seq), f in back.items():
        stored = cells[key, "65535" if seq == -1 else str(seq)]
        assert int(stored) == f.declared_chunks if seq == -1 else stored == bytes(f.payload)
    assert len(rows) + spark.read.parquet(f"{out}/set_aside").count() == len(cells)


def test_cells_that_no_frame_can_stand_for(spark):
    keys = ["5|192.0.2.1", "-5|2001:db8:0:0:0:0:0:1", "5|2001:db8::1", "05|192.0.2.1", "5|192.0.2.999", "5", "5|0:1:0:0:0:0:0:1", "5|x.y.z.w"]
    rows = [(k, "chunks", "0", b"p") for k in keys] + [(keys[0], "chunks", q, v) for q, v in
            [("65535", b" 7\n"), ("01", b"p"), ("2147483648", b"p"), ("-1", b"1"), ("3", b"")]] + [(keys[1], "chunks", "65535", b"many")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value binary").selectExpr("*", "timestamp'2026-02-02' as cell_ts")
    found = {(r.row_key, r.qualifier) for r in frames_of_cells(cells).where("value is not null").collect()}
    assert found == {(keys[0], "0"), (keys[1], "0"), (keys[0], "65535"), (keys[0], "3")}
