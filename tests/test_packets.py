import hashlib
import struct

from capturelake.operators.connections import connections
from capturelake.operators.http import http_transactions, recovered_files
from capturelake.operators.packets import capture_format_census, capture_formats, packet_headers, packet_scan

FILE_HEADER = bytes.fromhex("D4C3B2A1020004000000000000000000FFFF000001000000")
UDP_PACKET = bytes.fromhex(
    "020000000002020000000001" "0800"
    "4500001F000100004011" "8E96" "C0000201C6336402"
    "C0000035000B0000" "616263")


def record(packet: bytes, sec=1452596778, frac=123456, order="<", orig=None) -> bytes:
    return struct.pack(order + "IIII", sec, frac, len(packet), orig or len(packet)) + packet


def files(spark, blobs):
    return spark.createDataFrame(list(blobs.items()), "path string, content binary")


def test_one_packet_capture(spark):
    blob = FILE_HEADER + record(UDP_PACKET)
    assert len(blob) == 85
    rows = packet_headers(packet_scan(files(spark, {"one": blob}))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["ts_ns"] == 1452596778123456000 and r["cap_len"] == 45
    assert (r["src_ip"], r["src_port"], r["dst_ip"], r["dst_port"]) == ("192.0.2.1", 49152, "198.51.100.2", 53)
    assert r["protocol"] == 17 and r["addr_family"] == 2 and bytes(r["payload"]) == b"abc"
    assert r["src_mac"] == "02:00:00:00:00:01" and r["dst_mac"] == "02:00:00:00:00:02" and r["ethertype"] == 0x0800
    conn = connections(packet_headers(packet_scan(files(spark, {"one": blob})))).collect()[0]
    assert conn["service"] is None and conn["n_packets"] == 1 and conn["payload_len"] == 3


def test_byte_orders_precisions_and_truncation(spark):
    big = bytes.fromhex("A1B2C3D4000200040000000000000000 0000FFFF00000001".replace(" ", ""))
    nano = bytes.fromhex("4D3CB2A1") + FILE_HEADER[4:]
    padded = UDP_PACKET + b"\x00" * 5
    blobs = {
        "big": big + record(UDP_PACKET, order=">"),
        "nano": nano + record(UDP_PACKET, frac=7),
        "cut": FILE_HEADER + record(UDP_PACKET) + record(UDP_PACKET)[:-3],
        "head": FILE_HEADER,
        "ng": bytes.fromhex("0A0D0D0A") + b"\x00" * 40,
        "text": b"hello world, not a capture",
        "pad": FILE_HEADER + record(padded),
    }
    df = files(spark, blobs)
    scan = {(r["path"], r["packet_no"]): r for r in packet_scan(df).collect()}
    assert set(scan) == {("big", 0), ("nano", 0), ("cut", 0), ("pad", 0)}
    assert scan[("big", 0)]["ts_ns"] == 1452596778123456000
    assert scan[("nano", 0)]["ts_ns"] == 1452596778000000007
    hdr = {r["path"]: r for r in packet_headers(packet_scan(df)).collect()}
    assert bytes(hdr["pad"]["payload"]) == b"abc"
    census = {r["path"]: r for r in capture_format_census(df).collect()}
    assert census["cut"]["truncated"] is True and census["cut"]["n_records"] == 1
    assert census["big"]["byte_order"] == "big" and census["nano"]["precision"] == "ns"
    assert census["head"]["n_records"] == 0 and census["ng"]["format"] == "pcapng"
    assert census["text"]["format"] == "unknown"
    assert {r["path"]: r["format"] for r in capture_formats(df).collect()} == {p: r["format"] for p, r in census.items()}


def eth_ip_tcp(src, dst, sport, dport, seq, flags, payload=b"", options=b""):
    doff = (20 + len(options)) // 4
    tcp = struct.pack(">HHIIBBHHH", sport, dport, seq, 0, doff << 4, flags, 65535, 0, 0) + options + payload
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(tcp), 1, 0, 64, 6, 0, bytes(src), bytes(dst)) + tcp
    return b"\x02\x00\x00\x00\x00\x02\x02\x00\x00\x00\x00\x01\x08\x00" + ip


def test_http_file_recovery_with_reordering_and_wraparound(spark):
    client, server = [10, 0, 0, 1], [10, 0, 0, 2]
    body = bytes(range(256)) * 3
    request = b"GET /page_1.html HTTP/1.1\r\nHost:  example.test \r\n\r\n"
    response = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + body
    isn_c, isn_s = (1 << 32) - 100, 5000
    pkts = [eth_ip_tcp(client, server, 40000, 80, isn_c, 0x02, options=b"\x02\x04\x05\xb4"),
            eth_ip_tcp(server, client, 80, 40000, isn_s, 0x12),
            eth_ip_tcp(client, server, 40000, 80, (isn_c + 1) % (1 << 32), 0x18, request)]
    first, second = response[:400], response[400:]
    seg2 = eth_ip_tcp(server, client, 80, 40000, isn_s + 1 + 400, 0x18, second)
    seg1 = eth_ip_tcp(server, client, 80, 40000, isn_s + 1, 0x18, first)
    pkts += [seg2, seg1, seg1]
    blob = FILE_HEADER + b"".join(record(p, frac=i) for i, p in enumerate(pkts))
    hdr = packet_headers(packet_scan(files(spark, {"web": blob})))
    got = recovered_files(hdr).collect()
    assert len(got) == 1
    assert got[0]["filename"] == "/page_1.html" and got[0]["md5"] == hashlib.md5(body).hexdigest()
    assert (got[0]["src_ip"], got[0]["dst_port"]) == ("10.0.0.1", 80)
    tx = http_transactions(hdr).collect()
    assert [(r["method"], r["target"], r["host"], r["status"]) for r in tx] == [
        ("GET", "/page_1.html", "example.test", 200)]
    holed = FILE_HEADER + b"".join(record(p) for p in pkts[:4])
    assert recovered_files(packet_headers(packet_scan(files(spark, {"web": holed})))).count() == 0


def test_rules_match_like_a_plain_search(spark):
    import random

    from capturelake.operators.alerts import match_rules

    rng = random.Random(3)
    draw = lambda low, high: bytes(rng.choice(b"\x00\x00ab\xff") for _ in range(rng.randint(low, high)))
    payloads = [None, b"", b"a", *(draw(0, 40) for _ in range(300)), bytes(70_000) + b"abab"]
    patterns = [None, b"", *(draw(1, 9) for _ in range(150)), payloads[5], bytes(60_000)]
    packets = spark.createDataFrame([(i, 6, 1, 2, p) for i, p in enumerate(payloads)],
                                    "packet_no int, protocol int, src_port int, dst_port int, payload binary")
    rules = spark.createDataFrame([(i, rng.choice([None, 6, 17]), rng.choice([None, 1, 2, 3]), p) for i, p in enumerate(patterns)],
                                  "rule_id int, protocol int, service int, pattern binary")
    want = sorted((i, r["rule_id"]) for i, p in enumerate(payloads) for r in rules.collect()
                  if p and r["pattern"] and bytes(r["pattern"]) in p and r["protocol"] != 17 and r["service"] != 3)
    for limit in (64 << 20, 0):
        got = match_rules(packets, rules, broadcast_limit_bytes=limit)
        assert "NestedLoop" not in got._jdf.queryExecution().toString()
        assert sorted((r["packet_no"], r["rule_id"]) for r in got.collect()) == want
    assert match_rules(packets, rules.where("rule_id < 0")).count() == 0
    assert match_rules(packets.where("packet_no < 0"), rules).count() == 0


def test_alerts_match_brute_force(spark, small_tables):
    import os

    from capturelake.operators.alerts import signature_alerts
    from capturelake.operators.connections import oriented_packets

    files = spark.read.parquet(os.path.join(small_tables, "capture_files.parquet"))
    rules = spark.read.parquet(os.path.join(small_tables, "signature_rules.parquet")).collect()
    hdr = packet_headers(packet_scan(files)).checkpoint()
    got = sorted(tuple(r) for r in signature_alerts(hdr, spark.createDataFrame(rules)).collect())
    found = {}
    for p in oriented_packets(hdr).where("plen > 0").collect():
        for r in rules:
            pattern = bytes(r["pattern"])
            if not pattern or pattern not in bytes(p["payload"]):
                continue
            if r["protocol"] is not None and r["protocol"] != p["protocol"]:
                continue
            if r["service"] is not None and r["service"] not in (p["src_port"], p["dst_port"]):
                continue
            key = (p["path"], p["protocol"], p["conn_src_ip"], p["conn_src_port"], p["conn_dst_ip"],
                   p["conn_dst_port"], r["rule_id"])
            first, pkts = found.get(key, (p["ts_ns"], set()))
            found[key] = (min(first, p["ts_ns"]), pkts | {p["packet_no"]})
    want = sorted((*k, v[0], len(v[1])) for k, v in found.items())
    assert got == want and len(want) > 0


def test_header_edge_cases(spark):
    eth = bytes.fromhex("020000000002020000000001")
    udp = struct.pack(">HHHH", 1234, 53, 8 + 3, 0) + b"xyz"
    ip4 = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(udp), 1, 0, 64, 17, 0, bytes([10, 0, 0, 1]),
                      bytes([10, 0, 0, 2]))
    vlan = eth + b"\x81\x00\x00\x05\x08\x00" + ip4 + udp
    frag = eth + b"\x08\x00" + ip4[:6] + struct.pack(">H", 0x0004) + ip4[8:] + udp
    tcp6 = struct.pack(">HHIIBBHHH", 443, 50000, 7, 9, 7 << 4, 0x18, 1, 0, 0) + b"\x01\x01\x08\x0a" + b"\x00" * 4 + b"hi"
    ip6 = struct.pack(">IHBB16s16s", 0x60000000, len(tcp6), 6, 64, bytes.fromhex("20010db8" + "0" * 23 + "1"),
                      bytes.fromhex("fe80" + "0" * 27 + "2")) + tcp6
    v6 = eth + b"\x86\xdd" + ip6
    arp = eth + b"\x08\x06" + b"\x00" * 28
    whole = eth + b"\x08\x00" + ip4 + udp
    blob = FILE_HEADER + b"".join(record(p, frac=i)
                                  for i, p in enumerate([vlan, frag, v6, arp, whole[:44], whole[:40]]))
    rows = {r["packet_no"]: r for r in packet_headers(packet_scan(
        spark.createDataFrame([("edge", blob)], "path string, content binary"))).collect()}
    assert rows[0]["ethertype"] == 0x0800 and rows[0]["dst_port"] == 53 and bytes(rows[0]["payload"]) == b"xyz"
    assert rows[1]["protocol"] == 17 and rows[1]["src_port"] is None and rows[1]["payload"] is None
    assert (rows[2]["addr_family"], rows[2]["src_ip"], rows[2]["dst_ip"]) == (10, "2001:db8:0:0:0:0:0:1", "fe80:0:0:0:0:0:0:2")
    assert (rows[2]["src_port"], rows[2]["tcp_seq"], rows[2]["tcp_ack"], rows[2]["tcp_flags"]) == (443, 7, 9, 0x18)
    assert bytes(rows[2]["payload"]) == b"hi"
    assert rows[3]["ethertype"] == 0x0806 and rows[3]["protocol"] is None and rows[3]["src_ip"] is None
    assert rows[3]["src_mac"] == "02:00:00:00:00:01"
    assert rows[4]["src_ip"] == "10.0.0.1" and bytes(rows[4]["payload"]) == b"xy"
    assert rows[5]["src_ip"] == "10.0.0.1" and rows[5]["src_port"] is None and rows[5]["payload"] is None


def test_listing_stops_each_walk_after_n(spark, small_tables):
    import os

    from capturelake.plans import capture_jobs

    files = spark.read.parquet(os.path.join(small_tables, "capture_files.parquet"))
    full = packet_headers(packet_scan(files)).where("packet_no < 3").select("path", "packet_no", "src_ip").collect()
    listed = capture_jobs.list_capture_packets_job(spark, small_tables, 3).select("path", "packet_no", "src_ip")
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, full))


def test_header_values_beyond_31_bits_are_read_signed(spark):
    odd = FILE_HEADER[:20] + b"\xff\xff\xff\xff"
    blob = odd + struct.pack("<IIII", 1, 0, 4, 1 << 31) + b"abcd"
    row = packet_scan(files(spark, {"odd": blob})).collect()[0]
    assert (row["link_type"], row["orig_len"]) == (-1, -(1 << 31))


def http_capture(spark, *packets):
    """Decoded packets of one capture; each packet is (from client?, sequence number, flags, payload)."""
    ends = ([10, 0, 0, 1], 40000), ([10, 0, 0, 2], 80)
    made = [eth_ip_tcp(*(e[0] for e in (ends if up else ends[::-1])), *(e[1] for e in (ends if up else ends[::-1])), seq, flags, data)
            for up, seq, flags, data in packets]
    return packet_headers(packet_scan(files(spark, {"c": FILE_HEADER + b"".join(record(p, frac=i) for i, p in enumerate(made))})))


GET = b"GET /a HTTP/1.1\r\nHost: h\r\n\r\n"
FOUND = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi"


def test_reused_ports_keep_the_first_file(spark):
    headers = http_capture(spark, (True, 100, 2, b""), (False, 200, 2, b""), (True, 101, 24, GET), (False, 201, 24, FOUND),
                           (True, 900000, 2, b""), (False, 800000, 2, b""), (False, 800001, 24, FOUND.replace(b"hi", b"no")))
    assert bytes(recovered_files(headers).collect()[0]["content"]) == b"hi"


def test_capture_that_begins_with_the_response(spark):
    headers = http_capture(spark, (False, 201, 24, FOUND), (True, 101, 24, GET))
    row = recovered_files(headers).collect()[0]
    assert (row["filename"], bytes(row["content"]), row["src_port"]) == ("/a", b"hi", 80)


def test_response_of_unknown_length_is_no_file(spark):
    headers = http_capture(spark, (True, 101, 24, GET), (False, 201, 24, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n"))
    assert recovered_files(headers).count() == 0
    assert [r["status"] for r in http_transactions(headers).collect()] == [200]


def test_status_is_known_when_the_headers_are_cut_off(spark):
    headers = http_capture(spark, (True, 101, 24, GET), (False, 201, 24, b"HTTP/1.1 404 Not Found\r\nContent-Le"))
    assert [r["status"] for r in http_transactions(headers).collect()] == [404]


def test_traffic_just_before_the_hour_stays_in_it(spark):
    from capturelake.operators.connections import _hour_of_ns

    df = spark.createDataFrame([(1770001200000000000 - 100,)], "t bigint")
    assert df.select(_hour_of_ns(df["t"]).cast("bigint")).first()[0] == 1770001200 - 3600
