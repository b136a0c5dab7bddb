"""Packets out of classic pcap files, and their protocol headers as columns.

Walking a capture file is inherently sequential (each record header gives the
length of the next), so :func:`packet_scan` runs one small Python loop per file
inside ``mapInArrow``; files are spread over tasks, and every packet leaves as a
row of an Arrow batch.  The same pass notes each packet's layer layout - the
EtherType after any 802.1Q tag, where the IP and transport headers start, the
IP protocol, the transport header length and where the IP payload ends - as
plain integer columns.  Field values (addresses as text, ports, TCP numbers,
payload slices) are then read by :func:`packet_headers` with shallow Spark SQL
expressions over those columns, so no deep expression tree exists for the
optimizer to copy into filters and joins downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: First four file bytes of classic pcap, as read big-endian: microsecond and
#: nanosecond timestamps, in either byte order.
PCAP_MAGIC = {
    b"\xa1\xb2\xc3\xd4": (">", "us"),
    b"\xd4\xc3\xb2\xa1": ("<", "us"),
    b"\xa1\xb2\x3c\x4d": (">", "ns"),
    b"\x4d\x3c\xb2\xa1": ("<", "ns"),
}
#: First four bytes of a pcapng section header block.
PCAPNG_MAGIC = b"\x0a\x0d\x0d\x0a"

PACKET_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("packet_no", T.LongType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("link_type", T.IntegerType()),
    T.StructField("cap_len", T.IntegerType()),
    T.StructField("orig_len", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

#: Layer layout noted while walking; offsets are 0-based into ``data``.
LAYOUT_FIELDS = ("ethertype", "l3", "addr_family", "protocol", "l4", "l4_len", "ip_end")
SCAN_SCHEMA = T.StructType(PACKET_SCHEMA.fields + [T.StructField(f, T.IntegerType()) for f in LAYOUT_FIELDS])

CENSUS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("byte_order", T.StringType()),
    T.StructField("precision", T.StringType()),
    T.StructField("snaplen", T.LongType()),
    T.StructField("link_type", T.IntegerType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("truncated", T.BooleanType()),
])


def pcap_header(content: bytes):
    """(byte order, precision, snaplen, link_type) of a classic pcap file, or None."""
    if content is None or len(content) < 24:
        return None
    kind = PCAP_MAGIC.get(bytes(content[:4]))
    if kind is None:
        return None
    import struct

    order, precision = kind
    snaplen, link_type = struct.unpack_from(order + "Ii", content, 16)
    return order, precision, snaplen, link_type


def pcap_records(content: bytes, order: str, precision: str):
    """Yield (ts_ns, cap_len, orig_len, start) for every whole record; also the end offset.

    Original lengths, like link types, are read as signed 32-bit, so any header value fits its column.

    Iteration stops at the first record whose header or data runs past the end of
    the file; the generator's return value is the offset where whole records end.
    """
    import struct

    scale = 1000 if precision == "us" else 1
    head = struct.Struct(order + "IIIi")
    pos, size = 24, len(content)
    while pos + 16 <= size:
        sec, frac, cap, orig = head.unpack_from(content, pos)
        start = pos + 16
        if start + cap > size:
            break
        yield sec * 1_000_000_000 + frac * scale, cap, orig, start
        pos = start + cap
    return pos


ETHERTYPE_IPV4, ETHERTYPE_IPV6, ETHERTYPE_VLAN = 0x0800, 0x86DD, 0x8100


def packet_layout(data: bytes, link_type: int) -> tuple:
    """Layer layout of one captured packet, as :data:`LAYOUT_FIELDS` (None where absent).

    Only Ethernet (link type 1) is decoded.  A layer whose header is unknown or
    cut short by the captured length leaves its fields and all later ones None.
    Transport offsets are given only for TCP or UDP and, for IPv4, only in the
    first fragment.
    """
    n = len(data)
    none = (None,) * 7
    if link_type != 1 or n < 14:
        return none
    ethertype, l3 = int.from_bytes(data[12:14], "big"), 14
    if ethertype == ETHERTYPE_VLAN:
        if n < 18:
            return none
        ethertype, l3 = int.from_bytes(data[16:18], "big"), 18
    family = protocol = l4 = ip_end = None
    if ethertype == ETHERTYPE_IPV4 and n >= l3 + 20:
        ihl = (data[l3] & 0x0F) * 4
        if ihl >= 20 and n >= l3 + ihl:
            family, protocol = 2, data[l3 + 9]
            ip_end = l3 + int.from_bytes(data[l3 + 2:l3 + 4], "big")
            if int.from_bytes(data[l3 + 6:l3 + 8], "big") & 0x1FFF == 0:
                l4 = l3 + ihl
    elif ethertype == ETHERTYPE_IPV6 and n >= l3 + 40:
        family, protocol = 10, data[l3 + 6]
        ip_end = l3 + 40 + int.from_bytes(data[l3 + 4:l3 + 6], "big")
        l4 = l3 + 40
    l4_len = None
    if l4 is not None:
        if protocol == 17 and n >= l4 + 8:
            l4_len = 8
        elif protocol == 6 and n >= l4 + 20:
            doff = (data[l4 + 12] >> 4) * 4
            if doff >= 20 and n >= l4 + doff:
                l4_len = doff
    if l4_len is None:
        l4 = None
    return ethertype, (l3 if family else None), family, protocol, l4, l4_len, ip_end


def _scan_batches(batches, max_rows: int = 4096, per_file: int | None = None):
    import pyarrow as pa

    names = [f.name for f in SCAN_SCHEMA.fields]
    arrow_schema = pa.schema([
        ("path", pa.string()), ("packet_no", pa.int64()), ("ts_ns", pa.int64()),
        ("link_type", pa.int32()), ("cap_len", pa.int32()), ("orig_len", pa.int32()),
        ("data", pa.binary())] + [(f, pa.int32()) for f in LAYOUT_FIELDS])
    cols = {n: [] for n in names}

    def flush():
        batch = pa.RecordBatch.from_pydict(cols, schema=arrow_schema)
        for n in names:
            cols[n].clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            blob = contents[i].as_py()
            header = pcap_header(blob)
            if header is None:
                continue
            order, precision, _, link_type = header
            view = memoryview(blob)
            for no, (ts, cap, orig, start) in enumerate(pcap_records(blob, order, precision)):
                if per_file is not None and no >= per_file:
                    break
                cols["path"].append(path)
                cols["packet_no"].append(no)
                cols["ts_ns"].append(ts)
                cols["link_type"].append(link_type)
                cols["cap_len"].append(cap)
                cols["orig_len"].append(orig)
                packet = bytes(view[start:start + cap])
                cols["data"].append(packet)
                for name, value in zip(LAYOUT_FIELDS, packet_layout(packet, link_type)):
                    cols[name].append(value)
                if len(cols["path"]) >= max_rows:
                    yield flush()
    if cols["path"]:
        yield flush()


def spread_files(files: DataFrame) -> DataFrame:
    """Give small file listings at least the session's parallelism in partitions.

    Large listings already arrive in many partitions and are left alone, so no
    file bytes are shuffled at scale; a listing packed into a few partitions is
    spread round-robin so that files are walked in parallel.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        return files.repartition(parallelism)
    return files


def packet_scan(files: DataFrame, with_layout: bool = True, per_file: int | None = None) -> DataFrame:
    """One row per whole record of every classic pcap file, in file order per path.

    With ``with_layout`` the rows also carry the :data:`LAYOUT_FIELDS` columns
    that :func:`packet_headers` reads.  ``per_file`` stops each file's walk
    after that many records, for listings of the first packets.
    """
    def scan(batches):
        return _scan_batches(batches, per_file=per_file)

    scanned = spread_files(files.select("path", "content")).mapInArrow(scan, SCAN_SCHEMA)
    return scanned if with_layout else scanned.select(*[f.name for f in PACKET_SCHEMA.fields])


def _census_batches(batches):
    import pyarrow as pa

    for batch in batches:
        out = {f.name: [] for f in CENSUS_SCHEMA.fields}
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            blob = contents[i].as_py() or b""
            header = pcap_header(blob)
            row = dict(path=path, format=None, byte_order=None, precision=None, snaplen=None,
                       link_type=None, n_records=None, truncated=None)
            if len(blob) == 0:
                row["format"] = "empty"
            elif header is not None:
                order, precision, snaplen, link_type = header
                records = pcap_records(blob, order, precision)
                n = 0
                while True:
                    try:
                        next(records)
                        n += 1
                    except StopIteration as stop:
                        end = stop.value
                        break
                row.update(format="pcap", byte_order="little" if order == "<" else "big",
                           precision=precision, snaplen=snaplen, link_type=link_type,
                           n_records=n, truncated=end < len(blob))
            elif bytes(blob[:4]) == PCAPNG_MAGIC:
                row["format"] = "pcapng"
            else:
                row["format"] = "unknown"
            for k, v in row.items():
                out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("format", pa.string()), ("byte_order", pa.string()),
            ("precision", pa.string()), ("snaplen", pa.int64()), ("link_type", pa.int32()),
            ("n_records", pa.int64()), ("truncated", pa.bool_())]))


def capture_formats(files: DataFrame) -> DataFrame:
    """path and format (``pcap``, ``pcapng``, ``empty``, ``unknown``) per file, from its size and first bytes."""
    size = F.coalesce(F.octet_length("content"), F.lit(0))
    magic = F.hex(F.col("content").substr(1, 4))
    return files.select("path", F.when(size == 0, "empty")
                        .when((size >= 24) & magic.isin([m.hex().upper() for m in PCAP_MAGIC]), "pcap")
                        .when(magic == PCAPNG_MAGIC.hex().upper(), "pcapng").otherwise("unknown").alias("format"))


def capture_format_census(files: DataFrame) -> DataFrame:
    """Format, byte order, precision, snap length, link type, records and truncation per file."""
    return spread_files(files.select("path", "content")).mapInArrow(_census_batches, CENSUS_SCHEMA)


# ---------------------------------------------------------------- header decoding

def _at(data: Column, off: Column, n: int) -> Column:
    return data.substr(off + F.lit(1), F.lit(n))


def _u(data: Column, off: Column, n: int) -> Column:
    return F.conv(F.hex(_at(data, off, n)), 16, 10).cast("bigint")


def _mac(data: Column, off: int) -> Column:
    return F.concat_ws(":", *[F.lower(F.hex(_at(data, F.lit(off + i), 1))) for i in range(6)])


def _v4(data: Column, off: Column) -> Column:
    return F.concat_ws(".", *[_u(data, off + F.lit(i), 1).cast("string") for i in range(4)])


def _v6(data: Column, off: Column) -> Column:
    return F.concat_ws(":", *[F.lower(F.conv(F.hex(_at(data, off + F.lit(2 * i), 2)), 16, 16))
                              for i in range(8)])


def packet_headers(packets: DataFrame, with_data: bool = False) -> DataFrame:
    """Ethernet, IPv4/IPv6 and TCP/UDP header fields of every Ethernet packet.

    ``packets`` are rows of :func:`packet_scan` with their layout columns.
    Fields of a layer whose header is absent, unknown or cut short by the
    captured length are null.  ``payload`` is the transport payload bounded by
    the IP length (so Ethernet padding is excluded) and by the captured bytes.
    ``with_data`` keeps the whole captured packet too.
    """
    d = F.col("data")
    eth = F.octet_length(d) >= 14
    fam, l3, l4 = F.col("addr_family"), F.col("l3"), F.col("l4")
    has_l4 = l4.isNotNull()
    tcp = has_l4 & (F.col("protocol") == 6)
    start = l4 + F.col("l4_len")
    end = F.least(F.col("ip_end"), F.octet_length(d))
    return packets.where(F.col("link_type") == 1).select(
        "path", "packet_no", "ts_ns",
        F.when(eth, _mac(d, 6)).alias("src_mac"),
        F.when(eth, _mac(d, 0)).alias("dst_mac"),
        "ethertype", "addr_family",
        F.when(fam == 2, _v4(d, l3 + 12)).when(fam == 10, _v6(d, l3 + 8)).alias("src_ip"),
        F.when(fam == 2, _v4(d, l3 + 16)).when(fam == 10, _v6(d, l3 + 24)).alias("dst_ip"),
        "protocol",
        F.when(has_l4, _u(d, l4, 2)).cast("int").alias("src_port"),
        F.when(has_l4, _u(d, l4 + 2, 2)).cast("int").alias("dst_port"),
        F.when(tcp, _u(d, l4 + 4, 4)).alias("tcp_seq"),
        F.when(tcp, _u(d, l4 + 8, 4)).alias("tcp_ack"),
        F.when(tcp, _u(d, l4 + 13, 1)).cast("int").alias("tcp_flags"),
        F.when(has_l4, d.substr(start + 1, F.greatest(end - start, F.lit(0)))).alias("payload"),
        "cap_len", "orig_len", *(["data"] if with_data else []))


PACKET_HEADER_COLUMNS = ("path", "packet_no", "ts_ns", "src_mac", "dst_mac", "ethertype", "addr_family",
                         "src_ip", "dst_ip", "protocol", "src_port", "dst_port", "tcp_seq", "tcp_ack",
                         "tcp_flags", "payload")
