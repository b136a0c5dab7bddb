"""Two-way conversations and the traffic reports built on them.

A connection is one capture path, protocol and unordered pair of endpoints
(ip, port).  Every report here aggregates first per *direction* - packets with
the same (src, dst) - which is a map-side-combinable aggregate that shrinks a hot
conversation to two rows before anything is shuffled by connection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capturelake.operators.gaps import previous_value, running_sum
from capturelake.operators.graphs import connected_components
from capturelake.session import checkpoint_root

#: Well-known service ports that label a connection (FTP, SMTP, HTTP, POP3, IMAP).
SERVICE_PORTS = (21, 25, 80, 110, 143)

DIRECTION = ("path", "protocol", "src_ip", "src_port", "dst_ip", "dst_port")
CANONICAL = ("path", "protocol", "lo_ip", "lo_port", "hi_ip", "hi_port")
CONNECTION_COLUMNS = ("path", "protocol", "src_ip", "src_port", "dst_ip", "dst_port", "ts_ns",
                      "addr_family", "service", "n_packets", "payload_len")


def payload_length(headers: DataFrame) -> Column:
    """Payload bytes of each packet (0 without payload); uses ``plen`` when already computed."""
    if "plen" in headers.columns:
        return F.col("plen")
    return F.coalesce(F.octet_length("payload"), F.lit(0))


def conversation_packets(headers: DataFrame) -> DataFrame:
    """TCP/UDP packets with both ports, tagged with their unordered endpoint pair."""
    a = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    b = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    lo, hi = F.least(a, b), F.greatest(a, b)
    return (headers.where(F.col("protocol").isin(6, 17) & F.col("src_port").isNotNull()
                          & F.col("dst_port").isNotNull())
            .select(*[c for c in headers.columns if c != "plen"], lo.ip.alias("lo_ip"), lo.port.alias("lo_port"),
                    hi.ip.alias("hi_ip"), hi.port.alias("hi_port"), payload_length(headers).alias("plen")))


def directions(conv: DataFrame) -> DataFrame:
    """Per-direction totals: packets, payload bytes, first (ts, packet_no), last ts."""
    return conv.groupBy(*CANONICAL, *DIRECTION[2:]).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("plen").alias("bytes"),
        F.min(F.struct("ts_ns", "packet_no")).alias("first"),
        F.max("ts_ns").alias("last_ts"),
        F.max("addr_family").alias("addr_family"))


def service_of(dst_port: Column, src_port: Column) -> Column:
    ports = list(SERVICE_PORTS)
    return F.when(dst_port.isin(ports), dst_port).when(src_port.isin(ports), src_port)


def connection_summary(conv: DataFrame) -> DataFrame:
    """One row per connection, oriented from the sender of its first packet."""
    d = directions(conv)
    opener = F.struct("src_ip", "src_port", "dst_ip", "dst_port", "n", "bytes")
    agg = d.groupBy(*CANONICAL).agg(
        F.min_by(opener, "first").alias("o"),
        F.min("first").alias("first"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("n_packets"),
        F.sum("bytes").alias("payload_len"),
        F.max("addr_family").alias("addr_family"))
    return agg.select(
        *CANONICAL, F.col("o.src_ip").alias("src_ip"), F.col("o.src_port").alias("src_port"),
        F.col("o.dst_ip").alias("dst_ip"), F.col("o.dst_port").alias("dst_port"),
        F.col("first.ts_ns").alias("ts_ns"), "last_ts", "addr_family",
        service_of(F.col("o.dst_port"), F.col("o.src_port")).alias("service"),
        F.col("n_packets").cast("bigint").alias("n_packets"),
        F.col("payload_len").cast("bigint").alias("payload_len"),
        F.col("o.n").alias("fwd_packets"), F.col("o.bytes").alias("fwd_bytes"))


def connections(headers: DataFrame) -> DataFrame:
    """First time, endpoints, protocol, service, packets and payload bytes per connection."""
    return connection_summary(conversation_packets(headers)).select(*CONNECTION_COLUMNS)


def connection_flows(headers: DataFrame) -> DataFrame:
    """Duration and per-direction packets and bytes of every connection."""
    s = connection_summary(conversation_packets(headers))
    return s.select(
        *DIRECTION, (F.col("last_ts") - F.col("ts_ns")).alias("duration_ns"),
        F.col("fwd_packets").cast("bigint").alias("fwd_packets"),
        F.col("fwd_bytes").cast("bigint").alias("fwd_bytes"),
        (F.col("n_packets") - F.col("fwd_packets")).cast("bigint").alias("rev_packets"),
        (F.col("payload_len") - F.col("fwd_bytes")).cast("bigint").alias("rev_bytes"))


def oriented_packets(headers: DataFrame) -> DataFrame:
    """Conversation packets with their connection's oriented key and direction flag."""
    conv = conversation_packets(headers)
    keys = connection_summary(conv).select(
        *CANONICAL, F.col("src_ip").alias("c_src_ip"), F.col("src_port").alias("c_src_port"),
        F.col("dst_ip").alias("c_dst_ip"), F.col("dst_port").alias("c_dst_port"))
    joined = conv.join(keys, list(CANONICAL))
    forward = (F.col("src_ip") == F.col("c_src_ip")) & (F.col("src_port") == F.col("c_src_port"))
    return joined.select(
        "path", "protocol", F.col("c_src_ip").alias("conn_src_ip"), F.col("c_src_port").alias("conn_src_port"),
        F.col("c_dst_ip").alias("conn_dst_ip"), F.col("c_dst_port").alias("conn_dst_port"),
        forward.alias("forward"), "packet_no", "ts_ns", "src_ip", "src_port", "dst_ip", "dst_port",
        *[c for c in ("tcp_seq", "tcp_flags", "payload") if c in conv.columns], "plen")


def flow_sessions(headers: DataFrame, idle_ns: int = 60 * 1_000_000_000) -> DataFrame:
    """Sessions of each connection separated by idle gaps longer than ``idle_ns``.

    Packets are ordered by (ts_ns, packet_no).  Time is cut into blocks of
    ``idle_ns``, so the previous-packet lookup and the running session count
    run per (connection, block); a long, busy connection is spread over many
    tasks and stitched through one summary row per block.
    """
    pk = oriented_packets(headers).select(
        "path", "protocol", "conn_src_ip", "conn_src_port", "conn_dst_ip", "conn_dst_port",
        "ts_ns", "packet_no", "plen")
    conn = ["path", "protocol", "conn_src_ip", "conn_src_port", "conn_dst_ip", "conn_dst_port"]
    order = ["ts_ns", "packet_no"]
    width = max(int(idle_ns), 1)
    pk = pk.withColumn("_blk", F.floor(F.col("ts_ns") / width))
    prev = previous_value(pk, conn, order, "_blk", "ts_ns", "_prev_ts")
    gap = F.col("ts_ns") - F.col("_prev_ts")
    starts = prev.withColumn("_start", F.when(F.col("_prev_ts").isNull() | (gap > idle_ns), 1).otherwise(0))
    numbered = running_sum(starts, conn, order, "_blk", "_start", "_session")
    return (numbered.groupBy(*conn, (F.col("_session") - 1).alias("session_no"))
            .agg(F.min("ts_ns").alias("first_ts_ns"), F.max("ts_ns").alias("last_ts_ns"),
                 F.count(F.lit(1)).alias("n_packets"), F.sum("plen").cast("bigint").alias("payload_bytes"))
            .select("path", "protocol", F.col("conn_src_ip").alias("src_ip"),
                    F.col("conn_src_port").alias("src_port"), F.col("conn_dst_ip").alias("dst_ip"),
                    F.col("conn_dst_port").alias("dst_port"), F.col("session_no").cast("int").alias("session_no"),
                    "first_ts_ns", "last_ts_ns", "n_packets", "payload_bytes"))


def _hour_of_ns(ts_ns: Column) -> Column:
    whole_hours = ts_ns - F.pmod(ts_ns, F.lit(3_600_000_000_000))
    return F.timestamp_seconds((whole_hours / 1_000_000_000).cast("bigint"))


def service_hourly_traffic(headers: DataFrame) -> DataFrame:
    """Connections, packets and payload bytes per hour, protocol and service."""
    c = connections(headers)
    return (c.groupBy(_hour_of_ns(F.col("ts_ns")).alias("hour"), "protocol", "service")
            .agg(F.count(F.lit(1)).alias("n_connections"),
                 F.sum("n_packets").cast("bigint").alias("n_packets"),
                 F.sum("payload_len").cast("bigint").alias("payload_bytes")))


def top_talkers(headers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source addresses that sent the most payload bytes (ties by address text)."""
    per_ip = (headers.where(F.col("src_ip").isNotNull())
              .groupBy("src_ip")
              .agg(F.sum(payload_length(headers)).cast("bigint").alias("sent_bytes"),
                   F.count(F.lit(1)).alias("n_packets")))
    top = per_ip.orderBy(F.col("sent_bytes").desc(), F.col("src_ip").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("sent_bytes").desc(), F.col("src_ip").asc()))
    return top.select(rank.cast("int").alias("rank"), "src_ip", "sent_bytes", "n_packets")


def packet_protocol_mix(headers: DataFrame) -> DataFrame:
    """Packets, original and captured bytes per capture, EtherType and IP protocol."""
    return headers.groupBy("path", "ethertype", "protocol").agg(
        F.count(F.lit(1)).alias("n_packets"),
        F.sum("orig_len").cast("bigint").alias("orig_bytes"),
        F.sum("cap_len").cast("bigint").alias("cap_bytes"))


def heavy_connections(headers: DataFrame, share: float = 0.01) -> DataFrame:
    """Connections carrying at least ``share`` of all conversation packets, with their counts.

    Counts are exact (a combinable aggregate per connection), which satisfies
    any estimate bound; the total is one scalar read from the aggregated table.
    """
    checkpoint_root(headers.sparkSession)
    conv = conversation_packets(headers)
    counts = connection_summary(conv).select(*DIRECTION, "n_packets").checkpoint()
    total = counts.agg(F.sum("n_packets")).first()[0] or 0
    return (counts.where(F.col("n_packets") >= F.lit(share * total))
            .select(*DIRECTION, F.col("n_packets").alias("packets_est")))


def contact_components(headers: DataFrame) -> DataFrame:
    """Connected components of the address graph, labelled by the least address text.

    The number of rounds grows with the logarithm of the longest chain of hosts.
    """
    checkpoint_root(headers.sparkSession)
    contacts = connections(headers).select(F.col("src_ip").alias("a"), F.col("dst_ip").alias("b"))
    labels = connected_components(contacts).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("ip"), "component", "component_size")
