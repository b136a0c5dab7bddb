"""TCP byte streams, HTTP/1.x requests and responses, and recovered files.

Spark computes, per connection direction, each segment's offset in the byte
stream: its sequence number relative to the first byte (the SYN's sequence
number plus one, or the first packet's number when no SYN was captured), modulo
2**32 so streams that wrap around stay in order.  Segments are hashed once by
connection and sorted by (direction, offset) within partitions, and one Python
pass per partition walks each stream in order: repeated bytes are skipped, a
hole ends the stream, and an incremental parser emits every complete request or
response while buffering only the message in progress.  Requests and
responses are then paired by number with a join.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capturelake.operators.connections import CANONICAL, conversation_packets
from capturelake.session import checkpoint_root

CONN = ("path", "protocol", "conn_src_ip", "conn_src_port", "conn_dst_ip", "conn_dst_port")
CONN_OUT = ("path", "protocol", "src_ip", "src_port", "dst_ip", "dst_port")

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if "ip" in c or c == "path" else T.IntegerType()) for c in CONN]
    + [T.StructField("kind", T.StringType()), T.StructField("n", T.IntegerType()),
       T.StructField("method", T.StringType()), T.StructField("target", T.StringType()),
       T.StructField("host", T.StringType()), T.StructField("status", T.IntegerType()),
       T.StructField("content", T.BinaryType())])

_REQUEST_LINE = re.compile(rb"^(\S+) (\S+) HTTP/1\.[0-9]$")
_STATUS_LINE = re.compile(rb"^HTTP/1\.[0-9] ([0-9]{3})(?: .*)?$")
_HEADER_END = b"\r\n\r\n"


def stream_segments(headers: DataFrame) -> DataFrame:
    """TCP payload segments with their stream offset, clustered by connection.

    One ``repartition`` by the unordered endpoint pair is the only shuffle: the
    connection's opener (first packet) and each direction's first sequence
    number are window aggregates over that partitioning, which keeps every
    segment of a connection in one partition for the ordered walk.
    """
    conv = conversation_packets(headers).where(F.col("protocol") == 6).select(
        *CANONICAL, "src_ip", "src_port", "dst_ip", "dst_port", "ts_ns", "packet_no", "tcp_seq", "tcp_flags",
        "payload", "plen").repartition(*CANONICAL)
    per_conn = Window.partitionBy(*CANONICAL)
    per_dir = Window.partitionBy(*CANONICAL, "src_ip", "src_port")
    opener = F.min(F.struct("ts_ns", "packet_no", "src_ip", "src_port", "dst_ip", "dst_port")).over(per_conn)
    syn = F.col("tcp_flags").bitwiseAND(2) != 0
    syn_seq = F.min_by("tcp_seq", F.when(syn, F.struct("ts_ns", "packet_no"))).over(per_dir)
    first_seq = F.min_by("tcp_seq", F.struct("ts_ns", "packet_no")).over(per_dir)
    base = F.pmod(F.coalesce(syn_seq + 1, first_seq), F.lit(1 << 32))
    staged = conv.select("*", opener.alias("o"), base.alias("base"))
    return staged.where(F.col("plen") > 0).select(
        *CANONICAL,
        F.col("o.src_ip").alias("conn_src_ip"), F.col("o.src_port").alias("conn_src_port"),
        F.col("o.dst_ip").alias("conn_dst_ip"), F.col("o.dst_port").alias("conn_dst_port"),
        ((F.col("src_ip") == F.col("o.src_ip")) & (F.col("src_port") == F.col("o.src_port"))).alias("forward"),
        F.pmod(F.col("tcp_seq") - F.col("base"), F.lit(1 << 32)).alias("off"), "payload", "plen")


def _header_value(block: bytes, name: bytes):
    for line in block.split(b"\r\n")[1:]:
        key, sep, value = line.partition(b":")
        if sep and key.strip().lower() == name:
            return value.strip()
    return None


def _text(b: bytes) -> str:
    return b.decode("utf-8", errors="replace")


class _Parser:
    """Incremental HTTP/1.x parser for one direction of one connection.

    The first bytes tell whether the direction carries responses or requests, since either side
    may have sent the first packet of a capture.
    """

    def __init__(self):
        self.client = None
        self.buf = bytearray()
        self.n = 0
        self.body_left = None
        self.pending = None
        self.dead = False

    def feed(self, data: bytes):
        self.buf += data
        out = []
        if self.client is None:
            if len(self.buf) < 7:
                return out
            self.client = self.buf[:7] != b"HTTP/1."
        while not self.dead:
            if self.body_left is not None:
                if len(self.buf) < self.body_left:
                    break
                body = bytes(self.buf[:self.body_left])
                del self.buf[:self.body_left]
                self.body_left = None
                self.pending["complete"] = True
                self.pending["content"] = body
                out.append(self.pending)
                self.pending = None
                continue
            end = self.buf.find(_HEADER_END)
            if end < 0:
                prefix = bytes(self.buf[:7])
                if not self.client and len(prefix) == 7 and prefix != b"HTTP/1.":
                    self.dead = True
                break
            block = bytes(self.buf[:end])
            del self.buf[:end + 4]
            first = block.split(b"\r\n", 1)[0]
            if self.client:
                m = _REQUEST_LINE.match(first)
                if not m:
                    self.dead = True
                    break
                host = _header_value(block, b"host")
                out.append(dict(n=self.n, method=_text(m.group(1)), target=_text(m.group(2)),
                                host=None if host is None else _text(host)))
                self.n += 1
            else:
                m = _STATUS_LINE.match(first)
                if not m:
                    self.dead = True
                    break
                length = _header_value(block, b"content-length")
                try:
                    size = int(length) if length is not None else None
                except ValueError:
                    size = -1
                msg = dict(n=self.n, status=int(m.group(1)), complete=False, content=None)
                self.n += 1
                if size is None:  # where the body ends is unknown, so there is no file
                    out.append(msg)
                    continue
                if size < 0:
                    out.append(msg)
                    self.dead = True
                    break
                self.pending = msg
                self.body_left = size
        return out

    def finish(self):
        """Messages left incomplete when the stream ends or breaks at a hole."""
        if self.pending is not None:
            p, self.pending = self.pending, None
            return [p]
        line, end, _ = bytes(self.buf).partition(b"\r\n")
        if self.client is False and not self.dead and end and (m := _STATUS_LINE.match(line)):
            return [dict(n=self.n, status=int(m.group(1)))]  # the headers are cut off, the status is not
        return []


def _walk_streams(batches):
    """Walk each connection direction's byte stream in order, emitting messages as they complete.

    Rows arrive clustered by connection and sorted by (direction, offset).  A
    request row carries method, target and host; a response row its status and,
    when its whole body arrived, the body.  Only the message in progress is
    buffered.
    """
    import pyarrow as pa

    names = [f.name for f in MESSAGE_SCHEMA.fields]
    arrow_schema = pa.schema([
        ("path", pa.string()), ("protocol", pa.int32()), ("conn_src_ip", pa.string()),
        ("conn_src_port", pa.int32()), ("conn_dst_ip", pa.string()), ("conn_dst_port", pa.int32()),
        ("kind", pa.string()), ("n", pa.int32()), ("method", pa.string()), ("target", pa.string()),
        ("host", pa.string()), ("status", pa.int32()), ("content", pa.binary())])
    out = {n: [] for n in names}
    stream = {"key": None, "parser": None, "next": 0, "broken": False}

    def take(msgs):
        key = stream["key"]
        for m in msgs:
            for i, c in enumerate(CONN):
                out[c].append(key[i])
            out["kind"].append("request" if stream["parser"].client else "response")
            out["n"].append(m["n"])
            for c in ("method", "target", "host", "status", "content"):
                out[c].append(m.get(c))

    def close_stream():
        if stream["parser"] is not None:
            take(stream["parser"].finish())

    for batch in batches:
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            skey = tuple(cols[c][i] for c in CONN) + (cols["forward"][i],)
            if skey != stream["key"]:
                close_stream()
                stream.update(key=skey, parser=_Parser(), next=0, broken=False)
            if stream["broken"]:
                continue
            off, payload = cols["off"][i], cols["payload"][i]
            end = off + len(payload)
            if off > stream["next"]:
                stream["broken"] = True
                continue
            if end <= stream["next"]:
                continue
            fresh = payload[stream["next"] - off:]
            stream["next"] = end
            take(stream["parser"].feed(fresh))
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
            out = {n: [] for n in names}
    close_stream()
    if out["path"]:
        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)


def http_messages(headers: DataFrame) -> DataFrame:
    """Requests and responses of every TCP connection, materialised once.

    Requests and responses are paired by number in Spark (a join), so the walk
    itself never holds more than the message in progress; the walk's output is
    checkpointed so that both sides of that join read it once.
    """
    checkpoint_root(headers.sparkSession)
    seg = stream_segments(headers)
    ordered = seg.sortWithinPartitions(*CANONICAL, "forward", "off", F.col("plen").desc())
    return ordered.select(*CONN, "forward", "off", "payload").mapInArrow(_walk_streams, MESSAGE_SCHEMA).checkpoint()


def _renamed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(a).alias(b) for a, b in zip(CONN, CONN_OUT)], *[c for c in df.columns
                                                                           if c not in CONN])


def recovered_files(headers: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Complete HTTP response bodies, named from the matching request's target."""
    msgs = messages if messages is not None else http_messages(headers)
    resp = msgs.where((F.col("kind") == "response") & F.col("content").isNotNull()).select(
        *CONN, F.col("n").alias("response_no"), "content")
    req = msgs.where(F.col("kind") == "request").select(*CONN, F.col("n").alias("response_no"),
                                                         F.col("target").alias("filename"))
    files = resp.join(req, [*CONN, "response_no"], "left")
    return _renamed(files.select(*CONN, "response_no", "filename", "content", F.md5("content").alias("md5")))


def http_transactions(headers: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Every HTTP request with method, target, host and the status of the matching response."""
    msgs = messages if messages is not None else http_messages(headers)
    req = msgs.where(F.col("kind") == "request").select(
        *CONN, F.col("n").alias("request_no"), "method", "target", "host")
    resp = msgs.where(F.col("kind") == "response").select(*CONN, F.col("n").alias("request_no"), "status")
    return _renamed(req.join(resp, [*CONN, "request_no"], "left").select(
        *CONN, "request_no", "method", "target", "host", "status"))


def recovered_file_digests(files: DataFrame) -> DataFrame:
    """Recovered files grouped by digest: size, copies, captures and distinct names."""
    return files.groupBy("md5").agg(
        F.max(F.octet_length("content")).cast("bigint").alias("n_bytes"),
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("path").alias("n_captures"),
        F.array_sort(F.collect_set("filename")).alias("filenames"))
