"""The packets of chosen connections as capture files of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capturelake.functions.binary import le_int32
from capturelake.operators.connections import CANONICAL, DIRECTION, conversation_packets
from capturelake.sources.captures import export_chunk_rows

#: Little-endian classic capture with nanosecond times: magic, version 2.4, two zeros, snap length 262144, Ethernet.
FILE_HEADER = bytes.fromhex("4d3cb2a1" "02000400" "00000000" "00000000" "00000400" "01000000")


def _record() -> Column:
    """A packet with its record header."""
    nanoseconds = F.expr("pmod(ts_ns, 1000000000)")
    seconds = F.expr("(ts_ns - pmod(ts_ns, 1000000000)) div 1000000000")
    return F.concat(le_int32(seconds), le_int32(nanoseconds), le_int32(F.col("cap_len")), le_int32(F.col("orig_len")), F.col("data"))


def export_connections(packets: DataFrame, chosen: DataFrame, out_dir: str) -> DataFrame:
    """Write one capture file per connection of ``chosen``; returns each with its file's name, length and digest.

    ``packets`` are decoded packets with their captured bytes (``data``).  Packets are streamed into
    the file in order of time, and the file gets its name once it is whole.
    """
    a = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    b = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    names = chosen.select(*DIRECTION).distinct().withColumn(
        "file_name", F.concat(F.sha2(F.to_json(F.struct(*DIRECTION)), 256), F.lit(".pcap")))
    ends = names.select("path", "protocol", F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"), "file_name").select(
        "path", "protocol", F.col("lo.ip").alias("lo_ip"), F.col("lo.port").alias("lo_port"),
        F.col("hi.ip").alias("hi_ip"), F.col("hi.port").alias("hi_port"), "file_name")
    records = conversation_packets(packets).join(ends, list(CANONICAL)).select(
        "file_name", F.struct("ts_ns", "packet_no").alias("seq"), _record().alias("part"))
    begin = F.struct(F.lit(-1 << 63).cast("bigint").alias("ts_ns"), F.lit(-1).cast("bigint").alias("packet_no"))
    parts = names.select("file_name", begin.alias("seq"), F.lit(FILE_HEADER).alias("part")).unionByName(records)
    written = export_chunk_rows(parts.withColumn("name", F.col("file_name")).repartition("name"), out_dir, "name")
    return names.join(written.drop("name"), "file_name").select(
        *DIRECTION, "file_name", (F.col("n_chunks") - 1).cast("bigint").alias("n_packets"), "n_bytes", "md5")
