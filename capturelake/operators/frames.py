"""Frame decoding and the per-message views built on it.

A frame is one message value laid out as::

    bytes 0-15   sender address (IPv4 in bytes 12-15 when byte 0 is zero, else IPv6)
    bytes 16-23  capture_ts, signed big-endian int64 (epoch seconds)
    bytes 24-27  seq, signed big-endian int32; -1 marks the trailer
    bytes 28-    chunk payload, or for a trailer the declared chunk count (int32)

Decoding is one ``select`` of built-in expressions, so it runs inside generated
code and is identical for batch and streaming inputs.  :func:`decode_frames` is
narrow (no shuffle); operators that need one row per message either deduplicate
explicitly or are written so that repeated copies cannot change their answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capturelake.functions.binary import be_int32, be_int64, byte_slice, ipv4_text, ipv6_text
from capturelake.sources.messages import CHUNK_TOPICS, distinct_messages, select_topics

#: Trailer frames carry this sequence number.
TRAILER_SEQ = -1

#: Error markers of malformed values.
NO_KEY, NO_SEQ, SHORT_TRAILER = "no_key", "no_seq", "short_trailer"

FRAME_COLUMNS = ("topic", "partition", "offset", "timestamp", "transfer_key", "sender",
                 "capture_ts", "seq", "payload", "declared_chunks", "error")


def message_version() -> Column:
    """Order of arrival used to pick the latest or earliest copy of anything.

    Message time first, then partition and offset; topic only breaks exact ties so
    that the choice is deterministic.
    """
    return F.struct("timestamp", "partition", "offset", "topic")


def frame_sender(v: Column) -> Column:
    """Text of the sender address at the start of a frame."""
    return F.when(F.hex(byte_slice(v, 0, 1)) == "00", ipv4_text(v, 12)).otherwise(ipv6_text(v, 0))


def decode_frames(messages: DataFrame) -> DataFrame:
    """Decode each message value into frame columns (one output row per input row)."""
    v = F.col("value")
    n = F.octet_length(v)
    has_key = v.isNotNull() & (n >= 24)
    has_seq = v.isNotNull() & (n >= 28)
    sender = F.when(has_key, frame_sender(v))
    capture_ts = F.when(has_key, be_int64(v, 16))
    seq = F.when(has_seq, be_int32(v, 24))
    is_trailer = seq == TRAILER_SEQ
    declared = F.when(is_trailer & (n >= 32), be_int32(v, 28))
    payload = F.when(has_seq & ~is_trailer, byte_slice(v, 28))
    error = frame_error(v)
    decoded = messages.select(
        "topic", "partition", "offset", "timestamp",
        sender.alias("sender"), capture_ts.alias("capture_ts"), seq.alias("seq"),
        payload.alias("payload"), declared.alias("declared_chunks"), error.alias("error"))
    key = F.when(F.col("sender").isNotNull(),
                 F.concat(F.col("capture_ts").cast("string"), F.lit("|"), F.col("sender")))
    return decoded.select(*FRAME_COLUMNS[:4], key.alias("transfer_key"), *FRAME_COLUMNS[5:])


def frame_decode(messages: DataFrame, topics=CHUNK_TOPICS) -> DataFrame:
    """Frames of the chosen topics, one row per distinct message (topic, partition, offset)."""
    return decode_frames(distinct_messages(select_topics(messages, topics)))


def good_frames(frames: DataFrame) -> DataFrame:
    """Frames without an error marker."""
    return frames.where(F.col("error").isNull())


def frame_cells(frames: DataFrame, family: str = "chunks", trailer_qualifier: str = "-1") -> DataFrame:
    """Cell-store rows of error-free frames, versioned by the message that carried them.

    A chunk becomes ``(transfer_key, family, <seq>, payload)``; a trailer becomes
    ``(transfer_key, family, trailer_qualifier, <declared count as ASCII text>)``.
    ``trailer_qualifier='65535'`` gives the older layout in which chunk 65535 and
    the trailer share a cell.
    """
    is_trailer = F.col("seq") == TRAILER_SEQ
    return good_frames(frames).select(
        F.col("transfer_key").alias("row_key"),
        F.lit(family).alias("family"),
        F.when(is_trailer, F.lit(trailer_qualifier)).otherwise(F.col("seq").cast("string")).alias("qualifier"),
        F.when(is_trailer, F.encode(F.col("declared_chunks").cast("string"), "UTF-8"))
         .otherwise(F.col("payload")).alias("value"),
        "timestamp", "partition", "offset", "topic")


def frame_counts(frames: DataFrame) -> DataFrame:
    """Messages received per transfer, counting each distinct message once.

    Trailers, redeliveries at new offsets and keyed malformed frames all count.
    The distinct count is planned as a partial aggregate on (key, message id)
    followed by a count per key, so a hot transfer is pre-aggregated map-side.
    """
    return (frames.where(F.col("transfer_key").isNotNull())
            .groupBy("transfer_key")
            .agg(F.count_distinct("topic", "partition", "offset").alias("n_frames")))


def malformed_frames(messages: DataFrame, topics=CHUNK_TOPICS) -> DataFrame:
    """Messages that cannot be decoded, with the reason, each message once.

    Copies of a message are identical, so malformed rows are selected first and
    only they are deduplicated; well-formed traffic is never shuffled.
    """
    bad = (select_topics(messages, topics)
           .select("topic", "partition", "offset", "timestamp", frame_error(F.col("value")).alias("reason"),
                   F.octet_length("value").alias("value_length"), "value")
           .where(F.col("reason").isNotNull()))
    return distinct_messages(bad)


def frame_error(v: Column) -> Column:
    """Why a message value is not a usable frame, or null when it is."""
    n = F.octet_length(v)
    return (F.when(v.isNull() | (n < 24), F.lit(NO_KEY))
            .when(n < 28, F.lit(NO_SEQ))
            .when((be_int32(v, 24) == TRAILER_SEQ) & (n < 32), F.lit(SHORT_TRAILER)))
