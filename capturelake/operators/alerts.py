"""Signature alerts: byte patterns found inside single packet payloads.

A rule is ``(rule_id, protocol, service, pattern)``; a null protocol or service
matches any, and an empty pattern matches nothing.

Rules are indexed by one byte sequence each: the four bytes of the pattern that
the fewest other patterns share, or the whole pattern if it is shorter.  A packet
is compared only with rules whose sequence its payload holds, through an ordinary
equi-join, so the work grows with payload bytes and likely matches instead of with
packets times rules.  Payloads are searched with a filter of fixed size, whatever
the number of rules; the join and a byte comparison then settle each case exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capturelake.operators.connections import CANONICAL, DIRECTION, connection_summary, conversation_packets
from capturelake.session import checkpoint_root

#: Pattern bytes up to which the indexed rules are sent whole to every task; more are shuffled to the packets.
DEFAULT_BROADCAST_LIMIT = 64 << 20
#: What a rule takes beside its pattern, counted toward the same limit.
_RULE_BYTES = 64
#: Bytes of the sequence that stands for a pattern.
_INDEXED = 4
#: Slots of the filter: a prime, so that a sequence's remainder depends on all of its bytes.
_SLOTS = 4_194_301
#: Payloads are searched about this many bytes at a time.
_SLICE_BYTES = 1 << 20


def usable_rules(rules: DataFrame) -> DataFrame:
    return (rules.where(F.col("pattern").isNotNull() & (F.octet_length("pattern") > 0))
            .select(F.col("rule_id").cast("bigint").alias("rule_id"), F.col("protocol").alias("r_protocol"),
                    F.col("service").alias("r_service"), "pattern"))


def _sequence_number(sequence: Column) -> Column:
    """One number for a sequence of one to four bytes: its length, then its bytes."""
    return F.octet_length(sequence) * F.lit(1 << 32) + F.conv(F.hex(sequence), 16, 10).cast("bigint")


def index_rules(rules: DataFrame) -> DataFrame:
    """Usable rules with ``sequence``, the number of the byte sequence that stands for their pattern."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("pattern") - (_INDEXED - 1), F.lit(1)))
    parts = F.transform(starts, lambda i: _sequence_number(F.substring("pattern", i, F.lit(_INDEXED))))
    sequences = rules.select("pattern").distinct().select("pattern", F.explode(F.array_distinct(parts)).alias("sequence"))
    shared = sequences.groupBy("sequence").agg(F.count(F.lit(1)).alias("n_patterns"))
    # Among equally rare sequences the largest number avoids runs of zero bytes, which fill many payloads.
    rarest = (sequences.join(shared, "sequence").groupBy("pattern")
              .agg(F.min_by("sequence", F.struct("n_patterns", -F.col("sequence"))).alias("sequence")))
    return rules.join(rarest, "pattern")


def _sequence_finder(indexed: DataFrame) -> Callable[[Column], Column]:
    """A column function: the distinct sequences of a payload that may stand for a rule."""
    slots = indexed.select(F.shiftright("sequence", 32).alias("length"), (F.col("sequence") % _SLOTS).alias("slot")).distinct().toArrow()
    lengths = sorted(set(slots.column("length").to_pylist()))
    used = np.zeros(_SLOTS, bool)
    used[slots.column("slot").to_numpy()] = True
    shared = indexed.sparkSession.sparkContext.broadcast(np.packbits(used))

    @F.arrow_udf("array<bigint>")
    def sequences(payloads: pa.Array) -> pa.Array:
        bits = np.unpackbits(shared.value, count=_SLOTS).view(bool)
        sizes = np.array([0 if p is None else len(p.as_buffer()) for p in payloads], np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        cuts = np.unique([*np.searchsorted(bounds, np.arange(0, bounds[-1], _SLICE_BYTES)), len(sizes)]).tolist()
        rows, found = [], []
        for start, stop in zip([0, *cuts[:-1]], cuts):
            data = np.frombuffer(b"".join(p.as_py() or b"" for p in payloads[start:stop]), np.uint8)
            ends = bounds[start:stop + 1] - bounds[start]
            for length in lengths:
                numbers = np.full(max(0, len(data) - length + 1), length, np.int64)
                for k in range(_INDEXED):
                    numbers <<= 8
                    if k >= _INDEXED - length:
                        at = k - (_INDEXED - length)
                        numbers |= data[at:at + len(numbers)]
                hits = np.flatnonzero(bits[numbers % _SLOTS])
                row = np.searchsorted(ends, hits, "right") - 1
                inside = hits + length <= ends[row + 1]
                rows.append(row[inside] + start)
                found.append(numbers[hits[inside]])
        pairs = np.unique(np.stack([np.concatenate([*rows, []]), np.concatenate([*found, []])]).astype(np.int64), axis=1)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], np.arange(len(sizes) + 1)), pa.int32()), pa.array(pairs[1]))

    return sequences


def match_rules(packets: DataFrame, rules: DataFrame, broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Each packet with each usable rule whose pattern its payload holds and whose protocol and port fit."""
    indexed = index_rules(usable_rules(rules)).checkpoint()
    size = indexed.agg(F.sum(F.octet_length("pattern") + _RULE_BYTES)).first()[0] or 0
    likely = packets.withColumn("sequence", F.explode(_sequence_finder(indexed)(F.col("payload"))))
    fits = ((F.col("r_protocol").isNull() | (F.col("r_protocol") == F.col("protocol")))
            & (F.col("r_service").isNull() | (F.col("r_service") == F.col("src_port"))
               | (F.col("r_service") == F.col("dst_port")))
            & F.col("payload").contains(F.col("pattern")))
    return (likely.join(F.broadcast(indexed) if size <= broadcast_limit_bytes else indexed, "sequence")
            .where(fits).drop("sequence"))


def signature_alerts(headers: DataFrame, rules: DataFrame,
                     broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """One alert per (connection, rule) whose pattern occurs inside one packet payload.

    Only the (connection, rule) aggregates of the matches are joined to the
    connection summary for the connection's orientation, so payload bytes are
    not shuffled unless the rules are too many to send to every task; then only
    payloads that may match are.
    """
    checkpoint_root(headers.sparkSession)
    conv = conversation_packets(headers)
    pk = conv.where(F.col("plen") > 0).select(*CANONICAL, "packet_no", "ts_ns", "src_port", "dst_port", "payload")
    per_conn = (match_rules(pk, rules, broadcast_limit_bytes).groupBy(*CANONICAL, "rule_id")
                .agg(F.min("ts_ns").alias("first_ts_ns"), F.count_distinct("packet_no").alias("n_packets_matched")))
    oriented = connection_summary(conv).select(*CANONICAL, *DIRECTION[2:])
    return per_conn.join(oriented, list(CANONICAL)).select(*DIRECTION, "rule_id", "first_ts_ns",
                                                           "n_packets_matched")


def alert_summary_by_rule(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts, captures, sources and first time per rule, rules that never fired included."""
    per_rule = alerts.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_distinct("path").alias("n_captures"),
        F.count_distinct("src_ip").alias("n_sources"),
        F.min("first_ts_ns").alias("first_ts_ns"))
    return (rules.select(F.col("rule_id").cast("bigint").alias("rule_id")).join(per_rule, "rule_id", "left")
            .select("rule_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("n_alerts", "n_captures", "n_sources")], "first_ts_ns"))
