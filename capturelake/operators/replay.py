"""Stored transfers turned back into the frame messages that carried them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capturelake.functions.binary import be_int64
from capturelake.operators.cells import TRAILER_QUALIFIER, key_range_scan, trimmed_count
from capturelake.operators.frames import TRAILER_SEQ, frame_sender


def _big_endian(number: Column, size: int) -> Column:
    return F.substring(F.lpad(F.hex(number.cast("bigint")), 16, "0"), 17 - 2 * size, 2 * size)


def _address(sender: Column) -> Column:
    """Hex digits of the sixteen address bytes of a sender's text."""
    v4 = F.concat(F.lit("0" * 24), F.array_join(F.transform(F.split(sender, r"\."), lambda x: _big_endian(x.try_cast("int"), 1)), ""))
    v6 = F.array_join(F.transform(F.split(sender, ":"), lambda x: F.lpad(x, 4, "0")), "")
    return F.when(sender.contains("."), v4).otherwise(v6)


def frames_of_cells(cells: DataFrame, start_key: str | None = None, stop_key: str | None = None) -> DataFrame:
    """Latest chunk cells of a key range with ``seq`` and the frame ``value`` that decodes to them.

    ``value`` is null for cells that no frame can stand for: another qualifier, an unreadable count,
    or a row key that decoding the frame would not give back.
    """
    latest = key_range_scan(cells, start_key, stop_key, "chunks").withColumnRenamed("value", "cell")
    trailer = F.col("qualifier") == TRAILER_QUALIFIER
    number = F.when(F.col("qualifier").rlike(r"^(0|[1-9][0-9]*)\z"), F.col("qualifier").try_cast("int"))
    time, sender = F.substring_index("row_key", "|", 1).try_cast("bigint"), F.expr("substring(row_key, instr(row_key, '|') + 1)")
    head = F.try_to_binary(F.concat(_address(sender), _big_endian(time, 8)), F.lit("hex"))
    body = F.when(trailer, F.unhex(_big_endian(trimmed_count(F.col("cell")), 4))).otherwise(F.col("cell"))
    framed = latest.select("row_key", "qualifier", "cell_ts", "cell", F.when(trailer, TRAILER_SEQ).otherwise(number).alias("seq"),
                           head.alias("head"), body.alias("body"))
    same = (F.octet_length("head") == 24) & (F.concat(be_int64(F.col("head"), 16).cast("string"), F.lit("|"), frame_sender(F.col("head"))) == F.col("row_key"))
    value = F.when(same, F.concat("head", F.unhex(_big_endian(F.col("seq"), 4)), "body"))
    return framed.select("row_key", "qualifier", "cell_ts", "cell", "seq", value.alias("value"))
