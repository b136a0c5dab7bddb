"""Column expressions that read integers and addresses out of binary values.

All helpers build plain Spark SQL expressions (``substring``, ``hex``, ``conv``),
so decoding stays inside whole-stage code generation; no Python runs per row.
Positions are 0-based byte offsets, as in protocol documents; Spark's
``substring`` is 1-based, which these helpers hide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def byte_slice(b: Column, start: int, length: int | None = None) -> Column:
    """Bytes ``[start, start + length)`` of ``b`` (to the end when length is None)."""
    if length is None:
        return F.substring(b, start + 1, (1 << 31) - 1)
    return F.substring(b, start + 1, length)


def be_unsigned(b: Column, start: int, length: int) -> Column:
    """Unsigned big-endian integer of ``length`` (1..7) bytes at ``start``, as bigint."""
    return F.conv(F.hex(byte_slice(b, start, length)), 16, 10).cast("bigint")



def be_int32(b: Column, start: int) -> Column:
    """Signed big-endian int32 at ``start``."""
    u = be_unsigned(b, start, 4)
    return F.when(u >= _TWO_31, u - _TWO_32).otherwise(u).cast("int")


def be_int64(b: Column, start: int) -> Column:
    """Signed big-endian int64 at ``start`` (``conv`` to base -10 is two's complement)."""
    return F.conv(F.hex(byte_slice(b, start, 8)), 16, -10).cast("bigint")


def le_int32(number: Column) -> Column:
    """The lower four bytes of an integer, lowest first."""
    digits = F.lpad(F.hex(number.cast("bigint")), 16, "0")
    return F.unhex(F.concat(*[F.substring(digits, at, 2) for at in (15, 13, 11, 9)]))


def ipv4_text(b: Column, start: int) -> Column:
    """Dotted decimal text of the four bytes at ``start``."""
    return F.concat_ws(".", *[F.conv(F.hex(byte_slice(b, start + i, 1)), 16, 10) for i in range(4)])


def ipv6_text(b: Column, start: int) -> Column:
    """Eight lower-case hex groups of the sixteen bytes at ``start``.

    Leading zeros of each group are dropped and runs of zero groups are not
    shortened to ``::`` (``2001:db8:0:0:0:0:0:1``).
    """
    groups = [F.lower(F.conv(F.hex(byte_slice(b, start + 2 * i, 2)), 16, 16)) for i in range(8)]
    return F.concat_ws(":", *groups)



def md5_hex(b: Column, padded: bool = True) -> Column:
    """MD5 of ``b`` as lower-case hex; ``padded=False`` drops leading zeros ('0' if all zero)."""
    digest = F.md5(b)
    if padded:
        return digest
    stripped = F.regexp_replace(digest, "^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)

