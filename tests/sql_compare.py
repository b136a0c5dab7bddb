"""Comparison of a Spark result with a DuckDB query stating the same result over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd


def duckdb_connection(tables_dir: str):
    """DuckDB connection with every ``<name>.parquet`` of ``tables_dir`` as view ``name``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalised_rows(rows, columns) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def duckdb_rows(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def compare(df, con, sql: str, columns=None) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the DuckDB query as multisets of rows."""
    columns = list(columns or df.columns)
    left = normalised_rows(spark_rows(df), columns)
    right = normalised_rows(duckdb_rows(con, sql), columns)
    if left == right:
        return True, f"{len(left)} rows match"
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:3]
    only_r = [r for r in right if r not in ls][:3]
    return False, f"spark {len(left)} rows, sql {len(right)} rows; spark only {only_l}; sql only {only_r}"
