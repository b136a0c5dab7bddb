"""Intermediate tables in the shared folder, so later steps neither recompute them nor depend on an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from capturelake.session import shared_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once as Parquet under ``spark.checkpoint.dir`` and read them from there."""
    path = shared_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
