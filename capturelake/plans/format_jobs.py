"""Format jobs over stored tables: declared-schema writes, recompression and text dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capturelake.session import shared_dir
from capturelake.sources import parquet_io as pio
from capturelake.sources.tables import read_table, table_path


def parquet_user_write_job(spark: SparkSession, tables_dir: str, mode: str = "quarantine",
                           out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Append user records under the declared schema and return the folder read back."""
    out = out_dir or shared_dir(spark, "users")
    quarantine = quarantine_dir or f"{out.rstrip('/')}.quarantine"
    pio.write_records(read_table(spark, tables_dir, "user_records"), out, mode=mode, quarantine_dir=quarantine)
    return spark.read.parquet(out)


def parquet_recompress_job(spark: SparkSession, tables_dir: str, codec: str = "none",
                           out_dir: str | None = None) -> DataFrame:
    """Copy the cell export under another codec and return the copy."""
    return pio.recompress(spark, table_path(tables_dir, "chunk_cells"),
                          out_dir or f"{shared_dir(spark, 'recompressed')}/data", codec)


def parquet_to_text_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump user records as 'field: value' text files; returns each record's text."""
    users = read_table(spark, tables_dir, "user_records")
    pio.dump_text(users, out_dir or shared_dir(spark, "users-text"))
    return pio.record_text(users)


PARQUET_TO_TEXT_SQL = r"""
SELECT concat_ws('', CASE WHEN name IS NOT NULL THEN 'name: ' || name || chr(10) END,
                     CASE WHEN favorite_number IS NOT NULL THEN 'favorite_number: ' || favorite_number || chr(10) END,
                     CASE WHEN favorite_color IS NOT NULL THEN 'favorite_color: ' || favorite_color || chr(10) END)
       || chr(10) AS text
FROM user_records"""

PARQUET_USER_WRITE_SQL = """
SELECT name, favorite_number, favorite_color FROM user_records WHERE name IS NOT NULL"""

PARQUET_RECOMPRESS_SQL = "SELECT row_key, family, qualifier, cell_ts, value FROM chunk_cells"


def avro_user_roundtrip_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write user records (those with a name) as Avro files, one per partition, and read them back as JSON."""
    from pyspark.sql import functions as F

    from capturelake.sources import avro

    out = out_dir or shared_dir(spark, "users-avro")
    users = read_table(spark, tables_dir, "user_records").where(F.col("name").isNotNull())
    avro.write_avro(users, out).write.format("noop").mode("overwrite").save()
    return avro.records_as_json(avro.read_avro(spark, out))


AVRO_USER_ROUNDTRIP_SQL = """
SELECT json_object('name', name, 'favorite_number', favorite_number, 'favorite_color', favorite_color)::VARCHAR AS json
FROM user_records WHERE name IS NOT NULL"""
