import os
import tempfile

import pyarrow.parquet as pq
import pytest

from capturelake.sources import avro
from capturelake.sources import parquet_io as pio


def users(spark):
    return spark.createDataFrame([("Ida", 12, None), ("Uwe", 13, "plum"), ("Mio", None, " Grey "), (None, 3, "x")],
                                 "name string, favorite_number int, favorite_color string")


def test_avro_datum_bytes():
    assert avro.encode_record(avro.USER_AVRO_SCHEMA, {"name": "Ida", "favorite_number": 12}) == \
        bytes.fromhex("06 496461 00 18 02".replace(" ", ""))
    assert avro.encode_record(avro.USER_AVRO_SCHEMA, {"name": "Uwe", "favorite_number": 13,
                                                      "favorite_color": "plum"}) == \
        bytes.fromhex("06557765 00 1A 00 08 706C756D".replace(" ", ""))


@pytest.mark.parametrize("codec", ["null", "deflate"])
def test_avro_container_round_trip(codec):
    rows = [{"name": "Ida", "favorite_number": 12, "favorite_color": None},
            {"name": "Øyström-ñ", "favorite_number": -(1 << 31), "favorite_color": "plum"}] * 3000
    schema, recs = avro.read_container(avro.container_bytes(avro.USER_AVRO_SCHEMA, rows, codec, block_records=1000))
    assert schema == avro.USER_AVRO_SCHEMA and list(recs) == rows


def test_avro_spark_round_trip_and_promotion(spark):
    out = tempfile.mkdtemp(prefix="avro-test-")
    named = users(spark).where("name is not null")
    avro.write_avro(named.repartition(2), out).collect()
    back = sorted(r["json"] for r in avro.records_as_json(avro.read_avro(spark, out)).collect())
    assert '{"name":"Ida","favorite_number":12,"favorite_color":null}' in back and len(back) == 3
    reader = {"type": "record", "name": "User",
              "fields": [{"name": "name", "type": "string"}, {"name": "favorite_number", "type": ["long", "null"]}]}
    widened = avro.read_avro(spark, out, reader)
    assert widened.schema["favorite_number"].dataType.typeName() == "long"
    assert sorted((r["name"], r["favorite_number"]) for r in widened.collect()) == [
        ("Ida", 12), ("Mio", None), ("Uwe", 13)]


def test_write_records_fail_and_quarantine(spark):
    base = tempfile.mkdtemp(prefix="users-test-")
    with pytest.raises(Exception):
        pio.write_records(users(spark), f"{base}/strict", mode="fail")
    assert not os.path.exists(f"{base}/strict") or not any(
        f.endswith(".parquet") for f in os.listdir(f"{base}/strict"))
    pio.write_records(users(spark), f"{base}/ok", mode="quarantine", quarantine_dir=f"{base}/bad")
    pio.write_records(users(spark), f"{base}/ok", mode="quarantine", quarantine_dir=f"{base}/bad")
    assert spark.read.parquet(f"{base}/ok").count() == 6 and spark.read.parquet(f"{base}/bad").count() == 2
    part = [f for f in os.listdir(f"{base}/ok") if f.endswith(".parquet")][0]
    col = pq.ParquetFile(f"{base}/ok/{part}").metadata.schema.column(0)
    assert col.name == "name" and col.max_definition_level == 0


def test_scan_recompress_text_and_audit(spark):
    base = tempfile.mkdtemp(prefix="fmt-test-")
    with pytest.raises(FileNotFoundError):
        pio.parquet_scan(spark, f"{base}/nothing")
    users(spark).write.parquet(f"{base}/src")
    assert pio.parquet_scan(spark, f"{base}/src").count() == 4
    with pytest.raises(ValueError):
        pio.recompress(spark, f"{base}/src", f"{base}/bad", "lz5")
    assert not os.path.exists(f"{base}/bad")
    copy = pio.recompress(spark, f"{base}/src", f"{base}/gz", "GZIP")
    assert copy.count() == 4
    files = [f for f in os.listdir(f"{base}/gz") if f.endswith(".parquet")]
    assert all(pq.ParquetFile(f"{base}/gz/{f}").metadata.row_group(0).column(0).compression == "GZIP"
               for f in files)
    text = sorted(r["text"] for r in pio.record_text(users(spark)).collect())
    assert "name: Ida\nfavorite_number: 12\n\n" in text and "favorite_number: 3\nfavorite_color: x\n\n" in text
    pio.conform(users(spark).where("name is not null")).write.parquet(f"{base}/audit")
    users(spark).coalesce(1).write.mode("append").parquet(f"{base}/audit")
    audit = pio.schema_audit(spark, f"{base}/audit").collect()
    assert sorted(r["matches"] for r in audit).count(False) == 1


def test_avro_mixed_schemas_need_a_reader_schema(spark):
    out = tempfile.mkdtemp(prefix="avro-mixed-")
    named = users(spark).where("name is not null")
    avro.write_avro(named.coalesce(1), out, codec="deflate").collect()
    wide = dict(avro.USER_AVRO_SCHEMA, fields=[avro.USER_AVRO_SCHEMA["fields"][0],
                                                {"name": "favorite_number", "type": ["long", "null"]}])
    avro.write_avro(named.select("name", "favorite_number").coalesce(1), out, wide).collect()
    with pytest.raises(Exception):
        avro.read_avro(spark, out).collect()
    reader = {"type": "record", "name": "User",
              "fields": [{"name": "name", "type": "string"}, {"name": "favorite_number", "type": ["long", "null"]}]}
    assert avro.read_avro(spark, out, reader).count() == 6


def test_text_files_end_each_record_with_a_blank_line(spark, tmp_path):
    rows = spark.createDataFrame([("x", 1), ("y", None)], "name string, n int").coalesce(1)
    pio.dump_text(rows, str(tmp_path / "text"))
    written = "".join(p.read_text() for p in (tmp_path / "text").glob("part-*"))
    assert written == "name: x\nn: 1\n\nname: y\n\n"


def test_audit_reports_a_date_in_place_of_a_number(spark, tmp_path):
    from pyspark.sql import types as T

    spark.sql("select date'2026-02-02' as day").coalesce(1).write.parquet(str(tmp_path / "dates"))
    declared = T.StructType([T.StructField("day", T.IntegerType())])
    assert [r["matches"] for r in pio.schema_audit(spark, str(tmp_path / "dates"), declared).collect()] == [False]
