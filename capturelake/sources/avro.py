"""Avro object container files: read and write flat records on executors.

Spark's own ``avro`` source is used when its package is installed.  Without it,
files are written one per partition and read in parallel, one file per task,
following the public Avro 1.x specification: zig-zag varints, length-prefixed
strings and bytes, unions as a branch index, and blocks separated by the
file's sync marker, uncompressed (``null``) or ``deflate``.  Records are flat:
fields of primitive types or unions of primitives (``["int", "null"]``).

Reading resolves the file's (writer) schema against an optional reader schema
by field name, with the standard promotions (int to long, float or double;
long to float or double; float to double).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The user record schema: required name, optional number and colour, null listed second.
USER_AVRO_SCHEMA = {
    "namespace": "example.avro",
    "type": "record",
    "name": "User",
    "fields": [
        {"name": "name", "type": "string"},
        {"name": "favorite_number", "type": ["int", "null"]},
        {"name": "favorite_color", "type": ["string", "null"]},
    ],
}

MAGIC = b"Obj\x01"
_SPARK_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(), "boolean": T.BooleanType(),
    "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
}
_PROMOTIONS = {("int", "long"), ("int", "float"), ("int", "double"), ("long", "float"), ("long", "double"),
               ("float", "double")}


def _branches(avro_type) -> list[str]:
    types = avro_type if isinstance(avro_type, list) else [avro_type]
    for t in types:
        if not isinstance(t, str) or (t != "null" and t not in _SPARK_TYPES):
            raise ValueError(f"unsupported Avro field type {t!r}; records must be flat")
    return types


def spark_schema(avro_schema: dict) -> T.StructType:
    """Spark schema of a flat Avro record: a union with null is a nullable field."""
    fields = []
    for f in avro_schema["fields"]:
        branches = _branches(f["type"])
        value = [b for b in branches if b != "null"]
        if len(value) != 1:
            raise ValueError(f"field {f['name']}: only unions of one type with null are supported")
        fields.append(T.StructField(f["name"], _SPARK_TYPES[value[0]], nullable="null" in branches))
    return T.StructType(fields)


# ------------------------------------------------------------------ binary encoding

def _zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _encode_value(t: str, v, out: bytearray) -> None:
    import struct

    if t == "null":
        return
    if t in ("int", "long"):
        out += _zigzag(int(v))
    elif t == "string":
        b = v.encode("utf-8")
        out += _zigzag(len(b)) + b
    elif t == "bytes":
        out += _zigzag(len(v)) + bytes(v)
    elif t == "boolean":
        out.append(1 if v else 0)
    elif t == "float":
        out += struct.pack("<f", v)
    elif t == "double":
        out += struct.pack("<d", v)


def encode_record(schema: dict, row: dict) -> bytes:
    out = bytearray()
    for f in schema["fields"]:
        branches = _branches(f["type"])
        v = row.get(f["name"])
        if len(branches) == 1:
            if v is None and branches[0] != "null":
                raise ValueError(f"field {f['name']} is required")
            _encode_value(branches[0], v, out)
            continue
        if v is None:
            if "null" not in branches:
                raise ValueError(f"field {f['name']} is not nullable")
            out += _zigzag(branches.index("null"))
        else:
            idx = next(i for i, b in enumerate(branches) if b != "null")
            out += _zigzag(idx)
            _encode_value(branches[idx], v, out)
    return bytes(out)


class _Reader:
    def __init__(self, buf: bytes, pos: int = 0):
        self.buf, self.pos = buf, pos

    def long(self) -> int:
        shift = result = 0
        while True:
            b = self.buf[self.pos]
            self.pos += 1
            result |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
        return (result >> 1) ^ -(result & 1)

    def raw(self, n: int) -> bytes:
        out = self.buf[self.pos:self.pos + n]
        if len(out) < n:
            raise ValueError("truncated Avro data")
        self.pos += n
        return bytes(out)

    def value(self, t: str):
        import struct

        if t == "null":
            return None
        if t in ("int", "long"):
            return self.long()
        if t == "string":
            return self.raw(self.long()).decode("utf-8")
        if t == "bytes":
            return self.raw(self.long())
        if t == "boolean":
            return self.raw(1) != b"\x00"
        if t == "float":
            return struct.unpack("<f", self.raw(4))[0]
        if t == "double":
            return struct.unpack("<d", self.raw(8))[0]
        raise ValueError(t)


def container_bytes(schema: dict, rows, codec: str = "null", sync: bytes | None = None,
                    block_records: int = 4096) -> bytes:
    """A whole container file holding ``rows`` (dicts)."""
    import os
    import zlib

    if codec not in ("null", "deflate"):
        raise ValueError(f"unsupported Avro codec {codec!r}")
    sync = sync or os.urandom(16)
    out = bytearray(MAGIC)
    meta = {"avro.schema": json.dumps(schema).encode(), "avro.codec": codec.encode()}
    out += _zigzag(len(meta))
    for k, v in meta.items():
        kb = k.encode()
        out += _zigzag(len(kb)) + kb + _zigzag(len(v)) + v
    out += _zigzag(0) + sync
    block, count = bytearray(), 0

    def flush():
        nonlocal block, count
        data = bytes(block)
        if codec == "deflate":
            c = zlib.compressobj(wbits=-15)
            data = c.compress(data) + c.flush()
        out.extend(_zigzag(count) + _zigzag(len(data)) + data + sync)
        block, count = bytearray(), 0

    for row in rows:
        block += encode_record(schema, row)
        count += 1
        if count >= block_records:
            flush()
    if count:
        flush()
    return bytes(out)


def read_container(buf: bytes):
    """(writer schema, iterator of records as dicts) of one container file."""
    import zlib

    if bytes(buf[:4]) != MAGIC:
        raise ValueError("not an Avro container file")
    r = _Reader(buf, 4)
    meta = {}
    while True:
        n = r.long()
        if n == 0:
            break
        if n < 0:
            r.long()
            n = -n
        for _ in range(n):
            key = r.raw(r.long()).decode()
            meta[key] = r.raw(r.long())
    sync = r.raw(16)
    schema = json.loads(meta["avro.schema"])
    codec = meta.get("avro.codec", b"null").decode()
    if codec not in ("null", "deflate"):
        raise ValueError(f"unsupported Avro codec {codec!r}")
    fields = [(f["name"], _branches(f["type"])) for f in schema["fields"]]

    def records():
        while r.pos < len(buf):
            count, size = r.long(), r.long()
            data = r.raw(size)
            if codec == "deflate":
                data = zlib.decompress(data, wbits=-15)
            if r.raw(16) != sync:
                raise ValueError("Avro sync marker mismatch")
            block = _Reader(data)
            for _ in range(count):
                rec = {}
                for name, branches in fields:
                    t = branches[block.long()] if len(branches) > 1 else branches[0]
                    rec[name] = block.value(t)
                yield rec

    return schema, records()


def resolve(writer: dict, reader: dict | None) -> list[tuple[str, object]]:
    """Per reader field: the writer field it reads, or its default; raises when unresolvable."""
    if reader is None:
        return [(f["name"], None) for f in writer["fields"]]
    by_name = {f["name"]: f for f in writer["fields"]}
    plan = []
    for f in reader["fields"]:
        w = by_name.get(f["name"])
        if w is None:
            if "default" not in f:
                raise ValueError(f"reader field {f['name']} missing from the file and has no default")
            plan.append((f["name"], ("default", f["default"])))
            continue
        rb, wb = _branches(f["type"]), _branches(w["type"])
        for t in wb:
            if t not in rb and not any((t, x) in _PROMOTIONS for x in rb):
                raise ValueError(f"field {f['name']}: writer type {t} cannot be read as {f['type']}")
        plan.append((f["name"], None))
    return plan


# ------------------------------------------------------------------ Spark jobs

def _spark_avro_read(spark: SparkSession, path: str, reader_schema: dict | None) -> DataFrame | None:
    """Spark's own Avro source, or None when its package is not installed."""
    from pyspark.sql.utils import AnalysisException

    reader = spark.read.format("avro")
    if reader_schema is not None:
        reader = reader.option("avroSchema", json.dumps(reader_schema))
    try:
        df = reader.load(path)
        df.schema
        return df
    except AnalysisException as err:
        if "Failed to find data source" in str(err):
            return None
        raise


def write_avro(df: DataFrame, out_dir: str, schema: dict = USER_AVRO_SCHEMA, codec: str = "null") -> DataFrame:
    """Write ``df`` as Avro container files, one per partition; returns (file, n_records) per file.

    Each file is written under a temporary name and renamed into place.
    """
    names = [f["name"] for f in schema["fields"]]
    out_schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("n_records", T.LongType())])

    def write(batches):
        import uuid

        import pandas as pd
        from pyspark import TaskContext

        from capturelake.sources.captures import _filesystem

        rows = []
        for pdf in batches:
            for rec in pdf[names].to_dict("records"):
                rows.append({k: (None if v is None or v != v else v) for k, v in rec.items()})
        filesystem, root = _filesystem(out_dir)
        filesystem.create_dir(root, recursive=True)
        ctx = TaskContext.get()
        name = f"part-{ctx.partitionId() if ctx else 0:05d}-{uuid.uuid4().hex[:8]}.avro"
        part = f"{root}/.{name}.part"
        with filesystem.open_output_stream(part, compression=None) as sink:
            sink.write(container_bytes(schema, rows, codec))
        filesystem.move(part, f"{root}/{name}")
        yield pd.DataFrame({"file": [f"{out_dir.rstrip('/')}/{name}"], "n_records": [len(rows)]})

    return df.select(*names).mapInPandas(write, out_schema)


def avro_files(spark: SparkSession, path: str) -> list[str]:
    from capturelake.sources.parquet_io import _list_files

    return [p for p in _list_files(spark, path) if p.endswith(".avro")]


def read_avro(spark: SparkSession, path: str, reader_schema: dict | None = None) -> DataFrame:
    """Records of every Avro file under ``path``, projected onto ``reader_schema`` when given.

    Without a reader schema all files must share one embedded schema.
    """
    native = _spark_avro_read(spark, path, reader_schema)
    if native is not None:
        return native
    files = avro_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no Avro file under {path}")
    target = reader_schema
    if target is None:
        target = _file_schema(files[0])
    out = spark_schema(target)
    target_json = json.dumps(target)
    strict = reader_schema is None

    def read(batches):
        import pyarrow as pa

        from capturelake.sources.captures import _filesystem

        tgt = json.loads(target_json)
        names = [f["name"] for f in tgt["fields"]]
        for batch in batches:
            for path_ in batch.column("file").to_pylist():
                filesystem, inner = _filesystem(path_)
                with filesystem.open_input_stream(inner, compression=None) as src:
                    buf = src.read()
                writer, recs = read_container(buf)
                if strict and writer != tgt:
                    raise ValueError(f"{path_}: schema differs from the first file's; give a reader schema")
                plan = resolve(writer, None if strict else tgt)
                cols = {n: [] for n in names}
                for rec in recs:
                    for name, default in plan:
                        cols[name].append(default[1] if default else rec[name])
                yield pa.RecordBatch.from_pydict(cols, schema=pa.schema(
                    [pa.field(f.name, _arrow_type(f.dataType), nullable=True) for f in out.fields]))

    listing = spark.createDataFrame([(f,) for f in files], "file string")
    n = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in out.fields])
    return listing.repartition(n).mapInArrow(read, nullable)


def _arrow_type(dtype: T.DataType):
    import pyarrow as pa

    return {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
            T.BooleanType: pa.bool_(), T.FloatType: pa.float32(), T.DoubleType: pa.float64(),
            T.BinaryType: pa.binary()}[type(dtype)]


def _file_schema(path: str) -> dict:
    from capturelake.sources.captures import _filesystem

    filesystem, inner = _filesystem(path)
    with filesystem.open_input_stream(inner, compression=None) as src:
        head = src.read(1 << 16)
    schema, _ = read_container(head)
    return schema


def records_as_json(df: DataFrame) -> DataFrame:
    """Each record as a JSON object in field order, null fields written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def avro_to_parquet(spark: SparkSession, src: str, dst: str, schema: dict = USER_AVRO_SCHEMA,
                    codec: str = "snappy", row_group_bytes: int = 500 << 20) -> DataFrame:
    """Convert Avro records to Parquet under ``schema`` (required fields marked required)."""
    from capturelake.sources.parquet_io import conform

    records = read_avro(spark, src, schema)
    conform(records, spark_schema(schema)).write.mode("append").option("compression", codec) \
        .option("parquet.block.size", str(row_group_bytes)).parquet(dst)
    return spark.read.parquet(dst)
