"""Parquet datasets under declared record schemas: write, scan, recompress, dump and audit.

A declared schema says which fields are required.  Spark writes a non-nullable
column as ``required`` in the file footer, so writes validate required fields
first and then mark those columns non-nullable; audits read the footers
themselves, because Spark reports every column as nullable when it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The user record: a required name and two optional fields.
USER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), nullable=False),
    T.StructField("favorite_number", T.IntegerType(), nullable=True),
    T.StructField("favorite_color", T.StringType(), nullable=True),
])

#: Codec names accepted by :func:`recompress`, matched case-insensitively.
CODECS = {"none": "none", "uncompressed": "none", "snappy": "snappy", "gzip": "gzip"}


def _zero(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray())
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def invalid_rows(df: DataFrame, schema: T.StructType = USER_SCHEMA) -> DataFrame:
    """Rows missing a required field."""
    return df.where(_any_missing(schema))


def conform(df: DataFrame, schema: T.StructType = USER_SCHEMA, fail_on_invalid: bool = True) -> DataFrame:
    """Project ``df`` onto ``schema``: casts, nulls for unset optional fields, required checks.

    With ``fail_on_invalid`` a row without a required field raises inside the
    task, so a write fails before its files are committed; otherwise such rows
    are dropped (the caller quarantines them).  Required columns come out
    non-nullable, so Parquet marks them ``required``.
    """
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
        if not f.nullable:
            if fail_on_invalid:
                c = F.when(c.isNull(), F.raise_error(F.lit(f"required field {f.name} is null"))).otherwise(c)
            # Never null at this point; the literal only lets Spark prove it.
            c = F.coalesce(c, _zero(f.dataType))
        cols.append(c.alias(f.name))
    out = df if fail_on_invalid else df.where(~_any_missing(schema))
    return out.select(*cols)


def _any_missing(schema: T.StructType):
    missing = [F.col(f.name).isNull() for f in schema.fields if not f.nullable]
    cond = missing[0]
    for m in missing[1:]:
        cond = cond | m
    return cond


def write_records(df: DataFrame, out_dir: str, schema: T.StructType = USER_SCHEMA, mode: str = "fail",
                  quarantine_dir: str | None = None, compression: str = "snappy") -> None:
    """Append ``df`` under ``schema`` as new files in ``out_dir``; old files are never touched.

    ``mode='fail'`` fails the job on any invalid row; ``mode='quarantine'``
    appends invalid rows to ``quarantine_dir`` and writes the rest.
    """
    if mode not in ("fail", "quarantine"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "quarantine":
        if quarantine_dir is None:
            raise ValueError("quarantine mode needs quarantine_dir")
        invalid_rows(df, schema).write.mode("append").parquet(quarantine_dir)
    conform(df, schema, fail_on_invalid=(mode == "fail")).write.mode("append") \
        .option("compression", compression).parquet(out_dir)


def _list_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    status = fs.getFileStatus(root)
    if status.isFile():
        return [status.getPath().toString()]
    names = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith((".", "_")):
            names.append(st.getPath().toString())
    return sorted(names, key=lambda p: p.rsplit("/", 1)[-1])


def parquet_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet files of a file or flat folder, ordered by name (driver-side listing only)."""
    return [p for p in _list_files(spark, path) if p.endswith(".parquet")] or \
        [p for p in _list_files(spark, path) if not p.endswith((".crc", ".json", ".txt"))]


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder under the schema of its first file (by name); error if none."""
    files = parquet_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no Parquet file under {path}")
    schema = spark.read.parquet(files[0]).schema
    return spark.read.schema(schema).parquet(*files)


def recompress(spark: SparkSession, src: str, dst: str, codec: str = "none") -> DataFrame:
    """Copy a dataset to ``dst`` under ``codec``; returns the copy read back.

    Unknown codec names raise before anything is written; a failed copy fails the job.
    """
    chosen = CODECS.get(codec.lower())
    if chosen is None:
        raise ValueError(f"unknown compression codec {codec!r}; use none, snappy or gzip")
    source = spark.read.parquet(src)
    source.write.mode("errorifexists").option("compression", chosen).parquet(dst)
    return spark.read.schema(source.schema).parquet(dst)


def record_text(df: DataFrame) -> DataFrame:
    """Each record as ``field: value`` lines for its non-null fields, then a blank line."""
    parts = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}: "), F.col(c).cast("string"), F.lit("\n")))
             for c in df.columns]
    return df.select(F.concat(F.concat_ws("", *parts), F.lit("\n")).alias("text"))


def dump_text(df: DataFrame, out_dir: str) -> None:
    """Write :func:`record_text` lines as text files (each record ends with an empty line)."""
    record_text(df).select(F.regexp_replace("text", r"\n\z", "").alias("value")).write.mode("append").text(out_dir)


# ------------------------------------------------------------------ schema audit

_PARQUET_TYPE = {
    T.StringType: ("BYTE_ARRAY", "String"),
    T.IntegerType: ("INT32", None),
    T.LongType: ("INT64", None),
    T.BooleanType: ("BOOLEAN", None),
    T.FloatType: ("FLOAT", None),
    T.DoubleType: ("DOUBLE", None),
    T.BinaryType: ("BYTE_ARRAY", None),
}

#: Logical types that say no more than the physical type.
_PLAIN_LOGICAL = (None, "Int(bitWidth=32, isSigned=true)", "Int(bitWidth=64, isSigned=true)")

AUDIT_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("matches", T.BooleanType()),
    T.StructField("difference", T.StringType()),
])


def _declared_fields(schema: T.StructType):
    out = []
    for f in schema.fields:
        physical, logical = _PARQUET_TYPE[type(f.dataType)]
        out.append((f.name, physical, logical, "OPTIONAL" if f.nullable else "REQUIRED"))
    return out


def _audit_batches(declared):
    def run(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        for batch in batches:
            files, ok, diff = [], [], []
            for path in batch.column("file").to_pylist():
                if "://" in path and not path.startswith("file:"):
                    filesystem, inner = pafs.FileSystem.from_uri(path)
                else:
                    filesystem, inner = pafs.LocalFileSystem(), path.removeprefix("file:")
                with filesystem.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                schema = meta.schema
                found = []
                for i in range(len(schema)):
                    col = schema.column(i)
                    logical = str(col.logical_type) if col.logical_type is not None else None
                    if logical in ("None", "NONE"):
                        logical = None
                    rep = "REQUIRED" if col.max_definition_level == 0 else "OPTIONAL"
                    found.append((col.name, col.physical_type, logical, rep))
                problems = []
                if [f[0] for f in found] != [d[0] for d in declared]:
                    problems.append(f"fields {[f[0] for f in found]} != {[d[0] for d in declared]}")
                for f, d in zip(found, declared):
                    if f[0] != d[0]:
                        continue
                    same = f[2] in _PLAIN_LOGICAL if d[2] is None else d[2] in (f[2] or "")
                    if f[1] != d[1] or not same:
                        problems.append(f"{f[0]}: type {f[1]}/{f[2]} != {d[1]}/{d[2]}")
                    if f[3] != d[3]:
                        problems.append(f"{f[0]}: {f[3].lower()} != {d[3].lower()}")
                files.append(path)
                ok.append(not problems)
                diff.append("; ".join(problems) if problems else None)
            yield pa.RecordBatch.from_pydict({"file": files, "matches": ok, "difference": diff},
                                             schema=pa.schema([("file", pa.string()), ("matches", pa.bool_()),
                                                               ("difference", pa.string())]))
    return run


def schema_audit(spark: SparkSession, path: str, schema: T.StructType = USER_SCHEMA) -> DataFrame:
    """Compare every file's footer with ``schema``: names, order, types, required/optional.

    File names are listed on the driver; footers are read by executors.
    """
    files = parquet_files(spark, path)
    listing = spark.createDataFrame([(f,) for f in files], "file string")
    n = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    return listing.repartition(n).mapInArrow(_audit_batches(_declared_fields(schema)), AUDIT_SCHEMA)
