"""Capture files: reading a folder, stripping file headers, and exporting rebuilt files.

Reading uses Spark's ``binaryFile`` source, whose rows (path, modificationTime,
length, content) are the listing schema every capture job takes.  Exporting runs
on executors in two steps.  Tasks first write whole files into a staging folder
and read each back for its length and digest.  Only when all are written are they
moved to their names, an older copy being replaced in one step.  A job that fails
before that leaves the target as it was, and what failed or repeated tasks wrote
goes with the staging folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capturelake.functions.binary import byte_slice

#: Bytes of the classic capture file header that precedes the packet records.
FILE_HEADER_BYTES = 24

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("md5", T.StringType()),
])


def read_capture_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of a file or flat folder: path, modificationTime, length, content."""
    return spark.read.format("binaryFile").load(path)


def capture_bodies(files: DataFrame) -> DataFrame:
    """path, length and the body after the 24-byte file header (empty when too short)."""
    return files.select("path", F.col("length").cast("bigint").alias("length"),
                        byte_slice(F.col("content"), FILE_HEADER_BYTES).alias("body"))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark itself would add, so tasks write where Spark reads."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(found).toString()


def _filesystem(out_dir: str):
    """The Arrow file system of a location, and the path in it; Spark's ``s3a`` and ``s3n`` are Arrow's ``s3``."""
    from pyarrow import fs as pafs

    for scheme in ("s3a://", "s3n://"):
        if out_dir.startswith(scheme):
            out_dir = "s3://" + out_dir.removeprefix(scheme)
    if "://" in out_dir:
        return pafs.FileSystem.from_uri(out_dir)
    return pafs.LocalFileSystem(), out_dir.removeprefix("file:")


def _length_and_digest(filesystem, path: str) -> tuple[int, str]:
    digest, size = hashlib.md5(), 0
    with filesystem.open_input_stream(path, compression=None) as source:
        while block := source.read(1 << 20):
            digest.update(block)
            size += len(block)
    return size, digest.hexdigest()


def export_chunk_rows(rows: DataFrame, out_dir: str, key_col: str = "transfer_key", manifest_dir: str | None = None) -> DataFrame:
    """Write ``out_dir/<file_name>`` for each key from its chunk rows; returns the manifest as stored.

    ``rows`` hold (``key_col``, ``file_name``, ``seq``, ``part``) and must be clustered by key.  A file
    is its parts in order of ``seq``; a null part adds nothing, so a key with only null parts gives an
    empty file.  A task holds one chunk at a time, so a file may be larger than any single Spark value.
    The manifest (file_name, n_bytes, md5, ``key_col``, n_chunks) replaces what ``manifest_dir`` holds,
    by default ``<out_dir>.manifest``.
    """
    spark = rows.sparkSession
    target = qualified_path(spark, out_dir).rstrip("/")
    staging = f"{target}/.staging-{uuid.uuid4().hex}"
    manifest_dir = manifest_dir or f"{target}.manifest"
    schema = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField(key_col, T.StringType()), T.StructField("n_chunks", T.IntegerType())])
    staged = T.StructType([*schema.fields, T.StructField("staged", T.StringType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(staging)
        filesystem.create_dir(root, recursive=True)
        key = name = place = sink = None
        n_chunks = 0

        def finished() -> Iterator[pa.RecordBatch]:
            if sink is not None:
                sink.close()
                size, digest = _length_and_digest(filesystem, f"{root}/{place}")
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size]), pa.array([digest]), pa.array([key], pa.string()),
                                                  pa.array([n_chunks], pa.int32()), pa.array([place])], names=staged.names)

        for batch in batches:
            parts = batch.column("part")
            for i, (row_key, row_name) in enumerate(zip(batch.column(key_col).to_pylist(), batch.column("file_name").to_pylist())):
                if sink is None or row_key != key:
                    yield from finished()
                    key, name, place, n_chunks = row_key, row_name, uuid.uuid4().hex, 0
                    sink = filesystem.open_output_stream(f"{root}/{place}", compression=None)
                if parts[i].is_valid:
                    sink.write(parts[i].as_py())
                    n_chunks += 1
        yield from finished()

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, source), (_, root) = _filesystem(staging), _filesystem(target)
        for batch in batches:
            for place, name in zip(batch.column("staged").to_pylist(), batch.column("file_name").to_pylist()):
                # A repeated task finds the files that its first attempt moved gone.
                if filesystem.get_file_info(f"{source}/{place}").is_file:
                    filesystem.move(f"{source}/{place}", f"{root}/{name}")
            yield batch.select(schema.names)

    try:
        # Spark keeps the rows of one attempt per task, so these name exactly the files to move.
        (rows.select(key_col, "file_name", "seq", "part").sortWithinPartitions(key_col, "seq")
         .mapInArrow(write, staged).write.parquet(f"{staging}/written"))
        (spark.read.parquet(f"{staging}/written").repartition(spark.sparkContext.defaultParallelism)
         .mapInArrow(publish, schema).write.mode("overwrite").parquet(manifest_dir))
    finally:
        filesystem, root = _filesystem(staging)
        if filesystem.get_file_info(root).type.name == "Directory":
            filesystem.delete_dir(root)
    return spark.read.parquet(manifest_dir)


def remove_exported(files: DataFrame, out_dir: str) -> int:
    """Delete ``out_dir/<file_name>`` for each row and return how many there were.

    Only for files that the calling job exported itself.
    """
    target = qualified_path(files.sparkSession, out_dir)

    def remove(batches):
        filesystem, root = _filesystem(target)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                # A repeated task finds the files of its first attempt gone.
                if filesystem.get_file_info(f"{root}/{name}").is_file:
                    filesystem.delete_file(f"{root}/{name}")
            yield pa.RecordBatch.from_arrays([batch.column(0)], names=["file_name"])

    return files.select("file_name").mapInArrow(remove, "file_name string").count()
