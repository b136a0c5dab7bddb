"""A versioned cell table kept as a Parquet folder partitioned by write batch.

Each write lands in its own ``batch=<id>`` folder and replaces only that
folder, so retrying a batch (after a lost executor or a restarted stream) never
doubles cells.  Every writer numbers its batches in a range of its own, so writers never
replace each other's cells.  The read view keeps, per cell, the version with the greatest
``(cell_ts, batch, partition, offset)``: newer time first, then the later batch,
then the later message.

The files of a batch hold ranges of keys, and an index beside the table tells each file's lowest
and highest one.  A range scan opens only the files that can hold its keys.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CELL_ID = ("row_key", "family", "qualifier")

#: Names of compacted copies beside the table, and of the marker that makes one current.
_COPY, _CURRENT = ".copy-", ".current"
#: Files beside the table that claim a range of batch numbers for a writer, and the index of key ranges.
_WRITER, _RANGES = ".writer-", ".ranges"
_BATCHES_PER_WRITER = 1 << 32


def as_store_rows(cells: DataFrame, *more: str) -> DataFrame:
    """Cells as store rows; frame cells use their message time as ``cell_ts``."""
    cols = set(cells.columns)
    ts = F.col("cell_ts") if "cell_ts" in cols else F.col("timestamp")
    part = F.col("partition") if "partition" in cols else F.lit(None)
    off = F.col("offset") if "offset" in cols else F.lit(None)
    return cells.select(*CELL_ID, ts.cast("timestamp").alias("cell_ts"), F.col("value").cast("binary"),
                        part.cast("int").alias("partition"), off.cast("bigint").alias("offset"), *more)


class CellTable:
    """Cell table at ``path`` (any Hadoop-compatible URI shared by all executors)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        try:
            self.versions().schema
            return True
        except AnalysisException:
            return False

    def create_if_absent(self) -> None:
        """Create an empty table (batch 0 with no rows) unless one exists."""
        if not self.exists():
            empty = self.spark.createDataFrame(
                [], "row_key string, family string, qualifier string, cell_ts timestamp, value binary, "
                    "partition int, offset bigint")
            empty.write.mode("overwrite").parquet(f"{self._current()}/batch=0")
            self._index(self._current(), 0)

    def write_batch(self, cells: DataFrame, batch_id: int, writer: str | None = None) -> None:
        """Write (or rewrite) a writer's batch ``batch_id``, cut into files by key.

        ``writer`` is a name without special characters that stays the same over restarts, such as a
        streaming query's id.  Without one, the batch belongs to the table's creator.
        """
        number = self.batch_number(batch_id, writer)
        # The qualifier lets a long row spread over several files.
        rows = as_store_rows(cells).repartitionByRange("row_key", "qualifier").sortWithinPartitions("row_key", "qualifier")
        rows.write.mode("overwrite").parquet(f"{self._current()}/batch={number}")
        self._index(self._current(), number)

    def append(self, cells: DataFrame) -> None:
        """Add cells as a batch of their own, after those of all earlier writers."""
        self.write_batch(cells, 0, uuid4().hex)

    def batch_number(self, batch_id: int, writer: str | None = None) -> int:
        """The number in column ``batch`` of a writer's batch; later writers have higher numbers."""
        return (self._writer_number(writer) if writer else 0) * _BATCHES_PER_WRITER + int(batch_id)

    def _writer_number(self, writer: str) -> int:
        files, prefix = self._file_system(), f"{self.path}{_WRITER}"
        number = lambda f: int(f.getPath().getName().rsplit(_WRITER, 1)[1].split("-")[0])
        known = files.globStatus(self._hadoop_path(f"{prefix}*-{writer}"))
        if known:
            return number(known[0])
        claimed = 1 + max(map(number, files.globStatus(self._hadoop_path(f"{prefix}*")) or []), default=0)
        while not files.createNewFile(self._hadoop_path(f"{prefix}{claimed}")):
            claimed += 1
        files.createNewFile(self._hadoop_path(f"{prefix}{claimed}-{writer}"))
        return claimed

    def _index(self, folder: str, number: int) -> None:
        """Note the lowest and highest key of each file of a batch."""
        files = self.spark.read.parquet(f"{folder}/batch={number}").groupBy(F.col("_metadata.file_name").alias("file")).agg(
            F.min("row_key").alias("low"), F.max("row_key").alias("high"))
        files.coalesce(1).write.mode("overwrite").parquet(f"{folder}{_RANGES}/batch={number}")

    def _batches(self, folder: str) -> set[int]:
        found = self._file_system().globStatus(self._hadoop_path(f"{folder}/batch=*")) or []
        return {int(f.getPath().getName().split("=")[1]) for f in found}

    def scan(self, first_key: str | None = None, last_key: str | None = None) -> DataFrame:
        """All versions of the cells with a row key from ``first_key`` to ``last_key``, both included.

        Only files that can hold such keys are opened.  Tables without an index are read whole.
        """
        folder, rows = self._current(), self.versions()
        within = F.lit(True)
        if first_key is not None:
            within &= F.col("row_key") >= first_key
        if last_key is not None:
            within &= F.col("row_key") <= last_key
        if self._batches(folder) != self._batches(f"{folder}{_RANGES}"):
            return rows.where(within)
        ranges = self.spark.read.schema("file string, low string, high string, batch bigint").parquet(f"{folder}{_RANGES}")
        if first_key is not None:
            ranges = ranges.where(F.col("high") >= first_key)
        if last_key is not None:
            ranges = ranges.where(F.col("low") <= last_key)
        found = [f"{folder}/batch={r.batch}/{r.file}" for r in ranges.select("batch", "file").collect()]
        return self.spark.read.schema(rows.schema).option("basePath", folder).parquet(*found).where(within) if found else rows.where(F.lit(False))

    def versions(self) -> DataFrame:
        return self.spark.read.parquet(self._current())

    def read_view(self, order=("cell_ts", "batch", "partition", "offset")) -> DataFrame:
        """Newest value of every cell, with its time as ``version_ts``.

        ``order`` lists the columns that rank versions, most significant first.
        """
        version = F.struct(*order)
        return (self.versions().groupBy(*CELL_ID)
                .agg(F.max_by(F.struct("value", "cell_ts"), version).alias("v"))
                .select(*CELL_ID, "v.value", F.col("v.cell_ts").alias("version_ts")))

    def replace_with(self, rows: DataFrame) -> None:
        """Replace the whole table by ``rows``, which keep their column ``batch``, in one step.

        The new copy is written completely beside the current one.  Creating one empty marker
        file then makes it current, so a reader sees either the old table or the new one.
        The old copy stays until it is deleted by hand.
        """
        number = self._copies()[-1] + 1
        folder = f"{self.path}{_COPY}{number}"
        batch = F.col("batch") if "batch" in rows.columns else F.lit(0)
        stored = as_store_rows(rows.withColumn("_batch", batch), "_batch").withColumnRenamed("_batch", "batch")
        stored.sortWithinPartitions("batch", "row_key").write.mode("overwrite").partitionBy("batch").parquet(folder)
        for batch_number in self._batches(folder):
            self._index(folder, batch_number)
        if not self._file_system().createNewFile(self._hadoop_path(f"{self.path}{_COPY}{number}{_CURRENT}")):
            raise OSError(f"copy {number} of {self.path} was made current by another writer")

    def _current(self) -> str:
        number = self._copies()[-1]
        return f"{self.path}{_COPY}{number}" if number else self.path

    def _copies(self) -> list[int]:
        """Numbers of the copies that were made current, in order; 0 is the table's own folder."""
        found = self._file_system().globStatus(self._hadoop_path(f"{self.path}{_COPY}*{_CURRENT}")) or []
        names = [f.getPath().getName() for f in found]
        return sorted([0, *(int(n.rsplit(_COPY, 1)[1].removesuffix(_CURRENT)) for n in names)])

    def _hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
