"""Operators over a wide-row cell store kept in long form.

A cell is ``(row_key, family, qualifier)`` with any number of timestamped
versions; the store holds one row per version.  The read view takes the newest
version of each cell.  Row keys compare as UTF-8 bytes, which is Spark's string
order, so a key range is a plain ``where`` that Parquet statistics can prune.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capturelake.functions.binary import md5_hex
from capturelake.operators.transfers import file_name, transfer_status

CELL_ID = ("row_key", "family", "qualifier")

#: Qualifier under which the older layout stores a transfer's declared chunk count.
TRAILER_QUALIFIER = "65535"


def key_range(cells: DataFrame, start_key: str | None = None, stop_key: str | None = None) -> DataFrame:
    """Rows with ``start_key <= row_key < stop_key``; an empty or missing stop means no bound."""
    if start_key:
        cells = cells.where(F.col("row_key") >= F.lit(start_key))
    if stop_key:
        cells = cells.where(F.col("row_key") < F.lit(stop_key))
    return cells


def latest_cells(cells: DataFrame, count_versions: bool = False, order=("cell_ts",)) -> DataFrame:
    """Newest version of every cell: row_key, family, qualifier, cell_ts, value[, n_versions].

    ``order`` ranks versions, most significant column first; cells written from
    messages add ``partition`` and ``offset`` to break equal times.
    """
    version = F.struct(*order) if len(order) > 1 else F.col(order[0])
    aggs = [F.max("cell_ts").alias("cell_ts"), F.max_by("value", version).alias("value")]
    if count_versions:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    return cells.groupBy(*CELL_ID).agg(*aggs)


def key_range_scan(cells: DataFrame, start_key: str | None, stop_key: str | None,
                   family: str | None = None, qualifier: str | None = None) -> DataFrame:
    """Latest cells of rows in a half-open key range, optionally one family or one column."""
    if qualifier is not None and family is None:
        raise ValueError("a qualifier needs its family")
    scoped = key_range(cells, start_key, stop_key)
    if family is not None:
        scoped = scoped.where(F.col("family") == family)
    if qualifier is not None:
        scoped = scoped.where(F.col("qualifier") == qualifier)
    return latest_cells(scoped).select(*CELL_ID, "cell_ts", "value")


def wide_rows(cells: DataFrame, family: str = "chunks") -> DataFrame:
    """Each row's qualifier -> latest value map within one family, and its cell count."""
    latest = latest_cells(cells.where(F.col("family") == family))
    return (latest.groupBy("row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("columns"))
            .select("row_key", "columns", F.size("columns").alias("n_cells")))


def _qualifier_number(q: Column) -> Column:
    return F.when(q.rlike(r"^-?[0-9]+\z"), q.try_cast("int"))


def reassemble_partial(cells: DataFrame, family: str = "chunks", first_seq: int = 1) -> DataFrame:
    """The older combiner: values of qualifiers first_seq..n_cells-1 concatenated in numeric order.

    ``n_cells`` counts every qualifier of the row in the family, the trailer
    included; there is no completeness check and absent numbers are skipped.
    """
    latest = latest_cells(cells.where(F.col("family") == family).repartition("row_key"))
    k = _qualifier_number(F.col("qualifier"))
    n_cells = F.count(F.lit(1)).over(Window.partitionBy("row_key"))
    staged = latest.select("row_key", "value", k.alias("k"), n_cells.alias("n_cells"))
    part = F.when((F.col("k") >= first_seq) & (F.col("k") <= F.col("n_cells") - 1), F.col("value"))
    built = staged.withColumn("part", part).groupBy("row_key").agg(
        F.max("n_cells").cast("int").alias("n_cells"),
        F.expr("listagg(part, X'') WITHIN GROUP (ORDER BY k)").alias("content"))
    return built.select("row_key", "n_cells", F.coalesce("content", F.lit(bytearray())).alias("content"))


def trimmed_count(value: Column) -> Column:
    text = F.regexp_replace(value.cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def cell_transfer_rows(cells: DataFrame, family: str = "chunks",
                       trailer_qualifier: str = TRAILER_QUALIFIER, order=("cell_ts",)) -> DataFrame:
    """Latest cells of a family as transfer rows: row_key, seq (null for the trailer), declared, value."""
    latest = latest_cells(cells.where(F.col("family") == family), order=order)
    is_trailer = F.col("qualifier") == trailer_qualifier
    return latest.select(
        "row_key",
        F.when(~is_trailer, _qualifier_number(F.col("qualifier"))).alias("seq"),
        F.when(is_trailer, trimmed_count(F.col("value"))).alias("declared"),
        is_trailer.alias("is_trailer"), "value")


def cell_transfer_audit(cells: DataFrame, family: str = "chunks",
                        trailer_qualifier: str = TRAILER_QUALIFIER, order=("cell_ts",)) -> DataFrame:
    """Declared against received chunks per stored transfer, with a status."""
    rows = cell_transfer_rows(cells, family, trailer_qualifier, order)
    agg = rows.groupBy("row_key").agg(
        F.max("declared").alias("declared"),
        F.count("seq").alias("received"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"))
    return agg.withColumn("status", transfer_status(F.col("declared"), F.col("received"),
                                                    F.col("min_seq"), F.col("max_seq")))


def rebuild_rows_from_cells(cells: DataFrame, start_key: str | None = None, stop_key: str | None = None,
                            family: str = "chunks", trailer_qualifier: str = TRAILER_QUALIFIER,
                            strict: bool = True, order=("cell_ts",)) -> DataFrame:
    """Chunk rows of every complete transfer in a key range of the cell store.

    Columns: transfer_key, file_name, seq, part (chunk bytes, null for the
    trailer row).  One exchange by row key carries
    the chunk bytes; the per-cell latest version and the audit window reuse it.
    """
    scoped = key_range(cells, start_key, stop_key).where(F.col("family") == family).repartition("row_key")
    rows = cell_transfer_rows(scoped, family, trailer_qualifier, order)
    per_key = Window.partitionBy("row_key")
    audited = rows.select(
        "*",
        F.max("declared").over(per_key).alias("d"),
        F.count("seq").over(per_key).alias("received"),
        F.min("seq").over(per_key).alias("min_seq"),
        F.max("seq").over(per_key).alias("max_seq"))
    status = transfer_status(F.col("d"), F.col("received"), F.col("min_seq"), F.col("max_seq"))
    accepted = ["complete"] if strict else ["complete", "gapped"]
    kept_in_range = F.col("seq").isNotNull() & (F.col("seq") >= 0) & (F.col("seq") < F.col("d"))
    return (audited.where(status.isin(accepted) & (kept_in_range | F.col("is_trailer")))
            .select(F.col("row_key").alias("transfer_key"), file_name(F.col("row_key")).alias("file_name"),
                    "seq", F.when(kept_in_range, F.col("value")).alias("part")))


def concatenate_rows(rows: DataFrame) -> DataFrame:
    """One row per transfer from chunk rows: file_name, n_chunks, n_bytes, md5 and content."""
    built = rows.groupBy("transfer_key", "file_name").agg(
        F.expr("listagg(part, X'') WITHIN GROUP (ORDER BY seq)").alias("content"),
        F.count("part").cast("int").alias("n_chunks"))
    content = F.coalesce(F.col("content"), F.lit(bytearray()))
    return built.select(
        "transfer_key", "file_name", "n_chunks", F.octet_length(content).cast("bigint").alias("n_bytes"),
        md5_hex(content).alias("md5"), content.alias("content"))


def rebuild_from_cells(cells: DataFrame, start_key: str | None = None, stop_key: str | None = None,
                       family: str = "chunks", trailer_qualifier: str = TRAILER_QUALIFIER,
                       strict: bool = True, order=("cell_ts",)) -> DataFrame:
    """Rebuild every complete transfer held in a key range of the cell store, content included."""
    return concatenate_rows(rebuild_rows_from_cells(cells, start_key, stop_key, family, trailer_qualifier,
                                                    strict, order))


def compact_versions(cells: DataFrame, max_versions: int = 1, order: tuple[str, ...] = ("cell_ts",)) -> DataFrame:
    """Keep the ``max_versions`` newest versions of every cell, all columns unchanged.

    ``order`` ranks versions, most significant column first; use the order of the read view that
    must stay the same.
    """
    if max_versions < 1:
        raise ValueError("max_versions must be at least 1")
    if max_versions == 1:
        newest = cells.groupBy(*CELL_ID).agg(F.max_by(F.struct(*cells.columns), F.struct(*order)).alias("r"))
        return newest.select("r.*")
    rank = F.row_number().over(Window.partitionBy(*CELL_ID).orderBy(*[F.col(c).desc() for c in order]))
    return cells.withColumn("_rank", rank).where(F.col("_rank") <= max_versions).drop("_rank")


def value_counts(cells: DataFrame, start_key: str | None = None, stop_key: str | None = None,
                 family: str = "cf", qualifier: str = "so") -> DataFrame:
    """Row keys per latest value of one column, over a key range.

    Rows without that column are skipped.  Values compare as exact bytes.  The
    count per value is pre-aggregated map-side, so a dominant value costs no more
    than a rare one.
    """
    scoped = key_range(cells, start_key, stop_key).where(
        (F.col("family") == family) & (F.col("qualifier") == qualifier))
    latest = scoped.groupBy("row_key").agg(F.max_by("value", "cell_ts").alias("value"))
    return latest.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows"))
