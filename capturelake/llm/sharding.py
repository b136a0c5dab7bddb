"""Stable sharding of documents by jump consistent hashing, in built-in expressions only.

A key's hash drives a fixed sequence of jumps through growing shard counts, so no ring table is
kept, and one more shard takes its fair part of the rows and moves nothing else.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capturelake.llm.stored import stored
from capturelake.llm.texts import column, free_name
from capturelake.sources.tables import read_table

#: Bytes that each document takes in a shard beside its text.
RECORD_BYTES = 16
#: Distinct rows that one task numbers.
ROWS_PER_PART = 200_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key; a null key has a shard like any other.

    While b is the current shard, the next shard count at which the key would move is
    (b + 1) / r for a uniform r drawn from the key and b.  The last b below ``shards`` holds.
    """
    draw = lambda b: (F.shiftrightunsigned(F.xxhash64(key, b), 11) + 1) / F.lit(float(1 << 53))
    state = lambda at, then: F.struct(at.cast("long").alias("at"), then.cast("long").alias("then"))
    jump = lambda s, _: F.when(s["then"] < shards, state(s["then"], F.least(
        F.floor((s["then"] + 1) / draw(s["then"])), F.lit(shards)))).otherwise(s)
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), state(F.lit(0), F.lit(0)), jump, lambda s: s["at"]).cast("int")


def with_shard(rows: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add the shard of each row; nothing moves.  A column called ``name`` is replaced."""
    return rows.withColumn(name, jump_shard(column(key), shards))


def shard_slots(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and gapless position of every document, with the shard it would have with one more.

    Returns doc_id, size (UTF-8 bytes of the text plus a fixed record overhead), text_crc32, shard,
    slot and grown_shard.  A null text counts as empty.  Rows that agree in all of these are
    counted before they are shuffled and numbered as a range, so repeated rows are no hot spot.
    The rows of a shard are numbered in parts of bounded size that follow each other.
    """
    content = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = documents.select(column(doc_id).alias("doc_id"), (F.octet_length(content) + RECORD_BYTES).cast("long").alias("size"),
                            F.crc32(content.cast("binary")).alias("text_crc32"))
    parts = max(1, ceil(documents.count() / shards / ROWS_PER_PART))
    distinct = stored(rows.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("n"))
                      .withColumn("shard", jump_shard(F.col("doc_id"), shards))
                      .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(parts))), "shards")
    before = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    sizes = distinct.groupBy("shard", "part").agg(F.sum("n").alias("rows"))
    starts = sizes.select("shard", "part", F.coalesce(F.sum("rows").over(
        Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    numbered = distinct.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).join(starts, ["shard", "part"])
    return (numbered.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("first") + F.col("copy")).alias("slot"),
                    jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard")))


def write_shards(documents: DataFrame, path: str, shards: int, doc_id: str = "doc_id") -> None:
    """Write the documents as one folder per shard, ``shard=0`` and so on, in files of Spark's usual size."""
    name = "shard" if "shard" not in documents.columns else free_name(documents, "shard")
    with_shard(documents, doc_id, shards, name).hint("rebalance", F.col(name)).write.partitionBy(name).parquet(path)


def shard_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layout of all documents over 40 shards, and what a 41st shard would take."""
    return shard_slots(read_table(spark, tables_dir, "documents"), 40).withColumn("law", F.lit("key")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
