"""Batch jobs of the delivery check and of log-offset auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capturelake.operators import delivery as dl
from capturelake.sources.tables import read_table


def missing_message_keys_job(spark: SparkSession, tables_dir: str, n: int | None = None,
                             topics=None) -> DataFrame:
    """Every id in [0, n) that no counting key marks."""
    return dl.missing_message_keys(read_table(spark, tables_dir, "delivery_messages"), n, topics)


def delivery_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered by two or more distinct messages, and how many values they carried."""
    return dl.delivery_duplicate_keys(read_table(spark, tables_dir, "delivery_messages"))


def delivery_partition_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, offset range, unreadable keys and distinct ids per topic partition."""
    return dl.delivery_partition_summary(read_table(spark, tables_dir, "delivery_messages"))


def partition_offset_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets absent between the least and greatest offset of each topic partition."""
    return dl.partition_offset_gaps(read_table(spark, tables_dir, "capture_messages"))


_IDS_SQL = r"""
m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM delivery_messages),
k AS (SELECT *, CASE WHEN regexp_full_match(key, '\+?[0-9]+') THEN TRY_CAST(key AS BIGINT) END AS id FROM m)
"""

MISSING_MESSAGE_KEYS_SQL = "WITH " + _IDS_SQL + """,
bound AS (SELECT coalesce(max(id) + 1, 0) AS n FROM k),
all_ids AS (SELECT unnest(generate_series(0, n - 1)) AS id FROM bound WHERE n > 0)
SELECT id FROM all_ids WHERE id NOT IN (SELECT id FROM k WHERE id IS NOT NULL)"""

DELIVERY_DUPLICATE_KEYS_SQL = "WITH " + _IDS_SQL + """
SELECT id, count(*) AS n_deliveries,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM k WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

DELIVERY_PARTITION_SUMMARY_SQL = "WITH " + _IDS_SQL + """
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE key IS NULL) AS n_null_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND id IS NULL) AS n_bad_keys,
       count(DISTINCT id) AS n_ids
FROM k GROUP BY topic, "partition" """

PARTITION_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM capture_messages),
s AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS n_missing
FROM s WHERE "offset" - prev > 1"""
