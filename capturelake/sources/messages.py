"""The message source: key/value records from a topic log, batch or stream.

A deployment reads the log through Spark's Kafka source (``format("kafka")``),
whose columns are exactly :data:`MESSAGE_SCHEMA`.  Exports of the log kept as
Parquet have the same columns, so every frame job takes a DataFrame of this
schema and never cares where it came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: Topics that carry capture frames: the main stream and replayed transfers.
CHUNK_TOPICS = ("capture-chunks", "capture-chunks-replay")
#: Pattern form of the same selection; it leaves out ``sensor-heartbeat``.
CHUNK_TOPIC_PATTERN = "capture-chunks.*"

#: Columns that identify one message in the log.
MESSAGE_ID = ("topic", "partition", "offset")


def conform_messages(df: DataFrame) -> DataFrame:
    """Project ``df`` onto the fixed message schema, casting each column."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])


def select_topics(df: DataFrame, topics: Sequence[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Keep messages of the listed topics, or of topics fully matching ``pattern``.

    With neither given, every topic is kept.  Patterns follow Java regular
    expressions and must match the whole topic name, as a subscription does.
    """
    if topics is not None and pattern is not None:
        raise ValueError("give topics or pattern, not both")
    if topics is not None:
        return df.where(F.col("topic").isin(list(topics)))
    if pattern is not None:
        return df.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return df


#: Allowed lateness of message time when a stream drops repeated messages.
DEFAULT_LATENESS = "30 days"


def distinct_messages(df: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """One row per message id; a re-read stretch of the log repeats rows verbatim.

    On a stream, copies are dropped within a watermark on message time (copies
    share their timestamp), so the state of seen ids stays bounded.
    """
    if df.isStreaming:
        return df.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(list(MESSAGE_ID))
    return df.dropDuplicates(list(MESSAGE_ID))


def read_frame_messages(df: DataFrame, topics: Sequence[str] | None = None,
                        pattern: str | None = CHUNK_TOPIC_PATTERN) -> DataFrame:
    """Messages of the chosen topics under the fixed schema, each message once."""
    if topics is not None:
        pattern = None
    return distinct_messages(select_topics(conform_messages(df), topics, pattern))



def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str] | None = None,
               pattern: str | None = None, stream: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read the live log through Spark's Kafka source (needs the Kafka connector jar)."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topics is not None:
        reader = reader.option("subscribe", ",".join(topics))
    elif pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        raise ValueError("give topics or a pattern")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return conform_messages(reader.load())



def publish_messages(df: DataFrame, topic: str, key_col: str, value_col: str,
                     bootstrap_servers: str | None = None, log_path: str | None = None,
                     partitions: int = 1, options: dict[str, str] | None = None) -> None:
    """Publish rows as keyed messages: to Kafka, or appended to a Parquet log.

    With ``bootstrap_servers`` the rows go through Spark's Kafka sink (``acks``
    and batching come from ``options``, e.g. ``{"kafka.acks": "all"}``).
    Otherwise they are appended to ``log_path`` under the message schema, in
    ``partitions`` log partitions chosen by key hash; offsets continue after
    the highest offset already in each partition of the log, so repeated
    publishing keeps offsets unique.
    """
    keyed = df.select(F.col(key_col).cast("binary").alias("key"), F.col(value_col).cast("binary").alias("value"))
    if bootstrap_servers is not None:
        writer = keyed.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
            .option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if log_path is None:
        raise ValueError("give bootstrap_servers or log_path")
    from pyspark.sql import Window
    from pyspark.sql.utils import AnalysisException

    spark = df.sparkSession
    try:
        existing = (spark.read.parquet(log_path).where(F.col("topic") == topic)
                    .groupBy("partition").agg(F.max("offset").alias("base")))
    except AnalysisException:
        existing = spark.createDataFrame([], "partition int, base bigint")
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    staged = keyed.withColumn("partition", part).withColumn("_id", F.monotonically_increasing_id())
    # Offsets are dense per partition; the window sorts each log partition's new rows, which is
    # the order a broker would assign anyway.
    ranked = staged.withColumn("_n", F.row_number().over(Window.partitionBy("partition").orderBy("_id")))
    rows = ranked.join(existing, "partition", "left").select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.coalesce(F.col("base"), F.lit(-1)) + F.col("_n")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    conform_messages(rows).write.mode("append").parquet(log_path)
