"""Topics as tables or Kafka topics: read and append keyed messages.

A topic is a log of (key, value) text messages with a partition and an
offset.  Deployments without a broker keep topics as append-only Parquet
tables that several jobs can write to (``railfeed.sources.appendlog``); with
a broker the same functions use Spark's Kafka source and sink, which need the
Kafka connector on the classpath.  The Kafka sink is at-least-once, so
consumers treat the (partition, offset) or the record id as the identity of a
message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railfeed.sources.appendlog import append_log, is_log, read_log

TOPIC_COLUMNS = ("topic_partition", "topic_offset", "msg_key", "msg_value")


def read_topic(spark: SparkSession, where: str, topic: str | None = None) -> DataFrame:
    """All messages of a topic, from the earliest.

    ``where`` is a Parquet folder, or ``kafka://host:port[,host:port]`` with
    ``topic`` naming the Kafka topic.
    """
    if where.startswith("kafka://"):
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", where[len("kafka://"):])
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )
    return read_log(spark, where, offset="topic_offset") if is_log(spark, where) else spark.read.parquet(where)


def append_topic(
    messages: DataFrame, where: str, topic: str | None = None, order: Sequence[str] = (),
    batch: str | None = None, unique: Sequence[str] = (),
) -> DataFrame | None:
    """Append (msg_key, msg_value) messages, keeping any other columns in Parquet.

    In Parquet, offsets continue after the last one stored, in ``order``
    (default: response_id, value_index and pos, where present), and messages
    are dealt by key into ``topic_partition`` like a keyed producer would.  A
    ``batch`` that was appended before adds nothing, and neither do messages
    whose ``unique`` columns are stored already.  The messages that the batch
    added are returned.  In Kafka the broker assigns partitions and offsets.
    """
    if where.startswith("kafka://"):
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", where[len("kafka://"):])
            .option("topic", topic)
            .save()
        )
        return None
    columns = [c for c in messages.columns if c not in ("topic_partition", "topic_offset")]
    order = order or [c for c in columns if c in ("response_id", "value_index", "pos")] or ["msg_key"]
    keyed = messages.select(F.pmod(F.xxhash64("msg_key"), F.lit(6)).cast("int").alias("topic_partition"), *columns)
    return append_log(keyed, where, batch, order, unique, offset="topic_offset")


def read_response_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Saved feed responses (one file per poll) as poll rows.

    Files are ordered by modification time, then path; ``response_id`` is
    the position in that order (a distributed ordered scan, no
    single-partition window).  ``body`` is the file content as UTF-8 text
    and ``fetched_at`` the modification time.
    """
    from railfeed.operators.ordered import with_global_index

    files = spark.read.format("binaryFile").load(pattern).select(
        "path",
        F.col("modificationTime").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("body"),
    )
    numbered = with_global_index(files, ["fetched_at", "path"], "response_id")
    return numbered.select("response_id", "fetched_at", "body", "path")


def read_polls(spark: SparkSession, where: str) -> DataFrame:
    """Polls gathered from response files by ``railfeed.streaming.jobs.collect_response_files``."""
    return read_log(spark, where, offset="response_id").select("response_id", "fetched_at", "body", "path")


TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)
