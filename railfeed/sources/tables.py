"""Parquet tables of a feed deployment, read from a folder given by the caller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


# Number of partitions that polls and messages are dealt over before decoding.
DECODE_PARTITIONS = "spark.railfeed.decodePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Hash-partition ``df`` on its first column if the session's ``DECODE_PARTITIONS`` says so.

    Poll bodies are few and large, and decoding them is CPU-bound, so a table
    in a single small file gains from more tasks.  Large tables already come in
    many splits: leave the setting out, and they are decoded as read.
    """
    partitions = df.sparkSession.conf.get(DECODE_PARTITIONS, None)
    return df.repartition(int(partitions), df.columns[0]) if partitions else df


def feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Polls of the current feed: response_id, fetched_at, received_at, status_code, content_type, body."""
    return spread(read_table(spark, folder, "feed_responses"))


def legacy_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Polls of the legacy feed: response_id, fetched_at, body."""
    return spread(read_table(spark, folder, "legacy_responses"))


def record_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded-record topic stored as a table."""
    return spread(read_table(spark, folder, "record_messages"))


def stored_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The stored station table (current seven-column layout)."""
    return read_table(spark, folder, "disruptions")


def stored_legacy_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The stored station table in the old three-column layout."""
    return read_table(spark, folder, "legacy_disruptions")


# ---------------------------------------------------------------------------
# Versioned tables: replace a table's contents atomically.


def _fs(spark: SparkSession, base: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(base)
    return jvm, conf, path


def write_version(df: DataFrame, base: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``base`` and make it current.

    The rows go to a new folder (Spark's commit protocol makes it visible only
    when complete); then a pointer file naming that folder is written beside
    it and renamed over ``_CURRENT`` in one step.  Readers of ``read_current``
    see the old version or the new one, never a mix.  Old versions are kept.
    """
    import time
    import uuid

    spark = df.sparkSession
    version = f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{base.rstrip('/')}/{version}", partitionBy=list(partition_by) or None)
    jvm, conf, root = _fs(spark, base)
    fs = root.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(root, f"_CURRENT.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(root.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(tmp, jvm.org.apache.hadoop.fs.Path(root, "_CURRENT"), options)
    return version


def read_current(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """The current version of a table written with ``write_version``."""
    jvm, conf, root = _fs(spark, base)
    fs = root.getFileSystem(conf)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(root, "_CURRENT"))
    try:
        version = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{base.rstrip('/')}/{version}")
