"""Jobs over the decoded-record topic (stored as a table)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.operators.codec import RECORD, encode_records, read_records
from railfeed.operators.dedup import first_per_key
from railfeed.operators.maintenance import rows_to_insert
from railfeed.operators.stations import enforce_station_constraints, flatten_stations
from railfeed.sources.topics import append_topic, read_topic


def topic_records(messages: DataFrame) -> DataFrame:
    """Every message read as a typed record (a bad value fails the job)."""
    return read_records(messages)


def first_per_id(records: DataFrame) -> DataFrame:
    """The message with the lowest offset per record id (replayed copies are equal)."""
    return first_per_key(records, ["record_id"], ["topic_offset", "topic_partition"])


def candidate_station_rows(records: DataFrame) -> DataFrame:
    """Station rows of every disruption message, with its offset."""
    return flatten_stations(
        records.where(F.col("kind") == S.KIND_DISRUPTION),
        F.col(RECORD),
        keep=("topic_offset",),
        id_col="record_id",
    )


def load_rows(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to append: new keys only, first per key in (offset, section, station) order."""
    rows = candidate_station_rows(records)
    first = first_per_key(rows, S.STATION_KEY, ["topic_offset", "section_pos", "station_pos"])
    return enforce_station_constraints(rows_to_insert(first, stored))


def append_from_all_writers(messages: DataFrame, where: str) -> DataFrame:
    """Append a topic's messages to the topic ``where``, one writer per partition, all at the same time.

    Each writer appends in offset order, under a batch name of its own, so
    messages sent again are not stored twice.
    """
    once = messages.dropDuplicates(["topic_partition", "topic_offset"]).select(
        F.col("topic_partition").alias("source_partition"), F.col("topic_offset").alias("source_offset"), "msg_key", "msg_value")
    writers = [r[0] for r in once.select("source_partition").distinct().collect()]  # a topic has few partitions

    def write(partition: int) -> DataFrame:
        own = once.where(F.col("source_partition").eqNullSafe(F.lit(partition)))
        return append_topic(own, where, order=["source_offset"], batch=f"partition-{partition}")

    with ThreadPoolExecutor(max(1, min(8, len(writers)))) as pool:
        list(pool.map(write, writers))
    return read_topic(messages.sparkSession, where).select(*once.columns, F.col("topic_offset").alias("new_offset"))


def replay_audit(messages: DataFrame) -> DataFrame:
    """Messages stored more than once, and whether all their copies are equal."""
    whole = F.struct(*[F.col(c) for c in messages.columns])
    return (
        messages.groupBy("topic_partition", "topic_offset")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("lo"), F.max(whole).alias("hi"))
        .where(F.col("copies") > 1)
        .select(
            "topic_partition",
            "topic_offset",
            "copies",
            F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
        )
    )


def partition_summary(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic_partition").agg(
        F.count_distinct("topic_offset").alias("messages"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.min("topic_offset").alias("min_offset"),
        F.max("topic_offset").alias("max_offset"),
        F.min("produced_at").alias("first_produced"),
        F.max("produced_at").alias("last_produced"),
    )


__all__ = [
    "append_from_all_writers",
    "candidate_station_rows",
    "encode_records",
    "first_per_id",
    "load_rows",
    "partition_summary",
    "replay_audit",
    "topic_records",
]


# Reference SQL (DuckDB) over a view named record_messages.

TOPIC_REPLAY_AUDIT_SQL = """
SELECT topic_partition, topic_offset, count(*) AS copies,
       count(DISTINCT (topic_partition, topic_offset, msg_key, msg_value, produced_at,
                       poll_offset, poll_pos)) = 1 AS identical
FROM record_messages
GROUP BY topic_partition, topic_offset
HAVING count(*) > 1
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic_partition,
       count(DISTINCT topic_offset) AS messages,
       count(DISTINCT msg_key) AS distinct_keys,
       min(topic_offset) AS min_offset, max(topic_offset) AS max_offset,
       min(produced_at) AS first_produced, max(produced_at) AS last_produced
FROM record_messages
GROUP BY topic_partition
"""
