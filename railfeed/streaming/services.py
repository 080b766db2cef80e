"""The feed's services: separate jobs that only share topics.

``scrape`` puts the snapshots of arriving poll bodies on a topic, ``decode``
turns them into records, ``deduplicate`` passes on the first record per id, and
``load`` appends its station rows to the station table.  Each service follows
the topic before it and has its own progress, so it can be stopped, restarted
and deployed by itself; what arrives in the meantime waits in the topic.

All live in one folder: a topic or table per service, ``quarantine`` for
bodies that are no JSON, and ``progress``.  A service names each append after
its micro-batch, so a batch that is tried again adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.operators.codec import encode_records, read_records, with_skeletons
from railfeed.operators.decode import ELEMENT, classify, explode_elements, parse_bodies
from railfeed.operators.dedup import first_per_key
from railfeed.operators.stations import enforce_station_constraints
from railfeed.plans.topics import candidate_station_rows
from railfeed.session import configure
from railfeed.sources.appendlog import append_log, appended, follow_log, is_log, read_log
from railfeed.sources.feed import compact_json, explode_snapshots, malformed
from railfeed.sources.tables import stored_stations
from railfeed.sources.topics import append_topic
from railfeed.streaming.jobs import FEED, run_batches, table_stream

# Where a record stood in the feed.
PLACE = ("response_id", "value_index", "pos")


def _scrape(bodies: DataFrame, home: str, batch: str) -> None:
    append_log(malformed(bodies), f"{home}/quarantine", batch)
    snapshots = explode_snapshots(bodies.select("received_at", "response_id", "body"), "body", with_text=True)
    messages = snapshots.select(
        "received_at", "response_id", F.col("value_index").cast("int"), F.lit("").alias("msg_key"),
        compact_json(F.col("text")).alias("msg_value"),
    )
    append_topic(messages, f"{home}/scraped", order=["received_at", "response_id", "value_index"], batch=batch)


def _decode(snapshots: DataFrame, home: str, batch: str) -> None:
    bodies = snapshots.select("response_id", "value_index", F.col("topic_offset").alias("source"), F.col("msg_value").alias("body"))
    records = classify(explode_elements(parse_bodies(bodies), keep=("value_index", "source"))).where(F.col("kind").isNotNull())
    messages = encode_records(with_skeletons(records, ELEMENT)).select(*PLACE, "source", "record_id", "kind", "msg_key", "msg_value")
    append_topic(messages, f"{home}/decoded", order=["source", "pos"], batch=batch)


def _deduplicate(records: DataFrame, home: str, batch: str) -> None:
    first = first_per_key(records.withColumn("source", F.col("topic_offset")), ["record_id"], ["source"])
    append_topic(first, f"{home}/deduplicated", order=["source"], batch=batch, unique=["record_id"])


def _load(records: DataFrame, home: str, batch: str) -> None:
    rows = candidate_station_rows(read_records(records.select("topic_partition", "topic_offset", "msg_key", "msg_value")))
    first = first_per_key(rows, S.STATION_KEY, ["topic_offset", "section_pos", "station_pos"])
    checked = enforce_station_constraints(first.select(*S.STATION_COLUMNS))
    added = append_log(checked, f"{home}/stations", batch, unique=S.STATION_KEY)
    counts = added.groupBy(F.col("disruption_id").alias("record_id")).agg(F.count(F.lit(1)).alias("rows_inserted"))
    append_log(counts, f"{home}/inserted", batch)


# Each service's source and what it does with a batch, in the order of the topics.
SERVICES: dict[str, tuple[str, Callable[[DataFrame, str, str], None]]] = {
    "scrape": (FEED, _scrape),
    "decode": ("scraped", _decode),
    "deduplicate": ("decoded", _deduplicate),
    "load": ("deduplicated", _load),
}


def run_service(spark: SparkSession, name: str, folder: str, home: str, max_files: int | None = None) -> None:
    """Let one service work off all that is waiting for it, then stop.

    ``folder`` holds the feed's tables and ``home`` the services' topics.  The
    station table starts as a copy of the one in ``folder``.  ``max_files``
    limits a micro-batch to so many files, or appends to a topic.  A service
    whose topic doesn't exist yet has nothing to do.
    """
    configure(spark)
    source, work = SERVICES[name]
    home = home.rstrip("/")
    progress = f"{home}/progress/{name}"
    if name == "scrape":
        run_batches(table_stream(spark, folder, source, max_files), progress, lambda b, n: work(b, home, str(n)))
        return
    topic = f"{home}/{source}"
    if not is_log(spark, topic):
        return
    if name == "load":
        append_log(stored_stations(spark, folder).select(*S.STATION_COLUMNS), f"{home}/stations", "first copy")

    def follow(batch: DataFrame, number: int) -> None:
        work(appended(batch, topic, "topic_offset"), home, str(number))

    run_batches(follow_log(spark, topic, max_files), progress, follow)


def loaded_records(spark: SparkSession, home: str) -> DataFrame:
    """The de-duplicated topic's records that were loaded, and the station rows each one added."""
    records = read_log(spark, f"{home}/deduplicated", offset="topic_offset")
    return records.join(read_log(spark, f"{home}/inserted"), "record_id", "left").select(
        "record_id", "kind", *PLACE, F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"))
