"""Named jobs over a folder of feed tables.

Every function takes ``(spark, folder)``: the session and the folder holding
the deployment's Parquet tables (``feed_responses.parquet`` and so on).  Each
returns a DataFrame; writers return what they wrote.

Jobs that write also take ``job``, the folder of their target and progress.
Started again with the same one, they go on from there: rows that are stored
already are not added twice.  Without it, each call gets a new folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railfeed import schemas as S
from railfeed.functions.shapes import json_type
from railfeed.operators import decode as D
from railfeed.operators import legacy as LG
from railfeed.operators import maintenance as M
from railfeed.operators.codec import RECORD
from railfeed.operators.codec import encode_records as encode
from railfeed.operators.stations import flatten_stations as flatten
from railfeed.plans import changes as CH
from railfeed.plans import feedstats as FS
from railfeed.plans import history as H
from railfeed.plans import stored as ST
from railfeed.plans import topics as TP
from railfeed.plans.stations import (
    ORDER,
    audit,
    candidate_rows,
    first_decoded,
    salvaged_rows,
    snapshot_elements,
    station_table,
)
from railfeed.session import checkpoint_root, configure, job_folder
from railfeed.sources import tables
from railfeed.sources.appendlog import append_log
from railfeed.sources.topics import append_topic, read_topic
from railfeed.streaming import jobs as SJ
from railfeed.streaming import services as SV


def _job(spark: SparkSession, name: str, folder: str, job: str | None) -> str:
    configure(spark)
    checkpoint_root(spark)
    return job or job_folder(spark, name, folder)


def _append_stations(rows: DataFrame, where: str) -> DataFrame:
    """Append station rows whose key isn't stored at ``where``; returns those added."""
    return append_log(rows.select(*S.STATION_COLUMNS), where, unique=S.STATION_KEY).select(*S.STATION_COLUMNS)


def station_disruptions(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The station table from every V3 poll body, first version per id winning, as written."""
    job = _job(spark, "station_disruptions", folder, job)
    return _append_stations(station_table(tables.feed_responses(spark, folder)), job)


def parse_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies that are exactly one JSON value, with its JSON type and array length."""
    configure(spark)
    return D.parsed_snapshots(tables.feed_responses(spark, folder))


def explode_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every array body, with its JSON type and id."""
    configure(spark)
    el = D.explode_elements(D.parse_bodies(tables.feed_responses(spark, folder)))
    e = F.col(D.ELEMENT)
    return el.select(
        "response_id",
        "pos",
        json_type(e).alias("element_type"),
        D.element_id(e).alias("element_id"),
    )


def decode_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every element fitting the disruption shape, with a typed summary."""
    configure(spark)
    el = D.explode_elements(D.parse_bodies(tables.feed_responses(spark, folder)))
    return D.decode_disruption_rows(el)


def decode_calamities(spark: SparkSession, folder: str) -> DataFrame:
    """Every element fitting the calamity shape, with a typed summary."""
    configure(spark)
    el = D.explode_elements(D.parse_bodies(tables.feed_responses(spark, folder)))
    return D.decode_calamity_rows(el)


def decode_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every element classified as DisruptionV3, Calamity or null, by shape."""
    configure(spark)
    return D.decoded_elements(tables.feed_responses(spark, folder)).select(
        "response_id", "pos", "record_id", "kind"
    )


def keep_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Elements that decoded as a disruption or a calamity."""
    configure(spark)
    return D.keep_decoded(D.decoded_elements(tables.feed_responses(spark, folder))).select(
        "response_id", "pos", "record_id", "kind"
    )


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies that are not one JSON array, and elements that fit neither shape."""
    configure(spark)
    return D.rejects(tables.feed_responses(spark, folder))


# ---------------------------------------------------------------------------
# The decoded-record topic


def _records(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return TP.topic_records(tables.record_messages(spark, folder))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message as a typed record; any other value fails the job."""
    r = _records(spark, folder)
    is_d = F.col("kind") == S.KIND_DISRUPTION
    return r.select(
        "topic_partition",
        "topic_offset",
        "record_id",
        "kind",
        F.when(is_d, F.try_variant_get(F.col(RECORD), "$.start", "string")).alias("start"),
        F.when(is_d, H.n_stations(F.col(RECORD))).otherwise(F.lit(0)).cast("int").alias("n_stations"),
    )


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message read back to a typed record and encoded again."""
    return encode(_records(spark, folder)).select(
        "topic_partition", "topic_offset", "msg_key", "msg_value"
    )


def keep_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Disruption messages only (calamities dropped); isActive is not filtered."""
    r = _records(spark, folder)
    return r.where(F.col("kind") == S.KIND_DISRUPTION).select(
        "topic_partition",
        "topic_offset",
        "record_id",
        F.try_variant_get(F.col(RECORD), "$.isActive", "boolean").alias("is_active"),
    )


def flatten_stations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station per publication section of every disruption message."""
    r = _records(spark, folder).where(F.col("kind") == S.KIND_DISRUPTION)
    return flatten(r, F.col(RECORD), keep=("topic_offset",), id_col="record_id")


def deduplicate_topic(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The first message per record id (lowest offset), calamities included, appended to a topic.

    Ids that the topic holds already are not appended again.
    """
    job = _job(spark, "deduplicate_topic", folder, job)
    first = encode(TP.first_per_id(_records(spark, folder))).select(
        "record_id", "kind", F.col("topic_offset").alias("source_offset"), "poll_offset", "poll_pos", "msg_key", "msg_value")
    added = append_topic(first, job, order=["source_offset", "record_id"], unique=["record_id"])
    return added.select("record_id", "kind", F.col("source_offset").alias("topic_offset"), "poll_offset", "poll_pos")


def load_station_rows(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Station rows of every disruption message whose key is not stored yet, appended."""
    job = _job(spark, "load_station_rows", folder, job)
    stored = tables.stored_stations(spark, folder)
    return _append_stations(TP.load_rows(_records(spark, folder), stored), job)


def dedup_and_load(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """First message per id, then the station rows of kept disruptions with new keys, appended."""
    job = _job(spark, "dedup_and_load", folder, job)
    stored = tables.stored_stations(spark, folder)
    return _append_stations(TP.load_rows(TP.first_per_id(_records(spark, folder)), stored), job)


def sink_topic(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The topic's messages appended to a new topic by one writer per partition at the same time."""
    job = _job(spark, "sink_topic", folder, job)
    return TP.append_from_all_writers(tables.record_messages(spark, folder), job)


def topic_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages stored more than once, and whether their copies are identical."""
    configure(spark)
    return TP.replay_audit(tables.record_messages(spark, folder))


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: distinct messages and keys, offset range and produce times."""
    configure(spark)
    return TP.partition_summary(tables.record_messages(spark, folder))


# ---------------------------------------------------------------------------
# The stored station table


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.stored_stations(spark, folder)


def station_disruption_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: distinct disruptions, rows and directions."""
    return ST.station_disruption_counts(_stored(spark, folder))


def station_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and start date as written: distinct disruptions."""
    return ST.station_daily_counts(_stored(spark, folder))


def top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty stations touched by the most distinct disruptions."""
    return ST.top_stations(_stored(spark, folder))


def disruption_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes between start and end of every stored disruption period."""
    return ST.disruption_durations(_stored(spark, folder))


def approx_distinct_stations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stations per start date."""
    return ST.approx_distinct_stations_daily(_stored(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of disruption durations."""
    return ST.approx_duration_quantiles(_stored(spark, folder))


def approx_top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations holding at least one percent of the stored rows."""
    return ST.approx_top_stations(_stored(spark, folder))


def station_pairs_codisrupted(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stations affected together, with the number of shared disruptions."""
    return ST.station_pairs_codisrupted(_stored(spark, folder))


def overlapping_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of disruptions overlapping in time at the same station."""
    return ST.overlapping_disruptions(_stored(spark, folder))


def station_downtime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and UTC day: minutes with at least one disruption."""
    return ST.station_downtime_daily(_stored(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored table that break its declared constraints."""
    return M.constraint_violations(_stored(spark, folder))


def upgrade_station_table(
    spark: SparkSession, folder: str, backfill: Mapping[str, str | Callable[[], Column]] | None = M.LEGACY_BACKFILL
) -> DataFrame:
    """The old three-column table migrated to the seven-column layout, written anew.

    By default the new columns are made from the old ones.  With no backfill a
    non-empty table fails the job, and so do rows that would share a key;
    nothing is written then.  The result is written to a new folder and read back.
    """
    configure(spark)
    upgraded = M.upgrade_legacy_table(tables.stored_legacy_stations(spark, folder), backfill)
    out = job_folder(spark, "upgrade_station_table", folder)
    upgraded.write.parquet(out)
    return spark.read.schema(S.STATION_SCHEMA).parquet(out)


def sink_jdbc_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that a relational load would insert, skip or fail on, without a database."""
    configure(spark)
    first = first_decoded(snapshot_elements(tables.feed_responses(spark, folder)), ORDER)
    return M.dry_run(candidate_rows(first), tables.stored_stations(spark, folder))


def audit_station_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored station row traced back to the feed: current, outdated, never stated or unknown."""
    configure(spark)
    checkpoint_root(spark)
    return audit(tables.stored_stations(spark, folder), tables.feed_responses(spark, folder))


def salvage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Station rows of rejected disruptions that hold all the station table needs."""
    configure(spark)
    return salvaged_rows(tables.feed_responses(spark, folder))


def insert_if_absent(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Station rows from the poll history whose key is not stored yet, appended."""
    job = _job(spark, "insert_if_absent", folder, job)
    incoming = station_table(tables.feed_responses(spark, folder))
    return _append_stations(M.rows_to_insert(incoming, tables.stored_stations(spark, folder)), job)


def refresh_station_rows(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The stored table after upserting the latest version of each disruption.

    The merged table is written as a new version of a versioned copy of the
    stored table and made current in one step; the current version is
    returned.
    """
    base = _job(spark, "refresh_station_rows", folder, job)
    dec = H.decoded(tables.feed_responses(spark, folder), keep=())
    last = H.last_versions(dec)
    incoming = H.stations_of(last)
    merged = M.merge_latest(tables.stored_stations(spark, folder), incoming)
    tables.write_version(merged, base)
    return tables.read_current(spark, base, S.STATION_SCHEMA)


def write_station_partitions(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The station table written to a folder partitioned by start date, read back.

    Each run writes a new version and then makes it the current one, so a rerun
    leaves the same rows, none twice.  The files keep the date as well, since a
    folder name can't tell an empty text from null.
    """
    from railfeed.functions.times import start_date

    out = _job(spark, "write_station_partitions", folder, job)
    rows = station_table(tables.feed_responses(spark, folder)).withColumn(
        "start_date", start_date(F.col("start_time"))
    )
    dated = rows.withColumn("partition_date", F.col("start_date"))
    tables.write_version(dated.hint("rebalance", F.col("partition_date")), out, ["partition_date"])  # splits large dates
    schema = T.StructType(S.STATION_SCHEMA.fields + [T.StructField("start_date", T.StringType())])
    back = tables.read_current(spark, out, schema)
    return back.select("start_date", *S.STATION_COLUMNS)


# ---------------------------------------------------------------------------
# Poll history


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return H.decoded(tables.feed_responses(spark, folder))


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The first decoded element per record id in poll order."""
    return H.first_seen(_decoded(spark, folder))


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The last decoded element per record id in poll order."""
    return H.latest_version(_decoded(spark, folder))


def disruption_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of equal decoded content per record id."""
    return H.disruption_versions(_decoded(spark, folder))


def disruption_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per record id: first and last poll, polls seen, versions and kinds."""
    return H.disruption_lifecycle(_decoded(spark, folder))


def calamity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per calamity id: polls shown and priority at first and last sighting."""
    return H.calamity_timeline(_decoded(spark, folder))


def hidden_by_calamity(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose first version was a calamity but that later came as disruptions."""
    return H.hidden_by_calamity(_decoded(spark, folder))


def start_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose start text changed between versions."""
    return H.start_text_variants(_decoded(spark, folder))


ACTIVE_AT_DEFAULT = "2026-03-15T12:00:00Z"


def active_disruptions_at(spark: SparkSession, folder: str, instant: str = ACTIVE_AT_DEFAULT) -> DataFrame:
    """Disruptions in force at an instant, as known from polls up to it."""
    return H.active_at(_decoded(spark, folder), instant.replace("T", " ").rstrip("Z"))


def station_table_history(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Every state of the station table over the polls, with the time it held, written anew."""
    job = _job(spark, "station_table_history", folder, job)
    tables.write_version(CH.station_history(_decoded(spark, folder)), job)
    return tables.read_current(spark, job)


def record_changes_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Per record id and field: how often it changed between consecutive versions."""
    return CH.field_changes(_decoded(spark, folder))


def announced_end_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Announced ends of disruptions against the time they left the feed."""
    return CH.announced_ends(tables.feed_responses(spark, folder), _decoded(spark, folder))


def feed_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that the feed sends, with its JSON types and when each was seen."""
    from railfeed.plans.profile import schema_profile

    configure(spark)
    return schema_profile(tables.feed_responses(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids added, removed or changed between consecutive array polls."""
    configure(spark)
    return H.snapshot_diff(tables.feed_responses(spark, folder))


def visibility_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of consecutive polls showing each id."""
    configure(spark)
    return H.visibility_sessions(tables.feed_responses(spark, folder))


def duration_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and durations by cause over each disruption's first version."""
    configure(spark)
    return H.duration_by_cause(tables.feed_responses(spark, folder))


def _first_versions(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return H.first_versions(tables.feed_responses(spark, folder))


def flatten_timespans(spark: SparkSession, folder: str) -> DataFrame:
    """Timespans of each disruption's first version."""
    return FS.flatten_timespans(_first_versions(spark, folder))


def alternative_transport_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative-transport locations of each disruption's first version."""
    return FS.alternative_transport_stations(_first_versions(spark, folder))


def consequence_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations under each section's consequence, first versions only."""
    return FS.consequence_stations(_first_versions(spark, folder))


def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each station with its latest name, code, country and coordinate."""
    return FS.station_catalog(_decoded(spark, folder))


def records_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Per array poll: elements by kind, rejects and distinct ids."""
    configure(spark)
    return FS.records_per_poll(tables.feed_responses(spark, folder))


def feed_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: polls, OK statuses, arrays, elements and their kinds."""
    configure(spark)
    return FS.feed_quality_hourly(tables.feed_responses(spark, folder))


def response_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per HTTP status: responses by body class."""
    configure(spark)
    return FS.response_status_summary(tables.feed_responses(spark, folder))


def late_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Polls that reached storage after a later poll did."""
    configure(spark)
    return FS.late_polls(tables.feed_responses(spark, folder))


# ---------------------------------------------------------------------------
# Legacy feed (V2)


def _legacy(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.legacy_responses(spark, folder)


def _translated(spark: SparkSession, folder: str) -> DataFrame:
    return LG.translate(LG.payload_elements(_legacy(spark, folder)))


def v2_explode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each legacy body's payload array."""
    el = LG.payload_elements(_legacy(spark, folder))
    e = F.col(LG.ELEMENT)
    return el.select(
        "response_id", "pos", json_type(e).alias("element_type"), D.element_id(e).alias("element_id")
    )


def v2_translate(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy records that fit the V2 shape, renamed to English fields."""
    t = _translated(spark, folder)
    return t.select(
        "response_id",
        "pos",
        F.col("record.id").alias("record_id"),
        F.col("record.type").alias("wrapper_type"),
        F.col("record.title").alias("title"),
        F.col("type_name").alias("disruption_type"),
        F.col("record.disruption.rural").alias("rural"),
        F.col("record.disruption.priority").alias("priority"),
        F.col("record.disruption.cause").alias("cause"),
        F.size("record.disruption.trajectories").alias("n_trajectories"),
    )


def v2_map_type(spark: SparkSession, folder: str) -> DataFrame:
    """Dutch type code of each legacy record and its English name."""
    t = _translated(spark, folder)
    return t.select(
        "response_id", "pos", F.col("record.disruption.type").alias("code"), "type_name"
    )


def v2_type_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's English type name written as text and read back strictly."""
    t = _translated(spark, folder)
    return t.select(
        "response_id",
        "pos",
        F.col("type_name").alias("written_name"),
        LG.check_type_name(F.col("type_name")).alias("read_name"),
    )


def v2_encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Translated legacy records as topic messages (quoted-id key, English value)."""
    return LG.encode(_translated(spark, folder)).select("response_id", "pos", "msg_key", "msg_value")


def v2_read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded legacy records read back into typed records."""
    msgs = LG.encode(_translated(spark, folder)).select("response_id", "pos", "msg_key", "msg_value")
    back = LG.read_wire(msgs)
    return back.select(
        "response_id",
        "pos",
        F.col("record.id").alias("record_id"),
        F.col("record.disruption.type").alias("disruption_type"),
        F.col("record.disruption.priority").alias("priority"),
        F.size("record.disruption.trajectories").alias("n_trajectories"),
    )


def v2_flatten_stations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trajectory station of every translated legacy record."""
    return LG.trajectory_stations(_translated(spark, folder))


def legacy_station_rows(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The old three-column station table from legacy bodies, without repeated rows, as written."""
    job = _job(spark, "legacy_station_rows", folder, job)
    columns = ["station_code", "start_time", "end_time"]
    rows = LG.trajectory_stations(_translated(spark, folder)).select(*columns).distinct()
    return append_log(rows, job, unique=columns).select(*columns)


def backfill_legacy_history(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The legacy poll history in the current station table layout, appended.

    UIC codes and countries come from the current feed.  Station texts that it
    lacks go to a table of their own, ``unknown_stations`` in the job's folder.
    """
    job = _job(spark, "backfill_legacy_history", folder, job)
    rows, unknown = LG.current_layout(_translated(spark, folder), station_catalog(spark, folder).checkpoint(eager=True))
    append_log(unknown, f"{job}/unknown_stations", unique=unknown.columns)
    return _append_stations(rows, f"{job}/stations")


# ---------------------------------------------------------------------------
# Streaming jobs, run over everything available and read back


def station_disruptions_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The station table from a stream of poll bodies, in arrival order."""
    job = _job(spark, "station_disruptions_stream", folder, job)
    SJ.station_disruptions_stream(spark, folder, job)
    return SJ.output(spark, job, S.STATION_SCHEMA)


def first_seen_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Each record id once, as first seen in arrival order, from a stream."""
    job = _job(spark, "first_seen_stream", folder, job)
    SJ.first_seen_stream(spark, folder, job)
    return SJ.output(spark, job, SJ.FIRST_SEEN_SCHEMA)


def hourly_new_records_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Ids first seen per UTC hour of poll time, kept right under late polls."""
    job = _job(spark, "hourly_new_records_stream", folder, job)
    SJ.hourly_new_records_stream(spark, folder, job)
    return SJ.hourly_counts(SJ.output(spark, job, SJ.HOURLY_DELTA_SCHEMA))


def daily_distinct_records_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Distinct ids and polls per UTC day of poll time, from a stream."""
    job = _job(spark, "daily_distinct_records_stream", folder, job)
    SJ.daily_distinct_records_stream(spark, folder, job)
    return SJ.daily_latest(spark, job)


def scan_topic(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The decoded-record topic read as a stream, every row exactly once."""
    job = _job(spark, "scan_topic", folder, job)
    SJ.scan_topic(spark, folder, job)
    return SJ.output(spark, job, SJ.TOPIC_SCHEMA)


def sink_topic_exactly_once(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The de-duplicated topic written exactly once per record id."""
    job = _job(spark, "sink_topic_exactly_once", folder, job)
    SJ.sink_topic_exactly_once(spark, folder, job)
    return read_topic(spark, job).select(*SJ.EXACTLY_ONCE_SCHEMA.fieldNames())


def decode_feed(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Poll bodies decoded into tagged record messages, from a stream."""
    job = _job(spark, "decode_feed", folder, job)
    SJ.decode_feed(spark, folder, job)
    return read_topic(spark, job).select(*SJ.DECODED_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------
# The station network


def _graph(spark: SparkSession, folder: str):
    from railfeed.operators.graph import station_graph

    return station_graph(_decoded(spark, folder))


def station_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the network of neighbouring stations."""
    from railfeed.operators.graph import connected_components

    return connected_components(*_graph(spark, folder))


def station_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of each station in the network of neighbouring stations."""
    from railfeed.operators.graph import page_rank

    return page_rank(*_graph(spark, folder))


def hops_from_station(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Hops from one station (default: the smallest code) to every reachable station."""
    from railfeed.operators.graph import hops_from

    return hops_from(*_graph(spark, folder), source=source)


def detours_at(
    spark: SparkSession, folder: str, instant: str = ACTIVE_AT_DEFAULT, level: str = "NO_TRAINS"
) -> DataFrame:
    """Neighbouring stations without trains between them at an instant, and the shortest way round."""
    from railfeed.operators.graph import detour_hops, neighbour_pairs, station_graph

    sections = "array<struct<consequence:struct<level:string,section:struct<stations:array<struct<uicCode:string>>>>>>"
    decoded = _decoded(spark, folder)
    checkpoint_root(spark)
    hit = F.filter(F.try_variant_get(D.ELEMENT, "$.publicationSections", sections), lambda s: s["consequence"]["level"] == level)
    codes = F.transform(hit, lambda s: s["consequence"]["section"]["stations"]["uicCode"])
    active = H.active_at(decoded, instant.replace("T", " ").rstrip("Z"), {"codes": codes})
    _, edges = station_graph(decoded)
    edges = edges.checkpoint(eager=True)
    lines = active.select("record_id", F.explode("codes").alias("codes"))
    blocked = neighbour_pairs(lines, ["record_id"]).groupBy("a", "b").agg(F.count_distinct("record_id").alias("n_disruptions"))
    blocked = blocked.join(edges, ["a", "b"]).checkpoint(eager=True)
    return blocked.join(detour_hops(edges, blocked), ["a", "b"]).select(
        F.col("a").alias("station_a"), F.col("b").alias("station_b"), "n_disruptions", "detour_hops")


# ---------------------------------------------------------------------------
# Learning from first versions


def predict_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted minutes of held-out disruptions from their first version."""
    from railfeed.operators import learn

    return learn.predict_duration(_first_versions(spark, folder))


def classify_planned(spark: SparkSession, folder: str) -> DataFrame:
    """Planned maintenance or not, predicted for held-out disruptions without their type."""
    from railfeed.operators import learn

    return learn.classify_planned(_first_versions(spark, folder))


# ---------------------------------------------------------------------------
# Snapshots and the scraped topic


def ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per top-level JSON value of every poll body, in poll order.

    Bodies that are not a sequence of complete JSON values give no rows; see
    ``malformed_bodies`` for the quarantine.
    """
    from railfeed.sources.feed import explode_snapshots as split

    configure(spark)
    resp = tables.feed_responses(spark, folder).select("response_id", "fetched_at", "body")
    snaps = split(resp, "body", with_text=True)
    return snaps.select(
        "response_id", F.col("value_index").cast("int"), "fetched_at", F.col("text").alias("snapshot")
    )


def malformed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of poll bodies that are not a sequence of complete JSON values."""
    from railfeed.sources.feed import malformed

    configure(spark)
    return malformed(tables.feed_responses(spark, folder))


def publish_snapshots(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Every snapshot as a compact JSON record under an empty key, appended in snapshot order.

    The value is the snapshot's own text without the white space outside of
    strings, so numbers keep all their digits.
    """
    from railfeed.sources.feed import compact_json
    from railfeed.sources.feed import explode_snapshots as split

    job = _job(spark, "publish_snapshots", folder, job)
    resp = tables.feed_responses(spark, folder).select("response_id", "body")
    snaps = split(resp, "body", with_text=True).select(
        "response_id",
        F.col("value_index").cast("int"),
        F.lit("").alias("msg_key"),
        compact_json(F.col("text")).alias("msg_value"),
    )
    place = ["response_id", "value_index"]
    return append_topic(snaps, job, order=place, unique=place).select(*snaps.columns)


def load_station_rows_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Station rows appended by the streaming load of the decoded-record topic."""
    job = _job(spark, "load_station_rows_stream", folder, job)
    SJ.load_station_rows_stream(
        spark, folder, job, stored=tables.table_path(folder, "disruptions")
    )
    return SJ.appended_rows(spark, job)


def run_services(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """From arriving poll bodies to the station table through four services joined by topics.

    One row per record id that reached the table's loader, with where it was
    first seen and the station rows it added.
    """
    job = _job(spark, "run_services", folder, job)
    for name in SV.SERVICES:
        SV.run_service(spark, name, folder, job)
    return SV.loaded_records(spark, job)
