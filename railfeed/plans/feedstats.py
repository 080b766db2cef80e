"""Feed health: per poll, per hour and per status counts, late polls, nested detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.functions.plan_tools import with_materialized
from railfeed.functions.shapes import as_array
from railfeed.functions.times import utc_hour
from railfeed.operators.decode import ELEMENT, parse_bodies, with_kind
from railfeed.operators.ordered import with_global_index, with_max_before
from railfeed.sources.feed import body_class


def _element_counts(responses: DataFrame, keep) -> DataFrame:
    """Per body (each one message): class, element count and counts by kind.

    Bodies and their elements are unnested together with ``posexplode_outer``
    so bodies with no elements keep one row.
    """
    parsed = parse_bodies(responses.select("response_id", "body", *keep))
    staged = with_materialized(parsed, "__arr", as_array(F.col("doc")))
    rows = staged.select(
        "response_id",
        *keep,
        F.col("__arr").isNotNull().alias("is_array"),
        F.posexplode_outer("__arr").alias("pos", ELEMENT),
    )
    rows = with_kind(rows).withColumn(
        "record_id",
        F.when(F.col("kind").isNotNull(), F.try_variant_get(F.col(ELEMENT), "$.id", "string")),
    )
    return rows.groupBy("response_id", *keep).agg(
        F.max("is_array").alias("is_array"),
        F.count("pos").cast("int").alias("elements"),
        F.count(F.when(F.col("kind") == S.KIND_DISRUPTION, 1)).cast("int").alias("disruptions"),
        F.count(F.when(F.col("kind") == S.KIND_CALAMITY, 1)).cast("int").alias("calamities"),
        F.count(F.when(F.col("pos").isNotNull() & F.col("kind").isNull(), 1)).cast("int").alias("rejected"),
        F.count_distinct("record_id").cast("int").alias("distinct_ids"),
        F.count("record_id").cast("int").alias("decoded"),
    )


def records_per_poll(responses: DataFrame) -> DataFrame:
    per = _element_counts(responses, ("fetched_at",))
    return per.where(F.col("is_array")).select(
        "response_id",
        "fetched_at",
        "elements",
        "disruptions",
        "calamities",
        "rejected",
        "distinct_ids",
        (F.col("decoded") - F.col("distinct_ids")).cast("int").alias("repeated_ids"),
    )


def feed_quality_hourly(responses: DataFrame) -> DataFrame:
    per = _element_counts(responses, ("fetched_at", "status_code"))
    return per.groupBy(utc_hour(F.col("fetched_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("status_code") == 200, 1)).alias("ok_status"),
        F.count(F.when(F.col("is_array"), 1)).alias("arrays"),
        F.sum("elements").cast("bigint").alias("elements"),
        F.sum("disruptions").cast("bigint").alias("disruptions"),
        F.sum("calamities").cast("bigint").alias("calamities"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    )


def response_status_summary(responses: DataFrame) -> DataFrame:
    parsed = parse_bodies(responses.select("status_code", "body"))
    cls = body_class(F.col("doc"), F.col("body"))
    return (
        parsed.select("status_code", cls.alias("cls"))
        .groupBy("status_code")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            *[F.count(F.when(F.col("cls") == c, 1)).alias(c) for c in ("empty", "array", "other_json")],
            F.count(F.when(F.col("cls") == "unparsed", 1)).alias("unparsed"),
        )
    )


def late_polls(responses: DataFrame) -> DataFrame:
    """Polls received after a later poll was.

    A poll L is late when some row X has a higher response_id and an earlier
    received_at; overtaken_by counts such X.  Rows are numbered in arrival
    order (a distributed ordered scan) and cut into blocks, one per
    partition.  A distributed running maximum of response_id finds the late
    polls.  Each block is summarised (id range, size); the summaries are
    bounded by the partition count, so they are broadcast.  A block received
    wholly before L counts all its rows when its smallest id exceeds L's,
    none when its largest does not; only the remaining blocks are compared
    row by row, with an equi-join on the block number.
    """
    base = responses.select("response_id", "fetched_at", "received_at")
    arrival = ["received_at", "response_id"]
    scanned = with_max_before(base, arrival, "response_id", "max_before")
    late = scanned.where(F.col("max_before") > F.col("response_id")).select(
        F.col("response_id").alias("l_id"), F.col("fetched_at"), F.col("received_at").alias("l_recv")
    )
    numbered = with_global_index(base.select("response_id", "received_at"), arrival, "seq")
    n = numbered.count()
    blocks = max(base.sparkSession.sparkContext.defaultParallelism, 1)
    size = max((n + blocks - 1) // blocks, 1)
    rows = numbered.select(
        (F.col("seq") / F.lit(size)).cast("long").alias("block"),
        F.col("response_id").alias("x_id"),
        F.col("received_at").alias("x_recv"),
    )
    summary = rows.groupBy("block").agg(
        F.min("x_id").alias("lo"), F.max("x_id").alias("hi"),
        F.min("x_recv").alias("first_recv"), F.max("x_recv").alias("last_recv"),
        F.count(F.lit(1)).alias("rows"),
    )
    # blocks that can hold overtakers: started arriving before L and hold a higher id
    pairs = late.join(
        F.broadcast(summary),
        (F.col("first_recv") < F.col("l_recv")) & (F.col("hi") > F.col("l_id")),
    )
    full = (F.col("last_recv") < F.col("l_recv")) & (F.col("lo") > F.col("l_id"))
    none = F.lit(False)
    counted_whole = (
        pairs.where(full).groupBy("l_id").agg(F.sum("rows").alias("whole"))
    )
    partial = pairs.where(~full & ~none).select("l_id", "l_recv", "block")
    counted_rows = (
        partial.join(rows, "block")
        .where((F.col("x_id") > F.col("l_id")) & (F.col("x_recv") < F.col("l_recv")))
        .groupBy("l_id")
        .agg(F.count(F.lit(1)).alias("some"))
    )
    out = (
        late.join(counted_whole, "l_id", "left")
        .join(counted_rows, "l_id", "left")
        .select(
            F.col("l_id").alias("response_id"),
            "fetched_at",
            F.col("l_recv").alias("received_at"),
            (F.coalesce("whole", F.lit(0)) + F.coalesce("some", F.lit(0))).cast("bigint").alias("overtaken_by"),
        )
    )
    return out.select(
        "response_id",
        "fetched_at",
        "received_at",
        "overtaken_by",
        ((F.unix_micros("received_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000))
        .cast("bigint")
        .alias("delay_seconds"),
    )


_TIMESPANS = (
    "array<struct<start:string,end:string,situation:struct<label:string>,"
    "cause:struct<label:string>,advices:array<string>,"
    "additionalTravelTime:struct<maximumDurationInMinutes:variant>>>"
)


def flatten_timespans(first: DataFrame) -> DataFrame:
    from railfeed.functions.shapes import INT, typed_value

    spans = F.try_variant_get(F.col(ELEMENT), "$.timespans", _TIMESPANS)
    rows = first.select("record_id", F.posexplode(spans).alias("timespan_pos", "t"))
    return rows.select(
        "record_id",
        "timespan_pos",
        F.col("t.start").alias("start"),
        F.col("t.end").alias("end"),
        F.col("t.situation.label").alias("situation"),
        F.col("t.cause.label").alias("cause"),
        F.size("t.advices").alias("n_advices"),
        typed_value("t.additionalTravelTime.maximumDurationInMinutes", INT).alias("max_extra_minutes"),
    )


_ALT = (
    "array<struct<start:string,alternativeTransport:struct<label:string,"
    "location:array<struct<description:string,station:struct<uicCode:string,name:string>>>>>>"
)


def alternative_transport_stations(first: DataFrame) -> DataFrame:
    spans = F.try_variant_get(F.col(ELEMENT), "$.alternativeTransportTimespans", _ALT)
    s = first.select("record_id", F.posexplode(spans).alias("span_pos", "s"))
    loc = s.select(
        "record_id",
        "span_pos",
        F.col("s.start").alias("span_start"),
        F.col("s.alternativeTransport.label").alias("label"),
        F.posexplode("s.alternativeTransport.location").alias("location_pos", "l"),
    )
    return loc.select(
        "record_id",
        "span_pos",
        "location_pos",
        F.col("l.station.uicCode").alias("station_uic_code"),
        F.col("l.station.name").alias("station_name"),
        "label",
        F.col("l.description").alias("description"),
        "span_start",
    )


_CONS = (
    "array<struct<consequence:struct<level:string,section:struct<direction:string,"
    "stations:array<struct<uicCode:string>>>>>>"
)


def consequence_stations(first: DataFrame) -> DataFrame:
    secs = F.try_variant_get(F.col(ELEMENT), "$.publicationSections", _CONS)
    s = first.select("record_id", F.posexplode(secs).alias("section_pos", "p")).where(
        F.col("p.consequence").isNotNull()
    )
    st = s.select(
        "record_id",
        "section_pos",
        F.col("p.consequence.level").alias("level"),
        F.col("p.consequence.section.direction").alias("direction"),
        F.posexplode("p.consequence.section.stations").alias("station_pos", "x"),
    )
    return st.select(
        "record_id",
        "section_pos",
        "station_pos",
        F.col("x.uicCode").alias("station_uic_code"),
        "level",
        "direction",
    )


_STATIONS = (
    "array<struct<section:struct<stations:array<struct<uicCode:string,stationCode:string,"
    "name:string,countryCode:string,coordinate:struct<lat:variant,lng:variant>>>>>>"
)


def station_catalog(dec: DataFrame) -> DataFrame:
    """Each uicCode with its last name, code and country, last coordinate and record count."""
    from railfeed.functions.shapes import DOUBLE, typed_value

    d = dec.where(F.col("kind") == S.KIND_DISRUPTION)
    secs = F.try_variant_get(F.col(ELEMENT), "$.publicationSections", _STATIONS)
    s = d.select("record_id", "response_id", "pos", F.posexplode(secs).alias("sp", "p"))
    st = s.select(
        "record_id", "response_id", "pos", "sp", F.posexplode("p.section.stations").alias("tp", "x")
    )
    order = F.struct("response_id", "pos", "sp", "tp")
    lat = typed_value("x.coordinate.lat", DOUBLE)
    lng = typed_value("x.coordinate.lng", DOUBLE)
    rows = st.select(
        F.col("x.uicCode").alias("station_uic_code"),
        "record_id",
        order.alias("o"),
        F.struct(F.col("x.name").alias("name"), F.col("x.stationCode").alias("code"), F.col("x.countryCode").alias("country")).alias("v"),
        F.when(F.col("x.coordinate").isNotNull(), order).alias("co"),
        F.struct(lat.alias("lat"), lng.alias("lng")).alias("c"),
    )
    agg = rows.groupBy("station_uic_code").agg(
        F.max_by("v", "o").alias("v"),
        F.max_by("c", "co").alias("c"),
        F.count_distinct("record_id").alias("n_records"),
    )
    return agg.select(
        "station_uic_code",
        F.col("v.name").alias("name"),
        F.col("v.code").alias("station_code"),
        F.col("v.country").alias("country_code"),
        F.col("c.lat").alias("lat"),
        F.col("c.lng").alias("lng"),
        "n_records",
    )


# Reference SQL (DuckDB) over a view named feed_responses.

LATE_POLLS_SQL = """
SELECT a.response_id, a.fetched_at, a.received_at, count(*) AS overtaken_by,
       CAST(trunc(epoch_us(a.received_at - a.fetched_at) / 1000000.0) AS BIGINT) AS delay_seconds
FROM feed_responses a JOIN feed_responses b
  ON b.response_id > a.response_id AND b.received_at < a.received_at
GROUP BY a.response_id, a.fetched_at, a.received_at
"""
