"""The legacy (V2) feed: Dutch keys inside a ``payload`` envelope.

Records are validated against the V2 shape at every depth and renamed to
English field names.  The disruption type code maps to one of six English
names; an unknown code has no mapping and fails the job.  On the wire the
English name is written as an object with one empty-object member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.functions.plan_tools import with_materialized
from railfeed.functions.shapes import (
    OneOf,
    as_array,
    english,
    fits_skeleton,
    is_object,
    member,
    skeleton,
    typed_skeleton,
)
from railfeed.operators.codec import json_string_literal
from railfeed.operators.dedup import first_per_key
from railfeed.sources.feed import with_single_value

ELEMENT = "element"
_JSON_OPTS = {"ignoreNullFields": "false"}

# The wire form of a translated record: English names, the type as a tagged object.
WIRE_V2 = english(S.DISRUPTION_WRAPPER_V2, {"disruption.type": OneOf(S.V2_TYPE_NAMES)})


def payload_elements(responses: DataFrame, keep=()) -> DataFrame:
    """One row per element of the ``payload`` array of each envelope body."""
    parsed = with_single_value(responses.select("response_id", "body", *keep), "body", "doc")
    payload = F.when(is_object(F.col("doc")), as_array(member(F.col("doc"), "payload")))
    return parsed.select("response_id", *keep, F.posexplode(payload).alias("pos", ELEMENT))


def type_name(code: Column) -> Column:
    """English name of a Dutch type code; fails the job on an unknown code."""
    pairs = []
    for k, v in S.V2_TYPE_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    name = F.try_element_at(F.create_map(*pairs), code)
    return F.when(name.isNotNull(), name).otherwise(
        F.raise_error(F.concat(F.lit("unknown disruption type code: "), F.coalesce(code, F.lit("null"))))
    )


def check_type_name(name: Column) -> Column:
    """``name`` if it is one of the six English type names; fails the job otherwise."""
    return F.when(name.isin(*S.V2_TYPE_NAMES), name).otherwise(
        F.raise_error(F.concat(F.lit("unknown disruption type name: "), F.coalesce(name, F.lit("null"))))
    )


def translate(elements: DataFrame) -> DataFrame:
    """Fitting V2 records with their typed English value ``record`` (type mapped)."""
    df = with_materialized(elements, "__skel", skeleton(F.col(ELEMENT), S.DISRUPTION_WRAPPER_V2))
    df = with_materialized(df, "__fit", fits_skeleton("__skel", S.DISRUPTION_WRAPPER_V2))
    df = df.where(F.col("__fit"))
    rec = typed_skeleton("__skel", S.DISRUPTION_WRAPPER_V2)
    df = with_materialized(df, "record", rec).drop("__skel", "__fit")
    return with_materialized(df, "type_name", type_name(F.col("record.disruption.type")))


def wire_value(record: Column, name: Column) -> Column:
    """The untagged English JSON of a translated record, type as ``{"NAME": {}}``."""
    tagged = F.create_map(name, F.struct())
    return F.to_json(record.withField("disruption.type", tagged), _JSON_OPTS)


def encode(translated: DataFrame) -> DataFrame:
    return translated.withColumn("msg_key", json_string_literal(F.col("record.id"))).withColumn(
        "msg_value", wire_value(F.col("record"), F.col("type_name"))
    )


def read_wire(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Read encoded V2 records back; a value that does not fit fails the job."""
    df = with_single_value(messages, value, "__doc")
    df = with_materialized(df, "__skel", skeleton(F.col("__doc"), WIRE_V2))
    ok = F.coalesce(F.col("__doc").isNotNull() & fits_skeleton("__skel", WIRE_V2), F.lit(False))
    df = with_materialized(
        df,
        "record",
        F.when(ok, typed_skeleton("__skel", WIRE_V2)).otherwise(
            F.raise_error(F.concat(F.lit("not a legacy record: "), F.col(value).substr(1, 200)))
        ),
    )
    return df.drop("__doc", "__skel")


def current_layout(translated: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, unknown): legacy records as rows of the current station table, and what can't be one.

    Only the first record per id counts.  A trajectory names its stations by
    UIC code or by station code in any case; ``catalog`` (station_uic_code,
    station_code, country_code) tells the rest, the lowest UIC code first.  Per
    station table key the first row in (trajectory, station) order stays.
    Station texts that the catalogue lacks are ``unknown``, with their record_id.
    """
    named = translated.withColumn("record_id", F.col("record.id"))
    first = first_per_key(named, ["record_id"], ["response_id", "pos"])
    trajectories = first.select("record_id", F.posexplode("record.disruption.trajectories").alias("trajectory_pos", "t"))
    texts = trajectories.select(
        "record_id", "trajectory_pos", F.col("t.beginTime").alias("start_time"), F.col("t.endTime").alias("end_time"),
        F.coalesce("t.direction", F.lit("UNKNOWN")).alias("direction"), F.posexplode("t.stations").alias("station_pos", "text"))
    known = catalog.select(F.struct("station_uic_code", "station_code", "country_code").alias("by_uic"))
    codes = known.groupBy(F.lower("by_uic.station_code").alias("code")).agg(F.min("by_uic").alias("by_code")).where("code is not null")
    found = (
        texts.join(known, F.col("text") == F.col("by_uic.station_uic_code"), "left")
        .join(codes, F.lower("text") == F.col("code"), "left")
        .withColumn("station", F.coalesce("by_uic", "by_code"))
    )
    rows = found.where("station is not null").select(
        "station.*", "start_time", "end_time", F.col("record_id").alias("disruption_id"), "direction", "trajectory_pos", "station_pos")
    unknown = found.where("station is null").select("record_id", F.col("text").alias("station_text")).distinct()
    return first_per_key(rows, S.STATION_KEY, ["trajectory_pos", "station_pos"]).select(*S.STATION_COLUMNS), unknown


def trajectory_stations(translated: DataFrame, keep=("response_id", "pos")) -> DataFrame:
    t = translated.select(*keep, F.posexplode("record.disruption.trajectories").alias("trajectory_pos", "t"))
    return t.select(
        *keep,
        "trajectory_pos",
        F.posexplode("t.stations").alias("station_pos", "station_code"),
        F.col("t.beginTime").alias("start_time"),
        F.col("t.endTime").alias("end_time"),
    )
