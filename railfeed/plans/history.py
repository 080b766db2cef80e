"""Reports over the poll history: versions, lifecycles, sessions and change feeds.

All of them start from the decoded elements of every body (each body one
message), with the element's kind, id and position.  Per-id summaries are
aggregations (partial aggregates before the shuffle), so an id seen in every
poll costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.functions.plan_tools import with_materialized
from railfeed.functions.times import feed_epoch_seconds, feed_instant, minutes_between
from railfeed.operators.codec import encode_value, with_skeletons
from railfeed.operators.decode import ELEMENT, classify, explode_elements, parse_bodies
from railfeed.operators.dedup import first_per_key
from railfeed.operators.ordered import with_global_index, with_neighbours, with_runs



def _order():
    """Poll order of an element as one comparable value."""
    return F.struct("response_id", "pos")


def decoded(responses: DataFrame, keep=("fetched_at",)) -> DataFrame:
    """Decoded elements: response_id, pos, kind, record_id, element (+ ``keep``)."""
    parsed = parse_bodies(responses.select("response_id", "body", *keep))
    return classify(explode_elements(parsed, keep=keep)).where(F.col("kind").isNotNull())


def with_content(df: DataFrame) -> DataFrame:
    """Add ``content``: a digest of the canonical encoding of the decoded record.

    Two elements decode to equal records exactly when their canonical
    encodings (every field, absent optionals as null, numbers typed) are equal.
    """
    sk = with_skeletons(df, ELEMENT)
    return with_materialized(
        sk, "content", F.sha2(encode_value(F.col("kind")), 256)
    ).drop("skel_d", "skel_c")


def first_seen(dec: DataFrame) -> DataFrame:
    """The first decoded element per id in (response_id, pos) order."""
    first = dec.groupBy("record_id").agg(F.min(F.struct("response_id", "pos", "kind")).alias("f"))
    return first.select("record_id", "f.kind", "f.response_id", "f.pos")


def latest_version(dec: DataFrame) -> DataFrame:
    e = F.col(ELEMENT)
    rows = dec.select(
        "record_id",
        "response_id",
        "pos",
        "kind",
        F.when(F.col("kind") == S.KIND_DISRUPTION, F.try_variant_get(e, "$.start", "string")).alias("start"),
        F.when(F.col("kind") == S.KIND_DISRUPTION, F.try_variant_get(e, "$.end", "string")).alias("end"),
        F.try_variant_get(e, "$.isActive", "boolean").alias("is_active"),
    )
    last = rows.groupBy("record_id").agg(
        F.max(F.struct("response_id", "pos", "kind", "start", "end", "is_active")).alias("l")
    )
    return last.select("record_id", "l.kind", "l.response_id", "l.pos", "l.start", "l.end", "l.is_active")


def disruption_versions(dec: DataFrame) -> DataFrame:
    """Runs of equal content per id, in (response_id, pos) order.

    Runs are numbered by an ordered scan over range partitions of
    (record_id, response_id, pos) rather than a window per id, so an id seen
    in every poll is spread over many tasks; the per-run summaries are then
    ordinary aggregations.
    """
    c = with_content(dec).select("record_id", "response_id", "pos", "kind", "content")
    flagged = with_runs(c, ["record_id", "response_id", "pos"], "record_id", "content", "version_no")
    return flagged.groupBy("record_id", "version_no").agg(
        F.min_by("kind", _order()).alias("kind"),
        F.min("response_id").alias("first_response_id"),
        F.max("response_id").alias("last_response_id"),
        F.count(F.lit(1)).alias("sightings"),
    )


def disruption_lifecycle(dec: DataFrame) -> DataFrame:
    versions = disruption_versions(dec).groupBy("record_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions")
    )
    life = dec.groupBy("record_id").agg(
        F.min("response_id").alias("first_response_id"),
        F.max("response_id").alias("last_response_id"),
        F.min_by("fetched_at", "response_id").alias("first_fetched_at"),
        F.max_by("fetched_at", "response_id").alias("last_fetched_at"),
        F.count_distinct("response_id").alias("polls_seen"),
        F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("kinds"),
    )
    return life.join(versions, "record_id").select(
        "record_id",
        "first_response_id",
        "last_response_id",
        "first_fetched_at",
        "last_fetched_at",
        "polls_seen",
        "versions",
        "kinds",
    )


def calamity_timeline(dec: DataFrame) -> DataFrame:
    cal = dec.where(F.col("kind") == S.KIND_CALAMITY).withColumn(
        "priority", F.try_variant_get(F.col(ELEMENT), "$.priority", "string")
    )
    return cal.groupBy("record_id").agg(
        F.min("response_id").alias("first_response_id"),
        F.max("response_id").alias("last_response_id"),
        F.count_distinct("response_id").alias("polls_seen"),
        F.min_by("priority", _order()).alias("first_priority"),
        F.max_by("priority", _order()).alias("last_priority"),
    )


_SECTIONS = "array<struct<section:struct<stations:array<variant>>>>"


def n_stations(e) -> F.Column:
    sections = F.try_variant_get(e, "$.publicationSections", _SECTIONS)
    return F.aggregate(sections, F.lit(0), lambda acc, s: acc + F.size(s["section"]["stations"]))


def hidden_by_calamity(dec: DataFrame) -> DataFrame:
    is_d = F.col("kind") == S.KIND_DISRUPTION
    rows = dec.select(
        "record_id",
        "response_id",
        "pos",
        "kind",
        F.when(is_d, n_stations(F.col(ELEMENT))).alias("n_st"),
        F.when(is_d, _order()).alias("d_order"),
    )
    agg = rows.groupBy("record_id").agg(
        F.min(F.struct("response_id", "pos", "kind")).alias("first"),
        F.min("d_order").alias("first_d"),
        F.min_by("n_st", "d_order").alias("hidden_station_rows"),
    )
    return agg.where(
        (F.col("first.kind") == S.KIND_CALAMITY) & F.col("first_d").isNotNull()
    ).select(
        "record_id",
        F.col("first.response_id").alias("calamity_response_id"),
        F.col("first_d.response_id").alias("first_disruption_response_id"),
        F.col("hidden_station_rows").cast("int"),
    )


def start_text_variants(dec: DataFrame) -> DataFrame:
    d = dec.where(F.col("kind") == S.KIND_DISRUPTION).withColumn(
        "start", F.try_variant_get(F.col(ELEMENT), "$.start", "string")
    )
    instant = F.coalesce(
        feed_epoch_seconds(F.col("start")).cast("string"), F.concat(F.lit("text:"), F.col("start"))
    )
    return (
        d.groupBy("record_id")
        .agg(
            F.count_distinct("start").alias("n_texts"),
            F.count_distinct(instant).alias("n_instants"),
            F.min_by("start", _order()).alias("first_start"),
            F.max_by("start", _order()).alias("last_start"),
        )
        .where(F.col("n_texts") > 1)
    )


def active_at(dec: DataFrame, instant: str, also: Mapping[str, Column] | None = None) -> DataFrame:
    """Disruptions in force at ``instant`` as known from polls fetched up to it.

    ``also`` names more values to take from the element that counts.
    """
    also = dict(also or {})
    t = F.lit(instant).cast("timestamp")
    e = F.col(ELEMENT)
    last = dec.where(F.col("fetched_at") <= t).select(
        "record_id",
        "response_id",
        "pos",
        "kind",
        F.try_variant_get(e, "$.start", "string").alias("start"),
        F.try_variant_get(e, "$.end", "string").alias("end"),
        *[value.alias(name) for name, value in also.items()],
    )
    win = last.groupBy("record_id").agg(
        F.max(F.struct("response_id", "pos", "kind", "start", "end", *also)).alias("l")
    ).select("record_id", "l.kind", "l.response_id", "l.start", "l.end", *[f"l.{name}" for name in also])
    s, en = feed_instant(F.col("start")), feed_instant(F.col("end"))
    return win.where(
        (F.col("kind") == S.KIND_DISRUPTION)
        & s.isNotNull()
        & (s <= t)
        & (F.col("end").isNull() | (en.isNotNull() & (en > t)))
    ).select("record_id", "start", "end", "response_id", *also)


def array_bodies(responses: DataFrame) -> DataFrame:
    """response_id and fetched_at of bodies that are exactly one JSON array."""
    from railfeed.functions.shapes import as_array

    parsed = parse_bodies(responses.select("response_id", "fetched_at", "body"))
    return parsed.select(
        "response_id", "fetched_at", F.explode(F.when(as_array(F.col("doc")).isNotNull(), F.array(F.lit(1)))).alias("__k")
    ).drop("__k")


def snapshot_diff(responses: DataFrame) -> DataFrame:
    """added / removed / changed ids between consecutive array bodies."""
    bodies = with_neighbours(array_bodies(responses).select("response_id"), "response_id", "prev_id", "next_id")
    dec = decoded(responses, keep=())
    per_body = first_per_key(dec, ["response_id", "record_id"], ["pos"])
    recs = with_content(per_body).select("response_id", "record_id", "content")
    cur = recs.join(bodies, "response_id").select(
        F.col("response_id").alias("b"), "prev_id", "record_id", F.col("content").alias("now")
    )
    prev = recs.join(bodies, "response_id").where(F.col("next_id").isNotNull()).select(
        F.col("next_id").alias("b"), F.col("response_id").alias("p"), "record_id", F.col("content").alias("was")
    )
    both = cur.join(prev, ["b", "record_id"], "full_outer")
    change = (
        F.when(F.col("was").isNull(), F.lit("added"))
        .when(F.col("now").isNull(), F.lit("removed"))
        .when(F.col("was") != F.col("now"), F.lit("changed"))
    )
    bodies2 = bodies.select(F.col("response_id").alias("b"), F.col("prev_id").alias("pb"))
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(bodies2, "b")
        .select(
            F.col("b").alias("response_id"),
            F.col("pb").alias("prev_response_id"),
            "record_id",
            "change",
        )
    )


def visibility_sessions(responses: DataFrame) -> DataFrame:
    """Maximal runs of consecutive array polls containing each id.

    A run starts where the id is present and absent from the previous poll,
    and ends where it is absent from the next; both are found with joins on
    (id, poll index), so an id present in every poll is never gathered into
    one task.  Starts and ends are numbered per id by ordered scans.
    """
    polls = with_global_index(array_bodies(responses), ["response_id"], "idx")
    dec = decoded(responses, keep=()).select("response_id", "record_id").distinct()
    seen = dec.join(polls.select("response_id", "idx"), "response_id").select("record_id", "idx")
    before = seen.select("record_id", (F.col("idx") + 1).alias("idx"))
    after = seen.select("record_id", (F.col("idx") - 1).alias("idx"))
    starts = seen.join(before, ["record_id", "idx"], "left_anti")
    ends = seen.join(after, ["record_id", "idx"], "left_anti")

    def numbered(df, name):
        # every row has a new value, so the run number is the rank within the id
        runs = with_runs(
            df.withColumn("__v", F.col("idx").cast("string")),
            ["record_id", "idx"],
            "record_id",
            "__v",
            "session_no",
        )
        return runs.select("record_id", F.col("idx").alias(name), "session_no")

    s = numbered(starts, "s_idx")
    e = numbered(ends, "e_idx")
    p = polls.select("idx", "response_id", "fetched_at")
    runs = s.join(e, ["record_id", "session_no"])
    ps = p.select(F.col("idx").alias("s_idx"), F.col("response_id").alias("first_response_id"), F.col("fetched_at").alias("first_fetched_at"))
    pe = p.select(F.col("idx").alias("e_idx"), F.col("response_id").alias("last_response_id"), F.col("fetched_at").alias("last_fetched_at"))
    return runs.join(ps, "s_idx").join(pe, "e_idx").select(
        "record_id",
        F.col("session_no").cast("int"),
        "first_response_id",
        "last_response_id",
        (F.col("e_idx") - F.col("s_idx") + 1).alias("polls"),
        "first_fetched_at",
        "last_fetched_at",
    )


def first_versions(responses: DataFrame) -> DataFrame:
    """The first decoded element per id, disruptions only, with its poll's fetched_at."""
    dec = decoded(responses)
    first = first_per_key(dec, ["record_id"], ["response_id", "pos"])
    return first.where(F.col("kind") == S.KIND_DISRUPTION)


def duration_by_cause(responses: DataFrame) -> DataFrame:
    first = first_versions(responses)
    e = F.col(ELEMENT)
    spans = F.try_variant_get(e, "$.timespans", "array<struct<cause:struct<label:string>>>")
    with_cause = F.filter(spans, lambda s: s["cause"].isNotNull())
    label = F.element_at(with_cause, 1)["cause"]["label"]
    cause = F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))
    rows = first.select(
        F.when(F.size(with_cause) > 0, cause).alias("cause"),
        minutes_between(
            F.try_variant_get(e, "$.start", "string"), F.try_variant_get(e, "$.end", "string")
        ).alias("minutes"),
    )
    return rows.groupBy("cause").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("minutes").alias("n_with_end"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def last_versions(dec: DataFrame) -> DataFrame:
    """The last decoded element per id in (response_id, pos) order."""
    from railfeed.operators.dedup import last_per_key

    return last_per_key(dec, ["record_id"], ["response_id", "pos"])


def stations_of(last: DataFrame) -> DataFrame:
    """Station rows of the given (one per id) elements that are disruptions."""
    from railfeed.plans.stations import stations_of_winners

    return stations_of_winners(last)
