"""The station table job: poll bodies in, one row per affected station out.

Steps, all in one Spark plan:

1. split each body into its top-level JSON values (snapshots), in order;
2. unnest every array snapshot into elements; other values give nothing;
3. classify each element as disruption, calamity or neither by shape;
4. keep the first decoded element per id in (poll, value index, position)
   order; a calamity there hides later disruptions with the same id;
5. one row per station per publication section of each winning disruption;
6. per key the first row in (section, station) order;
7. fail on a null required column or an over-long text.

Step 4 is the only shuffle (hash on id, with a group limit before it);
step 6 keys extend the id, so it reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.functions.shapes import as_array, with_fit
from railfeed.operators.decode import ELEMENT, classify
from railfeed.operators.dedup import first_per_key
from railfeed.operators.stations import (
    STATION_ROWS,
    element_station_rows,
    enforce_station_constraints,
    first_row_per_station_key,
    flatten_stations,
    station_projection,
)
from railfeed.sources.feed import explode_snapshots

ORDER = ("response_id", "value_index", "pos")


def snapshot_elements(responses: DataFrame, order_cols=("response_id",)) -> DataFrame:
    """Elements of every array snapshot: ``order_cols``, value_index, pos, element."""
    snaps = explode_snapshots(responses.select(*order_cols, "body"), "body")
    return snaps.select(
        *order_cols,
        "value_index",
        F.posexplode(as_array(F.col("doc"))).alias("pos", ELEMENT),
    )


def first_decoded(elements: DataFrame, order) -> DataFrame:
    """First decoded element per record id under ``order``."""
    decoded = classify(elements).where(F.col("kind").isNotNull())
    return first_per_key(decoded, ["record_id"], list(order))


def candidate_rows(winners: DataFrame) -> DataFrame:
    """Station rows of the winning disruptions, first row per key, texts of any length."""
    rows = flatten_stations(
        winners.where(F.col("kind") == S.KIND_DISRUPTION), F.col(ELEMENT), id_col="record_id"
    )
    return first_row_per_station_key(rows, ["section_pos", "station_pos"])


def stations_of_winners(winners: DataFrame) -> DataFrame:
    return station_projection(enforce_station_constraints(candidate_rows(winners)))


def station_table(responses: DataFrame) -> DataFrame:
    """The station table from V3 poll bodies (first version per id wins)."""
    elements = snapshot_elements(responses)
    return stations_of_winners(first_decoded(elements, ORDER))


def _stated_rows(elements: DataFrame) -> DataFrame:
    """Classified elements with the station rows they state (none for calamities and rejects)."""
    rows = F.when(F.col("kind") == S.KIND_DISRUPTION, element_station_rows(F.col(ELEMENT), F.col("record_id")))
    return elements.withColumn("rows", F.coalesce(rows, F.array().cast(STATION_ROWS)))


def audit(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Each stored row with how the feed stands to it (``status``), and the first poll that stated it.

    ``unknown``: no element has its id; ``current``: the id's last element
    states the row; ``outdated``: only an earlier one does; ``never_stated``.
    Elements that state the same rows are folded before rows are unnested.
    """
    order = F.struct(*ORDER)
    decoded = classify(snapshot_elements(responses)).where("kind is not null")
    states = _stated_rows(decoded).groupBy("record_id", "rows").agg(
        F.min("response_id").alias("first"), F.max(order).alias("last"))
    states = states.checkpoint(eager=True)
    ids = states.groupBy("record_id").agg(F.max("last").alias("id_last"))
    rows = states.select("first", "last", F.explode("rows").alias("r")).groupBy("r").agg(
        F.min("first").alias("first_response_id"), F.max("last").alias("last"))
    same = F.struct(*S.STATION_COLUMNS)
    status = (
        F.when(F.col("id_last").isNull(), "unknown").when(F.col("last").isNull(), "never_stated")
        .when(F.col("last") == F.col("id_last"), "current").otherwise("outdated")
    )
    return (
        stored.withColumn("r", same.cast(STATION_ROWS.elementType))
        .join(rows, "r", "left")
        .join(ids, F.col("disruption_id") == F.col("record_id"), "left")
        .select(*S.STATION_COLUMNS, status.alias("status"), "first_response_id")
    )


def salvaged_rows(responses: DataFrame) -> DataFrame:
    """Station rows of elements that fit no record shape but hold all that the station table needs.

    Ids that any decoded element has are left out, since the regular job deals
    with them.  Of the others the first usable element counts.
    """
    elements = with_fit(classify(snapshot_elements(responses)), ELEMENT, S.STATION_SOURCE, "usable", only_if=F.col("kind").isNull())
    e = F.col(ELEMENT)
    text = {name: F.try_variant_get(e, f"$.{name}", "string") for name in ("id", "start", "end")}
    codes = F.flatten(F.try_variant_get(
        e, "$.publicationSections", "array<struct<section:struct<stations:array<struct<stationCode:string>>>>>"
    )["section"]["stations"])["stationCode"]
    long = [F.char_length(text["start"]), F.coalesce(F.char_length(text["end"]), F.lit(0)),
            F.coalesce(F.array_max(F.transform(codes, F.char_length)), F.lit(0))]
    usable = F.col("kind").isNull() & F.col("usable") & (F.greatest(*long) <= S.STATION_TEXT_LIMIT)
    narrow = elements.select(
        F.coalesce("record_id", text["id"]).alias("id"), F.col("kind").isNotNull().alias("decoded"),
        F.when(usable, F.struct(*ORDER)).alias("place"), F.when(usable, element_station_rows(e, text["id"])).alias("rows"))
    first = narrow.where("decoded or place is not null").groupBy("id").agg(
        F.max("decoded").alias("decoded"), F.min_by("rows", "place").alias("rows"))
    return first.where("not decoded").select(F.explode("rows").alias("r")).select("r.*")
