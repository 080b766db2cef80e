"""What changed between polls: station table states, fields of a record, announced ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.functions.plan_tools import with_materialized
from railfeed.functions.times import feed_epoch_seconds
from railfeed.operators.codec import encode_value, with_skeletons
from railfeed.operators.decode import ELEMENT
from railfeed.operators.dedup import last_per_key
from railfeed.operators.ordered import with_neighbours, with_runs
from railfeed.operators.stations import STATION_ROWS, element_station_rows
from railfeed.plans.history import array_bodies
from railfeed.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def station_history(dec: DataFrame) -> DataFrame:
    """Every state of the station table, as rows with the time during which each was stated.

    ``dec`` holds decoded elements with ``fetched_at``.  Of each poll an id's
    last element counts.  It states the station rows of the record (none for a
    calamity) until the id's next element.  A row that several elements in turn
    state equally is one row of the history, from the first of them to the next
    element that does not state it (``valid_to`` null: it still holds).  Polls
    without the id change nothing.

    Polls that repeat an id's rows are folded into runs first, by an ordered
    scan that also splits an id seen in every poll; only runs are unnested.
    """
    rows = F.when(F.col("kind") == S.KIND_DISRUPTION, element_station_rows(F.col(ELEMENT), F.col("record_id")))
    stated = dec.select("record_id", "response_id", "pos", "fetched_at", F.coalesce(rows, F.array().cast(STATION_ROWS)).alias("rows"))
    stated = _cut(last_per_key(stated, ["record_id", "response_id"], ["pos"]).withColumn("digest", F.sha2(F.to_json("rows"), 256)))
    runs = with_runs(stated.select("record_id", "response_id", "digest"), ["record_id", "response_id"], "record_id", "digest", "run")
    runs = runs.groupBy("record_id", "run").agg(F.min("response_id").alias("response_id"))
    runs = _cut(runs.join(stated, ["record_id", "response_id"]).select("record_id", "run", "response_id", "fetched_at", "rows"))

    single = runs.select("run", F.col("response_id").alias("valid_from_response_id"), F.col("fetched_at").alias("valid_from"),
                         F.explode("rows").alias("row")).select("row.*", "run", "valid_from_response_id", "valid_from")
    one_row = Window.partitionBy(*S.STATION_COLUMNS).orderBy("run")
    borders = single.withColumns({
        "opens": F.coalesce(F.lag("run").over(one_row) != F.col("run") - 1, F.lit(True)),
        "closes": F.coalesce(F.lead("run").over(one_row) != F.col("run") + 1, F.lit(True)),
    }).where("opens or closes")
    spans = borders.withColumn(
        "next_run", 1 + F.when(F.col("closes"), F.col("run")).otherwise(F.lead("run").over(one_row))).where("opens")
    ends = runs.select(F.col("record_id").alias("disruption_id"), F.col("run").alias("next_run"), F.col("fetched_at").alias("valid_to"))
    return spans.join(ends, ["disruption_id", "next_run"], "left").select(
        *S.STATION_COLUMNS, "valid_from_response_id", "valid_from", "valid_to")


FIELDS = sorted({f.json_key for shape in (S.DISRUPTION_V3, S.CALAMITY) for f in shape.fields})


def field_changes(dec: DataFrame) -> DataFrame:
    """Per record id and top-level field: how many consecutive versions differ in it.

    Versions are runs of equal decoded content.  Fields compare by their
    decoded values at any depth; one that a version's shape lacks is null.
    """
    staged = with_materialized(with_skeletons(dec, ELEMENT), "text", encode_value(F.col("kind")))
    tagged = F.from_json("text", "map<string,map<string,string>>")  # kind -> field -> its value as JSON text
    narrow = _cut(staged.select(
        "record_id", "response_id", "pos", F.sha2("text", 256).alias("content"),
        F.transform_values(F.map_values(tagged)[0], lambda _, value: F.sha2(value, 256)).alias("fields")))
    keys = ["record_id", "response_id", "pos", "content"]
    runs = with_runs(narrow.select(*keys), keys, "record_id", "content", "run")
    first = runs.groupBy("record_id", "run").agg(F.min(F.struct(*keys[1:])).alias("at")).select("record_id", "run", "at.*")
    versions = _cut(first.join(narrow.dropDuplicates(keys), keys).select("record_id", "run", "fields"))
    later = versions.select("record_id", (F.col("run") - 1).alias("run"), F.col("fields").alias("later"))
    changed = F.filter(
        F.array(*map(F.lit, FIELDS)),
        lambda name: ~F.try_element_at("fields", name).eqNullSafe(F.try_element_at("later", name)))
    pairs = versions.join(later, ["record_id", "run"]).select("record_id", F.explode(changed).alias("field"))
    return pairs.groupBy("record_id", "field").agg(F.count(F.lit(1)).alias("changes"))


def announced_ends(responses: DataFrame, dec: DataFrame) -> DataFrame:
    """Per disruption that left the feed: when it did, and how far off its announced ends were.

    A disruption is over at the first poll after the last one that holds it.
    Errors are in whole minutes, positive when the announced end was too late.
    """
    polls = _cut(array_bodies(responses).groupBy("response_id").agg(F.min("fetched_at").alias("fetched_at")))
    following = with_neighbours(polls.select("response_id"), "response_id", "before", "after").where("after is not null")
    over = following.join(polls.withColumnsRenamed({"response_id": "after", "fetched_at": "ended_at"}), "after")
    end = F.try_variant_get(F.col(ELEMENT), "$.end", "string")
    seen = dec.where(F.col("kind") == S.KIND_DISRUPTION).select(
        "record_id", "response_id", end.alias("end"), F.when(end.isNotNull(), F.struct("response_id", "pos")).alias("place"))
    ids = seen.groupBy("record_id").agg(
        F.max("response_id").alias("response_id"),
        F.min_by("end", "place").alias("first_end"), F.max_by("end", "place").alias("last_end"))
    timed = ids.join(over, "response_id").withColumns(
        {f"{name}_at": feed_epoch_seconds(F.col(f"{name}_end")) for name in ("first", "last")})
    error = "({}_at * 1000000 - unix_micros(ended_at)) div 60000000"  # div rounds toward zero
    return timed.select(
        "record_id", "ended_at", "first_end", "last_end",
        F.expr(error.format("first")).alias("first_error_minutes"), F.expr(error.format("last")).alias("last_error_minutes"))
