"""Station table maintenance: insert-if-absent, constraint reports, upgrades, merges."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railfeed import schemas as S


def rows_to_insert(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming station rows whose key is not yet stored (stored rows win).

    Keys compare as exact text.  A left anti join on the key: both sides are
    hash-partitioned on the key unless one side is small enough for Spark to
    broadcast (``spark.sql.autoBroadcastJoinThreshold`` bounds that size).
    """
    keys = stored.select(*S.STATION_KEY)
    return incoming.join(keys, on=list(S.STATION_KEY), how="left_anti").select(*S.STATION_COLUMNS)


def constraint_violations(stored: DataFrame) -> DataFrame:
    """One row per broken rule per table row: not_null:C, too_long:C, duplicate_key.

    Duplicate keys are found with a count per key over a window, so each
    offending row is reported without a self join.
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in S.STATION_REQUIRED] + [
        F.when(F.char_length(F.col(c)) > S.STATION_TEXT_LIMIT, F.lit(f"too_long:{c}"))
        for c in S.STATION_LIMITED
    ]
    counted = stored.withColumn(
        "__per_key", F.count(F.lit(1)).over(Window.partitionBy(*S.STATION_KEY))
    )
    checks.append(F.when(F.col("__per_key") > 1, F.lit("duplicate_key")))
    rules = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return counted.select(*S.STATION_KEY, F.explode(rules).alias("rule"))


# What the old table can say about the new columns: constants, and values made from its rows.
LEGACY_BACKFILL = {
    "station_uic_code": lambda: F.col("station_code"),
    "disruption_id": lambda: F.concat("start_time", F.lit("/"), "end_time"),
    "country_code": "UNKNOWN",
    "direction": "UNKNOWN",
}


def upgrade_legacy_table(old: DataFrame, backfill: Mapping[str, str | Callable[[], Column]] | None) -> DataFrame:
    """Old three-column rows in the seven-column layout, each distinct row once.

    ``backfill`` gives each new column a constant, or a function that returns
    a value made from the row.
    Without it a non-empty table cannot be upgraded (the new columns are
    required and have no default), so the job fails.  Duplicate new keys or
    null required values fail it as well.
    """
    new = [c for c in S.STATION_COLUMNS if c not in old.columns]
    if not backfill:
        refused = F.raise_error(F.lit("cannot upgrade a non-empty table without backfill values")).cast("string")
        return old.select(refused.alias("station_code"), "start_time", "end_time",
                          *[F.lit(None).cast("string").alias(c) for c in new]).select(*S.STATION_COLUMNS)
    values = {c: v() if callable(v := backfill.get(c)) else F.lit(v) for c in new}
    out = old.distinct().select("*", *[v.cast("string").alias(c) for c, v in values.items()]).select(*S.STATION_COLUMNS)
    out = out.withColumn("__per_key", F.count(F.lit(1)).over(Window.partitionBy(*S.STATION_KEY)))
    bad = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in S.STATION_REQUIRED],
        F.when(F.col("__per_key") > 1, F.lit("duplicate key")),
    )
    return out.withColumn(
        "station_code",
        F.when(bad.isNotNull(), F.raise_error(F.concat(F.lit("upgrade fails: "), bad)).cast("string"))
        .otherwise(F.col("station_code")),
    ).drop("__per_key")


def dry_run(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """What a load of ``candidates`` would do with each row: insert, skip or fail.

    A text over the column's limit fails whether or not the key is stored.
    """
    long = [F.char_length(c) > S.STATION_TEXT_LIMIT for c in S.STATION_LIMITED]
    keys = stored.select(*S.STATION_KEY).distinct().withColumn("stored", F.lit(True))
    too_long = F.coalesce(F.greatest(*long), F.lit(False))
    action = F.when(too_long, F.lit("fail")).when(F.col("stored"), F.lit("skip")).otherwise(F.lit("insert"))
    return candidates.join(keys, list(S.STATION_KEY), "left").select(*S.STATION_COLUMNS, action.alias("action"))


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: keys in both take station_code, end_time, country_code from incoming.

    One full outer join on the key; stored rows without a match stay as they
    are, incoming keys not stored are added.
    """
    s = stored.select(*S.STATION_COLUMNS).alias("s")
    i = incoming.select(*S.STATION_COLUMNS).alias("i")
    joined = s.join(i, on=list(S.STATION_KEY), how="full_outer")
    return joined.select(
        F.when(F.col("i.country_code").isNotNull(), F.col("i.station_code"))
        .otherwise(F.col("s.station_code"))
        .alias("station_code"),
        "start_time",
        F.when(F.col("i.country_code").isNotNull(), F.col("i.end_time"))
        .otherwise(F.col("s.end_time"))
        .alias("end_time"),
        "disruption_id",
        "station_uic_code",
        F.coalesce(F.col("i.country_code"), F.col("s.country_code")).alias("country_code"),
        "direction",
    )
