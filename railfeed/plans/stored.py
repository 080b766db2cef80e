"""Reports over the stored station table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railfeed.functions.times import feed_epoch_seconds, minutes_between, start_date


def station_disruption_counts(stored: DataFrame) -> DataFrame:
    return stored.groupBy("station_uic_code").agg(
        F.count_distinct("disruption_id").alias("n_disruptions"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("direction").alias("n_directions"),
    )


def station_daily_counts(stored: DataFrame) -> DataFrame:
    return (
        stored.withColumn("start_date", start_date(F.col("start_time")))
        .groupBy("station_uic_code", "start_date")
        .agg(F.count_distinct("disruption_id").alias("n_disruptions"))
    )


def top_stations(stored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stations with the most distinct disruptions, with their usual code.

    The ranking is a global top-n (each task keeps its own top n before one
    merge); the usual station code is computed only for those n stations.
    """
    counts = stored.groupBy("station_uic_code").agg(
        F.count_distinct("disruption_id").alias("n_disruptions")
    )
    top = counts.orderBy(F.col("n_disruptions").desc(), F.col("station_uic_code").asc()).limit(n)
    top = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("n_disruptions").desc(), F.col("station_uic_code").asc())
        ),
    )
    codes = (
        stored.join(F.broadcast(top.select("station_uic_code")), "station_uic_code", "left_semi")
        .where(F.col("station_code").isNotNull())
        .groupBy("station_uic_code", "station_code")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    usual = codes.withColumn(
        "__rn",
        F.row_number().over(
            Window.partitionBy("station_uic_code").orderBy(
                F.col("uses").desc(), F.col("station_code").asc()
            )
        ),
    ).where(F.col("__rn") == 1)
    return top.join(usual.select("station_uic_code", "station_code"), "station_uic_code", "left").select(
        F.col("rank").cast("int").alias("rank"), "station_uic_code", "station_code", "n_disruptions"
    )


def disruption_durations(stored: DataFrame) -> DataFrame:
    return (
        stored.groupBy("disruption_id", "start_time", "end_time")
        .agg(F.count_distinct("station_uic_code").alias("n_stations"))
        .select(
            "disruption_id",
            "start_time",
            "end_time",
            minutes_between(F.col("start_time"), F.col("end_time")).alias("duration_minutes"),
            "n_stations",
        )
    )


def _united(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods (s, e) that overlap or adjoin within ``keys``, as one each."""
    order = Window.partitionBy(*keys).orderBy("s", "e")
    reached = F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached >= F.col("s"), 0).otherwise(1)
    numbered = periods.withColumn("apart", apart).withColumn("part", F.sum("apart").over(order))
    return numbered.groupBy(*keys, "part").agg(F.min("s").alias("s"), F.max("e").alias("e")).drop("part")


def station_downtime_daily(stored: DataFrame, open_end: str = "2026-03-31T00:00:00+0000") -> DataFrame:
    """Per station and UTC day: minutes covered by at least one disruption period.

    A missing end means ``open_end``; rows whose times can't be read or whose
    end is not after their start don't count.  Periods are united per start day
    first, so a station with many rows comes to the second step with few.
    """
    end = F.when(F.col("end_time").isNull(), F.lit(open_end)).otherwise(F.col("end_time"))
    day = 86_400
    periods = stored.select(
        "station_uic_code", feed_epoch_seconds(F.col("start_time")).alias("s"), feed_epoch_seconds(end).alias("e")
    ).where("e > s").withColumn("start_day", F.floor(F.col("s") / day))
    whole = _united(_united(periods, ["station_uic_code", "start_day"]), ["station_uic_code"])
    days = whole.withColumn("d", F.explode(F.sequence(F.floor(F.col("s") / day), F.floor((F.col("e") - 1) / day))))
    covered = F.least("e", (F.col("d") + 1) * day) - F.greatest("s", F.col("d") * day)
    return days.groupBy("station_uic_code", F.date_from_unix_date(F.col("d").cast("int")).alias("day")).agg(
        F.floor(F.sum(covered) / 60).alias("minutes"))


def approx_distinct_stations_daily(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct stations per start date (one sketch per date, merged map-side)."""
    return (
        stored.withColumn("start_date", start_date(F.col("start_time")))
        .groupBy("start_date")
        .agg(F.approx_count_distinct("station_uic_code", rsd).alias("est_stations"))
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_duration_quantiles(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of disruption durations (rank error 1/accuracy)."""
    durations = disruption_durations(stored).where(F.col("duration_minutes").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = durations.agg(
        F.percentile_approx("duration_minutes", qs, accuracy).alias("v")
    )
    return agg.select(
        F.posexplode(F.arrays_zip(qs.alias("q"), F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("bigint"), len(QUANTILES))).alias("d")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.d").cast("bigint").alias("duration_minutes"))


def approx_top_stations(stored: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations holding at least ``share`` of all rows, with their row counts.

    Counts per station are aggregated map-side, so a station holding a large
    share of rows costs one partial count per task.  The total is one scalar.
    """
    counts = stored.groupBy("station_uic_code").agg(F.count(F.lit(1)).alias("est_rows"))
    total = stored.count()
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def station_pairs_codisrupted(stored: DataFrame) -> DataFrame:
    """Pairs of stations appearing together under the same (disruption, start, direction).

    Stations are first made distinct within each group, so a group yields at
    most one row per pair of its distinct stations.
    """
    members = stored.select("disruption_id", "start_time", "direction", "station_uic_code").distinct()
    a = members.alias("a")
    b = members.alias("b")
    pairs = a.join(
        b,
        (F.col("a.disruption_id") == F.col("b.disruption_id"))
        & (F.col("a.start_time") == F.col("b.start_time"))
        & (F.col("a.direction") == F.col("b.direction"))
        & (F.col("a.station_uic_code") < F.col("b.station_uic_code")),
    )
    return pairs.groupBy(
        F.col("a.station_uic_code").alias("station_a"), F.col("b.station_uic_code").alias("station_b")
    ).agg(F.count_distinct(F.col("a.disruption_id")).alias("n_disruptions"))


DAY_SECONDS = 86400


def overlapping_disruptions(stored: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Pairs of different disruptions whose periods overlap at the same station.

    An overlap begins where the later of two periods starts.  So each distinct
    (station, disruption, start, end) period is unnested into the time buckets
    (days by default) it covers, up to that of the latest start in the table, and
    is met there by the periods that start in the bucket.  Every pair of periods
    comes up once.  Only disruptions with several periods at a station can repeat
    a pair of disruptions, so only their pairs are compared to drop repeats.
    """
    per = (
        stored.select(
            "station_uic_code",
            "disruption_id",
            feed_epoch_seconds(F.col("start_time")).alias("s"),
            F.col("end_time"),
        )
        .withColumn(
            "e",
            F.when(F.col("end_time").isNull(), F.lit(None).cast("bigint")).otherwise(
                feed_epoch_seconds(F.col("end_time"))
            ),
        )
        .where(F.col("s").isNotNull() & (F.col("end_time").isNull() | F.col("e").isNotNull()))
        .select("station_uic_code", "disruption_id", "s", "e")
        .distinct()
    )
    repeated = per.groupBy("station_uic_code", "disruption_id").count().where("count > 1").drop("count")
    per = per.join(repeated.withColumn("several", F.lit(True)), ["station_uic_code", "disruption_id"], "left").fillna(
        False, "several")
    last_start = per.agg(F.max("s")).first()[0]
    if last_start is None:
        return stored.sparkSession.createDataFrame(
            [], "station_uic_code string, disruption_a string, disruption_b string"
        )
    b = F.lit(bucket_seconds)
    first_bucket = F.floor(F.col("s") / b)
    # an interval [s, e) covers buckets up to (e - 1); no overlap begins after the last start
    last_bucket = F.least(F.lit(last_start // bucket_seconds), F.floor((F.col("e") - 1) / b))
    # a period ending before it starts covers only its start bucket, where any
    # overlap with it begins
    spans = per.withColumn(
        "bucket", F.explode(F.sequence(first_bucket, F.greatest(first_bucket, last_bucket)))
    )
    starts = per.withColumn("bucket", first_bucket)
    a, c = starts.alias("a"), spans.alias("b")
    cond = (
        (F.col("a.station_uic_code") == F.col("b.station_uic_code"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.disruption_id") != F.col("b.disruption_id"))
        & ((F.col("b.s") < F.col("a.s")) | ((F.col("b.s") == F.col("a.s")) & (F.col("b.disruption_id") < F.col("a.disruption_id"))))
        & (F.col("b.e").isNull() | (F.col("a.s") < F.col("b.e")))
        & (F.col("a.e").isNull() | (F.col("b.s") < F.col("a.e")))
    )

    def pairs(cond: Column) -> DataFrame:
        return a.join(c, cond).select(
            F.col("a.station_uic_code").alias("station_uic_code"),
            F.least("a.disruption_id", "b.disruption_id").alias("disruption_a"),
            F.greatest("a.disruption_id", "b.disruption_id").alias("disruption_b"),
        )

    once = ~F.col("a.several") & ~F.col("b.several")
    return pairs(cond & once).unionByName(pairs(cond & ~once).distinct())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above, over a view named disruptions.

STATION_DISRUPTION_COUNTS_SQL = """
SELECT station_uic_code,
       count(DISTINCT disruption_id) AS n_disruptions,
       count(*) AS n_rows,
       count(DISTINCT direction) AS n_directions
FROM disruptions
GROUP BY station_uic_code
"""

STATION_DAILY_COUNTS_SQL = """
SELECT station_uic_code, substr(start_time, 1, 10) AS start_date,
       count(DISTINCT disruption_id) AS n_disruptions
FROM disruptions
GROUP BY 1, 2
"""

TOP_STATIONS_SQL = """
WITH counts AS (
  SELECT station_uic_code, count(DISTINCT disruption_id) AS n_disruptions
  FROM disruptions GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY n_disruptions DESC, station_uic_code) AS rank
  FROM counts),
codes AS (
  SELECT station_uic_code, station_code,
         row_number() OVER (PARTITION BY station_uic_code
                            ORDER BY count(*) DESC, station_code) AS rn
  FROM disruptions WHERE station_code IS NOT NULL GROUP BY 1, 2)
SELECT CAST(r.rank AS INTEGER) AS rank, r.station_uic_code, c.station_code, r.n_disruptions
FROM ranked r LEFT JOIN codes c ON c.station_uic_code = r.station_uic_code AND c.rn = 1
WHERE r.rank <= 20
"""

# Feed time text to an instant: YYYY-MM-DDTHH:MM:SS followed by +HHMM or -HHMM.
_INSTANT_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{4}}') "
    "THEN epoch(try_strptime({c}, '%Y-%m-%dT%H:%M:%S%z')) END"
)

DISRUPTION_DURATIONS_SQL = f"""
SELECT disruption_id, start_time, end_time,
       CAST(trunc(({_INSTANT_SQL.format(c='end_time')} - {_INSTANT_SQL.format(c='start_time')}) / 60) AS BIGINT)
         AS duration_minutes,
       count(DISTINCT station_uic_code) AS n_stations
FROM disruptions
GROUP BY disruption_id, start_time, end_time
"""

# Seconds are counted once per station by cutting time at every start and end.
STATION_DOWNTIME_DAILY_SQL = f"""
WITH p AS (
  SELECT station_uic_code AS u, {_INSTANT_SQL.format(c='start_time')} AS s,
         CASE WHEN end_time IS NULL THEN epoch(TIMESTAMP '2026-03-31') ELSE {_INSTANT_SQL.format(c='end_time')} END AS e
  FROM disruptions),
ok AS (SELECT * FROM p WHERE e > s),
days AS (
  SELECT DISTINCT u, d, greatest(s, d * 86400) AS s, least(e, d * 86400 + 86400) AS e
  FROM (SELECT u, s, e, unnest(range(CAST(floor(s / 86400) AS BIGINT), CAST(ceil(e / 86400) AS BIGINT))) AS d FROM ok)),
cuts AS (SELECT u, d, t, lead(t) OVER (PARTITION BY u, d ORDER BY t) AS nxt
         FROM (SELECT u, d, s AS t FROM days UNION SELECT u, d, e FROM days))
SELECT u AS station_uic_code, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       CAST(floor(sum(nxt - t) / 60) AS BIGINT) AS minutes
FROM cuts WHERE EXISTS (SELECT 1 FROM days x WHERE x.u = cuts.u AND x.d = cuts.d AND x.s <= t AND x.e >= nxt)
GROUP BY u, d
"""

STATION_PAIRS_CODISRUPTED_SQL = """
WITH m AS (SELECT DISTINCT disruption_id, start_time, direction, station_uic_code FROM disruptions)
SELECT a.station_uic_code AS station_a, b.station_uic_code AS station_b,
       count(DISTINCT a.disruption_id) AS n_disruptions
FROM m a JOIN m b
  ON a.disruption_id = b.disruption_id AND a.start_time = b.start_time
 AND a.direction = b.direction AND a.station_uic_code < b.station_uic_code
GROUP BY 1, 2
"""

OVERLAPPING_DISRUPTIONS_SQL = f"""
WITH p AS (
  SELECT station_uic_code, disruption_id,
         {_INSTANT_SQL.format(c='start_time')} AS s,
         {_INSTANT_SQL.format(c='end_time')} AS e, end_time
  FROM disruptions),
ok AS (SELECT * FROM p WHERE s IS NOT NULL AND (end_time IS NULL OR e IS NOT NULL))
SELECT DISTINCT a.station_uic_code, a.disruption_id AS disruption_a, b.disruption_id AS disruption_b
FROM ok a JOIN ok b
  ON a.station_uic_code = b.station_uic_code AND a.disruption_id < b.disruption_id
 AND (b.e IS NULL OR a.s < b.e) AND (a.e IS NULL OR b.s < a.e)
"""

CHECK_CONSTRAINTS_SQL = """
WITH d AS (SELECT *, count(*) OVER (PARTITION BY station_uic_code, disruption_id, start_time, direction) AS n
           FROM disruptions)
SELECT station_uic_code, disruption_id, start_time, direction, rule FROM (
  SELECT *, 'not_null:start_time' AS rule FROM d WHERE start_time IS NULL
  UNION ALL SELECT *, 'not_null:disruption_id' FROM d WHERE disruption_id IS NULL
  UNION ALL SELECT *, 'not_null:station_uic_code' FROM d WHERE station_uic_code IS NULL
  UNION ALL SELECT *, 'not_null:country_code' FROM d WHERE country_code IS NULL
  UNION ALL SELECT *, 'not_null:direction' FROM d WHERE direction IS NULL
  UNION ALL SELECT *, 'too_long:station_code' FROM d WHERE length(station_code) > 100
  UNION ALL SELECT *, 'too_long:start_time' FROM d WHERE length(start_time) > 100
  UNION ALL SELECT *, 'too_long:end_time' FROM d WHERE length(end_time) > 100
  UNION ALL SELECT *, 'duplicate_key' FROM d WHERE n > 1)
"""
