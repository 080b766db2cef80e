"""From disruption records to station rows, and the station table's rules.

A disruption yields one row per station per publication section.  Within the
table a key (station_uic_code, disruption_id, start_time, direction) is
stored once; the first row wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railfeed import schemas as S
from railfeed.operators.dedup import first_per_key

# Just the members the station table needs; the record was validated before,
# so a plain cast reads them exactly.
_SECTIONS_DDL = (
    "array<struct<section:struct<stations:array<struct<uicCode:string,"
    "stationCode:string,countryCode:string>>,direction:string>>>"
)

STATION_ROWS = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in S.STATION_COLUMNS]))


def flatten_stations(
    df: DataFrame, record: Column, keep: Sequence[str] = (), id_col: str | None = None
) -> DataFrame:
    """One row per station of every ``publicationSections[].section``.

    ``record`` is a VARIANT holding a validated disruption.  Output columns are
    ``keep``, ``section_pos``, ``station_pos`` and the seven station columns.
    Stations under consequences, timespans and alternative transport are not
    read.  Empty arrays give no rows; repeats are kept.  When the id is
    already a column (``id_col``) it is reused, which lets a later per-key
    step keep the partitioning by id.
    """
    rid = F.col(id_col) if id_col else F.try_variant_get(record, "$.id", "string")
    base = df.select(
        *keep,
        rid.alias("disruption_id"),
        F.try_variant_get(record, "$.start", "string").alias("start_time"),
        F.try_variant_get(record, "$.end", "string").alias("end_time"),
        F.try_variant_get(record, "$.publicationSections", _SECTIONS_DDL).alias("__sections"),
    )
    by_section = base.select(
        *keep,
        "disruption_id",
        "start_time",
        "end_time",
        F.posexplode("__sections").alias("section_pos", "__ps"),
    )
    by_station = by_section.select(
        *keep,
        "section_pos",
        "disruption_id",
        "start_time",
        "end_time",
        F.col("__ps.section.direction").alias("direction"),
        F.posexplode("__ps.section.stations").alias("station_pos", "__st"),
    )
    return by_station.select(
        *keep,
        "section_pos",
        "station_pos",
        F.col("__st.stationCode").alias("station_code"),
        "start_time",
        "end_time",
        "disruption_id",
        F.col("__st.uicCode").alias("station_uic_code"),
        F.col("__st.countryCode").alias("country_code"),
        "direction",
    )


def element_station_rows(element, record_id):
    """Station rows of one disruption element as an array, first row per key kept.

    Built with array functions on the row itself (no shuffle): sections and
    stations are visited in order and a row is dropped when an earlier row of
    the same element has its key.
    """
    sections = F.try_variant_get(element, "$.publicationSections", _SECTIONS_DDL)
    start = F.try_variant_get(element, "$.start", "string")
    end = F.try_variant_get(element, "$.end", "string")
    rows = F.flatten(
        F.transform(
            sections,
            lambda ps: F.transform(
                ps["section"]["stations"],
                lambda st: F.struct(
                    st["stationCode"].alias("station_code"),
                    start.alias("start_time"),
                    end.alias("end_time"),
                    record_id.alias("disruption_id"),
                    st["uicCode"].alias("station_uic_code"),
                    st["countryCode"].alias("country_code"),
                    ps["section"]["direction"].alias("direction"),
                ),
            ),
        )
    )

    def same_key(a, b):
        return (a["station_uic_code"] == b["station_uic_code"]) & (a["direction"] == b["direction"])

    return F.filter(rows, lambda r, i: ~F.exists(F.slice(rows, 1, i), lambda p: same_key(p, r)))


def first_row_per_station_key(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per station key keep the first row in ``order``."""
    return first_per_key(rows, S.STATION_KEY, order)


def violations(df: DataFrame) -> Column:
    """Text of the first constraint a station row breaks, or null."""
    checks = [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in S.STATION_REQUIRED
    ] + [
        F.when(F.char_length(F.col(c)) > S.STATION_TEXT_LIMIT, F.lit(f"too_long:{c}"))
        for c in S.STATION_LIMITED
    ]
    return F.coalesce(*checks)


def enforce_station_constraints(df: DataFrame) -> DataFrame:
    """Fail the job when a row has a null required column or a text over 100 characters."""
    v = violations(df)
    guard = F.when(
        v.isNotNull(),
        F.raise_error(F.concat(F.lit("station row breaks "), v, F.lit(" for disruption "),
                               F.coalesce(F.col("disruption_id"), F.lit("null")))),
    )
    first = S.STATION_COLUMNS[0]
    return df.withColumn(first, F.coalesce(guard.cast("string"), F.col(first)))


def station_projection(df: DataFrame) -> DataFrame:
    return df.select(*S.STATION_COLUMNS)
