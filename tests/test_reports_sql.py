"""Relational reports compared with their reference SQL run in DuckDB."""

import math

import duckdb
import pytest

from railfeed.plans import catalog as C
from railfeed.plans import feedstats, stored, topics
from tests.conftest import sample

CASES = [
    ("station_disruption_counts", stored.STATION_DISRUPTION_COUNTS_SQL),
    ("station_daily_counts", stored.STATION_DAILY_COUNTS_SQL),
    ("top_stations", stored.TOP_STATIONS_SQL),
    ("disruption_durations", stored.DISRUPTION_DURATIONS_SQL),
    ("station_downtime_daily", stored.STATION_DOWNTIME_DAILY_SQL),
    ("station_pairs_codisrupted", stored.STATION_PAIRS_CODISRUPTED_SQL),
    ("overlapping_disruptions", stored.OVERLAPPING_DISRUPTIONS_SQL),
    ("check_constraints", stored.CHECK_CONSTRAINTS_SQL),
    ("topic_replay_audit", topics.TOPIC_REPLAY_AUDIT_SQL),
    ("topic_partition_summary", topics.TOPIC_PARTITION_SUMMARY_SQL),
    ("late_polls", feedstats.LATE_POLLS_SQL),
]

TABLES = ("disruptions", "record_messages", "feed_responses", "legacy_disruptions")


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr), rel.columns


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, query, sql):
    folder = sample(name)
    expected, cols = duck(folder, sql)
    df = getattr(C, query)(spark, folder)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
