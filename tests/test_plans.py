"""Physical plans of the main jobs have the shape the design relies on."""

from railfeed.plans import catalog as C
from railfeed.plans.profile import schema_profile
from railfeed.plans.stations import station_table
from railfeed.sources import tables
from tests.conftest import sample


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_station_table_plan(spark):
    df = station_table(tables.feed_responses(spark, sample("sf0.01")))
    plan = plan_text(df)
    # one shuffle on the record id, group-limited on both sides of it
    assert plan.count("hashpartitioning(record_id") == 1
    assert plan.count("WindowGroupLimit") >= 2
    # the per-key step reuses the id partitioning: no exchange on the station key
    assert "hashpartitioning(station_uic_code" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # the scan reads only the id and the body
    assert "ReadSchema: struct<response_id:bigint,body:string>" in formatted(spark, df)


def test_as_of_filter_reaches_the_scan(spark):
    df = C.active_disruptions_at(spark, sample("sf0.01"))
    text = formatted(spark, df)
    assert "PushedFilters: [IsNotNull(fetched_at), LessThanOrEqual(fetched_at" in text


def test_overlapping_pairs_are_not_held_to_find_repeats(spark):
    from railfeed.plans.stored import overlapping_disruptions

    stored = spark.createDataFrame(
        [(f"d{n}", "8400001", "2026-03-01T08:00:00+0100", None) for n in range(3)],
        "disruption_id string, station_uic_code string, start_time string, end_time string")
    pairs = overlapping_disruptions(stored)
    assert pairs.count() == 3
    # only pairs of disruptions with several periods at the station are compared with each other
    plan = pairs._jdf.queryExecution().optimizedPlan()
    assert [plan.nodeName(), *(plan.children().apply(n).nodeName() for n in range(2))] == ["Union", "Project", "Aggregate"]


def test_field_profile_takes_bodies_one_at_a_time(spark):
    # a batch in pandas would hold all its bodies as Python texts
    text = plan_text(schema_profile(spark.createDataFrame([(1, '[{"id": "a"}]')], "response_id long, body string")))
    assert "MapInArrow" in text and "MapInPandas" not in text
