"""Hand-built feed bodies for the decoding and station-table rules.

All records, stations and ids here are made up for the tests.
"""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railfeed.functions.shapes import INT, _scalar_fits_sql
from railfeed.plans import catalog as C


def station(uic, code="AST", name="Aster", country="NL"):
    s = {"uicCode": uic, "name": name, "countryCode": country}
    if code is not None:
        s["stationCode"] = code
    return s


def disruption(i, start="2024-01-05T08:00:00+0100", sections=None, **extra):
    d = {
        "id": i, "title": "Aster-Birk", "type": "DISRUPTION", "isActive": True, "local": False,
        "start": start, "timespans": [], "alternativeTransportTimespans": [],
        "publicationSections": sections if sections is not None else [
            {"sectionType": "NORMAL", "section": {"direction": "BOTH", "stations": [
                station("8400001"), station("8000002", code=None, name="Birk", country="D")]}}],
    }
    d.update(extra)
    return d


def calamity(i, **extra):
    c = {"id": i, "title": "Storm", "type": "CALAMITY", "isActive": True, "priority": "PRIO_1",
         "url": "https://example.org/storm", "buttons": {"position": [], "items": []}}
    c.update(extra)
    return c


def write_feed(folder, bodies):
    os.makedirs(folder, exist_ok=True)
    t0 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    rows = {
        "response_id": list(range(len(bodies))),
        "fetched_at": [t0 + dt.timedelta(minutes=i) for i in range(len(bodies))],
        "received_at": [t0 + dt.timedelta(minutes=i, seconds=1) for i in range(len(bodies))],
        "status_code": [200] * len(bodies),
        "content_type": ["application/json"] * len(bodies),
        "body": bodies,
    }
    pq.write_table(pa.table(rows), os.path.join(folder, "feed_responses.parquet"))
    return folder


def kinds(spark, folder):
    return {(r.response_id, r.pos): r.kind for r in C.decode_union(spark, folder).collect()}


def stations(spark, folder):
    return sorted(tuple(r) for r in C.station_disruptions(spark, folder).select(
        "disruption_id", "station_uic_code", "direction", "end_time", "station_code").collect())


def test_bodies_that_yield_nothing(spark, scratch):
    good = json.dumps([disruption("d1")])
    folder = write_feed(scratch, [
        good[:-1], "", "   ", json.dumps(disruption("d2")), json.dumps({"payload": [disruption("d3")]}),
        "null", "[]", good + " x", good + "]",
    ])
    assert kinds(spark, folder) == {}
    assert {r.response_id for r in C.parse_snapshots(spark, folder).collect()} == {3, 4, 5, 6}


def test_bad_elements_do_not_remove_siblings(spark, scratch):
    folder = write_feed(scratch, [json.dumps([disruption("d1"), 7, None, calamity("c1")])])
    assert kinds(spark, folder) == {(0, 0): "DisruptionV3", (0, 1): None, (0, 2): None, (0, 3): "Calamity"}


@pytest.mark.parametrize(
    "change,fits",
    [
        ({"id": 5}, False),
        ({"isActive": "true"}, False),
        ({"timespans": None}, False),
        ({"impact": None}, True),
        ({"impact": {"value": "3"}}, True),
        ({"impact": {"value": 3.0}}, True),
        ({"impact": {"value": "3.0"}}, True),
        ({"impact": {"value": 1e2}}, True),
        ({"impact": {}}, False),
        ({"impact": {"value": 3.5}}, False),
        ({"impact": {"value": 2147483648}}, False),
        ({"impact": {"value": "three"}}, False),
        ({"impact": 4}, False),
        ({"unknownKey": [1, {"x": 2}]}, True),
        ({"title": ""}, True),
        ({"topic": 12}, False),
        ({"period": None}, True),
        ({"publicationSections": {}}, False),
        ({"title": None}, False),
        ({"isActive": None}, False),
        ({"timespans": [{"start": "s", "situation": {"label": "x"}, "advices": ["a"]}]}, True),
        ({"timespans": [{"start": "s", "situation": {"label": "x"}, "advices": ["a", None]}]}, False),
        ({"timespans": [{"start": None, "situation": {"label": "x"}, "advices": []}]}, False),
        ({"timespans": [{"start": "s", "situation": None, "advices": []}]}, False),
        ({"timespans": [{"start": "s", "situation": {"label": "x"}, "advices": [], "cause": None}]}, True),
        ({"timespans": [{"start": "s", "situation": {"label": "x"}, "advices": [], "cause": {"label": 1}}]}, False),
        ({"summaryAdditionalTravelTime": {"label": "l", "maximumDurationInMinutes": "90"}}, True),
        ({"summaryAdditionalTravelTime": {"label": None}}, False),
    ],
)
def test_field_rules(spark, scratch, change, fits):
    rec = disruption("d1")
    rec.update(change)
    if change.get("timespans", 0) is None:
        del rec["timespans"]
    folder = write_feed(scratch, [json.dumps([rec])])
    assert kinds(spark, folder) == {(0, 0): "DisruptionV3" if fits else None}


def test_nested_rules(spark, scratch):
    no_name = disruption("d1")
    del no_name["publicationSections"][0]["section"]["stations"][1]["name"]
    bad_coord = disruption("d2")
    bad_coord["publicationSections"][0]["section"]["stations"][0]["coordinate"] = {"lat": "52.1", "lng": 4}
    null_coord = disruption("d3")
    null_coord["publicationSections"][0]["section"]["stations"][0]["coordinate"] = {"lat": None, "lng": 4}
    upper = disruption("d4")
    upper["ID"] = upper.pop("id")
    dup = '{"id": 1, "id": "d5", "title": "x", "type": "DISRUPTION", "isActive": true, "local": false,' \
          ' "start": "s", "timespans": [], "alternativeTransportTimespans": [], "publicationSections": []}'
    folder = write_feed(scratch, ["[" + ",".join(json.dumps(r) for r in (no_name, bad_coord, null_coord, upper)) + "," + dup + "]"])
    assert kinds(spark, folder) == {(0, 0): None, (0, 1): "DisruptionV3", (0, 2): None, (0, 3): None, (0, 4): "DisruptionV3"}


def test_shape_decides_not_type(spark, scratch):
    both = disruption("d1", **{k: v for k, v in calamity("d1").items() if k not in ("type",)})
    both["type"] = "CALAMITY"
    folder = write_feed(scratch, [json.dumps([both, calamity("c1", type="DISRUPTION")])])
    assert kinds(spark, folder) == {(0, 0): "DisruptionV3", (0, 1): "Calamity"}


def test_first_version_wins(spark, scratch):
    later = disruption("d1", end="2024-01-06T08:00:00+0100")
    bodies = [
        json.dumps([disruption("d1"), disruption("d1", end="x")]),
        json.dumps([later, {"id": "d2", "broken": True}, disruption("d2", isActive=False)]),
        json.dumps([calamity("d3")]),
        json.dumps([disruption("d3")]),
    ]
    folder = write_feed(scratch, bodies)
    got = stations(spark, folder)
    assert got == [
        ("d1", "8000002", "BOTH", None, None),
        ("d1", "8400001", "BOTH", None, "AST"),
        ("d2", "8000002", "BOTH", None, None),
        ("d2", "8400001", "BOTH", None, "AST"),
    ]


def test_sections_and_keys(spark, scratch):
    two_sections = disruption("d1", sections=[
        {"sectionType": "NORMAL", "section": {"direction": "BOTH", "stations": [station("1", code="A")]}},
        {"sectionType": "NORMAL", "section": {"direction": "BOTH", "stations": [station("1", code="B")]}},
        {"sectionType": "NORMAL", "section": {"direction": "ONE_WAY", "stations": [station("1", code="C")]}},
    ])
    only_consequence = disruption("d2", sections=[
        {"sectionType": "NORMAL", "section": {"direction": "BOTH", "stations": []},
         "consequence": {"level": "X", "section": {"direction": "BOTH", "stations": [station("9")]}}}])
    folder = write_feed(scratch, [json.dumps([two_sections, disruption("d3", sections=[]), only_consequence])])
    assert stations(spark, folder) == [("d1", "1", "BOTH", None, "A"), ("d1", "1", "ONE_WAY", None, "C")]


def test_several_values_in_one_body(spark, scratch):
    body = json.dumps([disruption("d1")]) + "\n " + json.dumps([disruption("d2")])
    folder = write_feed(scratch, [body])
    assert {r[0] for r in stations(spark, folder)} == {"d1", "d2"}
    assert kinds(spark, folder) == {}
    snaps = C.ingest_snapshots(spark, folder).collect()
    assert [(r.value_index, json.loads(r.snapshot)[0]["id"]) for r in snaps] == [(0, "d1"), (1, "d2")]


def test_over_long_text_fails_the_load(spark, scratch):
    folder = write_feed(scratch, [json.dumps([disruption("d1", start="x" * 101)])])
    with pytest.raises(Exception, match="too_long:start_time"):
        C.station_disruptions(spark, folder).collect()


def test_quoted_id_is_escaped(spark, scratch):
    rid = 'd"1\\ ü'
    folder = write_feed(scratch, [json.dumps([disruption(rid)])])
    row = C.decode_feed(spark, folder).collect()[0]
    assert row.msg_key == json.dumps(rid, ensure_ascii=False)
    value = json.loads(row.msg_value)
    assert list(value) == ["DisruptionV3"] and value["DisruptionV3"]["id"] == rid
    assert value["DisruptionV3"]["topic"] is None and "unknownKey" not in value["DisruptionV3"]


def test_whole_numbers_are_judged_on_every_digit(spark):
    """Numbers as they may stand in a body, made up for the test."""
    whole = ["3", "-3", "3.0", "3.000000000000", "3e2", "1.5e1", "30e-1", "0", "0.0", "0e-5", '"3"', '"3.50e1"', '"-0"', '"120e-1"',
             "2147483647", '"-2147483648"', '"3.00000000000000000000000000000000000000000000"']
    other = ["3.00000000001", "3e-1", "1.55e1", "35e-1", '"3.00000000001"', '"3\\n"', '"3."', "2147483648", '"1e400"', "true", '""',
             '"2147483647.4"', '"3.00000000000000000000000000000000000000000001"']
    rows = spark.createDataFrame([(t, t in whole) for t in whole + other], "t string, whole boolean")
    fits = _scalar_fits_sql("parse_json(t)", INT)
    assert [r["t"] for r in rows.where(f"({fits}) != whole").collect()] == []
