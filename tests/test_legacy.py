"""Legacy feed: validation, Dutch-to-English renames, type codes, codec round trip."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railfeed import schemas as S
from railfeed.plans import catalog as C
from railfeed.sources.appendlog import read_log
from tests import model
from tests.conftest import sample


def _payload_elements(rows):
    out = []
    for r in rows:
        ok, v = model.one_value(r["body"])
        if ok and isinstance(v, dict) and isinstance(v.get("payload"), list):
            out.extend((r["response_id"], i, e) for i, e in enumerate(v["payload"]))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_translate_matches_model(spark, name):
    folder = sample(name)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/legacy_responses.parquet").collect()]
    expected = {}
    for rid, pos, e in _payload_elements(rows):
        if model.fits(e, S.DISRUPTION_WRAPPER_V2):
            v = e["verstoring"]
            expected[(rid, pos)] = (
                e["id"], e["type"], e["titel"], S.V2_TYPE_CODES[v["type"]], v["landelijk"],
                float(model._as_decimal(v["prioriteit"])), v["oorzaak"], len(v["trajecten"]),
            )
    got = {(r.response_id, r.pos): tuple(r)[2:] for r in C.v2_translate(spark, folder).collect()}
    assert got == expected
    flat = sorted(tuple(r) for r in C.v2_flatten_stations(spark, folder).collect())
    exp_flat = sorted(
        (rid, pos, ti, si, st, t["begintijd"], t["eindtijd"])
        for rid, pos, e in _payload_elements(rows) if model.fits(e, S.DISRUPTION_WRAPPER_V2)
        for ti, t in enumerate(e["verstoring"]["trajecten"]) for si, st in enumerate(t["stations"])
    )
    assert flat == exp_flat
    distinct = {tuple(r) for r in C.legacy_station_rows(spark, folder).collect()}
    assert distinct == {x[4:] for x in exp_flat}


def test_encoded_records_read_back(spark):
    folder = sample("sf0.01")
    enc = {(r.response_id, r.pos): r for r in C.v2_encode_records(spark, folder).collect()}
    tr = {(r.response_id, r.pos): r for r in C.v2_translate(spark, folder).collect()}
    back = {(r.response_id, r.pos): r for r in C.v2_read_records(spark, folder).collect()}
    assert set(enc) == set(tr) == set(back)
    for k, r in enc.items():
        v = json.loads(r.msg_value)
        assert json.loads(r.msg_key) == tr[k].record_id
        assert v["title"] == tr[k].title and "titel" not in v
        assert v["disruption"]["type"] == {tr[k].disruption_type: {}}
        assert "trajectories" in v["disruption"] and "trajecten" not in v["disruption"]
        assert "laneRestriction" in v["disruption"]  # optional fields are written, as null when absent
        b = back[k]
        assert (b.record_id, b.disruption_type, b.priority, b.n_trajectories) == (
            tr[k].record_id, tr[k].disruption_type, tr[k].priority, tr[k].n_trajectories)
    names = {(r.response_id, r.pos): (r.written_name, r.read_name) for r in C.v2_type_names(spark, folder).collect()}
    assert all(w == r == tr[k].disruption_type for k, (w, r) in names.items())


def test_unknown_type_code_fails(spark, scratch):
    # made-up legacy record with a type code outside the six known ones
    rec = {"id": "w1", "type": "werkzaamheid", "titel": "A-B",
           "verstoring": {"id": "w1", "type": "ONBEKEND", "header": "A-B", "oorzaak": "x",
                          "landelijk": False, "prioriteit": 20, "geldigheidsLijst": [],
                          "trajecten": [{"stations": ["a", "b"], "begintijd": "t0", "eindtijd": "t1"}]}}
    rows = {"response_id": [0], "fetched_at": [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)],
            "body": [json.dumps({"links": {}, "payload": [rec], "meta": {}})]}
    pq.write_table(pa.table(rows), os.path.join(scratch, "legacy_responses.parquet"))
    with pytest.raises(Exception, match="unknown disruption type code"):
        C.v2_map_type(spark, scratch).collect()
    rec["verstoring"]["type"] = "STORING"
    rows["body"] = [json.dumps({"links": {}, "payload": [rec], "meta": {}})]
    pq.write_table(pa.table(rows), os.path.join(scratch, "legacy_responses.parquet"))
    assert [tuple(r)[2:] for r in C.v2_map_type(spark, scratch).collect()] == [("STORING", "FAULT")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backfill_into_the_current_layout(spark, scratch, name):
    folder = sample(name)
    by_uic = {r.station_uic_code: (r.station_code, r.station_uic_code, r.country_code) for r in C.station_catalog(spark, folder).collect()}
    by_code = {}
    for uic, station in sorted(by_uic.items()):
        if station[0] is not None:
            by_code.setdefault(station[0].lower(), station)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/legacy_responses.parquet").collect()]
    seen, expected, unknown = set(), {}, set()
    for _, _, e in sorted(_payload_elements(rows), key=lambda r: r[:2]):
        if not model.fits(e, S.DISRUPTION_WRAPPER_V2) or e["id"] in seen:
            continue
        seen.add(e["id"])
        for t in e["verstoring"]["trajecten"]:
            for text in t["stations"]:
                station = by_uic.get(text) or by_code.get(text.lower())
                if station is None:
                    unknown.add((e["id"], text))
                    continue
                direction = t.get("richting") if t.get("richting") is not None else "UNKNOWN"
                row = (station[0], t["begintijd"], t["eindtijd"], e["id"], *station[1:], direction)
                expected.setdefault((row[4], row[3], row[1], direction), row)
    for run in range(2):
        got = C.backfill_legacy_history(spark, folder, job=scratch).collect()
        assert sorted(map(tuple, got), key=repr) == (sorted(expected.values(), key=repr) if run == 0 else [])
    assert {tuple(r) for r in read_log(spark, f"{scratch}/unknown_stations").collect()} == unknown
    assert {tuple(r) for r in read_log(spark, f"{scratch}/stations").collect()} == set(expected.values())
