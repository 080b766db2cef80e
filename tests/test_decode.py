from collections import Counter

import pytest

from railfeed import schemas as S
from railfeed.plans import catalog as C
from tests import model
from tests.conftest import sample

SAMPLES = ["sf0.01", "odd"]


def _rows(spark, folder, table="feed_responses"):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


@pytest.mark.parametrize("name", SAMPLES)
def test_decode_union_matches_model(spark, name):
    folder = sample(name)
    expected = {
        (rid, pos): model.kind(e) for rid, pos, e in model.elements_one_message(_rows(spark, folder))
    }
    got = {(r.response_id, r.pos): r.kind for r in C.decode_union(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("name", SAMPLES)
def test_parse_and_explode_match_model(spark, name):
    folder = sample(name)
    rows = _rows(spark, folder)
    exp = {}
    for r in rows:
        ok, v = model.one_value(r["body"])
        if ok:
            exp[r["response_id"]] = (
                model.json_type(v),
                len(v) if isinstance(v, list) else None,
            )
    got = {r.response_id: (r.doc_type, r.n_elements) for r in C.parse_snapshots(spark, folder).collect()}
    assert got == exp
    exp_el = {
        (rid, pos): (
            model.json_type(e),
            e.get("id") if isinstance(e, dict) and isinstance(e.get("id"), str) else None,
        )
        for rid, pos, e in model.elements_one_message(rows)
    }
    got_el = {
        (r.response_id, r.pos): (r.element_type, r.element_id)
        for r in C.explode_snapshots(spark, folder).collect()
    }
    assert got_el == exp_el


@pytest.mark.parametrize("name", SAMPLES)
def test_station_table_matches_model(spark, name):
    folder = sample(name)
    expected = Counter(
        tuple(r[c] for c in S.STATION_COLUMNS) for r in model.station_table(_rows(spark, folder))
    )
    got = Counter(tuple(r) for r in C.station_disruptions(spark, folder).collect())
    assert got == expected
    keys = Counter(tuple(r[c] for c in S.STATION_KEY) for r in C.station_disruptions(spark, folder).collect())
    assert max(keys.values()) == 1


@pytest.mark.parametrize("name", SAMPLES)
def test_rejects_and_kept_cover_everything(spark, name):
    folder = sample(name)
    rows = _rows(spark, folder)
    kept = C.keep_decoded(spark, folder).collect()
    rej = C.decode_rejects(spark, folder).collect()
    n_elements = len(model.elements_one_message(rows))
    bad_bodies = sum(
        1 for r in rows if not (model.one_value(r["body"])[0] and isinstance(model.one_value(r["body"])[1], list))
    )
    assert len(kept) + sum(1 for r in rej if r.level == "element") == n_elements
    assert sum(1 for r in rej if r.level == "body") == bad_bodies
