"""Services joined by topics: each stops and resumes by itself, and nothing is lost or written twice."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railfeed.plans import catalog as C
from railfeed.sources.appendlog import read_log
from railfeed.streaming import services as SV
from tests import model
from tests.conftest import sample


def _expected(rows, stored):
    """First decoded record per id in arrival order, and how many new station keys it has."""
    key = lambda r: (r["station_uic_code"], r["disruption_id"], r["start_time"], r["direction"])
    keys, found = {key(r) for r in stored}, {}
    for row in sorted(rows, key=lambda r: (r["received_at"], r["response_id"])):
        for n, (_, value) in enumerate(model.values(row["body"] or "") or []):
            for pos, element in enumerate(value if isinstance(value, list) else []):
                kind = model.kind(element)
                if kind and element["id"] not in found:
                    new = {key(r) for *_, r in model.station_rows(element)} - keys if kind == "DisruptionV3" else set()
                    keys |= new
                    found[element["id"]] = (kind, row["response_id"], n, pos, len(new))
    return found


def _result(spark, home):
    rows = SV.loaded_records(spark, home).collect()
    assert len({r.record_id for r in rows}) == len(rows)
    return {r.record_id: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_services_equal_the_plain_rules(spark, scratch, name):
    folder = sample(name)
    C.run_services(spark, folder, job=scratch)
    rows = pq.read_table(f"{folder}/feed_responses.parquet").to_pylist()
    stored = pq.read_table(f"{folder}/disruptions.parquet").to_pylist()
    expected = _expected(rows, stored)
    assert _result(spark, scratch) == expected
    table = read_log(spark, f"{scratch}/stations").count()
    assert table == len(stored) + sum(v[-1] for v in expected.values())
    bad = sum(model.values(r["body"]) is None for r in rows if r["body"] is not None)
    assert read_log(spark, f"{scratch}/quarantine").where("body is not null").count() == bad


def test_services_resume_by_themselves(spark, scratch, monkeypatch):
    feed, home = f"{scratch}/feed", f"{scratch}/home"
    os.makedirs(feed)
    table = pq.read_table(f"{sample('sf0.001')}/feed_responses.parquet").sort_by([("received_at", "ascending"), ("response_id", "ascending")])
    stored = pq.read_table(f"{sample('sf0.001')}/disruptions.parquet")
    pq.write_table(stored, f"{feed}/disruptions.parquet")
    third = table.num_rows // 3 + 1
    run = lambda *names: [SV.run_service(spark, n, feed, home, max_files=1) for n in names]

    run("decode")  # nothing was scraped yet
    pq.write_table(table.slice(0, third), f"{feed}/feed_responses-0.parquet")
    run("scrape", "decode")
    pq.write_table(table.slice(third, third), f"{feed}/feed_responses-1.parquet")
    run("scrape", "scrape", "decode", "deduplicate")
    pq.write_table(table.slice(2 * third), f"{feed}/feed_responses-2.parquet")

    # made-up failure: the loader stops after it stored a batch and before that counts as done
    def stopping(*args):
        SV._load(*args)
        raise RuntimeError("stopped")

    monkeypatch.setitem(SV.SERVICES, "load", ("deduplicated", stopping))
    with pytest.raises(Exception, match="stopped"):
        run("load")
    monkeypatch.undo()
    run("load", "scrape", "decode", "deduplicate", "load", "load")
    assert _result(spark, home) == _expected(table.to_pylist(), stored.to_pylist())
    offsets = [r.topic_offset for r in read_log(spark, f"{home}/decoded", offset="topic_offset").collect()]
    assert sorted(offsets) == list(range(len(offsets)))


def test_an_over_long_text_fails_the_load(spark, scratch):
    folder = sample("sf0.001")
    table = pq.read_table(f"{folder}/feed_responses.parquet")
    bodies = [r["body"] for r in table.to_pylist() if isinstance(model.one_value(r["body"])[1], list)]
    record = next(plain for b in bodies for plain, e in zip(json.loads(b), model.loads(b), strict=True)
                  if model.kind(e) == "DisruptionV3" and [*model.station_rows(e)])
    record["start"] = "x" * 101  # made-up text
    row = {**table.slice(0, 1).to_pylist()[0], "body": json.dumps([record])}
    os.makedirs(f"{scratch}/feed")
    pq.write_table(pa.Table.from_pylist([row], table.schema), f"{scratch}/feed/feed_responses.parquet")
    pq.write_table(pq.read_table(f"{folder}/disruptions.parquet"), f"{scratch}/feed/disruptions.parquet")
    with pytest.raises(Exception, match="too_long:start_time"):
        C.run_services(spark, f"{scratch}/feed", job=f"{scratch}/home")
