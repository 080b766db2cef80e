"""Dry runs, audits, salvage and table upgrades against plain Python."""

import json

import pytest

from railfeed import schemas as S
from railfeed.plans import catalog as C
from railfeed.sources.topics import read_topic
from tests import model
from tests.conftest import sample

KEY = [S.STATION_COLUMNS.index(c) for c in S.STATION_KEY]


def _elements(rows):
    """(poll, element) of every array value of every body, in order."""
    for r in sorted(rows, key=lambda r: r["response_id"]):
        for _, value in model.values(r["body"] or "") or []:
            for e in value if isinstance(value, list) else ():
                yield r["response_id"], e


def _stated(record):
    first = {}
    for _, _, row in model.station_rows(record):
        row = tuple(row[c] for c in S.STATION_COLUMNS)
        first.setdefault(tuple(row[k] for k in KEY), row)
    return list(first.values())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    folder = sample(request.param)
    read = [[r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in ("feed_responses", "disruptions")]
    return folder, read[0], [tuple(r[c] for c in S.STATION_COLUMNS) for r in read[1]]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_dry_run(spark, feed):
    folder, rows, stored = feed
    keys = {tuple(r[k] for k in KEY) for r in stored}
    candidates = [tuple(r[c] for c in S.STATION_COLUMNS) for r in model.station_table(rows)]
    expected = [(*r, "skip" if tuple(r[k] for k in KEY) in keys else "insert") for r in candidates]
    assert _sorted(C.sink_jdbc_dry_run(spark, folder).collect()) == _sorted(expected)


def test_audit(spark, feed):
    folder, rows, stored = feed
    states, last = {}, {}
    for poll, e in _elements(rows):
        kind = model.kind(e)
        if kind:
            last[e["id"]] = _stated(e) if kind == S.KIND_DISRUPTION else []
            for row in last[e["id"]]:
                states.setdefault(row, poll)
    expected = []
    for row in stored:
        i = row[S.STATION_COLUMNS.index("disruption_id")]
        status = ("unknown" if i not in last else "current" if row in last[i] else "outdated" if row in states else "never_stated")
        expected.append((*row, status, states.get(row)))
    assert _sorted(C.audit_station_table(spark, folder).collect()) == _sorted(expected)
    assert len({r[7] for r in expected}) > 1


def _usable(e):
    def text(v, limit=10**9):
        return isinstance(v, str) and len(v) <= limit

    def optional(v):
        return v is None or text(v, 100)

    if not (isinstance(e, dict) and text(e.get("id")) and text(e.get("start"), 100) and optional(e.get("end"))):
        return False
    parts = e.get("publicationSections")
    return isinstance(parts, list) and all(
        isinstance(p, dict) and isinstance(sec := p.get("section"), dict) and text(sec.get("direction"))
        and isinstance(sec.get("stations"), list) and all(
            isinstance(st, dict) and text(st.get("uicCode")) and text(st.get("countryCode")) and optional(st.get("stationCode"))
            for st in sec["stations"]) for p in parts)


def _salvaged(rows):
    elements = list(_elements(rows))
    decoded = {e["id"] for _, e in elements if model.kind(e)}
    first = {}
    for _, e in elements:
        if not model.kind(e) and _usable(e) and e["id"] not in decoded:
            first.setdefault(e["id"], _stated(e))
    return [row for found in first.values() for row in found]


def test_salvage(spark, feed):
    folder, rows, _ = feed
    assert _sorted(C.salvage_rejects(spark, folder).collect()) == _sorted(_salvaged(rows))


def test_salvage_of_made_up_rejects(spark, scratch):
    # made-up elements without most of what the record shape asks for
    def reject(i, **other):
        station = {"uicCode": "1", "countryCode": "NL", "stationCode": other.pop("code", "A"), "name": 5}
        return {"id": i, "start": "s", "publicationSections": [{"section": {"direction": "BOTH", "stations": [station, station]}}], **other}

    calamity = {"id": "c", "title": "t", "priority": "1", "buttons": {"position": [], "items": []}, "url": "u", "type": "x", "isActive": True}
    bodies = [[reject("a", end=5), reject("a", end=None), reject("a", end="later")], [reject("b", code="x" * 101), reject("b", code=None)],
              [reject("c"), calamity], [reject("d", start="x" * 101), reject("e", publicationSections=[None]), reject("f", publicationSections=[])],
              [reject(5), 7, None, "x", reject("g", timespans="none")]]
    rows = [{"response_id": n, "body": json.dumps(b)} for n, b in enumerate(bodies)]
    spark.createDataFrame([tuple(r.values()) for r in rows], "response_id long, body string").write.parquet(f"{scratch}/feed_responses.parquet")
    got = C.salvage_rejects(spark, scratch).collect()
    assert _sorted(got) == _sorted(_salvaged(rows))
    assert {(r.disruption_id, r.end_time) for r in got} == {("a", None), ("b", None), ("g", None)}


def test_upgrade_from_the_old_rows(spark):
    folder = sample("odd")
    old = {tuple(r) for r in spark.read.parquet(f"{folder}/legacy_disruptions.parquet").collect()}
    expected = [(c, s, e, f"{s}/{e}", c, "UNKNOWN", "UNKNOWN") for c, s, e in old]
    assert _sorted(C.upgrade_station_table(spark, folder).collect()) == _sorted(expected)
    with pytest.raises(Exception, match="without backfill"):
        C.upgrade_station_table(spark, folder, backfill=None)


def test_all_writers_append_at_once(spark, scratch):
    folder = sample("odd")
    messages = {(r.topic_partition, r.topic_offset): (r.msg_key, r.msg_value)
                for r in spark.read.parquet(f"{folder}/record_messages.parquet").collect()}
    for _ in range(2):  # the second time, every batch is a repeated one
        got = C.sink_topic(spark, folder, job=scratch).orderBy("new_offset").collect()
        assert [r.new_offset for r in got] == list(range(len(messages)))
        assert {(r.source_partition, r.source_offset): (r.msg_key, r.msg_value) for r in got} == messages
        for partition in {r.source_partition for r in got}:
            offsets = [r.source_offset for r in got if r.source_partition == partition]
            assert offsets == sorted(offsets)
    assert read_topic(spark, scratch).count() == len(messages)
