"""Reports on changes between polls, downtime, detours and fields, against plain Python."""

import datetime as dt

import pytest

from railfeed import schemas as S
from railfeed.operators.graph import detour_hops
from railfeed.plans import catalog as C
from railfeed.plans.stored import station_downtime_daily
from tests import model
from tests.conftest import sample
from tests.test_history_more import instant

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    folder = sample(request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/feed_responses.parquet").collect()]
    return folder, rows, {r["response_id"]: r["fetched_at"] for r in rows}, sorted(
        model.decoded_one_message(rows), key=lambda r: (r[0], r[1]))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_station_table_history(spark, feed):
    folder, _, fetched, dec = feed
    ids = {}
    for rid, _, kind, i, _, e in dec:
        first = {}
        for _, _, row in model.station_rows(e) if kind == S.KIND_DISRUPTION else ():
            first.setdefault(tuple(row[c] for c in S.STATION_KEY), tuple(row[c] for c in S.STATION_COLUMNS))
        ids.setdefault(i, {})[rid] = set(first.values())
    expected = []
    for states in ids.values():
        since = {}
        for rid, rows in sorted(states.items()):
            expected += [(*row, since.pop(row), rid) for row in set(since) - rows]
            for row in rows:
                since.setdefault(row, rid)
        expected += [(*row, rid, None) for row, rid in since.items()]
    expected = [(*r[:7], r[7], fetched[r[7]], r[8] and fetched[r[8]]) for r in expected]
    got = C.station_table_history(spark, folder)
    assert _rows(got) == sorted(expected, key=repr)
    assert any(r[9] for r in expected)


def test_record_changes_by_field(spark, feed):
    folder, _, _, dec = feed
    last, expected = {}, {}
    for _, _, _, i, (kind, content), _ in dec:
        before = last.get(i)
        last[i] = dict(content)
        if before is not None and before != (now := last[i]):
            changed = [f for f in before.keys() | now.keys() if before.get(f) != now.get(f)]
            for f in changed:
                expected[i, f] = expected.get((i, f), 0) + 1
    assert {(r.record_id, r.field): r.changes for r in C.record_changes_by_field(spark, folder).collect()} == expected


def test_announced_end_accuracy(spark, feed):
    folder, rows, fetched, dec = feed
    polls = sorted({r["response_id"] for r in rows if isinstance(model.one_value(r["body"])[1], list)})
    seen = {}
    for rid, _, kind, i, _, e in dec:
        if kind == S.KIND_DISRUPTION:
            seen.setdefault(i, []).append((rid, e.get("end")))
    expected = []
    for i, sightings in seen.items():
        after = [p for p in polls if p > sightings[-1][0]]
        if after:
            over = fetched[after[0]]
            ends = [e for _, e in sightings if e is not None] or [None]
            errors = [t and int((t - over.replace(tzinfo=UTC)).total_seconds() / 60) for t in map(instant, (ends[0], ends[-1]))]
            expected.append((i, over, ends[0], ends[-1], *errors))
    assert _rows(C.announced_end_accuracy(spark, folder)) == sorted(expected, key=repr)


def _walk(value, path):
    yield path, model.json_type(value)
    inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else ()
    for name, v in inner:
        yield from _walk(v, path + name if name == "[]" and isinstance(value, list) else f"{path}.{name}")


def _profile(rows):
    out = {}
    for rid, _, element in model.elements_one_message(rows):
        if isinstance(element, dict):
            for path, kind in {(p[1:], k) for name, v in element.items() for p, k in _walk(v, f".{name}")}:
                n, low, high = out.get((path, kind), (0, rid, rid))
                out[path, kind] = n + 1, min(low, rid), max(high, rid)
    return out


def test_feed_schema_profile(spark, feed, scratch):
    folder, rows, _, _ = feed
    got = C.feed_schema_profile(spark, folder).collect()
    assert {(r.path, r.json_type): tuple(r)[3:] for r in got} == _profile(rows)
    known = {r.path: r.known for r in got}
    assert known["timespans[].advices[]"] and known["buttons.items[].url"] and not all(known.values())


def test_profile_of_odd_bodies(spark, scratch):
    # made-up bodies: repeated and empty names, nested arrays, a body with two values
    bodies = ['[{"a": 1, "a": "x", "": {"": null}}, 5]', '[{"a": [[true, {"b.c": 2}], []]}] ', '[{"z": 1}] 7', '{"a": 1}', "[", "", None]
    rows = [{"response_id": n, "body": b} for n, b in enumerate(bodies)]
    spark.createDataFrame([tuple(r.values()) for r in rows], "response_id long, body string").write.parquet(f"{scratch}/feed_responses.parquet")
    got = C.feed_schema_profile(spark, scratch).collect()
    assert {(r.path, r.json_type): tuple(r)[3:] for r in got} == _profile(rows)


def _downtime(rows):
    seconds = {}
    for station, start, end in rows:
        s, e = instant(start), instant(end) if end is not None else dt.datetime(2026, 3, 31, tzinfo=UTC)
        if s and e and e > s:
            seconds.setdefault(station, []).append((int(s.timestamp()), int(e.timestamp())))
    out = {}
    for station, periods in seconds.items():
        reached = 0
        for s, e in sorted(periods):
            s = max(s, reached)
            reached = max(reached, e)
            while s < e:
                stop = min(e, (s // 86400 + 1) * 86400)
                out[station, s // 86400] = out.get((station, s // 86400), 0) + stop - s
                s = stop
    return sorted((station, dt.date(1970, 1, 1) + dt.timedelta(day), n // 60) for (station, day), n in out.items())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_station_downtime_daily(spark, name):
    stored = spark.read.parquet(f"{sample(name)}/disruptions.parquet").select("station_uic_code", "start_time", "end_time")
    expected = _downtime(map(tuple, stored.collect()))
    assert sorted(map(tuple, C.station_downtime_daily(spark, sample(name)).collect())) == expected


def test_splitting_or_repeating_a_period_changes_nothing(spark):
    def at(hours, minutes=0):
        return (dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours, minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S+0000")

    whole = [("s", at(1), at(60)), ("s", at(2), at(3)), ("t", at(5, 1), at(6)), ("t", at(6), at(5)), ("t", "soon", at(9))]
    parts = whole + [("s", at(1), at(20)), ("s", at(20), at(60)), ("t", at(5, 1), at(5, 30)), ("t", at(5, 30), at(6))]
    schema = "station_uic_code string, start_time string, end_time string"
    days = [_rows(station_downtime_daily(spark.createDataFrame(rows, schema))) for rows in (whole, parts, parts * 2)]
    assert days[0] == days[1] == days[2] == sorted(_downtime(whole), key=repr)


def _hops(edges, blocked):
    near = {}
    for a, b in set(edges) - set(blocked):
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for a, b in blocked:
        level, seen, hops = {a}, {a}, 0
        while level and b not in seen:
            level = {w for v in level for w in near.get(v, ())} - seen
            seen |= level
            hops += 1
        out[a, b] = hops if b in seen else None
    return out


def test_detours_at(spark, feed):
    folder, _, fetched, dec = feed
    t = dt.datetime(2026, 3, 15, 12, tzinfo=UTC)
    edges, last = set(), {}

    def pairs(stations):
        codes = [s["uicCode"] for s in stations]
        return {(min(p), max(p)) for p in zip(codes, codes[1:], strict=False) if p[0] != p[1]}

    for rid, _, kind, i, _, e in dec:
        for ps in e["publicationSections"] if kind == S.KIND_DISRUPTION else ():
            edges |= pairs(ps["section"]["stations"])
        if fetched[rid].replace(tzinfo=UTC) <= t:
            last[i] = (kind, e)
    for level in ("NO_TRAINS", "LESS_TRAINS"):
        blocked = {}
        for i, (kind, e) in last.items():
            if kind != S.KIND_DISRUPTION or not instant(e["start"]) or instant(e["start"]) > t:
                continue
            if e.get("end") is not None and not (instant(e["end"]) and instant(e["end"]) > t):
                continue
            for ps in e["publicationSections"]:
                if (ps.get("consequence") or {}).get("level") == level:
                    for p in pairs(ps["consequence"]["section"]["stations"]) & edges:
                        blocked.setdefault(p, set()).add(i)
        hops = _hops(edges, blocked)
        expected = sorted(((*p, len(ids), hops[p]) for p, ids in blocked.items()), key=repr)
        assert _rows(C.detours_at(spark, folder, level=level)) == expected


def test_detours_of_many_lengths(spark):
    ring = [(f"{k:02}", f"{k + 1:02}") for k in range(9)] + [("00", "09"), ("03", "07"), ("20", "21"), ("21", "22"), ("20", "22")]
    blocked = [("00", "09"), ("03", "04"), ("20", "21")]
    frames = [spark.createDataFrame(x, "a string, b string") for x in (ring, blocked)]
    got = {(r.a, r.b): r.detour_hops for r in detour_hops(*frames).collect()}
    assert got == _hops(ring, blocked) == {("00", "09"): 6, ("03", "04"): 4, ("20", "21"): 2}
    none = detour_hops(frames[0], frames[1].limit(0))
    assert none.count() == 0
