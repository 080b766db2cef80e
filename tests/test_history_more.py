"""More poll-history reports against the plain-Python model."""

import datetime as dt
import re

import pytest

from railfeed import schemas as S
from railfeed.plans import catalog as C
from tests import model
from tests.conftest import sample

TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}$")


def instant(text):
    if text is None or not TIME.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None


def minutes(start, end):
    s, e = instant(start), instant(end)
    if s is None or e is None:
        return None
    return int((e - s).total_seconds() / 60)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    folder = sample(request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/feed_responses.parquet").collect()]
    fetched = {r["response_id"]: r["fetched_at"] for r in rows}
    return folder, rows, fetched, sorted(model.decoded_one_message(rows), key=lambda r: (r[0], r[1]))


def _first(dec):
    first = {}
    for rid, pos, k, i, _, e in dec:
        first.setdefault(i, (rid, pos, k, e))
    return {i: v for i, v in first.items() if v[2] == "DisruptionV3"}


def test_lifecycle_and_calamities(spark, feed):
    folder, _, fetched, dec = feed
    ids = {}
    for rid, pos, k, i, _, e in dec:
        ids.setdefault(i, []).append((rid, pos, k, e))
    versions = {}
    for (i, _n) in model.versions(dec):
        versions[i] = versions.get(i, 0) + 1
    expected = {
        i: (min(x[0] for x in v), max(x[0] for x in v), len({x[0] for x in v}), versions[i],
            ",".join(sorted({x[2] for x in v})))
        for i, v in ids.items()
    }
    got = {r.record_id: (r.first_response_id, r.last_response_id, r.polls_seen, r.versions, r.kinds)
           for r in C.disruption_lifecycle(spark, folder).collect()}
    assert got == expected
    cal = {}
    for i, v in ids.items():
        c = [x for x in v if x[2] == "Calamity"]
        if c:
            cal[i] = (c[0][0], c[-1][0], len({x[0] for x in c}), c[0][3]["priority"], c[-1][3]["priority"])
    got = {r.record_id: tuple(r)[1:] for r in C.calamity_timeline(spark, folder).collect()}
    assert got == cal


def test_first_version_details(spark, feed):
    folder, _, _, dec = feed
    first = _first(dec)
    spans = sorted(
        (i, n, t["start"], t.get("end"), t["situation"]["label"], (t.get("cause") or {}).get("label"),
         len(t["advices"]),
         int(model._as_decimal(((t.get("additionalTravelTime") or {}).get("maximumDurationInMinutes"))))
         if (t.get("additionalTravelTime") or {}).get("maximumDurationInMinutes") is not None else None)
        for i, (_, _, _, e) in first.items() for n, t in enumerate(e["timespans"])
    )
    assert sorted(tuple(r) for r in C.flatten_timespans(spark, folder).collect()) == spans
    cons = sorted(
        (i, n, m, st["uicCode"], ps["consequence"]["level"], ps["consequence"]["section"]["direction"])
        for i, (_, _, _, e) in first.items() for n, ps in enumerate(e["publicationSections"])
        if ps.get("consequence") for m, st in enumerate(ps["consequence"]["section"]["stations"])
    )
    assert sorted(tuple(r) for r in C.consequence_stations(spark, folder).collect()) == cons
    alt = sorted(
        (i, n, m, loc["station"]["uicCode"], loc["station"]["name"], a["alternativeTransport"]["label"],
         loc["description"], a["start"])
        for i, (_, _, _, e) in first.items() for n, a in enumerate(e["alternativeTransportTimespans"])
        for m, loc in enumerate(a["alternativeTransport"]["location"])
    )
    assert sorted(tuple(r) for r in C.alternative_transport_stations(spark, folder).collect()) == alt


def test_duration_by_cause(spark, feed):
    folder, _, _, dec = feed
    groups = {}
    for i, (_, _, _, e) in _first(dec).items():
        causes = [t["cause"]["label"] for t in e["timespans"] if t.get("cause") is not None]
        cause = causes[0].strip().lower() if causes else None
        groups.setdefault(cause, []).append(minutes(e["start"], e.get("end")))
    expected = {}
    for c, ms in groups.items():
        have = [m for m in ms if m is not None]
        expected[c] = (len(ms), len(have), (sum(have) / len(have)) if have else None, max(have) if have else None)
    got = {r.cause: (r.n, r.n_with_end, r.avg_minutes, r.max_minutes) for r in C.duration_by_cause(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for c in got:
        assert got[c][:2] == expected[c][:2] and got[c][3] == expected[c][3]
        assert (got[c][2] is None) == (expected[c][2] is None)
        if got[c][2] is not None:
            assert abs(got[c][2] - expected[c][2]) < 1e-9


def test_start_variants_and_active(spark, feed):
    folder, _, fetched, dec = feed
    starts = {}
    for rid, pos, k, i, _, e in dec:
        if k == "DisruptionV3":
            starts.setdefault(i, []).append(e["start"])
    expected = {}
    for i, ss in starts.items():
        if len(set(ss)) > 1:
            inst = {instant(s).timestamp() if instant(s) else "text:" + s for s in ss}
            expected[i] = (len(set(ss)), len(inst), ss[0], ss[-1])
    got = {r.record_id: tuple(r)[1:] for r in C.start_text_variants(spark, folder).collect()}
    assert got == expected

    t = dt.datetime(2026, 3, 15, 12, tzinfo=dt.timezone.utc)
    last = {}
    for rid, pos, k, i, _, e in dec:
        if fetched[rid].replace(tzinfo=dt.timezone.utc) <= t:
            last[i] = (rid, k, e)
    active = {}
    for i, (rid, k, e) in last.items():
        if k != "DisruptionV3":
            continue
        s, en = instant(e["start"]), instant(e.get("end"))
        if s is None or (e.get("end") is not None and en is None):
            continue
        if s <= t and (e.get("end") is None or en > t):
            active[i] = (e["start"], e.get("end"), rid)
    got = {r.record_id: (r.start, r.end, r.response_id) for r in C.active_disruptions_at(spark, folder).collect()}
    assert got == active


def test_station_catalog(spark, feed):
    folder, _, _, dec = feed
    info, coord, recs = {}, {}, {}
    for rid, pos, k, i, _, e in dec:
        if k != "DisruptionV3":
            continue
        for ps in e["publicationSections"]:
            for st in ps["section"]["stations"]:
                u = st["uicCode"]
                info[u] = (st["name"], st.get("stationCode"), st["countryCode"])
                if st.get("coordinate") is not None:
                    c = st["coordinate"]
                    coord[u] = (float(model._as_decimal(c["lat"])), float(model._as_decimal(c["lng"])))
                recs.setdefault(u, set()).add(i)
    expected = {u: (*info[u], *coord.get(u, (None, None)), len(recs[u])) for u in info}
    got = {r.station_uic_code: tuple(r)[1:] for r in C.station_catalog(spark, folder).collect()}
    assert got == expected


def test_insert_and_refresh(spark, feed):
    folder, rows, _, dec = feed
    stored = [r.asDict() for r in spark.read.parquet(f"{folder}/disruptions.parquet").collect()]
    keys = {tuple(r[c] for c in S.STATION_KEY) for r in stored}
    incoming = model.station_table(rows)
    expected = sorted((tuple(r[c] for c in S.STATION_COLUMNS) for r in incoming
                       if tuple(r[c] for c in S.STATION_KEY) not in keys), key=repr)
    got = sorted((tuple(r) for r in C.insert_if_absent(spark, folder).collect()), key=repr)
    assert got == expected

    last = {}
    for rid, pos, k, i, _, e in dec:
        last[i] = (k, e)
    table = {tuple(r[c] for c in S.STATION_KEY): dict(r) for r in stored}
    newest = {}
    for i, (k, e) in last.items():
        if k != "DisruptionV3":
            continue
        for _, _, row in model.station_rows(e):
            newest.setdefault(tuple(row[c] for c in S.STATION_KEY), row)
    for key, row in newest.items():
        if key in table:
            table[key].update({c: row[c] for c in ("station_code", "end_time", "country_code")})
        else:
            table[key] = row
    expected = sorted((tuple(r[c] for c in S.STATION_COLUMNS) for r in table.values()), key=repr)
    got = sorted((tuple(r) for r in C.refresh_station_rows(spark, folder).collect()), key=repr)
    assert got == expected
