import pytest

from railfeed.plans import catalog as C
from tests import model
from tests.conftest import sample


def _rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/feed_responses.parquet").collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    folder = sample(request.param)
    return folder, model.decoded_one_message(_rows(spark, folder))


def test_first_seen_and_latest(spark, feed):
    folder, dec = feed
    first, last = {}, {}
    for rid, pos, k, i, _, e in sorted(dec, key=lambda r: (r[0], r[1])):
        first.setdefault(i, (k, rid, pos))
        last[i] = (k, rid, pos, e.get("start") if k == "DisruptionV3" else None,
                   e.get("end") if k == "DisruptionV3" else None, e["isActive"])
    got = {r.record_id: (r.kind, r.response_id, r.pos) for r in C.first_seen(spark, folder).collect()}
    assert got == first
    got = {r.record_id: (r.kind, r.response_id, r.pos, r.start, r.end, r.is_active)
           for r in C.latest_version(spark, folder).collect()}
    assert got == last


def test_versions_follow_content_runs(spark, feed):
    folder, dec = feed
    expected = model.versions(dec)
    got = {(r.record_id, r.version_no): (r.kind, r.first_response_id, r.last_response_id, r.sightings)
           for r in C.disruption_versions(spark, folder).collect()}
    assert got == expected


def test_hidden_by_calamity(spark, feed):
    folder, dec = feed
    by_id = {}
    for rid, pos, k, i, _, e in sorted(dec, key=lambda r: (r[0], r[1])):
        by_id.setdefault(i, []).append((rid, k, e))
    expected = {}
    for i, seq in by_id.items():
        ds = [x for x in seq if x[1] == "DisruptionV3"]
        if seq[0][1] == "Calamity" and ds:
            n = sum(len(ps["section"]["stations"]) for ps in ds[0][2]["publicationSections"])
            expected[i] = (seq[0][0], ds[0][0], n)
    got = {r.record_id: (r.calamity_response_id, r.first_disruption_response_id, r.hidden_station_rows)
           for r in C.hidden_by_calamity(spark, folder).collect()}
    assert got == expected


def test_snapshot_diff_and_sessions(spark, feed):
    folder, dec = feed
    rows = _rows(spark, folder)
    arrays = sorted(r["response_id"] for r in rows
                    if model.one_value(r["body"])[0] and isinstance(model.one_value(r["body"])[1], list))
    content = {}
    for rid, pos, k, i, c, _ in sorted(dec, key=lambda r: (r[0], r[1])):
        content.setdefault(rid, {}).setdefault(i, c)
    expected = set()
    prev = None
    for b in arrays:
        cur = content.get(b, {})
        old = content.get(prev, {}) if prev is not None else {}
        for i in cur:
            if i not in old:
                expected.add((b, prev, i, "added"))
            elif old[i] != cur[i]:
                expected.add((b, prev, i, "changed"))
        if prev is not None:
            for i in old:
                if i not in cur:
                    expected.add((b, prev, i, "removed"))
        prev = b
    got = {tuple(r) for r in C.snapshot_diff(spark, folder).collect()}
    assert got == expected

    idx = {b: n for n, b in enumerate(arrays)}
    sessions = {}
    for i in {x[3] for x in dec}:
        present = sorted(idx[b] for b in arrays if i in content.get(b, {}))
        runs = []
        for p in present:
            if runs and runs[-1][1] == p - 1:
                runs[-1][1] = p
            else:
                runs.append([p, p])
        for no, (a, z) in enumerate(runs, 1):
            sessions[(i, no)] = (arrays[a], arrays[z], z - a + 1)
    got = {(r.record_id, r.session_no): (r.first_response_id, r.last_response_id, r.polls)
           for r in C.visibility_sessions(spark, folder).collect()}
    assert got == sessions


def test_records_per_poll(spark, feed):
    folder, dec = feed
    rows = _rows(spark, folder)
    expected = {}
    for r in rows:
        ok, v = model.one_value(r["body"])
        if not (ok and isinstance(v, list)):
            continue
        kinds = [model.kind(e) for e in v]
        ids = [e["id"] for e, k in zip(v, kinds) if k]
        expected[r["response_id"]] = (
            len(v), kinds.count("DisruptionV3"), kinds.count("Calamity"), kinds.count(None),
            len(set(ids)), len(ids) - len(set(ids)),
        )
    got = {r.response_id: (r.elements, r.disruptions, r.calamities, r.rejected, r.distinct_ids, r.repeated_ids)
           for r in C.records_per_poll(spark, folder).collect()}
    assert got == expected
