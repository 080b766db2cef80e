"""Ordered scans over range partitions, checked against plain Python."""

import random

import pytest

from railfeed.operators.ordered import with_global_index, with_max_before, with_runs


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_runs_across_partitions(spark, seed):
    rng = random.Random(seed)
    rows = []
    for key, n in (("hot", 400), ("a", 3), ("b", 1), ("zz", 50)):
        value = "v0"
        for i in range(n):
            if rng.random() < 0.2:
                value = rng.choice(["v0", "v1", "v2", None])
            rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k string, i long, v string").repartition(7)
    got = {(r.k, r.i): r.run for r in with_runs(df, ["k", "i"], "k", "v", "run").collect()}
    expected, last = {}, {}
    for k, i, v in sorted(rows, key=lambda r: (r[0], r[1])):
        n, pv = last.get(k, (0, object()))
        if pv != v:
            n += 1
        last[k] = (n, v)
        expected[(k, i)] = n
    assert got == expected


def test_global_index_and_running_max(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 10_000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, t long").repartition(5)
    idx = {r.t_id: r.seq for r in with_global_index(df.withColumnRenamed("id", "t_id"), ["t", "t_id"]).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert idx == {r[0]: n for n, r in enumerate(order)}
    got = {r.id: r.m for r in with_max_before(df, ["t", "id"], "id", "m").collect()}
    best, expected = None, {}
    for i, _ in order:
        expected[i] = best
        best = i if best is None else max(best, i)
    assert got == expected


def test_late_polls_against_brute_force(spark):
    import datetime as dt

    from railfeed.plans.feedstats import late_polls

    # made-up polls: most arrive within seconds, some hours late
    rng = random.Random(1)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(1500):
        f = t0 + dt.timedelta(minutes=i)
        d = rng.choice([1, 2, 3]) if rng.random() > 0.05 else rng.randint(60, 60 * 30)
        rows.append((i, f, f + dt.timedelta(seconds=d)))
    df = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, received_at timestamp")
    got = {r.response_id: (r.overtaken_by, r.delay_seconds) for r in late_polls(df).collect()}
    expected = {}
    for i, f, r in rows:
        c = sum(1 for j, _, r2 in rows if j > i and r2 < r)
        if c:
            expected[i] = (c, int((r - f).total_seconds()))
    assert got == expected


def test_overlaps_against_brute_force(spark):
    from railfeed.plans.stored import overlapping_disruptions

    # made-up periods at two stations, including open ends, reversed periods and unreadable text
    rng = random.Random(9)
    rows = []
    for n in range(300):
        st = rng.choice(["8400001", "8400002"])
        day = rng.randint(1, 20)
        s = f"2026-03-{day:02d}T{rng.randint(0, 23):02d}:00:00+0100"
        kind = rng.random()
        if kind < 0.1:
            e = None
        elif kind < 0.15:
            e = f"2026-03-{day:02d}T00:00:00+0000"
        elif kind < 0.17:
            e = "soon"
        else:
            e = f"2026-03-{min(day + rng.randint(0, 3), 28):02d}T{rng.randint(0, 23):02d}:30:00+0100"
        rows.append((None, s, e, f"d{n % 120}", st, "NL", "BOTH"))
    df = spark.createDataFrame(rows, "station_code string, start_time string, end_time string, "
                               "disruption_id string, station_uic_code string, country_code string, direction string")
    import datetime as dt

    def t(x):
        try:
            return dt.datetime.strptime(x, "%Y-%m-%dT%H:%M:%S%z").timestamp()
        except (TypeError, ValueError):
            return None

    periods = [(r[4], r[3], t(r[1]), r[2], t(r[2]) if r[2] else None) for r in rows]
    periods = [p for p in periods if p[2] is not None and (p[3] is None or p[4] is not None)]
    expected = set()
    for a in periods:
        for b in periods:
            if a[0] == b[0] and a[1] < b[1] and (b[4] is None or a[2] < b[4]) and (a[4] is None or b[2] < a[4]):
                expected.add((a[0], a[1], b[1]))
    got = {tuple(r) for r in overlapping_disruptions(df).collect()}
    assert got == expected
