"""Station network against plain-Python graph code, approximate reports, models."""

import statistics
from collections import deque

import pytest
from pyspark.sql import functions as F

from railfeed.functions.times import minutes_between
from railfeed.operators import learn
from railfeed.plans import catalog as C
from railfeed.plans import history as H
from railfeed.plans import stored
from railfeed.sources import tables
from tests import model
from tests.conftest import sample


@pytest.fixture(scope="module")
def graph(spark):
    folder = sample("sf0.01")
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/feed_responses.parquet").collect()]
    nodes, adj = set(), {}
    for _, _, k, _, _, e in model.decoded_one_message(rows):
        if k != "DisruptionV3":
            continue
        for ps in e["publicationSections"]:
            codes = [s["uicCode"] for s in ps["section"]["stations"]]
            nodes.update(codes)
            for a, b in zip(codes, codes[1:]):
                if a != b:
                    adj.setdefault(a, set()).add(b)
                    adj.setdefault(b, set()).add(a)
    return folder, nodes, adj


def test_components(spark, graph):
    folder, nodes, adj = graph
    comp = {}
    for v in sorted(nodes):
        if v in comp:
            continue
        seen, q = {v}, deque([v])
        while q:
            u = q.popleft()
            for w in adj.get(u, ()):
                if w not in seen:
                    seen.add(w)
                    q.append(w)
        for u in seen:
            comp[u] = (min(seen), len(seen))
    got = {r.station_uic_code: (r.component_id, r.component_size) for r in C.station_components(spark, folder).collect()}
    assert got == comp


def test_hops(spark, graph):
    folder, nodes, adj = graph
    src = min(nodes)
    dist, q = {src: 0}, deque([src])
    while q:
        u = q.popleft()
        for w in adj.get(u, ()):
            if w not in dist:
                dist[w] = dist[u] + 1
                q.append(w)
    got = {r.station_uic_code: r.hops for r in C.hops_from_station(spark, folder).collect()}
    assert got == dist


def test_rank(spark, graph):
    folder, nodes, adj = graph
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(2000):
        dangling = sum(rank[v] for v in nodes if not adj.get(v))
        new = {v: 0.15 / n + 0.85 * (sum(rank[u] / len(adj[u]) for u in adj.get(v, ())) + dangling / n) for v in nodes}
        done = max(abs(new[v] - rank[v]) / new[v] for v in nodes) < 1e-13
        rank = new
        if done:
            break
    got = {r.station_uic_code: r.rank for r in C.station_rank(spark, folder).collect()}
    assert set(got) == nodes
    assert max(abs(got[v] - rank[v]) / rank[v] for v in nodes) < 1e-4


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approximate_reports(spark, name):
    folder = sample(name)
    d = spark.read.parquet(f"{folder}/disruptions.parquet")
    exact = {r.start_date: r.n for r in d.groupBy(F.substring("start_time", 1, 10).alias("start_date"))
             .agg(F.count_distinct("station_uic_code").alias("n")).collect()}
    est = {r.start_date: r.est_stations for r in C.approx_distinct_stations_daily(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    durations = sorted(r.duration_minutes for r in stored.disruption_durations(d).collect()
                       if r.duration_minutes is not None)
    n = len(durations)
    for r in C.approx_duration_quantiles(spark, folder).collect():
        lo = max(1, int((r.q - 0.01) * n // 1))
        hi = min(n, -int(-((r.q + 0.01) * n) // 1))
        assert r.duration_minutes in durations[lo - 1:hi]

    total = d.count()
    counts = {r.station_uic_code: r.c for r in d.groupBy("station_uic_code").agg(F.count("*").alias("c")).collect()}
    top = {r.station_uic_code: r.est_rows for r in C.approx_top_stations(spark, folder).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(top)
    assert all(counts[s] >= 0.009 * total and abs(v - counts[s]) <= 0.001 * total for s, v in top.items())


def test_models_beat_their_baselines(spark):
    folder = sample("sf0.1")
    rows = C.predict_duration(spark, folder).collect()
    feats = learn.features(H.first_versions(tables.feed_responses(spark, folder)))
    train = [r.m for r in feats.where(~learn.is_test(F.col("record_id")))
             .select(minutes_between(F.col("start"), F.col("end")).alias("m")).collect() if r.m is not None]
    med = statistics.median(train)
    mae = sum(abs(r.actual_minutes - r.predicted_minutes) for r in rows) / len(rows)
    base = sum(abs(r.actual_minutes - med) for r in rows) / len(rows)
    assert mae <= 0.8 * base
    assert all(r.record_id[-1] in "01" for r in rows)

    rows = C.classify_planned(spark, folder).collect()
    acc = sum(r.is_planned == r.predicted_planned for r in rows) / len(rows)
    labels = [r.is_planned for r in feats.where(~learn.is_test(F.col("record_id")))
              .select((F.col("type") == "MAINTENANCE").alias("is_planned")).collect()]
    majority = max(set(labels), key=labels.count)
    assert acc >= 0.9
    assert acc > sum(r.is_planned == majority for r in rows) / len(rows)
