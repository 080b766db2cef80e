"""Feed health reports, snapshots, partitioned writes and table upgrades."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.operators.maintenance import upgrade_legacy_table
from railfeed.plans import catalog as C
from railfeed.streaming import jobs as SJ
from tests import model
from tests.conftest import sample


def _rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/feed_responses.parquet").collect()]


def _cls(body):
    if body.strip(" \t\n\r") == "":
        return "empty"
    ok, v = model.one_value(body)
    if not ok:
        return "unparsed"
    return "array" if isinstance(v, list) else "other_json"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_status_and_hourly(spark, name):
    folder = sample(name)
    rows = _rows(spark, folder)
    by_status = {}
    for r in rows:
        c = by_status.setdefault(r["status_code"], Counter())
        c["responses"] += 1
        c[_cls(r["body"])] += 1
    got = {r.status_code: tuple(r)[1:] for r in C.response_status_summary(spark, folder).collect()}
    assert got == {s: (c["responses"], c["empty"], c["array"], c["other_json"], c["unparsed"]) for s, c in by_status.items()}

    hours = {}
    for r in rows:
        h = r["fetched_at"].replace(minute=0, second=0, microsecond=0)
        c = hours.setdefault(h, Counter())
        c["polls"] += 1
        c["ok"] += r["status_code"] == 200
        ok, v = model.one_value(r["body"])
        if ok and isinstance(v, list):
            c["arrays"] += 1
            for e in v:
                c["elements"] += 1
                c[model.kind(e) or "rejected"] += 1
    got = {r.hour_start: tuple(r)[1:] for r in C.feed_quality_hourly(spark, folder).collect()}
    assert got == {h: (c["polls"], c["ok"], c["arrays"], c["elements"], c["DisruptionV3"], c["Calamity"], c["rejected"])
                   for h, c in hours.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_snapshots(spark, name):
    folder = sample(name)
    expected = {}
    for r in _rows(spark, folder):
        for n, (text, value) in enumerate(model.values(r["body"]) or []):
            expected[(r["response_id"], n)] = (text, value)
    got = {(r.response_id, r.value_index): r.snapshot for r in C.ingest_snapshots(spark, folder).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    pub = C.publish_snapshots(spark, folder).collect()
    assert {(r.response_id, r.value_index) for r in pub} == set(expected)
    for r in pub:
        assert r.msg_key == ""
        assert model.loads(r.msg_value) == expected[(r.response_id, r.value_index)][1]
    bad = {r.response_id for r in C.malformed_bodies(spark, folder).collect()}
    assert bad == {r["response_id"] for r in _rows(spark, folder) if model.values(r["body"]) is None}


def test_daily_stream_and_exactly_once_topic(spark, scratch):
    folder = sample("sf0.01")
    t = pq.read_table(os.path.join(folder, "feed_responses.parquet")).sort_by("received_at")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for n in range(0, t.num_rows, 3):
        p = os.path.join(src, f"feed_responses-{n:03d}.parquet")
        pq.write_table(t.slice(n, 3), p)
        os.utime(p, (1_000_000 + n, 1_000_000 + n))
    SJ.daily_distinct_records_stream(spark, src, os.path.join(scratch, "daily"), max_files=1)
    got = {(r.day, r.distinct_records, r.polls) for r in SJ.daily_latest(spark, os.path.join(scratch, "daily")).collect()}
    rows = t.to_pylist()
    days = {}
    for r in rows:
        d = days.setdefault(r["fetched_at"].date(), [0, set()])
        d[0] += 1
        for _, _, e in model.elements_one_message([r]):
            if model.kind(e):
                d[1].add(e["id"])
    assert got == {(d, len(ids), n) for d, (n, ids) in days.items() if ids}

    msgs = pq.read_table(os.path.join(folder, "record_messages.parquet")).sort_by("topic_offset")
    tsrc = os.path.join(scratch, "topic")
    os.makedirs(tsrc)
    for n in range(0, msgs.num_rows, 600):
        p = os.path.join(tsrc, f"record_messages-{n:05d}.parquet")
        pq.write_table(msgs.slice(n, 600), p)
        os.utime(p, (1_000_000 + n, 1_000_000 + n))
    job = os.path.join(scratch, "dedup")
    SJ.sink_topic_exactly_once(spark, tsrc, job, max_files=1)
    SJ.sink_topic_exactly_once(spark, tsrc, job, max_files=1)
    out = SJ.output(spark, job, SJ.EXACTLY_ONCE_SCHEMA).collect()
    first = {}
    for m in msgs.to_pylist():
        tag, rec = next(iter(json.loads(m["msg_value"]).items()))
        first.setdefault(rec["id"], m["topic_offset"])
    assert Counter(r.record_id for r in out) == Counter(first.keys())
    assert {r.record_id: r.source_offset for r in out} == first
    assert all(json.loads(r.msg_key) == r.record_id for r in out)


def test_partitioned_write_reruns_cleanly(spark, scratch):
    from railfeed.functions.times import start_date
    from pyspark.sql import functions as F

    folder = sample("sf0.01")
    rows = C.station_disruptions(spark, folder).withColumn("start_date", start_date(F.col("start_time")))
    out = os.path.join(scratch, "stations")
    for _ in range(2):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("start_date").parquet(out)
    back = spark.read.parquet(out)
    assert back.count() == rows.count()
    got = C.write_station_partitions(spark, folder)
    assert got.columns[0] == "start_date"
    assert got.count() == rows.count()
    assert got.where(F.col("start_date") != F.substring("start_time", 1, 10)).count() == 0


def test_upgrade(spark):
    old = spark.read.parquet(os.path.join(sample("sf0.01"), "legacy_disruptions.parquet"))
    with pytest.raises(Exception):
        upgrade_legacy_table(old, None).collect()
    assert upgrade_legacy_table(old.limit(0), None).count() == 0
    one = old.limit(1)
    up = upgrade_legacy_table(one, {"disruption_id": "legacy", "station_uic_code": "0", "country_code": "NL",
                                    "direction": "BOTH"}).collect()
    assert len(up) == 1 and up[0].disruption_id == "legacy" and up[0].station_code == one.first().station_code
    two_ends = one.unionByName(one.withColumn("end_time", F.lit("later")))  # share every column of the new key
    with pytest.raises(Exception, match="duplicate key"):
        upgrade_legacy_table(two_ends, {"disruption_id": "x", "station_uic_code": "0",
                                        "country_code": "NL", "direction": "BOTH"}).collect()


def test_upgrade_job_writes_a_new_table(spark, scratch):
    import pyarrow.parquet as pq2

    # one made-up old-layout row
    src = os.path.join(sample("sf0.01"), "legacy_disruptions.parquet")
    pq2.write_table(pq2.read_table(src).slice(0, 1), os.path.join(scratch, "legacy_disruptions.parquet"))
    backfill = {"disruption_id": "legacy", "station_uic_code": "0", "country_code": "NL", "direction": "BOTH"}
    rows = C.upgrade_station_table(spark, scratch, backfill).collect()
    assert len(rows) == 1 and rows[0].disruption_id == "legacy"
    assert [f.name for f in C.upgrade_station_table(spark, scratch, backfill).schema.fields] == list(S.STATION_COLUMNS)
    with pytest.raises(Exception, match="without backfill values"):
        C.upgrade_station_table(spark, scratch, None)
