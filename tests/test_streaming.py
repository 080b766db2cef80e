"""Streaming jobs equal their batch rules and survive stops and restarts."""

import os
import time
from collections import Counter

import pyarrow.parquet as pq

from railfeed import schemas as S
from railfeed.streaming import jobs as SJ
from tests import model
from tests.conftest import sample


def _write_chunks(src_table, folder, name, chunks):
    """Write row chunks as NAME-000.parquet, ... with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    base = time.time() - 1000
    for n, chunk in enumerate(chunks):
        path = os.path.join(folder, f"{name}-{n:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (base + n, base + n))
        paths.append(path)
    return paths


def _feed_chunks(k):
    t = pq.read_table(os.path.join(sample("sf0.01"), "feed_responses.parquet"))
    t = t.sort_by([("received_at", "ascending"), ("response_id", "ascending")])
    size = (t.num_rows + k - 1) // k
    return t, [t.slice(i, size) for i in range(0, t.num_rows, size)]


def test_station_stream_equals_batch_across_restart(spark, scratch):
    table, chunks = _feed_chunks(3)
    src = os.path.join(scratch, "src")
    job = os.path.join(scratch, "job")
    _write_chunks(table, src, "feed_responses", chunks[:2])
    SJ.station_disruptions_stream(spark, src, job, max_files=1)
    # the third file arrives after the stop
    path = os.path.join(src, "feed_responses-002.parquet")
    pq.write_table(chunks[2], path)
    SJ.station_disruptions_stream(spark, src, job, max_files=1)
    SJ.station_disruptions_stream(spark, src, job, max_files=1)  # nothing new: no change
    got = Counter(tuple(r) for r in SJ.output(spark, job, S.STATION_SCHEMA).collect())
    rows = table.to_pylist()
    expected = Counter(
        tuple(r[c] for c in S.STATION_COLUMNS)
        for r in model.station_table(rows, order=("received_at", "response_id"))
    )
    assert got == expected
    assert max(got.values()) == 1


def test_first_seen_stream_equals_batch(spark, scratch):
    table, chunks = _feed_chunks(4)
    src = os.path.join(scratch, "src")
    job = os.path.join(scratch, "job")
    _write_chunks(table, src, "feed_responses", chunks)
    SJ.first_seen_stream(spark, src, job, max_files=1)
    rows = sorted(table.to_pylist(), key=lambda r: (r["received_at"], r["response_id"]))
    expected = {}
    for r in rows:
        for rid, pos, e in model.elements_one_message([r]):
            k = model.kind(e)
            if k and e["id"] not in expected:
                expected[e["id"]] = (k, rid, pos)
    got = {r.record_id: (r.kind, r.response_id, r.pos) for r in SJ.output(spark, job, SJ.FIRST_SEEN_SCHEMA).collect()}
    assert got == expected


def test_hourly_new_records_handles_late_polls(spark, scratch):
    t = pq.read_table(os.path.join(sample("sf0.01"), "feed_responses.parquet"))
    t = t.sort_by([("response_id", "descending")])  # every later file holds earlier polls
    chunks = [t.slice(i, 3) for i in range(0, t.num_rows, 3)]
    src = os.path.join(scratch, "src")
    job = os.path.join(scratch, "job")
    _write_chunks(t, src, "feed_responses", chunks)
    SJ.hourly_new_records_stream(spark, src, job, max_files=1)
    got = {(r.hour_start, r.new_disruptions, r.new_calamities)
           for r in SJ.hourly_counts(SJ.output(spark, job, SJ.HOURLY_DELTA_SCHEMA)).collect()}
    rows = sorted(t.to_pylist(), key=lambda r: r["response_id"])
    first = {}
    for r in rows:
        for rid, pos, e in model.elements_one_message([r]):
            k = model.kind(e)
            if k and e["id"] not in first:
                first[e["id"]] = (r["fetched_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None), k)
    counts = {}
    for hour, k in first.values():
        d, c = counts.get(hour, (0, 0))
        counts[hour] = (d + (k == "DisruptionV3"), c + (k == "Calamity"))
    assert got == {(h, d, c) for h, (d, c) in counts.items()}


def test_scan_topic_reads_each_row_once(spark, scratch):
    t = pq.read_table(os.path.join(sample("sf0.01"), "record_messages.parquet"))
    chunks = [t.slice(i, 700) for i in range(0, t.num_rows, 700)]
    src = os.path.join(scratch, "src")
    job = os.path.join(scratch, "job")
    _write_chunks(t, src, "record_messages", chunks[:1])
    SJ.scan_topic(spark, src, job, max_files=1)
    for n, c in enumerate(chunks[1:], 1):
        pq.write_table(c, os.path.join(src, f"record_messages-{n:03d}.parquet"))
    SJ.scan_topic(spark, src, job, max_files=1)
    got = Counter(tuple(r) for r in SJ.output(spark, job, SJ.TOPIC_SCHEMA).collect())
    expected = Counter(
        (r["topic_partition"], r["topic_offset"], r["msg_key"], r["msg_value"]) for r in t.to_pylist()
    )
    assert got == expected


def test_load_stream_appends_each_key_once(spark, scratch):
    from railfeed.plans import catalog as C

    folder = sample("sf0.01")
    t = pq.read_table(os.path.join(folder, "record_messages.parquet")).sort_by("topic_offset")
    chunks = [t.slice(i, 500) for i in range(0, t.num_rows, 500)]
    src = os.path.join(scratch, "src")
    job = os.path.join(scratch, "job")
    _write_chunks(t, src, "record_messages", chunks[:2])
    stored = os.path.join(folder, "disruptions.parquet")
    SJ.load_station_rows_stream(spark, src, job, stored=stored, max_files=1)
    for n, c in enumerate(chunks[2:], 2):
        pq.write_table(c, os.path.join(src, f"record_messages-{n:03d}.parquet"))
    SJ.load_station_rows_stream(spark, src, job, stored=stored, max_files=1)
    # a replay of the first file adds nothing
    pq.write_table(chunks[0], os.path.join(src, "record_messages-999.parquet"))
    SJ.load_station_rows_stream(spark, src, job, stored=stored, max_files=1)
    got = Counter(tuple(r) for r in SJ.appended_rows(spark, job).collect())
    expected = Counter(tuple(r) for r in C.load_station_rows(spark, folder).collect())
    assert got == expected


def test_decode_feed_resumes_without_repeats(spark, scratch):
    from railfeed.plans import catalog as C

    table, chunks = _feed_chunks(3)
    src = os.path.join(scratch, "src")
    job = os.path.join(scratch, "job")
    _write_chunks(table, src, "feed_responses", chunks[:1])
    SJ.decode_feed(spark, src, job, max_files=1)
    for n, c in enumerate(chunks[1:], 1):
        pq.write_table(c, os.path.join(src, f"feed_responses-{n:03d}.parquet"))
    SJ.decode_feed(spark, src, job, max_files=1)
    got = Counter((r.response_id, r.pos, r.record_id, r.kind) for r in SJ.output(spark, job, SJ.DECODED_SCHEMA).collect())
    expected = Counter(tuple(r) for r in C.keep_decoded(spark, sample("sf0.01")).collect())
    assert got == expected
