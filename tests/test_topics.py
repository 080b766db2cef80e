"""Topic codec round trips and de-duplication against plain Python."""

import json

import pytest
from pyspark.sql import functions as F

from railfeed import schemas as S
from railfeed.plans import catalog as C
from tests import model
from tests.conftest import sample


def _messages(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/record_messages.parquet").collect()]


def _norm(v):
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_encode_is_a_round_trip(spark, name):
    folder = sample(name)
    msgs = _messages(spark, folder)
    got = C.encode_records(spark, folder).collect()
    assert len(got) == len(msgs)
    by_pos = {}
    for m in msgs:
        by_pos.setdefault((m["topic_partition"], m["topic_offset"]), m["msg_value"])
    for r in got:
        assert _norm(json.loads(r.msg_value)) == _norm(json.loads(by_pos[(r.topic_partition, r.topic_offset)]))
        rid = next(iter(json.loads(r.msg_value).values()))["id"]
        assert json.loads(r.msg_key) == rid


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_dedup_and_load(spark, name):
    folder = sample(name)
    msgs = sorted(_messages(spark, folder), key=lambda m: (m["topic_offset"], m["topic_partition"]))
    first = {}
    for m in msgs:
        tag, rec = next(iter(json.loads(m["msg_value"]).items()))
        first.setdefault(rec["id"], (tag, m["topic_offset"], m["poll_offset"], m["poll_pos"], rec))
    got = {r.record_id: (r.kind, r.topic_offset, r.poll_offset, r.poll_pos)
           for r in C.deduplicate_topic(spark, folder).collect()}
    assert got == {k: v[:4] for k, v in first.items()}

    stored = {tuple(r[c] for c in S.STATION_KEY)
              for r in spark.read.parquet(f"{folder}/disruptions.parquet").collect()}
    expected = {}
    for tag, off, _, _, rec in sorted(first.values(), key=lambda v: v[1]):
        if tag != "DisruptionV3":
            continue
        for _, _, row in model.station_rows(rec):
            key = tuple(row[c] for c in S.STATION_KEY)
            if key not in stored:
                expected.setdefault(key, tuple(row[c] for c in S.STATION_COLUMNS))
    got = sorted((tuple(r) for r in C.dedup_and_load(spark, folder).collect()), key=repr)
    assert got == sorted(expected.values(), key=repr)


# Made-up messages: no tag, a calamity without its fields, broken JSON, no value.
BAD_VALUES = ['{"id": "x"}', '{"Calamity": {"id": 5}}', '{"DisruptionV3": {"id": "x"', None]


@pytest.mark.parametrize("value", BAD_VALUES)
def test_a_bad_message_fails_every_topic_job(spark, scratch, value):
    good = spark.read.parquet(f"{sample('sf0.001')}/record_messages.parquet")
    bad = good.limit(1).withColumn("msg_value", F.lit(value).cast("string"))
    good.limit(20).unionByName(bad).write.parquet(f"{scratch}/record_messages.parquet")
    spark.read.parquet(f"{sample('sf0.001')}/disruptions.parquet").write.parquet(f"{scratch}/disruptions.parquet")
    for job in (C.read_records, C.keep_disruptions, C.flatten_stations, C.deduplicate_topic, C.load_station_rows):
        with pytest.raises(Exception, match="not a tagged record"):
            job(spark, scratch).collect()


def test_keep_and_flatten_disruptions(spark):
    folder = sample("odd")
    kept, flat = [], []
    for m in _messages(spark, folder):
        tag, rec = next(iter(json.loads(m["msg_value"]).items()))
        if tag == "DisruptionV3":
            kept.append((m["topic_partition"], m["topic_offset"], rec["id"], rec["isActive"]))
            flat += [(m["topic_offset"], *(row[c] for c in S.STATION_COLUMNS)) for _, _, row in model.station_rows(rec)]
    got = C.keep_disruptions(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(kept, key=repr)
    rows = C.flatten_stations(spark, folder).select("topic_offset", *S.STATION_COLUMNS).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(flat, key=repr)
