"""Jobs that write: the target holds the rows, and a second run adds nothing."""

import json

import pytest
from pyspark.sql import functions as F

from railfeed.__main__ import main
from railfeed.plans import catalog as C
from railfeed.sources.appendlog import read_log
from railfeed.sources.feed import compact_json
from railfeed.sources.topics import read_topic
from tests import model
from tests.conftest import sample

WRITERS = [C.station_disruptions, C.insert_if_absent, C.load_station_rows, C.dedup_and_load, C.legacy_station_rows,
           C.deduplicate_topic, C.publish_snapshots]


@pytest.mark.parametrize("run", WRITERS, ids=lambda f: f.__name__)
def test_second_run_adds_nothing(spark, scratch, run):
    folder = sample("sf0.001")
    added = run(spark, folder, job=f"{scratch}/job").count()
    assert added == run(spark, folder).count() > 0
    assert run(spark, folder, job=f"{scratch}/job").count() == 0
    assert read_log(spark, f"{scratch}/job").count() == added


def test_published_snapshots(spark, scratch):
    folder = sample("odd")
    rows = spark.read.parquet(f"{folder}/feed_responses.parquet").collect()
    C.publish_snapshots(spark, folder, job=f"{scratch}/topic")
    topic = read_topic(spark, f"{scratch}/topic").orderBy("topic_offset").collect()
    assert [r.topic_offset for r in topic] == list(range(len(topic)))
    assert [(r.response_id, r.value_index) for r in topic] == sorted((r.response_id, r.value_index) for r in topic)
    expected = [(r.response_id, n, v) for r in rows for n, (_, v) in enumerate(model.values(r.body or "") or [])]
    got = [(r.response_id, r.value_index, model.loads(r.msg_value)) for r in topic]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_compact_json_keeps_digits_and_strings(spark):
    # made-up values: long numbers, white space and escapes in strings, a very long string
    texts = ['[1e400, 12345678901234567890123456789012345678901, 0.10000000000000000000000001]',
             '{ "a b" :\\t"x \\\\" y\\\\\\\\" ,\\n"’": [ ] }'.replace("\\t", "\t").replace("\\n", "\n").replace("\\\\", "\\"),
             json.dumps({"t": '\\" \n' * 200_000})]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", compact_json(F.col("t")).alias("c")).collect()
    assert rows[0].c == texts[0].replace(" ", "")
    assert rows[1].c == '{"a b":"x \\" y\\\\","’":[]}'
    assert json.loads(rows[2].c) == json.loads(texts[2])


def test_deduplicated_topic_reads_back(spark, scratch):
    folder = sample("sf0.001")
    C.deduplicate_topic(spark, folder, job=f"{scratch}/topic")
    topic = read_topic(spark, f"{scratch}/topic").collect()
    assert sorted(r.topic_offset for r in topic) == list(range(len(topic)))
    assert len({r.record_id for r in topic}) == len(topic)
    for r in topic:
        assert next(iter(json.loads(r.msg_value).values()))["id"] == json.loads(r.msg_key) == r.record_id
    in_order = sorted(topic, key=lambda r: r.topic_offset)
    assert [r.source_offset for r in in_order] == sorted(r.source_offset for r in topic)


def test_streams_and_replaced_tables_resume(spark, scratch):
    folder = sample("sf0.001")
    for run in (C.first_seen_stream, C.refresh_station_rows, C.write_station_partitions):
        first = sorted(map(tuple, run(spark, folder, job=f"{scratch}/{run.__name__}").collect()), key=repr)
        assert sorted(map(tuple, run(spark, folder, job=f"{scratch}/{run.__name__}").collect()), key=repr) == first


def test_a_job_without_a_target_takes_no_job_folder():
    with pytest.raises(SystemExit):
        main(["first_seen", "in", "out", "--job", "x"])
