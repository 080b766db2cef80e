"""Response files and Parquet topics."""

import json
import os
import time

from pyspark.sql import functions as F

from railfeed.plans.stations import station_table
from railfeed.sources.feed import malformed
from railfeed.sources.topics import append_topic, read_polls, read_response_files, read_topic
from railfeed.streaming.jobs import collect_response_files


def test_response_files_feed_the_station_job(spark, scratch):
    # made-up saved responses, one file per poll
    rec = {"id": "d1", "title": "A-B", "type": "DISRUPTION", "isActive": True, "local": False,
           "start": "2024-01-05T08:00:00+0100", "timespans": [], "alternativeTransportTimespans": [],
           "publicationSections": [{"sectionType": "NORMAL", "section": {"direction": "BOTH", "stations": [
               {"uicCode": "8400001", "name": "Aster", "countryCode": "NL"}]}}]}
    later = dict(rec, end="2024-01-06T08:00:00+0100")
    folder = os.path.join(scratch, "responses")
    os.makedirs(folder)
    for n, body in enumerate([json.dumps([rec]), json.dumps([later]), "{\"error\": 1}"]):
        p = os.path.join(folder, f"poll-{n}.json")
        with open(p, "w") as f:
            f.write(body)
        os.utime(p, (time.time() - 100 + n, time.time() - 100 + n))
    polls = read_response_files(spark, folder)
    assert [r.response_id for r in polls.orderBy("response_id").collect()] == [0, 1, 2]
    rows = station_table(polls).collect()
    assert [(r.disruption_id, r.end_time) for r in rows] == [("d1", None)]


def test_response_files_are_picked_up_once_across_restarts(spark, scratch):
    # made-up responses; the third and fourth arrive after a stop
    folder, job = os.path.join(scratch, "responses"), os.path.join(scratch, "job")
    os.makedirs(folder)

    def save(n):
        path = os.path.join(folder, f"poll-{9 - n}.json")
        with open(path, "w") as f:
            f.write(f"[{n}]")
        os.utime(path, (time.time() - 100 + n, time.time() - 100 + n))

    save(0), save(1)
    collect_response_files(spark, folder, job, max_files=1)
    save(2), save(3)
    for _ in range(2):
        collect_response_files(spark, folder, job)
        polls = read_polls(spark, job).orderBy("response_id").collect()
        assert [(r.response_id, r.body) for r in polls] == [(n, f"[{n}]") for n in range(4)]


def test_parquet_topic_appends_continue_offsets(spark, scratch):
    where = os.path.join(scratch, "topic")
    msgs = spark.createDataFrame([(0, 0, '"a"', "1"), (0, 1, '"b"', "2")], "response_id long, pos int, msg_key string, msg_value string")
    append_topic(msgs, where)
    append_topic(msgs.withColumn("response_id", F.lit(1).cast("long")), where)
    got = sorted((r.topic_offset, r.msg_key) for r in read_topic(spark, where).collect())
    assert got == [(0, '"a"'), (1, '"b"'), (2, '"a"'), (3, '"b"')]


def test_versioned_table_switches_whole_versions(spark, scratch):
    from railfeed.sources.tables import read_current, write_version

    base = os.path.join(scratch, "table")
    write_version(spark.range(3).toDF("x"), base)
    assert sorted(r.x for r in read_current(spark, base).collect()) == [0, 1, 2]
    write_version(spark.range(5, 7).toDF("x"), base)
    assert sorted(r.x for r in read_current(spark, base).collect()) == [5, 6]


def test_bodies_that_cannot_be_held_are_reported(spark):
    """Bodies made up for the test: the third is JSON, but its number is too long for the parser."""
    bodies = ["[1]", "[1] [2]", "[" + "7" * 2000 + "]", "[" * 200_000, "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")
    assert {r["response_id"] for r in malformed(rows).collect()} == {2, 3, 5}
