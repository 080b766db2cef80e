"""Streams read tables stored as folders of part files, as Spark writes them, like single files."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railfeed.plans import catalog as C
from tests.test_edge_cases import disruption, write_feed

STREAMS = [
    "daily_distinct_records_stream",
    "decode_feed",
    "first_seen_stream",
    "load_station_rows_stream",
    "run_services",
    "sink_topic_exactly_once",
    "station_disruptions_stream",
    "hourly_new_records_stream",
    "scan_topic",
]


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same small tables, made up for the test, as single files and as folders of three files."""
    files, folders = tmp_path_factory.mktemp("files"), tmp_path_factory.mktemp("folders")
    polls = [["a", "b"], ["b", "c"], ["d"]]
    write_feed(str(files), [json.dumps([disruption(i) for i in poll]) for poll in polls])
    C.decode_feed(spark, str(files)).select(
        F.lit(0).alias("topic_partition"), (F.col("response_id") * 10 + F.col("pos")).alias("topic_offset"),
        "msg_key", "msg_value").toPandas().to_parquet(files / "record_messages.parquet")
    C.station_disruptions(spark, str(files)).where("disruption_id = 'a'").toPandas().to_parquet(files / "disruptions.parquet")
    for table in files.glob("*.parquet"):
        spark.read.parquet(str(table)).repartition(3).write.parquet(str(folders / table.name))
    return str(files), str(folders)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_reads_tables_in_folders(spark, layouts, name):
    by_file, by_folder = (Counter(map(tuple, getattr(C, name)(spark, folder).collect())) for folder in layouts)
    assert by_folder == by_file
    assert by_file
