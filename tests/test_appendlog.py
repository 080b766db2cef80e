"""Append-only tables: concurrent writers, retries and rows that must stay unique."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from railfeed.sources.appendlog import append_log, create_once, read_log
from railfeed.sources.topics import append_topic, read_topic


def _messages(spark, writer, n=50):
    return spark.range(n).select(
        F.lit(writer).cast("long").alias("response_id"), F.col("id").cast("int").alias("pos"),
        F.concat(F.lit('"'), F.col("id").cast("string"), F.lit('"')).alias("msg_key"), F.lit("{}").alias("msg_value"))


def test_concurrent_appends_give_gapless_offsets(spark, scratch):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda w: append_topic(_messages(spark, w), f"{scratch}/topic"), range(4)))
    rows = read_topic(spark, f"{scratch}/topic").orderBy("topic_offset").collect()
    assert [r.topic_offset for r in rows] == list(range(200))
    for at in range(0, 200, 50):  # each append in one piece and in order
        assert len({r.response_id for r in rows[at:at + 50]}) == 1
        assert [r.pos for r in rows[at:at + 50]] == list(range(50))


def test_a_retried_batch_adds_nothing(spark, scratch):
    for _ in range(2):
        added = append_topic(_messages(spark, 1, 5), f"{scratch}/topic", batch="b-1")
        assert sorted(r.topic_offset for r in added.collect()) == [0, 1, 2, 3, 4]
    append_topic(_messages(spark, 1, 0), f"{scratch}/topic", batch="empty")
    append_topic(_messages(spark, 1, 1), f"{scratch}/topic", batch="b-2")
    assert read_topic(spark, f"{scratch}/topic").count() == 6


def test_a_job_that_stopped_before_its_entry_leaves_no_rows(spark, scratch):
    append_log(spark.range(3), scratch)
    spark.range(100, 103).write.parquet(f"{scratch}/data/folder=unfinished")
    assert sorted(r.id for r in read_log(spark, scratch).collect()) == [0, 1, 2]


def test_unique_rows_under_concurrent_writers(spark, scratch):
    with ThreadPoolExecutor(3) as pool:
        parts = list(pool.map(lambda k: append_log(spark.range(k * 10, k * 10 + 30), scratch, unique=["id"]).count(), range(3)))
    assert sum(parts) == 50
    assert sorted(r.id for r in read_log(spark, scratch).collect()) == list(range(50))
    assert append_log(spark.range(50), scratch, unique=["id"]).count() == 0


def test_only_one_file_is_created(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(lambda k: create_once(spark, f"{scratch}/log/0.json", str(k)), range(8))) == 1
