"""Streaming jobs over table folders.

Every job takes the source folder and a job folder (for the checkpoint and
the output).  It processes everything available (``availableNow``) and
returns the running query after it stopped; callers read the output table.
Stopping a job at any point and starting it again with the same job folder
resumes from the checkpoint: the file sink's commit log and the state store
guarantee that nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railfeed import schemas as S
from railfeed.operators.codec import encode_records, read_records, with_skeletons
from railfeed.operators.decode import ELEMENT, classify, explode_elements, parse_bodies
from railfeed.operators.stations import STATION_ROWS, element_station_rows, enforce_station_constraints
from railfeed.plans.stations import snapshot_elements
from railfeed.session import configure
from railfeed.sources.appendlog import append_log, is_log, read_log
from railfeed.sources.tables import spread
from railfeed.sources.topics import TOPIC_SCHEMA, append_topic
from railfeed.streaming.state import earliest_changes

FEED = "feed_responses"
TOPIC = "record_messages"


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files: int | None = None,
) -> DataFrame:
    """A file stream over one table's Parquet files in ``folder``.

    The table may be files named ``NAME*.parquet``, folders of files so named, as
    Spark writes them, or both; new files are picked up in modification-time order.
    Micro-batches of few files can be spread over more tasks, see ``spread``.
    """
    files = f"{folder.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return spread(reader.parquet(files))


def _run(df: DataFrame, job_dir: str, trigger_once: bool = True, output_mode: str = "append"):
    q = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start(f"{job_dir}/data")
    )
    q.awaitTermination()
    return q


def run_batches(df: DataFrame, job_dir: str, write, output_mode: str = "append"):
    """Run a stream that hands each micro-batch and its number to ``write``.

    A batch may be handed over again after a stop, with the same number.
    """
    q = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def output(spark: SparkSession, job_dir: str, schema: T.StructType) -> DataFrame:
    """The rows a job wrote, by appending batches or through Spark's own file sink."""
    rows = read_log(spark, job_dir) if is_log(spark, job_dir) else spark.read.schema(schema).parquet(f"{job_dir}/data")
    return rows.select(*schema.fieldNames())


def first_sightings(
    stream: DataFrame, key: str, order: Sequence[str], payload: Sequence[str], job_dir: str, emit
):
    """Run a stream that hands ``emit`` each key's first row, exactly once.

    Spark's streaming aggregation keeps, per key, the minimum of
    (batch time, order..., payload) in its state store; the batch time comes
    first, so rows of later micro-batches never replace a key's first row and
    keys never expire.  Update mode reports every key touched in a batch;
    only keys whose first row belongs to that batch (its batch time equals
    the batch's) are new.  ``emit(rows)`` turns those first rows (columns
    ``key``, ``order``, ``payload``) into the rows to append; a retried batch
    adds nothing.
    """
    first = stream.withColumn("__batch_time", F.current_timestamp()).groupBy(key).agg(
        F.min(F.struct("__batch_time", *order, *payload)).alias("__first"),
        F.max("__batch_time").alias("__seen"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        new = batch.where(F.col("__first.__batch_time") == F.col("__seen")).select(
            key, *[F.col(f"__first.{c}").alias(c) for c in (*order, *payload)]
        )
        append_log(emit(new), job_dir, str(epoch))

    return run_batches(first, job_dir, write, "update")


# ---------------------------------------------------------------------------
# First sighting per id, in arrival order

ARRIVAL = ("received_at", "response_id", "value_index", "pos")

FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)


def _arrival_elements(stream: DataFrame, split_values: bool) -> DataFrame:
    if split_values:
        el = snapshot_elements(stream, order_cols=("received_at", "response_id"))
    else:
        parsed = parse_bodies(stream.select("received_at", "response_id", "body"))
        el = explode_elements(parsed, keep=("received_at",)).withColumn("value_index", F.lit(0))
    return classify(el).where(F.col("kind").isNotNull())


def first_seen_stream(
    spark: SparkSession,
    source: str,
    job_dir: str,
    max_files: int | None = None,
):
    """Emit each record id once: its first decoded element in arrival order."""
    configure(spark)
    dec = _arrival_elements(table_stream(spark, source, FEED, max_files), split_values=False)
    narrow = dec.select("record_id", "kind", *ARRIVAL)

    def emit(rows: DataFrame) -> DataFrame:
        return rows.select(*FIRST_SEEN_SCHEMA.fieldNames())

    return first_sightings(narrow, "record_id", ARRIVAL, ("kind",), job_dir, emit)


def station_disruptions_stream(
    spark: SparkSession,
    source: str,
    job_dir: str,
    max_files: int | None = None,
):
    """The station table as a stream over arriving poll bodies.

    Bodies are split into snapshots and decoded; each decoded element carries
    its station rows (as compact JSON, empty for calamities, which still
    claim their id).  The first element per id is kept in the streaming
    state and handed over once; its rows are unnested, checked and written.
    Station keys contain the id, so the first row per key is decided inside
    that one element.
    """
    configure(spark)
    dec = _arrival_elements(table_stream(spark, source, FEED, max_files), split_values=True)
    is_d = F.col("kind") == S.KIND_DISRUPTION
    narrow = dec.select(
        "record_id",
        *ARRIVAL,
        F.to_json(
            F.when(is_d, element_station_rows(F.col(ELEMENT), F.col("record_id"))).otherwise(
                F.array().cast(STATION_ROWS)
            )
        ).alias("rows"),
    )

    def emit(firsts: DataFrame) -> DataFrame:
        rows = firsts.select(F.explode(F.from_json("rows", STATION_ROWS)).alias("r")).select("r.*")
        return enforce_station_constraints(rows)

    return first_sightings(narrow, "record_id", ARRIVAL, ("rows",), job_dir, emit)


# ---------------------------------------------------------------------------
# Counts kept right under late arrivals

HOURLY_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("delta", T.LongType()),
    ]
)


def hourly_new_records_stream(
    spark: SparkSession,
    source: str,
    job_dir: str,
    max_files: int | None = None,
):
    """Deltas of first sightings per hour; their sums are the hourly counts.

    Per id the state keeps the earliest (response_id, pos) seen so far, so a
    late poll with a lower response_id moves the id to its hour: the old hour
    gets -1 and the new one +1.  Nothing is dropped as too late.
    """
    from railfeed.functions.times import utc_hour

    configure(spark)
    stream = table_stream(spark, source, FEED, max_files)
    parsed = parse_bodies(stream.select("response_id", "fetched_at", "body"))
    dec = classify(explode_elements(parsed, keep=("fetched_at",))).where(F.col("kind").isNotNull())
    narrow = dec.select(
        "record_id", "response_id", "pos", utc_hour(F.col("fetched_at")).alias("hour_start"), "kind"
    )
    fn = earliest_changes(("response_id", "pos"), ("hour_start", "kind"), "record_id")
    deltas = narrow.groupBy("record_id").applyInPandasWithState(
        fn,
        HOURLY_DELTA_SCHEMA,
        "response_id long, pos int, hour_start timestamp, kind string",
        "append",
        "NoTimeout",
    )
    return _run(deltas, job_dir)


def hourly_counts(deltas: DataFrame) -> DataFrame:
    """Hourly new disruptions and calamities from the delta log."""
    return (
        deltas.groupBy("hour_start")
        .agg(
            F.sum(F.when(F.col("kind") == S.KIND_DISRUPTION, F.col("delta")).otherwise(0)).alias("new_disruptions"),
            F.sum(F.when(F.col("kind") == S.KIND_CALAMITY, F.col("delta")).otherwise(0)).alias("new_calamities"),
        )
        .where((F.col("new_disruptions") != 0) | (F.col("new_calamities") != 0))
    )


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("distinct_records", T.LongType()),
        T.StructField("polls", T.LongType()),
    ]
)


def daily_distinct_records_stream(
    spark: SparkSession,
    source: str,
    job_dir: str,
    max_files: int | None = None,
):
    """Distinct ids and polls per UTC day, updated as (late) rows arrive.

    Polls and decoded ids become one stream of (day, what, key) facts;
    deduplication state drops repeats, and a streaming aggregation counts
    per day.  Each micro-batch appends the changed days (update mode) once.
    """
    configure(spark)
    stream = table_stream(spark, source, FEED, max_files)
    day = F.to_date(F.col("fetched_at"))
    polls = stream.select(day.alias("day"), F.lit("poll").alias("what"), F.col("response_id").cast("string").alias("key"))
    parsed = parse_bodies(stream.select("response_id", "fetched_at", "body"))
    dec = classify(explode_elements(parsed, keep=("fetched_at",))).where(F.col("kind").isNotNull())
    ids = dec.select(day.alias("day"), F.lit("id").alias("what"), F.col("record_id").alias("key"))
    facts = polls.unionByName(ids).dropDuplicates(["day", "what", "key"])
    counts = facts.groupBy("day").agg(
        F.count(F.when(F.col("what") == "id", 1)).alias("distinct_records"),
        F.count(F.when(F.col("what") == "poll", 1)).alias("polls"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        append_log(batch.withColumn("epoch", F.lit(epoch).cast("long")), job_dir, str(epoch))

    return run_batches(counts, job_dir, write, "update")


def daily_latest(spark: SparkSession, job_dir: str) -> DataFrame:
    """The latest count per day over all written batches."""
    from railfeed.operators.dedup import last_per_key

    schema = T.StructType(DAILY_SCHEMA.fields + [T.StructField("epoch", T.LongType())])
    written = output(spark, job_dir, schema)
    latest = last_per_key(written, ["day"], ["epoch"])
    return latest.where(F.col("distinct_records") > 0).select("day", "distinct_records", "polls")


# ---------------------------------------------------------------------------
# Topics

def scan_topic(
    spark: SparkSession,
    source: str,
    job_dir: str,
    max_files: int | None = None,
):
    """Copy a topic table as a stream; progress lives in the checkpoint."""
    configure(spark)
    stream = table_stream(spark, source, TOPIC, max_files)
    return _run(stream.select(*TOPIC_SCHEMA.fieldNames()), job_dir)


EXACTLY_ONCE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("source_offset", T.LongType()),
    ]
)


def sink_topic_exactly_once(
    spark: SparkSession,
    source: str,
    job_dir: str,
    max_files: int | None = None,
):
    """First message per id, re-encoded, into a de-duplicated topic, each id exactly once.

    The topic itself says which ids were seen: a batch adds the first message
    of each id that it lacks, in one step and under the batch's number, so a
    retried batch adds nothing.  No message is kept in streaming state.
    """
    from railfeed.operators.dedup import first_per_key

    configure(spark)

    def publish(batch: DataFrame, epoch: int) -> None:
        first = first_per_key(batch, ["record_id"], ["topic_offset", "topic_partition"])
        messages = encode_records(first).select(
            "record_id", "msg_key", "msg_value", F.col("topic_offset").alias("source_offset"))
        append_topic(messages, job_dir, order=["source_offset", "record_id"], batch=str(epoch), unique=["record_id"])

    return run_batches(read_records(table_stream(spark, source, TOPIC, max_files)), job_dir, publish)


DECODED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)


def decode_feed(
    spark: SparkSession,
    source: str,
    job_dir: str,
    max_files: int | None = None,
):
    """Decode poll bodies into tagged record messages on the decoded topic.

    Each batch is appended in poll order, and once, even if it is retried.
    """
    configure(spark)
    stream = table_stream(spark, source, FEED, max_files)
    parsed = parse_bodies(stream.select("response_id", "body"))
    dec = classify(explode_elements(parsed)).where(F.col("kind").isNotNull())
    enc = encode_records(with_skeletons(dec, ELEMENT))

    def publish(batch: DataFrame, epoch: int) -> None:
        append_topic(batch, job_dir, order=["response_id", "pos"], batch=str(epoch))

    return run_batches(enc.select(*DECODED_SCHEMA.fieldNames()), job_dir, publish)


def collect_response_files(spark: SparkSession, responses: str, job_dir: str, max_files: int | None = None):
    """Saved feed responses, one file per poll, as a growing table of polls.

    New files in the folder ``responses`` (or matching a pattern) are picked
    up once, also across stops and restarts.  Within a batch polls are numbered
    by modification time, then path, after all earlier ones.  The polls are
    read with ``railfeed.sources.topics.read_polls``.
    """
    configure(spark)
    schema = spark.read.format("binaryFile").load(responses).schema
    reader = spark.readStream.format("binaryFile").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(responses).select(
        "path", F.col("modificationTime").alias("fetched_at"), F.decode("content", "UTF-8").alias("body"))

    def store(batch: DataFrame, epoch: int) -> None:
        append_log(batch, job_dir, str(epoch), ["fetched_at", "path"])

    return run_batches(files, job_dir, store)


# ---------------------------------------------------------------------------
# Loading the station table from a topic


def load_station_rows_stream(
    spark: SparkSession,
    source: str,
    job_dir: str,
    stored: str | None = None,
    max_files: int | None = None,
):
    """Append new station rows from a stream of disruption messages.

    Each micro-batch flattens its disruption messages, keeps the first row
    per key in (offset, section, station) order, drops keys already in the
    table (``stored``, a folder of Parquet files with the seven columns, plus
    all that this job appended), checks constraints and appends the rest.  A
    retried batch or a replay of old messages adds nothing.
    """
    from railfeed.operators.dedup import first_per_key
    from railfeed.operators.maintenance import rows_to_insert
    from railfeed.plans.topics import candidate_station_rows

    configure(spark)
    recs = read_records(table_stream(spark, source, TOPIC, max_files))

    def load(batch: DataFrame, epoch: int) -> None:
        rows = candidate_station_rows(batch)
        new = first_per_key(rows, S.STATION_KEY, ["topic_offset", "section_pos", "station_pos"])
        if stored:
            new = rows_to_insert(new, spark.read.schema(S.STATION_SCHEMA).parquet(stored))
        append_log(enforce_station_constraints(new.select(*S.STATION_COLUMNS)), job_dir, str(epoch), unique=S.STATION_KEY)

    return run_batches(recs, job_dir, load)


def appended_rows(spark: SparkSession, job_dir: str) -> DataFrame:
    return output(spark, job_dir, S.STATION_SCHEMA)
