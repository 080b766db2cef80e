"""The corpus pipeline: from raw documents to shards of a training mix."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table, stored, word_count
from railfeed.llm.decontaminate import benchmark_leaks
from railfeed.llm.language import fit_text_model, identify_languages
from railfeed.llm.mixing import mix_sources
from railfeed.llm.sharding import interleaved_shards
from railfeed.llm.simhash import near_duplicate_groups
from railfeed.session import checkpoint_root, configure

_ROW = "__row"


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with a name for each row, as a doc_id may be missing or repeated.

    It is made from the row's own values, so it is the same whenever the row is
    read, and no copy of the texts has to be kept.  Only equal rows share a
    name.  Names sort by doc_id, missing ones last.
    """
    configure(docs.sparkSession)
    plain = [F.col(f"`{f.name}`") for f in docs.schema.fields if f.dataType.typeName() not in ("map", "variant")]
    place = (F.col("doc_id").cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string")
    parts = F.coalesce(F.lpad(place, 20, "0"), F.lit("none")), F.hex(F.xxhash64(*plain)), F.hex(F.hash(*plain))
    return docs.withColumn(_ROW, F.concat_ws("-", *parts))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language the corpus declares."""
    rows = _named(docs)
    evidence = rows.select(_ROW, "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = identify_languages(evidence, fit_text_model(evidence), key=_ROW)
    rejected = stored(found.where("not accepted").select(_ROW).distinct())
    return rows.join(rejected, _ROW, "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the smallest doc_id, missing ones last."""
    rows = _named(docs)
    groups = near_duplicate_groups(rows.select(F.col(_ROW).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(_ROW)).agg(F.count(F.lit(1)).alias("copies"))
    first = stored(first)
    single = rows.join(first.where("copies = 1"), _ROW, "left_semi")
    equal = rows.join(first.where("copies > 1"), _ROW, "left_semi").dropDuplicates([_ROW])
    return single.unionByName(equal).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = _named(docs)
    leaks = benchmark_leaks(rows.select(F.col(_ROW).alias("doc_id"), "text"), corpus_table(spark, folder, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias(_ROW)).distinct())
    return rows.join(leaked, _ROW, "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their weights: each row is a document's part in one block of the mix."""
    pieces = mix_sources(docs, word_count(F.col("text")), text="text").pieces
    return pieces.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the mix over eight shards that each hold the sources in its proportions."""
    return interleaved_shards(docs, 8)


STAGES = [
    ("language_id", known_language),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``, each to all that the one before kept."""
    docs = corpus_table(spark, folder, "documents")
    base = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
