"""Sharding by proportional stratified interleaving.

Every source's rows are put in a seeded random order.  A row's place in that
order, as a fraction of its source's rows, is its place in the interleaved
whole; cutting the whole into equal stretches gives shards that each hold the
sources in the proportions of the mixture, with row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import (
    bucket_count,
    corpus_table,
    group_name,
    row_digest,
    with_sums_before,
)


def interleaved_shards(
    df: DataFrame,
    n_shards: int,
    stratum: str = "source",
    key: str = "doc_id",
    seed: int = 17,
    rows_per_bucket: int = 50_000,
) -> DataFrame:
    """``df`` with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows without a stratum form one of their own.  Repeated rows are placed
    one by one.  An empty table gives an empty table.  Columns of ``df``
    called ``shard`` or ``slot`` are replaced.  Ranks are taken in buckets of
    about ``rows_per_bucket`` rows, so no source meets in one task.
    """
    df = df.drop("shard", "slot")
    total = df.count()
    buckets = bucket_count(total, rows_per_bucket)
    shuffled = df.select(
        "*",
        group_name(F.col(stratum)).alias("__stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("__random"),
        row_digest(df).alias("__tie"),
    ).withColumn("__bucket", F.pmod("__random", F.lit(buckets)))
    random_order = [F.col("__random"), F.col("__tie")]
    ranked = with_sums_before(
        shuffled, "__stratum", "__bucket", random_order, F.lit(1), "__rank"
    )
    place = (F.col("__rank") + 0.5) / F.col("__rank_total")
    woven = ranked.drop("__bucket").select(
        "*",
        place.alias("__place"),
        F.floor(place * buckets).alias("__bucket"),
        F.lit(0).alias("__all"),
    )
    ordered = with_sums_before(
        woven, "__all", "__bucket", [F.col("__place"), F.col("__stratum"), *random_order], F.lit(1), "__pos"
    )
    shard = F.expr(f"__pos * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (
        ordered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("__pos") - first)
        .select(*[F.col(f"`{c}`") for c in df.columns], "shard", "slot")
    )


def shard_documents(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Where every document goes: its shard and slot, with its size and checksum.

    ``size`` is the text's UTF-8 bytes plus one for a separator (null text:
    no bytes).  The law that holds is ``rows``: shard sizes differ by at most
    one row, so no promise is made on adding a shard (``grown_shard`` is null).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return interleaved_shards(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
