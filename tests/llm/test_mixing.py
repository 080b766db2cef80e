"""Mixes of the same rows in other files, and columns that share a piece's names."""

import random

from pyspark.sql import functions as F

from railfeed.llm.mixing import document_shares, mix_sources


def test_a_mix_does_not_depend_on_files(spark, scratch):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randrange(700)), rng.choice(["a", "b", None])) for i in range(90)]
    rows += [rows[3], rows[3], (None, "one two", "a"), (None, None, None), (91, "", "b")]
    results = []
    for files in (1, 5):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(files)
        docs.write.parquet(f"{scratch}/{files}/documents.parquet")
        results.append(sorted(map(repr, document_shares(spark, f"{scratch}/{files}").collect())))
    assert results[0] == results[1]
    assert len(results[0]) == len(rows)


def test_clashing_columns_give_way(spark):
    docs = spark.range(30).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("mine").alias("Shard"), F.lit("mine").alias("n_words"),
        F.array(F.create_map(F.lit("k"), "id")).alias("notes"),
    )
    pieces = mix_sources(docs, F.lit(10), block_words=16, n_shards=2).pieces
    assert pieces.columns == ["doc_id", "source", "notes", "shard", "slot", "block", "repeat", "first_word", "n_words"]
    assert pieces.agg(F.sum("n_words")).first()[0] == 450
