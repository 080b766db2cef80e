"""Stages of the corpus pipeline on rows whose doc_id is missing or repeated."""

import random

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts, ids):
    return spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in zip(ids, texts, strict=True)], DOCS)


def _text(rng):
    return " ".join(rng.choice(["stone", "river", "under", "bright", "morning", "walked"]) + rng.choice("abcdefgh") for _ in range(60))


def test_rows_without_an_own_id_are_judged_one_by_one(spark, scratch):
    rng = random.Random(8)
    texts = [_text(rng) for _ in range(12)]
    ids = [None, None, None, 4, 4, 4, 7, 8, 9, None, 4, 10]

    noise = ["1234 5678", "?! 99"]  # made-up texts in no language
    found = pipeline.known_language(spark, _docs(spark, texts + noise, [*ids, None, 4]), scratch)
    assert sorted(r.text for r in found.collect()) == sorted(texts)

    copied = [*texts, texts[0], texts[3], texts[6]]
    found = pipeline.one_of_each_group(spark, _docs(spark, copied, [*ids, 4, None, 3]), scratch).collect()
    assert sorted(r.text for r in found) == sorted(texts)
    assert {r.text: r.doc_id for r in found} == {**dict(zip(texts, ids, strict=True)), texts[0]: 4, texts[6]: 3}

    items = spark.createDataFrame([(1, texts[0]), (2, texts[3])], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    found = pipeline.without_benchmarks(spark, _docs(spark, texts, ids), scratch)
    assert sorted(r.text for r in found.collect()) == sorted(texts[1:3] + texts[4:])
