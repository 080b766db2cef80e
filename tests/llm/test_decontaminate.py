"""Benchmark passages in difficult surroundings."""

import random
import zlib

import numpy as np
import pandas as pd

from railfeed.llm.decontaminate import benchmark_leaks, latent_space, term_ids


def test_rare_neighbours_and_changed_words_hide_no_benchmark_passage(spark):
    rng = random.Random(6)
    common = [f"w{k}" for k in range(400)]
    items = [[rng.choice(common) for _ in range(24)] for _ in range(40)]
    texts = [" ".join(rng.choice(common) for _ in range(300)) for _ in range(200)]
    for k, item in enumerate(items):  # made-up surroundings of words that occur nowhere else
        changed = [f"new{k}" if k % 2 and at % 5 == 4 else w for at, w in enumerate(item)]
        around = [f"rare{rng.randrange(10**6)}" for _ in range(60)]
        texts.append(" ".join(around[:30] + changed + around[30:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(200 + k, k) for k in range(40)}


def test_latent_space_knows_the_terms_of_every_text(spark):
    texts = [np.array([k % 2, 100 + k if k < 40 else 2 + k % 3], np.uint32).tobytes() for k in range(60_000)]
    space = latent_space(spark.createDataFrame(pd.DataFrame({"terms": texts}), "terms binary"), 8)
    used = [*range(5), *range(100, 140)]
    assert np.allclose(np.linalg.norm(space[used], axis=1), 1, atol=1e-3)


def test_words_of_many_texts_are_hashed_together_as_one_by_one():
    rng = random.Random(2)
    texts = [None, "", " ", "... a .b. (ÄÖ)", "ΟΔΟΣ", " ".join("x" * n for n in range(1, 70)), "a\x85b\x1cc\u3000d"]
    texts += ["".join(rng.choices(" \t\n\r\v\f.,;:!?\"'()[]abcÄß中-", k=rng.randrange(200))) for _ in range(500)]
    expected = [
        [zlib.crc32(word.strip(b".,;:!?\"'()[]") or word) for word in (text or "").lower().encode().split()]
        for text in texts
    ]
    assert [words.tolist() for words in term_ids(texts)] == expected
    assert term_ids([]) == []
