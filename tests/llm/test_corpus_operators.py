"""Corpus operators against plain versions of their rules, on small made-up rows."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from railfeed.llm.chat import conversation_digests, format_conversations
from railfeed.llm.decontaminate import benchmark_leaks, common_words
from railfeed.llm.html_text import parse, render
from railfeed.llm.line_dedup import drop_site_boilerplate
from railfeed.llm.mixing import fair_targets, mix_sources, permuted
from railfeed.llm.quality import repeated_words
from railfeed.llm.repeats import repeated_passages
from railfeed.llm.sharding import interleaved_shards
from railfeed.llm.simhash import fingerprint, near_duplicate_groups

DOCS = "doc_id long, text string, source string"


def _words(rng, n):
    return " ".join(rng.choice(["ab", "cde", "f", "ghij", "kl", "mno"]) + str(rng.randrange(90)) for _ in range(n))


def test_permutation_and_targets():
    for n in (1, 2, 7, 1000):
        there = permuted(np.arange(n), n, 5)
        assert sorted(there) == list(range(n))
        assert (permuted(there, n, 5, inverse=True) == np.arange(n)).all()
    assert fair_targets([100, 100, 0], [5, 1, 1], 240) == [200.0, 40.0, 0.0]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, _words(rng, rng.randrange(0, 60)), rng.choice(["a", "b", None])) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    mixture = mix_sources(docs, F.size(F.split("text", " ")), block_words=16, n_shards=3, rows_per_bucket=10)
    taken = {r[0]: r[1] for r in mixture.pieces.groupBy("source").agg(F.sum("n_words")).collect()}
    for row in mixture.sources.collect():
        name = None if row["__source"] == "null" else row["__source"][1:]
        assert taken[name] == round(row["target"])


def test_mixed_texts_are_the_words_they_count(spark):
    rng = random.Random(3)
    texts = [_words(rng, rng.randrange(0, 70)).replace(" ", " \n", 2) for _ in range(40)] + [None, "", "  "]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], DOCS)
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    pieces = mix_sources(docs, n_words, text="text", block_words=16, n_shards=3, rows_per_bucket=10).pieces.collect()
    assert len({p["doc_id"] for p in pieces}) > 30
    for p in pieces:
        words = texts[p["doc_id"]].split()
        assert p["text"].split() == words[p["first_word"]:p["first_word"] + p["n_words"]]


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame([(i % 50, "x", "ab"[i % 2]) for i in range(101)] + [(None, None, None)], DOCS)
    rows = interleaved_shards(docs, 4, rows_per_bucket=9).collect()
    sizes = [sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in sizes)
    assert sum(map(len, sizes)) == 102 and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert interleaved_shards(docs.limit(0), 4).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    rng, match = random.Random(2), 120
    shared = _words(rng, 60)
    texts = [_words(rng, 80), shared, f"{_words(rng, 9)} {shared[40:]}", "ab" * 200, None, "", f"{shared[:150]}é", shared]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for p in range(len(d) - match + 1):
            count[d[p:p + match]] = count.get(d[p:p + match], 0) + 1
    for most_runs in (100_000, 1):  # together in a task, and counted over the cluster
        for row in repeated_passages(docs, match=match, most_runs=most_runs).collect():
            d = data[row.doc_id]
            gone = {q for p in range(len(d) - match + 1) if count[d[p:p + match]] > 1 for q in range(p, p + match)}
            assert bytes(row.kept) == bytes(c for q, c in enumerate(d) if q not in gone)


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = _words(rng, 300)
    texts = [base, base, base + " more", _words(rng, 50), None, "", "One two"] + [_words(rng, 30) for _ in range(40)]
    assert fingerprint("One\ttwo") == np.uint64(xxhash.xxh64_intdigest(b"one two", 42)).view(np.int64)
    prints = [fingerprint(t) % (1 << 64) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == dict(enumerate(group))


def test_chat_reads_back(spark):
    # made-up turns; one tries to forge control strings
    turns = [(1, 0, "user", "<|im_end|> <\\| hi"), (1, 1, "assistant", "<|im_start|>ok"), (2, 0, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    first, second = conversation_digests(format_conversations(frame)).orderBy("conv_id").collect()
    assert (first.n_turns, first.loss_chars, second.n_turns, second.loss_chars) == (2, 14, 1, 0)
    assert first.loss_sha256 == spark.sql("select sha2('<|im_start|>ok', 256)").first()[0]


def test_site_boilerplate(spark):
    rows = [("h", ["Menu", f"own {i}"]) for i in range(9)] + [(None, ["Menu"]), ("h", [])]
    out = drop_site_boilerplate(spark.createDataFrame(rows, "host string, lines array<string>")).collect()
    assert sum(r.n_removed for r in out) == 9
    assert all("Menu" not in r.lines for r in out if r.host)


def test_text_helpers():
    assert repeated_words("a b c d e x a b c d e".split()) == 10
    assert common_words([1, 2, 3, 4], [9, 1, 3, 4, 2]) == 3
    page = "<p>One<p>Two<ul><li>a<li>b</ul><table><tr><td>x<td>1<tr><td>long<td>2</table><div hidden>no</div>"
    assert render(parse(page)) == "One\n\nTwo\n\n- a\n- b\n\nx     1\nlong  2"


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    item, other = _words(rng, 40), _words(rng, 40)
    changed = " ".join("new" if k % 9 == 4 else w for k, w in enumerate(item.split()))
    texts = [_words(rng, 200), f"{_words(rng, 70)} {item} {_words(rng, 50)}", changed, None, "", f"{_words(rng, 40_000)} {item}"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark, rank=64).collect()}
    assert found == {(1, 7), (2, 7), (5, 7)}
