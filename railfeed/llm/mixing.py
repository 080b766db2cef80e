"""Mixing sources to target weights, block by block.

Each source's words are packed end to end and cut into blocks of fixed length.
A training mix is a sequence of slots spread over output shards; every shard's
number of slots per source is a multinomial draw from what the sources still
owe.  A source's slots run through its blocks in an order given by a
pseudorandom permutation, another one for each repetition, and documents meet
slots by joining on the block's index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import (
    WORD,
    bucket_count,
    corpus_table,
    group_name,
    row_digest,
    saved,
    with_sums_before,
    word_count,
)

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def _round(half: np.ndarray, key: int, mask: int) -> np.ndarray:
    x = (half + np.uint64(key)) * _MULTIPLIERS[0]
    x = (x ^ (x >> np.uint64(29))) * _MULTIPLIERS[1]
    return (x >> np.uint64(31)) & np.uint64(mask)


def permuted(index: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1, applied to ``index`` without storing it.

    A four-round Feistel network permutes the next power of four; values that
    land outside 0..n-1 are sent through again until they land inside.
    """
    bits = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, shift = (1 << bits) - 1, np.uint64(bits)
    keys = [(seed * 4 + k) * 0x2545F491 % (1 << 61) for k in range(4)]
    out = np.asarray(index, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & np.uint64(mask)
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ _round(left, key, mask), left
            else:
                left, right = right, left ^ _round(right, key, mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def fair_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float = 2.0
) -> list[float]:
    """Share ``total`` by weight, no source above ``max_repeats`` times its size.

    What a capped source cannot take is shared again among the others by
    weight, until none is above its cap or all are full.
    """
    targets = [0.0] * len(sizes)
    free = [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    left = total
    while free:
        share = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * share > max_repeats * sizes[i]]
        if not full:
            for i in free:
                targets[i] = weights[i] * share
            break
        for i in full:
            targets[i] = max_repeats * sizes[i]
            left -= targets[i]
        free = [i for i in free if i not in full]
    return targets


def shard_draws(owed: Sequence[int], n_shards: int, seed: int) -> np.ndarray:
    """Slots of each source per shard: multinomial draws that use up ``owed`` exactly."""
    rng = np.random.default_rng(seed)
    left = np.array(owed, dtype=np.int64)
    counts = np.zeros((n_shards, len(left)), dtype=np.int64)
    for shard in range(n_shards):
        need = int(left.sum()) // (n_shards - shard)
        while need:
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return counts


@dataclass(frozen=True)
class Mixture:
    """``sources``: one row per source with its size and target.  ``pieces``: the mix.

    A piece is the part of one document in one slot: the document's columns,
    ``shard``, ``slot`` (the source's running number), ``block``, ``repeat``
    (0 for the first pass over the source), ``first_word`` and ``n_words``.
    """

    sources: DataFrame
    pieces: DataFrame


# What a piece says about its place in the mix.
_PIECE = ("shard", "slot", "block", "repeat", "first_word", "n_words")
_SLOT_SCHEMA = "__source string, shard int, slot long, repeat int, block long, __take long"


def _slots(spark: SparkSession, plan: list[dict], n_shards: int, seed: int, chunk: int) -> DataFrame:
    """All slots of the mix, generated where they are needed from a few ranges."""
    counts = shard_draws([p["slots"] for p in plan], n_shards, seed)
    ranges = []
    for s, p in enumerate(plan):
        start = 0
        for shard in range(n_shards):
            end = start + int(counts[shard, s])
            ranges += [
                (p["name"], shard, a, min(a + chunk, end), p["blocks"], p["seed"], p["slots"] - 1, p["last_take"])
                for a in range(start, end, chunk)
            ]
            start = end
    frame = spark.createDataFrame(
        ranges or [], "name string, shard int, a long, b long, blocks long, seed long, last long, last_take long"
    )

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                slot = np.arange(r.a, r.b, dtype=np.int64)
                repeat, place = slot // r.blocks, slot % r.blocks
                block = np.empty_like(slot)
                for k in np.unique(repeat):
                    block[repeat == k] = permuted(place[repeat == k], r.blocks, r.seed + int(k))
                take = np.where(slot == r.last, r.last_take, np.iinfo(np.int64).max)
                yield pd.DataFrame({"__source": r.name, "shard": r.shard, "slot": slot, "repeat": repeat,
                                    "block": block, "__take": take})

    return frame.mapInPandas(expand, _SLOT_SCHEMA)


def _source_plan(name: str, size: int, target: float, block_words: int, seed: int) -> dict:
    """How many slots bring a source to its target, and how much the last one takes."""
    blocks = -(-size // block_words)
    whole, rest = divmod(round(target), size)
    plan = {"name": name, "blocks": blocks, "seed": seed}
    if not rest:
        return plan | {"slots": whole * blocks, "last_take": block_words}
    short = blocks * block_words - size  # what the source's last block lacks
    at = int(permuted(np.array([blocks - 1]), blocks, seed + whole, inverse=True)[0])
    n = -(-rest // block_words)
    if at < n:
        n = -(-(rest + short) // block_words)
    over = n * block_words - (short if at < n else 0) - rest
    last_size = block_words - (short if at == n - 1 else 0)
    return plan | {"slots": whole * blocks + n, "last_take": last_size - over}


def _spaced_words(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    return F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))


def mix_sources(
    docs: DataFrame,
    size: Column,
    text: str | None = None,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    block_words: int = 512,
    n_shards: int = 64,
    seed: int = 29,
    rows_per_bucket: int = 50_000,
    row: str | None = None,
) -> Mixture:
    """Mix the documents' sources to target weights.

    ``size`` gives a document's words.  Sources are taken by code point, a
    null source last, and get ``weights`` in turn, repeating.  The mix holds
    ``total_share`` times all words; no source is used more than
    ``max_repeats`` times.  With ``text``, that column is cut to each piece.

    Documents without words and sources of weight 0 are in no piece.  Repeated
    rows are packed one by one.  An empty table gives an empty mix.  The driver
    holds one row per source and a few ranges per shard; sources are the
    mixture's own short list.

    The same rows and seed give the same mix, however the rows are spread over
    files.  A column that numbers the rows, and so depends on the files, is
    named as ``row``: it only tells equal rows apart.  Columns of ``docs``
    called like those of a piece, in any letter case, give way to them.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c.lower() not in _PIECE]
    rows = docs.select(
        *[F.col(f"`{c}`") for c in columns],
        group_name(F.col("source")).alias("__source"),
        size.cast("long").alias("__size"),
        row_digest(docs.drop(row) if row else docs).alias("__order"),
    )
    found = rows.groupBy("__source").agg(F.sum("__size").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["__source"] == "null", r["__source"]))
    sizes = [r["n"] for r in found]
    turns = [weights[i % len(weights)] for i in range(len(found))]
    targets = fair_targets(sizes, turns, total_share * sum(sizes), max_repeats)
    sources = spark.createDataFrame(
        [(r["__source"], r["n"], t) for r, t in zip(found, targets, strict=True)],
        "__source string, source_size long, target double",
    )
    plan = [
        _source_plan(r["__source"], r["n"], t, block_words, seed + 1000 * i)
        for i, (r, t) in enumerate(zip(found, targets, strict=True)) if round(t) > 0
    ]
    slots = _slots(spark, plan, n_shards, seed, chunk=1_000_000)

    buckets = bucket_count(sum(r["rows"] for r in found), rows_per_bucket)
    packed = with_sums_before(
        rows.where("__size > 0").withColumn("__bucket", F.pmod("__order", F.lit(buckets))),
        "__source", "__bucket", [F.col(c) for c in ("__order", row) if c], F.col("__size"), "__start",
    )
    end = F.col("__start") + F.col("__size")
    block = F.explode(F.sequence(F.expr(f"__start div {block_words}"), F.expr(f"(__start + __size - 1) div {block_words}")))
    if text:  # cut once per document, so that a long text isn't copied to every block
        packed = packed.withColumn("__words", _spaced_words(F.col(text)))
        first = F.expr(f"__start div {block_words}")
        cut = lambda b: F.struct(
            b.alias("block"),
            F.array_join(F.slice(
                "__words",
                (F.greatest(b * block_words, F.col("__start")) - F.col("__start") + 1).cast("int"),
                (F.least((b + 1) * block_words, end) - F.greatest(b * block_words, F.col("__start"))).cast("int"),
            ), "").alias("part"),
        )
        last = F.expr(f"(__start + __size - 1) div {block_words}")
        pieces = packed.select(
            *[c for c in packed.columns if c not in ("__words", text)],
            F.explode(F.transform(F.sequence(first, last), cut)).alias("__piece"),
        ).select("*", "__piece.block", F.col("__piece.part").alias("__part")).drop("__piece")
    else:
        pieces = packed.select("*", block.alias("block"))
    from_word = F.greatest(F.col("block") * block_words, F.col("__start"))
    to_word = F.least(
        (F.col("block") + 1) * block_words,
        end,
        F.col("block") * block_words + F.least(F.col("__take"), F.lit(block_words)),
    )
    joined = pieces.join(slots, ["__source", "block"]).select(
        "*", (from_word - F.col("__start")).alias("first_word"), (to_word - from_word).alias("n_words")
    ).where("n_words > 0")
    # only a source's last slot may take less than the whole part
    part = F.when(F.col("__take") >= block_words, F.col("__part")).otherwise(
        F.array_join(F.slice(_spaced_words(F.col("__part")), F.lit(1), F.col("n_words").cast("int")), "")
    ) if text else None
    return Mixture(
        sources,
        joined.select(
            *[part.alias(c) if c == text else F.col(f"`{c}`") for c in columns],
            *_PIECE,
        ),
    )


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words a mix of all documents takes, repeats counted."""
    docs = saved(
        corpus_table(spark, folder, "documents").select(
            "doc_id", "source", word_count(F.col("text")).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    mixture = mix_sources(docs, F.col("size"), row="row")
    taken = mixture.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return (
        docs.withColumn("__source", group_name(F.col("source")))
        .join(mixture.sources, "__source", "left")
        .join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
