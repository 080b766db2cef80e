"""Near-duplicate documents by SimHash, linked through a binary trie joined with itself.

Fingerprints are the leaves of a trie over their bits.  Pairs of nodes go down
together, adding up the bits in which they differ, and a pair is dropped as
soon as it has more than the allowed number.  Of two fingerprints within k
bits, either the first half differs in at most k // 2 bits or the second half
in fewer than k - k // 2, so two tries, one with the halves swapped, need only
that smaller budget in their upper levels, where nearly all the pairs die.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table, saved, type_of, with_group_values
from railfeed.operators.graph import component_labels

_HALF = np.uint64(32)
_SMALL = 64  # node pairs with so few leaf pairs are compared directly


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash over the XXH64 of a text's word shingles, as a signed number.

    A-Z are lower-cased and words joined by one space.  A bit is set if it is
    set in over half of the hashes, repeats included.  A text with fewer words
    than a shingle is one shingle; a text without words (or null) gives 0.
    """
    words = (text or "").encode().lower().split()  # both treat ASCII letters and white space only
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    starts = (np.concatenate([[0], ends])[: len(words) - width + 1]).tolist()
    stops = (ends[width - 1:] - 1).tolist()
    ones, total = np.zeros(64, np.int64), len(starts)
    for at in range(0, total, 1 << 15):
        part = slice(at, at + (1 << 15))
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[part], stops[part], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def _roots(parent: np.ndarray, x: np.ndarray) -> np.ndarray:
    while True:
        up = parent[x]
        if np.array_equal(up, x):
            return x
        parent[x] = parent[up]
        x = up


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i], for all i."""
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def link_leaves(leaves: np.ndarray, split: int, depth: int, top: int, budget: int, at_once: int = 1 << 18) -> np.ndarray:
    """For each leaf the first leaf it is linked with, by joining two subtries.

    ``leaves`` are sorted; those before ``split`` hang under one node at
    ``depth``, the rest under another (``split`` = 0: one node with itself).
    ``top`` limits the bits that may differ in the first half, ``budget`` in
    all.  Links are merged as they are found, so dense groups take no memory.
    """
    parent = np.arange(len(leaves))
    n = len(leaves)
    gap = int(leaves[0] ^ leaves[-1]) >> (64 - depth) if split else 0
    first = np.array([[0, split or n, split, n, gap.bit_count()]])
    stack = [(depth, first)]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > at_once:
            stack += [(depth, pairs[:at_once]), (depth, pairs[at_once:])]
            continue
        a0, a1, b0, b1, diff = pairs.T
        few = ((a1 - a0) * (b1 - b0) <= _SMALL) | (depth == 64)
        _compare(leaves, parent, pairs[few], budget)
        a0, a1, b0, b1, diff = pairs[~few].T
        if not len(a0):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = np.uint64((1 << 64) - (1 << (64 - depth)))
        am = np.searchsorted(leaves, (leaves[a0] & above) | bit)
        bm = np.searchsorted(leaves, (leaves[b0] & above) | bit)
        same, other = a0 == b0, diff + 1
        below = np.concatenate([
            np.stack([a0, am, b0, bm, diff], 1),
            np.stack([am, a1, bm, b1, diff], 1),
            np.stack([a0, am, bm, b1, other], 1),
            np.stack([am, a1, b0, bm, other], 1)[~same],
        ])
        allowed = top if depth < 32 else budget
        stack.append((depth + 1, below[
            (below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= allowed)
        ]))
    return _roots(parent, np.arange(n))


def _compare(leaves: np.ndarray, parent: np.ndarray, pairs: np.ndarray, budget: int) -> None:
    """Link the leaves of small node pairs that are within the budget."""
    a0, a1, b0, b1, _ = pairs.T
    wide = b1 - b0
    count = (a1 - a0) * wide
    pair = np.repeat(np.arange(len(pairs)), count)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    a, b = a0[pair] + k // wide[pair], b0[pair] + k % wide[pair]
    near = (np.bitwise_count(leaves[a] ^ leaves[b]) <= budget) & (a != b)
    _merge(parent, a[near], b[near])


def _masks(depth: int, most: int) -> list[int]:
    return [sum(1 << b for b in bits) for k in range(most + 1) for bits in combinations(range(depth), k)]


def fingerprint_links(prints: DataFrame, budget: int, leaves_per_node: int = 1_000_000) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fp`` within ``budget`` bits.

    The tries' upper levels are dealt out: each pair of nodes whose prefixes
    are close enough is one group, and a node is sent to as many groups as it
    has close prefixes.  Groups return which leaves hang together rather than
    every close pair, so their result is no longer than their input.
    """
    count = prints.count()
    depth = min(24, max(4, (count // leaves_per_node).bit_length()))
    swapped = F.shiftleft("fp", 32).bitwiseOR(F.shiftrightunsigned("fp", 32))
    tries = []
    for turn, (value, top) in enumerate([(F.col("fp"), budget // 2), (swapped, budget - budget // 2 - 1)]):
        if top >= 0:
            node = F.shiftrightunsigned(value, 64 - depth)
            tries.append(prints.select(
                F.lit(turn).alias("turn"), value.alias("leaf"), node.alias("node"),
                F.explode(F.array(*[F.lit(m).cast("long") for m in _masks(depth, top)])).alias("mask"),
            ))
    placed = tries[0].unionByName(tries[1]) if len(tries) > 1 else tries[0]
    placed = placed.select("turn", "mask", F.least("node", F.col("node").bitwiseXOR(F.col("mask"))).alias("low"), "leaf")

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        turn, mask, low = (int(k) for k in key)
        leaves = np.sort(group["leaf"].to_numpy().view(np.uint64))
        split = int(np.searchsorted(leaves >> np.uint64(64 - depth), low + 1)) if mask else 0
        if mask and split in (0, len(leaves)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        root = link_leaves(leaves, split, depth, budget // 2 if turn == 0 else budget - budget // 2 - 1, budget)
        linked = np.flatnonzero(root != np.arange(len(root)))
        if turn:
            leaves = (leaves << _HALF) | (leaves >> _HALF)
        return pd.DataFrame({"a": leaves[root[linked]].view(np.int64), "b": leaves[linked].view(np.int64)})

    return placed.groupBy("turn", "mask", "low").applyInPandas(join, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id that links lead
    to, the row's own included.  Documents without words have fingerprint 0
    and are linked like others.  Repeated rows each get their row; a null
    doc_id is never the smallest unless a group has no other.  Copies share a
    fingerprint and enter the search as one.
    """
    kind = type_of(docs, "doc_id")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"] if kind == "string" else batch["doc_id"].astype("Int64"),
                "fp": np.array([fingerprint(t, shingle) for t in batch["text"]], np.int64),
            })

    marked = saved(docs.select("doc_id", "text").mapInPandas(hashed, f"doc_id {kind}, fp long"))
    prints = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    links = saved(fingerprint_links(prints.select("fp"), max_bits))
    nodes = links.select(F.explode(F.array("a", "b")).alias("v")).distinct()
    labels = component_labels(nodes, links).withColumnRenamed("v", "fp")
    firsts = labels.join(prints, "fp").groupBy("label").agg(F.min("first").alias("component"))
    grouped = labels.join(firsts, "label").select("fp", "component")
    groups = prints.join(grouped, "fp", "left").select("fp", F.coalesce("component", "first").alias("component_id"), "copies")
    return with_group_values(marked, groups, "fp", "copies").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(corpus_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
