"""The trie of conversation openings against plain dictionaries, on small made-up turns."""

import hashlib
import random

import numpy as np
import pytest

from railfeed.llm.prefix_trie import Slots, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(turns, extra=()):
    convs = {c: [] for c in extra}
    for c, turn, role, text in turns:
        if c is not None:
            convs.setdefault(c, []).append((-1 if turn is None else turn, role or "", text or ""))
    convs = {c: [t[1:] for t in sorted(ts, key=lambda t: t[0])] for c, ts in convs.items()}
    nodes = {}
    for c, path in convs.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(c)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(path))
        out.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in below if q) for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def _turns():
    rng = random.Random(6)
    turns = []
    for c in range(120):
        for t in range(rng.choice([1, 2, 3, 6])):
            turns.append((c, t if t else None, "ab"[t % 2], rng.choice(["x", "yé", "", None])))
    turns += [(c, 0, None, "same") for c in range(200, 240)]
    return turns + [(None, 0, "a", "x"), (300, 5, "a:", "b"), (301, 5, "a", ":b"), (302, 1, "", "")]


@pytest.mark.parametrize("sizes", [{}, {"subtree_convs": 20, "shard_nodes": 15}])
def test_equal_to_dictionaries(spark, sizes):
    turns = _turns()
    frame = spark.createDataFrame(turns, SCHEMA)
    idle = spark.createDataFrame([(-5,), (3,), (999,), (999,), (None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(frame, idle, **sizes).collect()), key=str) == _expected(turns, (-5, 999))


def test_empty_and_turnless(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    only = prefix_trie(empty, spark.createDataFrame([(10,), (9,)], "conv_id long")).collect()
    assert list(map(tuple, only)) == _expected([], (10, 9))


def test_slots_are_minimal_and_know_strangers():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:2500, 0] = 7  # halves that repeat
    keys[2500:, 1] = 7
    table = Slots(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
    assert (Slots(keys[:0]).find(keys[:3]) == -1).all()
