"""Near-duplicate vectors against a comparison of all pairs, on small made-up rows."""

import math
import random

import pytest

from railfeed.llm import vector_groups
from railfeed.llm.vector_groups import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def _cosine(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b)


def _expected(rows, threshold=0.98):
    def fine(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    linked = [
        [j for j, (_, w, m) in enumerate(rows)
         if i != j and label is not None and label == m and fine(v) and fine(w) and len(v) == len(w)
         and _cosine(v, w) >= threshold]
        for i, (_, v, label) in enumerate(rows)
    ]
    out = []
    for i, (name, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        first = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((name, len(linked[i]), first, name is not None and name == first))
    return sorted(out, key=str)


def _rows():
    rng = random.Random(5)
    rows, name = [], 0
    for group in range(60):
        centre = [rng.gauss(0, 1) for _ in range(6)]
        for _ in range(rng.choice([1, 1, 2, 9])):
            rows.append((name, [x + rng.gauss(0, 0.12) for x in centre], group % 3))
            name += 1
    same = rows[3]
    odd = [
        same, (900, same[1], same[2]), (901, same[1], 7), (902, [2 * x for x in same[1]], same[2]), (None, same[1], same[2]),
        (903, None, 1), (904, [], 1), (905, [0.0] * 6, 1), (906, [1.0, None, 0, 0, 0, 0], 1),
        (907, [float("nan")] + [1.0] * 5, 1), (908, [float("inf")] + [1.0] * 5, 1), (909, same[1], None),
        (910, [1.0, 0.0], 1), (911, [1.0, 0, 0, 0, 0, 0], 1), (912, [1e300, 0, 0, 0, 0, 0], 1), (None, None, None),
    ]
    return rows + [(i, v and [None if x is None else float(x) for x in v], m) for i, v, m in odd]


@pytest.mark.parametrize("block_rows", [16_384, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, block_rows):
    links = vector_groups.vector_links
    monkeypatch.setattr(vector_groups, "vector_links", lambda *a: links(*a, block_rows=block_rows))
    rows = _rows()
    frame = spark.createDataFrame(rows, SCHEMA)
    rows = [(i, v, m) for i, v, m in rows if i != 912] + [(912, [1.0, 0, 0, 0, 0, 0], 1)]  # same direction
    assert sorted(map(tuple, near_duplicate_vectors(frame).collect()), key=str) == _expected(rows)


def test_opposite_and_missing_vectors(spark):
    pair = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [-1.0, 0.0], 1)], SCHEMA)
    assert {tuple(r) for r in near_duplicate_vectors(pair).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert near_duplicate_vectors(pair.limit(0)).count() == 0
