"""Hard negatives against scores of all pairs, on small made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railfeed.llm import negatives
from railfeed.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string"


def _expected(rows, k, m):
    whole = [
        (i, [math.floor(16 * x) for x in v], label) for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for at, (name, a, label) in enumerate(whole):
        if name is None or name % 5:
            continue
        scored = [(-sum(x * y for x, y in zip(a, v, strict=False)), math.inf if i is None else i, other)
                  for j, (i, v, other) in enumerate(whole) if j != at]
        scored.sort(key=lambda s: s[:2])
        for minus, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:m]
            out += [(name, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(tuple(None if x == math.inf else x for x in row) for row in out)


@pytest.mark.parametrize("anchors_at_once", [8192, 9])
def test_equal_to_scores_of_all_pairs(spark, monkeypatch, anchors_at_once):
    search = negatives.best_in_windows
    monkeypatch.setattr(negatives, "best_in_windows", lambda *a: search(*a, parts=3, anchors_at_once=anchors_at_once))
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.4) + (d == i % 4) for d in range(4)], "abcd"[rng.randrange(4)]) for i in range(200)]
    rows += rows[:12]  # repeated rows and ids
    rows += [(205, None, "a"), (210, [1.0, None, 0.0, 0.0], "a"), (215, [float("nan")] * 4, "a"), (220, [1.0] * 4, None),
             (225, [float("inf"), 0.0, 0.0, 0.0], "b"), (230, [0.0] * 4, "a"), (235, [], "b"), (240, [1.0], "lonely"),
             (11, [1.0, 0.0, 0.0, 0.0], "b"), (12, [1.0, 0.0, 0.0, 0.0], "b")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 3, 4, scale=16)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 3, 4)


def test_missing_ids_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], "a"), (None, [1.0, 0.0], "a"), (None, [0.5, 0.0], "b"), (3, [0.5, 0.0], "b")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(frame, F.col("vec_id") % 5 == 0).orderBy("rank").collect()
    assert [(r.positive_id, r.negative_id, r.negative_score) for r in found] == [(None, 3, 32768), (None, None, 32768)]
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_stops_early_when_the_lists_allow(spark):
    """Rows that no window can take aren't scored, and the result stays whole."""
    import pandas as pd

    n = 4000
    data = np.zeros((n, 2), int)
    data[:, 0] = np.arange(n)
    block = pd.DataFrame({"vec_id": range(n), "label": 1, "row": range(n), "vector": list(data)})
    anchor = pd.DataFrame({"row": [-1], "label": [1], "vector": [[1, 0]], "lows": [[0]], "highs": [[n]]})
    search = negatives.Search(anchor, True, 3, 2)
    given = []
    enter = search._enter
    search._enter = lambda w, scores, ids: (given.extend(ids), enter(w, scores, ids))
    search.scan(block)
    assert search.found()["found_id"].tolist() == [n - 1, n - 2, n - 3]
    assert len(given) == 16
