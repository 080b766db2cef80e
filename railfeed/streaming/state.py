"""Per-key state functions for ``applyInPandasWithState``.

They run once per key per micro-batch with that key's rows in the batch and
the key's state.  No timeout is set: ids never expire.  (Plain first-seen
tracking needs no Python: it is a streaming ``min`` aggregation.)
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd


def _earliest(pdfs: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame | None:
    best = None
    for pdf in pdfs:
        if pdf.empty:
            continue
        row = pdf.sort_values(list(order), kind="stable").iloc[:1]
        if best is None or tuple(row[list(order)].iloc[0]) < tuple(best[list(order)].iloc[0]):
            best = row
    return best


def earliest_changes(order: Sequence[str], value_cols: Sequence[str], key_col: str):
    """State function: keep a key's earliest row; emit +1/-1 deltas when it changes.

    The state holds the order values and ``value_cols`` of the earliest row so
    far.  A row that arrives late but sorts earlier replaces it: the old
    values are retracted (-1) and the new ones added (+1).  Summing the
    deltas per value gives counts that stay right under late arrivals.
    """
    order = list(order)
    value_cols = list(value_cols)

    def fn(key, pdfs, state):
        best = _earliest(pdfs, order)
        if best is None:
            return
        new = tuple(best[order].iloc[0]) + tuple(best[value_cols].iloc[0])
        rows = []
        if state.exists:
            old = state.get
            if tuple(new[: len(order)]) >= tuple(old[: len(order)]):
                return
            rows.append((key[0], *old[len(order):], -1))
        rows.append((key[0], *new[len(order):], 1))
        state.update(new)
        yield pd.DataFrame(rows, columns=[key_col, *value_cols, "delta"])

    return fn
