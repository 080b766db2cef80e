"""Removal of long passages that occur more than once in a corpus, to the byte.

A suffix array over every byte would be many times the size of the text, so
the index holds sampled suffixes.  Each stretch of ``match`` bytes is filed
under the smallest hash of the short windows in it.  That choice depends on the
stretch alone, so equal stretches are filed under equal keys wherever they are, and
neighbouring stretches mostly share one: a run of them is one entry.

Entries are kept in an index family.  A new batch becomes an array of its own
ordered by key, is merge-scanned against the existing levels, and levels of
equal size merge into one of twice the size, so each entry is rewritten only
a logarithmic number of times.  Keys that occur twice are candidates, which are
then compared stretch by stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table, stored

KEY_BYTES = 100
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_ENTRY = "key long, run long, n long, loops boolean"


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width``-byte window, by doubling the hashed length."""
    step = np.frombuffer(data, np.uint8).astype(np.uint64) + _MIX[2]
    whole, done, size = None, 0, 1
    while True:
        if width & size:
            if whole is None:
                whole = step
            else:
                n = len(data) - done - size + 1
                whole = (whole[:n] * _MIX[0]) ^ (step[done:done + n] * _MIX[1])
                whole ^= whole >> np.uint64(31)
            done += size
        if done == width:
            return whole * _MIX[2]
        n = len(data) - 2 * size + 1
        step = (step[:n] * _MIX[0]) ^ (step[size:size + n] * _MIX[1])
        step ^= step >> np.uint64(29)
        size *= 2


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    least, size = values, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def runs_of(data: bytes, match: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """Runs of stretches filed under one key: (key, run hash, first, last, loops).

    ``first`` and ``last`` are the starts of the run's first and last stretch.
    ``loops`` marks a run whose key occurs twice in it: only such a run can hold
    the same stretch twice.
    """
    if len(data) < match:
        return
    hashes = window_hashes(data, KEY_BYTES)
    keys = _least_in_windows(hashes, match - KEY_BYTES + 1)
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    for first, end in zip(edges, edges[1:], strict=False):
        key = keys[first]
        loops = np.count_nonzero(hashes[first:end + match - KEY_BYTES] == key) > 1
        run = xxhash.xxh3_64_intdigest(data[first:end + match - 1])
        yield int(key.view(np.int64)), run - (1 << 64) if run >> 63 else run, first, end - 1, loops


class SuffixIndex:
    """Levels of entries (key, run, n, first, loops); see the module's text."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.matches: list[DataFrame] = []

    @staticmethod
    def _array(entries: DataFrame) -> DataFrame:
        merged = entries.groupBy("key", "run").agg(
            F.sum("n").alias("n"), F.min("first").alias("first"), F.max("loops").alias("loops")
        )
        return stored(merged.sortWithinPartitions("key", "run"))

    def add(self, entries: DataFrame) -> None:
        """Index a batch; keys it shares with itself or an older level are matches."""
        size, batch = 1, self._array(entries)
        twice = batch.groupBy("key").agg(F.sum("n").alias("n"), F.max("loops").alias("loops"))
        self.matches.append(twice.where("n > 1 or loops").select("key"))
        self.matches += [batch.select("key").join(level.select("key"), "key", "left_semi") for _, level in self.levels]
        while self.levels and self.levels[-1][0] == size:
            batch = self._array(self.levels.pop()[1].unionByName(batch))
            size *= 2
        self.levels.append((size, batch))

    def repeated(self) -> DataFrame:
        """Entries whose key occurs more than once, over all levels."""
        keys = reduce(DataFrame.unionByName, self.matches).distinct()
        entries = reduce(DataFrame.unionByName, [level for _, level in self.levels])
        return self._array(entries.join(keys, "key", "left_semi"))


def _ranges(flags: np.ndarray) -> list[int]:
    """Starts and ends (inclusive) of the runs of true values, one after the other."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    edge[1::2] -= 1
    return edge.tolist()


def _shared_stretches(runs: pd.DataFrame, match: int) -> pd.DataFrame:
    """Per run, the ranges of its stretches that occur twice or more in ``runs``.

    Equal stretches have equal keys, so runs of many keys are counted at once.
    """
    sizes = runs["context"].map(len).to_numpy()
    hashes = window_hashes(b"".join(runs["context"]), match)
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(hashes)]
    inside = np.arange(match, len(hashes) + match) <= np.cumsum(sizes)[owner]
    _, code = np.unique(hashes[inside], return_inverse=True)
    total = np.bincount(code, weights=runs["n"].to_numpy()[owner[inside]])
    parts = np.split(total[code] > 1, np.cumsum(sizes - match + 1)[:-1])
    return pd.DataFrame({"key": runs["key"].to_numpy(), "run": runs["run"].to_numpy(), "ranges": [_ranges(p) for p in parts]})


def _compared(contexts: DataFrame, match: int, most_runs: int) -> DataFrame:
    """For runs of text under one key, which of their stretches occur elsewhere.

    Most keys have few different runs, which are compared together.  Keys with
    more than ``most_runs`` could outgrow a task; their stretches are counted
    by hash over the cluster instead.
    """
    sizes = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("runs"))
    sized = contexts.join(sizes, "key")

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            whole = held["key"] != held["key"].iloc[-1]  # the last key may go on in the next batch
            if whole.any():
                yield _shared_stretches(held[whole], match)
                held = held[~whole]
        if held is not None:
            yield _shared_stretches(held, match)

    def apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                hashes = window_hashes(bytes(row.context), match).view(np.int64)
                yield pd.DataFrame({"key": row.key, "run": row.run, "n": row.n, "at": np.arange(len(hashes)), "stretch": hashes})

    few = (
        sized.where(F.col("runs") <= most_runs).select("key", "run", "n", "context")
        .repartition("key").sortWithinPartitions("key")
        .mapInPandas(together, "key long, run long, ranges array<int>")
    )
    single = sized.where(F.col("runs") > most_runs).select("key", "run", "n", "context").mapInPandas(
        apart, "key long, run long, n long, at int, stretch long"
    )
    often = single.groupBy("stretch").agg(F.sum("n").alias("total")).where("total > 1").select("stretch")
    many = single.join(often, "stretch").groupBy("key", "run").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("at")), lambda x: F.array(x, x))).alias("ranges")
    )
    return few.unionByName(many)


def repeated_passages(
    docs: DataFrame, text: str = "text", match: int = 400, batches: int = 4, most_runs: int = 20_000
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its bytes, the removed runs and what is left.

    A byte is removed if a string of ``match`` bytes that covers it starts
    anywhere else as well, in the same text or another; all occurrences go,
    the first included.  Texts are UTF-8 bytes and null is empty, strings
    never cross texts, and overlaps count.  Returns ``doc_id``, ``n_bytes``,
    ``removed`` (starts and ends of the removed runs, end exclusive) and
    ``kept`` (the remaining bytes).  Repeated rows are occurrences of their own.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.col(text).alias("text"))

    def sample(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found: dict = {}
            for row, value in zip(part["id"], part["text"], strict=True):
                for key, run, _, _, loops in runs_of((value or "").encode(), match):
                    n, _ = found.get((row, key, run), (0, False))
                    found[row, key, run] = n + 1, loops
            columns = [*zip(*found, strict=True)] or [(), (), ()]
            yield pd.DataFrame({
                "id": np.array(columns[0], np.int64), "key": np.array(columns[1], np.int64),
                "run": np.array(columns[2], np.int64), "n": np.array([n for n, _ in found.values()], np.int64),
                "loops": np.array([x for _, x in found.values()], bool),
            })

    entries = stored(rows.select("id", "text").mapInPandas(sample, f"id long, {_ENTRY}"))
    index = SuffixIndex()
    for k in range(batches):
        batch = entries.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == k)
        index.add(batch.withColumnRenamed("id", "first"))
    repeated = index.repeated()

    # A run found twice as a whole is settled.  The others are compared with
    # the different runs under their key, each taken from its first document.
    open_keys = repeated.groupBy("key").agg(
        F.count(F.lit(1)).alias("runs"), F.min("n").alias("least"), F.max("loops").alias("loops")
    ).where("(runs > 1 and least = 1) or loops").select("key")
    wanted = repeated.join(open_keys, "key", "left_semi").groupBy(F.col("first").alias("id")).agg(
        F.collect_list(F.struct("key", "run", "n")).alias("runs")
    )

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for value, runs in zip(part["text"], part["runs"], strict=True):
                counts, data = {(r["key"], r["run"]): r["n"] for r in runs}, (value or "").encode()
                found = [
                    (key, run, counts.pop((key, run)), data[first:last + match])
                    for key, run, first, last, _ in runs_of(data, match) if (key, run) in counts
                ]
                yield pd.DataFrame(found, columns=["key", "run", "n", "context"])

    contexts = rows.select("id", "text").join(wanted, "id").select("text", "runs").mapInPandas(
        cut, "key long, run long, n long, context binary"
    ).dropDuplicates(["key", "run"])
    partly = _compared(stored(contexts), match, most_runs)
    settled = repeated.where("n > 1").select("key", "run", F.lit(None).cast("array<int>").alias("ranges"))
    verdicts = stored(settled.unionByName(partly.where(F.size("ranges") > 0)).groupBy("key", "run").agg(
        # a settled run goes as a whole, whatever the comparison says
        F.when(F.count("ranges") == F.count(F.lit(1)), F.first("ranges", ignorenulls=True)).alias("ranges")
    ))
    marks = entries.select("id", "key", "run").join(verdicts, ["key", "run"]).groupBy("id").agg(
        F.collect_list(F.struct("key", "run", "ranges")).alias("marks")
    )

    def remove(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            done = []
            for value, marked in zip(part["text"], part["marks"], strict=True):
                data = (value or "").encode()
                done.append((len(data), *_without(data, marked, match)))
            out = pd.DataFrame(done, columns=["n_bytes", "removed", "kept"], index=part.index)
            yield pd.concat([part["doc_id"].astype("Int64"), out], axis=1)

    return rows.join(marks, "id", "left").select("doc_id", "text", "marks").mapInPandas(
        remove, "doc_id long, n_bytes long, removed array<int>, kept binary"
    )


def _without(data: bytes, marked: list | None, match: int) -> tuple[list[int], bytes]:
    """Removed runs (starts and ends) and remaining bytes of one text."""
    if marked is None or not len(marked):
        return [], data
    ranges = {(m["key"], m["run"]): m["ranges"] for m in marked}
    edge = np.zeros(len(data) + 1, np.int32)
    for key, run, first, last, _ in runs_of(data, match):
        if (key, run) in ranges:
            found = ranges[key, run]
            found = [0, last - first] if found is None else found
            np.add.at(edge, first + np.asarray(found[::2], np.int64), 1)
            np.add.at(edge, first + np.asarray(found[1::2], np.int64) + match, -1)
    gone = np.cumsum(edge[:-1]) > 0
    removed = _ranges(gone)
    removed[1::2] = [end + 1 for end in removed[1::2]]
    return removed, np.frombuffer(data, np.uint8)[~gone].tobytes()


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that repeat."""
    left = repeated_passages(corpus_table(spark, folder, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.expr("size(removed) div 2").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
