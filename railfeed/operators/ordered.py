"""Order-dependent values over a whole table without a single-partition window.

A window ordered over the whole table (``lag`` or a running max with no
``partitionBy``) runs in one task.  Here the table is range-partitioned on
the order columns and sorted within partitions; each partition is scanned
once to get a small summary (row count, maximum), the summaries (one per
partition, so bounded by the partition count) are combined on the driver
into carries, and a second scan applies them.  The range-partitioned input
is checkpointed in between, so both scans see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railfeed.session import checkpoint_root


def _ranged(df: DataFrame, order: Sequence[str], place: str | None = None) -> DataFrame:
    """``df`` sorted over range partitions; ``place`` adds each row's partition and position there."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = max(spark.sparkContext.defaultParallelism, 1)
    df = df.checkpoint(eager=True)  # finding the ranges reads the table once more
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    if place:
        ranged = ranged.withColumn(place, F.monotonically_increasing_id())
    return ranged.checkpoint(eager=True)


def _summaries(ranged: DataFrame, value: str | None) -> dict[int, tuple[int, object]]:
    schema = "pid int, n long, hi " + ("long" if value else "long")

    def summarize(batches):
        import pyspark

        pid = pyspark.TaskContext.get().partitionId()
        n, hi = 0, None
        for b in batches:
            n += len(b)
            if value and len(b):
                m = b[value].max()
                hi = m if hi is None or m > hi else hi
        yield pd.DataFrame({"pid": [pid], "n": [n], "hi": [hi]})

    rows = ranged.mapInPandas(summarize, schema).collect()
    return {r.pid: (r.n, r.hi) for r in rows}


def with_global_index(df: DataFrame, order: Sequence[str], out: str = "seq") -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` over the whole table."""
    place = "__place_in_order"  # upper bits: the partition, lower 33 bits: the position in it
    ranged = _ranged(df, order, place)
    counts = ranged.groupBy(F.shiftright(place, 33).alias("__part")).count().orderBy("__part").collect()
    starts, total = [], 0
    for part, count in counts:
        starts.append((part, total))
        total += count
    starts = df.sparkSession.createDataFrame(starts, "__part long, __start long")
    position = F.col(place).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ranged.withColumn("__part", F.shiftright(place, 33))
        .join(F.broadcast(starts), "__part")  # one row per partition
        .select(*df.columns, (F.col("__start") + position).alias(out))
    )


def with_max_before(df: DataFrame, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly earlier in ``order``."""
    ranged = _ranged(df, order)
    summary = _summaries(ranged, value)
    carry, acc = {}, None
    for pid in sorted(summary):
        carry[pid] = acc
        hi = summary[pid][1]
        if hi is not None and not pd.isna(hi):
            acc = hi if acc is None else max(acc, hi)
    schema = T.StructType(ranged.schema.fields + [T.StructField(out, T.LongType(), True)])

    def scan(batches):
        import pyspark

        running = carry.get(pyspark.TaskContext.get().partitionId())
        for b in batches:
            b = b.copy()
            before = b[value].cummax().shift(1)
            if running is not None:
                before = before.where(before >= running, running)
            b[out] = before.astype("Int64")
            m = b[value].max() if len(b) else None
            if m is not None and not pd.isna(m):
                running = m if running is None else max(running, m)
            yield b

    return ranged.mapInPandas(scan, schema)


def with_neighbours(df: DataFrame, order: str, prev: str, nxt: str) -> DataFrame:
    """Add the previous and next value of column ``order`` (unique) in sort order."""
    indexed = with_global_index(df, [order], "__seq")
    left = indexed.select(F.col("__seq"), F.col(order))
    prev_side = left.select((F.col("__seq") + 1).alias("__seq"), F.col(order).alias(prev))
    next_side = left.select((F.col("__seq") - 1).alias("__seq"), F.col(order).alias(nxt))
    return (
        indexed.join(prev_side, "__seq", "left")
        .join(next_side, "__seq", "left")
        .drop("__seq")
    )


def with_runs(df: DataFrame, order: Sequence[str], key: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the 1-based number of the run of equal ``value`` within ``key``.

    Rows are taken in ``order`` (which must start with ``key``); ``key`` and
    ``value`` are text.  A new run starts at a key's first row and wherever
    ``value`` differs from the row before (null equals null).  The table is
    range-partitioned on ``order``, so one key may span several partitions (a
    key holding a large share of the rows is split across tasks).  A first
    scan summarises each partition (its first and last rows, the count of
    run starts in its last key); the driver folds the summaries, one per
    partition, into carries; a second scan numbers the rows.
    """
    ranged = _ranged(df, order)

    def _flags(b, before):
        k, v = b[key], b[value]
        pk, pv = k.shift(1), v.shift(1)
        if len(b) and before is not None:
            pk.iloc[0], pv.iloc[0] = before
        same_key = pk.eq(k)
        same_value = pv.eq(v) | (pv.isna() & v.isna())
        return (~(same_key & same_value)).astype("int64")

    def _numbered(b, before, carry):
        """Run numbers of a sorted batch, continuing ``carry`` = (key, count)."""
        f = _flags(b, before)
        k = b[key]
        segment = k.ne(k.shift(1)).cumsum()
        nums = f.groupby(segment).cumsum()
        if carry is not None and len(b) and k.iloc[0] == carry[0]:
            nums = nums.where(segment != 1, nums + carry[1])
        return nums

    def _text(x):
        return None if x is None or (isinstance(x, float) and pd.isna(x)) else str(x)

    def summarize(batches):
        import pyspark

        pid = pyspark.TaskContext.get().partitionId()
        before, carry, first, only_one = None, None, None, True
        for b in batches:
            if not len(b):
                continue
            nums = _numbered(b, before, carry)
            if first is None:
                first = (b[key].iloc[0], b[value].iloc[0])
            if b[key].nunique() > 1 or (carry is not None and carry[0] != b[key].iloc[0]):
                only_one = False
            carry = (b[key].iloc[-1], int(nums.iloc[-1]))
            before = (b[key].iloc[-1], b[value].iloc[-1])
        yield pd.DataFrame({
            "pid": [pid],
            "fk": [None if first is None else _text(first[0])],
            "fv": [None if first is None else _text(first[1])],
            "lk": [None if before is None else _text(before[0])],
            "lv": [None if before is None else _text(before[1])],
            "seg": [0 if carry is None else carry[1]],
            "one": [only_one and first is not None],
            "has": [first is not None],
        })

    rows = ranged.mapInPandas(
        summarize, "pid int, fk string, fv string, lk string, lv string, seg long, one boolean, has boolean"
    ).collect()
    carry_last, carry_count = {}, {}
    prev, running = None, None
    for r in sorted(rows, key=lambda r: r.pid):
        carry_last[r.pid], carry_count[r.pid] = prev, running
        if not r.has:
            continue
        # the partition's first row was counted as a run start; it is not one
        # when the previous partition ended with the same key and value
        continues = prev is not None and prev[0] == r.fk and prev[1] == r.fv
        if r.one:
            count = r.seg - (1 if continues else 0)
            running = (r.lk, running[1] + count) if running is not None and running[0] == r.lk else (r.lk, count)
        else:
            running = (r.lk, r.seg)
        prev = (r.lk, r.lv)

    schema = T.StructType(ranged.schema.fields + [T.StructField(out, T.IntegerType(), False)])

    def number(batches):
        import pyspark

        pid = pyspark.TaskContext.get().partitionId()
        before, carry = carry_last.get(pid), carry_count.get(pid)
        for b in batches:
            if not len(b):
                continue
            nums = _numbered(b, before, carry)
            b = b.copy()
            b[out] = nums.astype("int32")
            carry = (b[key].iloc[-1], int(nums.iloc[-1]))
            before = (b[key].iloc[-1], b[value].iloc[-1])
            yield b

    return ranged.mapInPandas(number, schema)
