"""Near-duplicate vectors: spherical k-means cells, and blocked cosine products within them.

The centres are fitted on a sample, and they decide only how the work is dealt
out, not what is found.  Two vectors within the allowed angle that fall into
different cells lie on either side of the plane between the two centres, so
one of them is within half that angle of it.  Each vector therefore also
visits the cells whose plane is that close, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table, saved, stored, with_group_values
from railfeed.llm.simhash import _merge, _roots
from railfeed.operators.graph import component_labels

_AT_ONCE = 1 << 21  # products looked at together


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: some component is not 0 and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision, short ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors, strict=True):
        row[:len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_cells(points: DataFrame, width: int, count: int, max_cells: int = 16_384, rounds: int = 5) -> np.ndarray:
    """Centres of about sqrt(``count``) / 2 cells, as rows of length 1.

    They are fitted by spherical k-means on about 64 points a cell.
    ``max_cells`` bounds them, and so what is sent to each task.
    """
    cells = min(max_cells, int(count**0.5 / 2) + 1)
    sample = saved(points.select("vector").sample(min(1.0, 64 * cells / count), seed=1).union(
        points.select("vector").limit(1)))
    centres = unit_rows(pd.Series([r.vector for r in sample.limit(cells).collect()]), width)
    for _ in range(rounds):
        def nearest(batches: Iterator[pd.DataFrame], centres: np.ndarray = centres) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = unit_rows(batch["vector"], width)
                yield pd.DataFrame({"cell": (rows @ centres.T).argmax(axis=1), "unit": list(rows)})

        dealt = sample.mapInPandas(nearest, "cell long, unit array<double>")
        means = dealt.groupBy("cell").agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("mean"))
        sums = np.array([r["mean"] for r in means.orderBy("cell").collect()])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = (sums / np.maximum(length, 1e-300))[length[:, 0] > 1e-9]
        if not len(centres):  # all means cancel out: any direction serves
            return np.eye(1, width)
    return centres


def visits(units: np.ndarray, centres: np.ndarray, gaps: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and a table of the cells that it has to visit, its own included."""
    near = units @ centres.T
    home = near.argmax(axis=1)
    behind = near[np.arange(len(near)), home][:, None] - near
    reach = np.sin(np.arccos(np.clip(threshold, -1, 1)) / 2) + 1e-9
    return home, behind <= gaps[home] * reach


def compare_block(block: pd.DataFrame, cell: int, width: int, threshold: float) -> pd.DataFrame:
    """Links among the rows of a cell, or between two of its blocks.

    Per row with links: the copies that it is linked with (``links``) and one
    row of its group in this block (``root``).  A pair that meets in two cells
    counts in the smaller one.
    """
    units = unit_rows(block["vector"], width)
    home, copies = block["home"].to_numpy(), block["copies"].to_numpy()
    second = block["second"].to_numpy()
    span = int(max(home.max(), block["cells"].map(max).max())) + 1
    visited = np.sort(np.repeat(np.arange(len(block)), block["cells"].map(len)) * span + np.concatenate(block["cells"]))
    links, parent = np.zeros(len(block), np.int64), np.arange(len(block))
    for rows in block.groupby("kind").indices.values():
        left, right = (rows, rows) if second.all() or not second.any() else (rows[~second[rows]], rows[second[rows]])
        step = max(1, _AT_ONCE // max(1, len(right)))
        for at in range(0, len(left), step):
            a, b = np.nonzero(units[left[at:at + step]] @ units[right].T >= threshold)
            a, b = left[a + at], right[b]
            if left is right:
                a, b = a[a < b], b[a < b]
            if not len(a):
                continue
            own_a, own_b = home[a] == cell, home[b] == cell
            other, host = np.where(own_a, home[b], home[a]), np.where(own_a, a, b)
            twice = np.isin(host * span + other, visited) & (other < cell)
            here = (own_a & own_b) | ((own_a | own_b) & ~twice)
            a, b = a[here], b[here]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _merge(parent, a, b)
    found = np.flatnonzero(links)
    point = block["point"].to_numpy()
    return pd.DataFrame({"point": point[found], "root": point[_roots(parent, found)], "links": links[found]})


def vector_links(points: DataFrame, width: int, count: int, threshold: float, block_rows: int = 16_384) -> DataFrame:
    """Links of the different vectors ``points`` (point, vector, kind, copies), as ``compare_block`` gives them.

    Only vectors of the same ``kind`` are compared.  A cell with more than
    ``block_rows`` vectors is dealt over several tasks by pairs of blocks.
    """
    centres = fit_cells(points, width, count)
    gaps = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    shared = points.sparkSession.sparkContext.broadcast((centres, gaps))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, gaps = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                home, near = visits(unit_rows(part["vector"], width), centres, gaps, threshold)
                yield part.assign(home=home, cells=[np.flatnonzero(row) for row in near])

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    placed = stored(points.mapInPandas(place, f"{schema}, home long, cells array<long>"))
    visiting = placed.withColumn("cell", F.explode("cells"))
    sizes = visiting.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("long").alias("blocks"))
    block = F.pmod(F.xxhash64("point"), "blocks")
    tiles = (
        visiting.join(F.broadcast(sizes), "cell")  # one row a cell
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "with"))
        .withColumn("high", F.greatest("block", "with"))
        .withColumn("second", F.col("block") == F.col("high"))
        .drop("blocks", "block", "with")
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return compare_block(rows, int(key[0]), width, threshold)

    return tiles.groupBy("cell", "low", "high").applyInPandas(compare, "point long, root long, links long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Groups of near-duplicate vectors among the rows of ``vectors`` (vec_id, embedding, label).

    Rows are linked when their labels are equal and their cosine is at least
    ``threshold`` (above 0).  ``n_links`` counts a row's links, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks the row with that id,
    the group's representative.  Repeated rows are linked like others, and each
    gets its row.  A row without a label, or whose vector is null, empty, zero
    or holds a null or non-finite component, is linked with nothing; so are
    vectors of different lengths.  A null vec_id is never the smallest unless
    the group has no other, and such a group keeps no row by ``kept``.
    """
    takes_part = F.col("label").isNotNull() & usable(F.col("embedding"))
    kind = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    keyed = vectors.select("vec_id", F.col("embedding").alias("vector"), F.when(takes_part, kind).alias("kind"))
    keyed = keyed.withColumn("key", F.when(F.col("kind").isNotNull(), F.sha2(
        F.concat_ws("/", "kind", F.col("vector").cast("string")), 256)))
    ids = stored(keyed.select("vec_id", "key"))
    points = stored(
        keyed.where("key is not null").groupBy("key")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"),
             F.any_value("vector").alias("vector"), F.any_value("kind").alias("kind"))
        .withColumn("point", F.monotonically_increasing_id())
    )
    count, width = points.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    alone = ids.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if count:
        found = saved(vector_links(points.select("point", "vector", "kind", "copies"), width, count, threshold))
        links = found.groupBy("point").agg(F.sum("links").alias("links"))
        edges = found.where("point <> root").select(F.col("point").alias("a"), F.col("root").alias("b")).distinct()
        labels = component_labels(links.select(F.col("point").alias("v")), edges).withColumnRenamed("v", "point")
        firsts = points.select("point", "first")
        smallest = labels.join(firsts, "point").groupBy("label").agg(F.min("first").alias("smallest"))
        groups = (
            points.select("key", "point", "first", "copies")
            .join(links, "point", "left")
            .join(labels.join(smallest, "label").select("point", "smallest"), "point", "left")
            .select("key", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("smallest", "first").alias("component_id"))
        )
        together = with_group_values(ids.where("key is not null"), saved(groups), "key", "copies")
        alone = alone.unionByName(together.select("vec_id", "n_links", "component_id"))
    return alone.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every vector of ``embeddings``."""
    return near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))
