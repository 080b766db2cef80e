"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

Candidates are sorted once by each component.  An anchor reads these lists
from the end its own component favours, and every row it meets is scored in
full.  The components at the depth reached bound the score of all rows not met
yet, so an anchor stops once that bound is below the last place of each of its
windows.  Scores are inner products of whole numbers, so they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railfeed.llm.common import stored

_NONE = -(1 << 62)  # score of an empty place
_LAST = (1 << 63) - 1  # stands for a missing id, which comes after all others
_LARGEST = 1 << 27


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(rows, vectors, strict=True):
        row[:len(v)] = v
    return rows


class Search:
    """The best rows for each window of some anchors, over blocks of candidates."""

    def __init__(self, anchors: pd.DataFrame, same_label: bool, places: int, width: int) -> None:
        self.same_label = same_label
        self.width = width
        self.vectors = _matrix(anchors["vector"], width)
        self.labels = anchors["label"].to_numpy()
        self.rows = anchors["row"].to_numpy()
        sizes = anchors["lows"].map(len).to_numpy()
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.low = np.concatenate([*anchors["lows"], []]).astype(np.int64)
        self.high = np.concatenate([*anchors["highs"], []]).astype(np.int64)
        self.scores = np.full((len(self.low), places), _NONE)
        self.ids = np.full((len(self.low), places), _LAST)

    def _enter(self, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= max(self.low[window], self.scores[window, -1])) & (scores <= self.high[window])
        if fits.any():
            scores, ids = np.append(self.scores[window], scores[fits]), np.append(self.ids[window], ids[fits])
            best = np.lexsort((ids, -scores))[:self.scores.shape[1]]
            self.scores[window], self.ids[window] = scores[best], ids[best]

    def scan(self, block: pd.DataFrame) -> None:
        """Look for better rows in a block of candidates."""
        data, ids = _matrix(block["vector"], self.width), block["vec_id"].to_numpy()
        labels, rows = block["label"].to_numpy(), block["row"].to_numpy()
        n = len(data)
        order = np.argsort(data, axis=0)
        lists = np.take_along_axis(data, order, axis=0)
        depths = np.unique(np.minimum(n, 16 * 4 ** np.arange(12)))
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        # the highest score that a row not met at each depth can have
        bounds = np.stack([up @ lists[n - d] + down @ lists[d - 1] for d in depths], axis=1)
        bounds[:, -1] = _NONE - 1  # all rows are met
        largest = int(np.abs(data).max(initial=0)) * int(np.abs(self.vectors).max(initial=0)) * self.width
        exact = np.float64 if largest < 1 << 53 else np.int64
        data, vectors = data.astype(exact), self.vectors.astype(exact)
        for label in np.unique(self.labels):
            fits = (labels == label) == self.same_label
            for a in np.flatnonzero(self.labels == label):
                windows = range(self.starts[a], self.ends[a])
                signs = np.sign(self.vectors[a])
                new, step = fits & (rows != self.rows[a]), -1
                while windows:
                    last = min(max(self.low[w], self.scores[w, -1]) for w in windows)
                    if step >= 0 and bounds[a, step] < last:
                        break
                    # with all places taken, go on to where the bound falls below them
                    full = all(self.scores[w, -1] > _NONE for w in windows)
                    step = int(np.argmax(bounds[a] < last)) if full else step + 1
                    met = new
                    if depths[step] < n:
                        met = np.zeros(n, bool)
                        met[order[n - depths[step]:, signs > 0]] = True
                        met[order[:depths[step], signs < 0]] = True
                        met &= new
                    at = np.flatnonzero(met)
                    scores = (data[at] @ vectors[a]).astype(np.int64)
                    for w in windows:
                        self._enter(w, scores, ids[at])
                    new = new & ~met

    def found(self) -> pd.DataFrame:
        window, place = np.nonzero(self.scores > _NONE)
        anchor = np.searchsorted(self.ends, window, side="right")
        return pd.DataFrame({
            "row": self.rows[anchor], "window": window - self.starts[anchor],
            "found_id": self.ids[window, place], "score": self.scores[window, place],
        })


def best_in_windows(
    anchors: DataFrame, rows: DataFrame, same_label: bool, places: int, width: int,
    parts: int = 32, anchors_at_once: int = 8192,
) -> DataFrame:
    """The first ``places`` rows for each window of each anchor, by score, then vec_id.

    ``anchors`` has a window [lows[i], highs[i]] for each i.  Anchors are taken
    in blocks, and each meets the rows in ``parts`` streams, so a task holds
    one block of anchors and one batch of rows, whatever the table's size.
    """
    blocks = -(-anchors.count() // anchors_at_once) or 1
    part, block = F.pmod(F.xxhash64("row"), F.lit(parts)), F.pmod(F.xxhash64("row"), F.lit(blocks))
    none = F.array().cast("array<long>")
    columns = ["tile", "candidate", "row", "vec_id", "label", "vector", "lows", "highs"]
    asking = anchors.withColumn("candidate", F.lit(False)).withColumn(
        "tile", F.explode(F.sequence(block * parts, block * parts + (parts - 1))))
    asked = rows.withColumns({"candidate": F.lit(True), "lows": none, "highs": none}).withColumn(
        "tile", F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b * parts + part)))
    tiles = asking.select(columns).unionByName(asked.select(columns))
    tiles = tiles.repartitionById(blocks * parts, F.col("tile").cast("int")).sortWithinPartitions("tile", "candidate")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, waiting, current = None, [], None
        for batch in batches:
            for name, group in batch.groupby("tile"):
                if name != tile:
                    if current:
                        yield current.found()
                    tile, waiting, current = name, [], None
                if current is None:
                    waiting.append(group[~group["candidate"]])
                group = group[group["candidate"]]
                if len(group):
                    current = current or Search(pd.concat(waiting), same_label, places, width)
                    current.scan(group)
        if current:
            yield current.found()

    found = tiles.mapInPandas(search, "row long, window int, found_id long, score long")
    first = Window.partitionBy("row", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= places).withColumn(
        "found_id", F.when(F.col("found_id") != _LAST, F.col("found_id")))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    low: int = 30, high: int = 90, scale: int = 256,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the
    anchors.  A component x counts as floor(``scale`` * x), and a row's score
    is its inner product with the anchor.  Higher scores come first, ties by
    vec_id.  An anchor's positives are the first other rows of its label.  For
    each, the first rows of other labels with ``low`` to ``high`` percent of the
    positive's score are returned.

    Repeated rows count one by one.  A missing vec_id comes last among ties.
    Of vectors of different lengths the shorter is filled up with zeros.  Rows
    without a label or vector take no part, nor do vectors with a null or
    non-finite component, or one of over 2**27 after scaling.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < _LARGEST))
    rows = stored(
        vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & fine)
        .select(F.coalesce("vec_id", F.lit(_LAST)).alias("vec_id"), "label",
                whole.cast("array<int>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    any_score = anchors.withColumns({"lows": F.array(F.lit(_NONE + 1)), "highs": F.array(F.lit(-_NONE))})
    likes = stored(best_in_windows(any_score, rows, True, positives, width).select(
        "row", F.col("rank").alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
        # whole scores s with low * score <= 100 * s <= high * score
        F.ceil(F.col("score") * F.lit(low).cast("decimal(10,0)") / 100).cast("long").alias("least"),
        F.floor(F.col("score") * F.lit(high).cast("decimal(10,0)") / 100).cast("long").alias("most")))
    ordered = F.sort_array(F.collect_list(F.struct("place", "least", "most")))  # `positives` at most
    windows = likes.groupBy("row").agg(ordered.alias("w")).select(
        "row", F.col("w.least").alias("lows"), F.col("w.most").alias("highs"))
    found = best_in_windows(anchors.join(windows, "row"), rows, False, negatives, width)
    return (
        found.withColumn("place", F.col("window") + 1)
        .join(likes, ["row", "place"])
        .join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
        .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score"))
    )
