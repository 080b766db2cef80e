"""The station network: stations linked when neighbours in a disruption section.

Iterative algorithms run as repeated joins and aggregations over the edge
and label tables.  Each round's result is checkpointed to the shared
checkpoint folder, which cuts the lineage (a lost executor recomputes one
round, not all of them) and keeps plans small.  Convergence tests bring one
number per round to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfeed.operators.decode import ELEMENT
from railfeed.session import checkpoint_root

_SECTIONS = "array<struct<section:struct<stations:array<struct<uicCode:string>>>>>"


def station_graph(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) from decoded elements (all versions of every disruption).

    Nodes: every station uicCode in publicationSections[].section.stations.
    Edges: distinct unordered pairs (a < b) of different codes at
    neighbouring positions of one stations array.
    """
    d = decoded.where(F.col("kind") == "DisruptionV3")
    secs = F.try_variant_get(F.col(ELEMENT), "$.publicationSections", _SECTIONS)
    codes = _cut(
        d.select(F.explode(secs).alias("p")).select(
            F.transform("p.section.stations", lambda s: s["uicCode"]).alias("codes")
        )
    )
    nodes = codes.select(F.explode("codes").alias("v")).distinct()
    return nodes, neighbour_pairs(codes).distinct()


def neighbour_pairs(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unordered pairs (a < b) of different values at neighbouring positions of the array ``codes``."""
    pairs = df.select(
        *keep,
        F.explode(
            F.arrays_zip(
                F.slice("codes", 1, F.greatest(F.size("codes") - 1, F.lit(0))).alias("a"),
                F.slice("codes", 2, F.greatest(F.size("codes") - 1, F.lit(0))).alias("b"),
            )
        ).alias("p")
    ).where(F.col("p.a") != F.col("p.b"))
    return pairs.select(*keep, F.least("p.a", "p.b").alias("a"), F.greatest("p.a", "p.b").alias("b"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node ``v`` the smallest node of its component, as ``label``.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and stay inside the component, so the loop
    ends, and at the fixpoint every component carries its smallest node.
    """
    both = _cut(_both_ways(edges))
    labels = _cut(nodes.select("v", F.col("v").alias("label")))
    while True:
        from_nb = both.join(labels, both.src == labels.v).select(
            F.col("dst").alias("v"), F.col("label")
        )
        step = labels.unionByName(from_nb).groupBy("v").agg(F.min("label").alias("label"))
        hop = step.alias("x").join(step.alias("y"), F.col("x.label") == F.col("y.v")).select(
            F.col("x.v").alias("v"), F.least(F.col("x.label"), F.col("y.label")).alias("label")
        )
        new = _cut(hop)
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per station the smallest code of its component, and the component size."""
    labels = component_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("station_uic_code"), F.col("label").alias("component_id"), "component_size"
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of the undirected station graph (parallel edges once).

    rank(v) = (1-d)/N + d * (sum over neighbours u of rank(u)/deg(u)
    + sum over isolated nodes w of rank(w)/N).  Isolated nodes all share one
    rank r with r = (1-d)/N + d*k*r/N (k of them), so their mass is a
    constant and each round is one join and one aggregation, checkpointed.
    Every ``check_every`` rounds the largest relative change is measured;
    iteration stops when it is below ``tol`` (the distance to the exact
    solution is then below about ``tol * d / (1 - d)``).  Every round shrinks
    the error by ``damping``, so that point is always reached.
    """
    both = _cut(_both_ways(edges))
    deg = both.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    base = _cut(
        nodes.join(deg, nodes.v == deg.src, "left").select(
            "v", F.coalesce("deg", F.lit(0)).alias("deg")
        )
    )
    counts = base.agg(F.count(F.lit(1)), F.count(F.when(F.col("deg") == 0, 1))).first()
    n, k = counts[0], counts[1]
    if n == 0:
        return base.select(F.col("v").alias("station_uic_code"), F.lit(0.0).alias("rank"))
    r_iso = ((1 - damping) / n) / (1 - damping * k / n)
    teleport = (1 - damping) / n + damping * k * r_iso / n
    iso = base.where(F.col("deg") == 0).select("v", F.lit(r_iso).alias("rank"))
    # Start from the degree-proportional split of the connected nodes' mass,
    # the exact answer without teleporting, which is close to the solution.
    total_deg = base.agg(F.sum("deg")).first()[0] or 1
    mass = 1.0 - k * r_iso
    cur = _cut(
        base.where(F.col("deg") > 0).select(
            "v", "deg", (F.lit(mass / total_deg) * F.col("deg")).alias("rank")
        )
    )
    for rounds in count(1):
        contrib = both.join(cur, both.src == cur.v).groupBy("dst").agg(
            F.sum(F.col("rank") / F.col("deg")).alias("inflow")
        )
        nxt = _cut(
            cur.join(contrib, cur.v == contrib.dst, "left").select(
                "v",
                "deg",
                (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("prev"),
            )
        )
        cur = nxt.drop("prev")
        if rounds % check_every == 0:
            change = nxt.agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))).first()[0]
            if change is None or change < tol:
                break
    ranked = cur.select("v", "rank").unionByName(iso)
    return ranked.select(F.col("v").alias("station_uic_code"), "rank")


def hops_from(nodes: DataFrame, edges: DataFrame, source: str | None = None) -> DataFrame:
    """Breadth-first distances from ``source`` (default: the smallest node code)."""
    spark = nodes.sparkSession
    both = _cut(_both_ways(edges))
    if source is None:
        first = nodes.agg(F.min("v")).first()[0]
        if first is None:
            return spark.createDataFrame([], "station_uic_code string, hops int")
        source = first
    seen = _cut(nodes.where(F.col("v") == F.lit(source)).select("v", F.lit(0).alias("hops")))
    frontier = seen
    level = 0
    while True:
        level += 1
        nxt = (
            frontier.join(both, frontier.v == both.src)
            .select(F.col("dst").alias("v"))
            .distinct()
            .join(seen, "v", "left_anti")
            .select("v", F.lit(level).alias("hops"))
        )
        nxt = _cut(nxt)
        if nxt.limit(1).count() == 0:
            break
        seen = _cut(seen.unionByName(nxt))
        frontier = nxt
    return seen.select(F.col("v").alias("station_uic_code"), F.col("hops").cast("int"))


def detour_hops(edges: DataFrame, blocked: DataFrame) -> DataFrame:
    """For each ``blocked`` edge (a, b): ``detour_hops``, the shortest way round without any of them.

    The searches of all pairs run together, each from both of its ends.  A pair
    is done once its two sides meet: what they reached by then includes the
    middle of a shortest path, so the smallest sum is its length.  A pair with a
    side that reaches nothing new has no way round (null).
    """
    blocked = _cut(blocked.select("a", "b").distinct())
    both = _cut(_both_ways(edges.join(blocked, ["a", "b"], "left_anti")))
    pair = ["a", "b"]
    reached = _cut(blocked.select(*pair, F.posexplode(F.array(*pair)).alias("side", "v"), F.lit(0).alias("hops")))
    front, found = reached, []
    for hops in count(1):
        step = front.join(both, front.v == both.src).select(*pair, "side", F.col("dst").alias("v")).distinct()
        front = _cut(step.join(reached, [*pair, "side", "v"], "left_anti").withColumn("hops", F.lit(hops)))
        reached = reached.unionByName(front)
        here, there = (reached.where(F.col("side") == side).withColumnRenamed("hops", f"h{side}").drop("side") for side in (0, 1))
        met = _cut(here.join(there, [*pair, "v"]).groupBy(*pair).agg(F.min(F.col("h0") + F.col("h1")).cast("int").alias("detour_hops")))
        found.append(met)
        alive = front.groupBy(*pair).agg(F.count_distinct("side").alias("sides")).where("sides = 2")
        open_pairs = _cut(alive.join(met, pair, "left_anti").select(*pair))
        if open_pairs.isEmpty():
            break
        front = front.join(open_pairs, pair, "left_semi")
        reached = _cut(reached.join(open_pairs, pair, "left_semi"))
    ways = found[0]
    for met in found[1:]:
        ways = ways.unionByName(met)
    return blocked.join(ways, pair, "left")
