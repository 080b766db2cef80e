"""The trie of conversation openings: which prefixes conversations share, and what sharing saves.

A node is a distinct sequence of first turns, named by a 128-bit digest (two
whole numbers) chained over them.  Nodes are counted by aggregation.  Totals of
subtrees are added up in shards: a minimal perfect hash gives each node of a
shard a slot, counts are scattered into flat arrays by slot, and each depth,
from the deepest up, is added to its parents' slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railfeed.llm.common import saved, stored

_NODE = ["n1", "n2"]
_PARENT = ["p1", "p2"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of each key (two numbers), another one for each level."""
    out = keys[:, 0] + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for part in (keys[:, 1], np.uint64(level)):
        out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB) ^ part
    return out ^ (out >> np.uint64(31))


class Slots:
    """A minimal perfect hash: n different keys get the slots 0 to n - 1.

    Keys that are alone at their place of a bit table get its rank as their
    slot; the others try again in the next, smaller table.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.tables, start, rest = [], 0, keys
        while len(rest):
            at = _mixed(rest, len(self.tables)) % np.uint64(2 * len(rest))
            alone = np.bincount(at.astype(np.int64), minlength=2 * len(rest)) == 1
            self.tables.append((alone, start + np.cumsum(alone) - 1))
            start += int(alone.sum())
            rest = rest[~alone[at]]
        self.keys = np.zeros_like(keys)
        self.keys[self._places(keys)] = keys

    def _places(self, keys: np.ndarray) -> np.ndarray:
        out, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, slots) in enumerate(self.tables):
            at = _mixed(keys[rest], level) % np.uint64(len(alone))
            out[rest[alone[at]]] = slots[at[alone[at]]]
            rest = rest[~alone[at]]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for one that has none: the key kept at the slot tells."""
        out = self._places(keys)
        return np.where((out >= 0) & (self.keys[out] == keys).all(axis=1), out, -1) if len(self.keys) else out


def add_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Totals of each node's subtree within ``nodes``, and its parent's conv_id where that is among them.

    The columns of totals already hold what comes from nodes elsewhere.
    """
    keys = nodes[_NODE].to_numpy(np.int64).view(np.uint64)
    table = Slots(keys)
    slot = table.find(keys)
    above = table.find(nodes[_PARENT].to_numpy(np.int64).view(np.uint64))
    depth = nodes["depth"].to_numpy()
    above[depth == 0] = -1

    def by_slot(column: np.ndarray) -> np.ndarray:
        out = np.empty(len(nodes), np.int64)
        out[slot] = column
        return out

    parent, names = by_slot(above), by_slot(nodes["conv_id"])
    children, leaves, tokens = (by_slot(nodes[name]) for name in _TOTALS)
    children += np.bincount(parent[parent >= 0], minlength=len(nodes))
    leaves += children == 0
    tokens += by_slot((nodes["n_convs"] - 1) * nodes["n_bytes"])
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        child = slot[level]
        child = child[parent[child] >= 0]
        np.add.at(leaves, parent[child], leaves[child])
        np.add.at(tokens, parent[child], tokens[child])
    known = pd.Series(names[above], nodes.index, "Int64").where(above >= 0)
    return nodes.assign(n_children=children[slot], n_leaves=leaves[slot], saved_tokens=tokens[slot], parent_conv_id=known)


def openings(turns: DataFrame) -> DataFrame:
    """One row per turn: the node that the conversation reaches with it, and the node before.

    Texts are hashed before they are dealt out, so only digests are moved.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    ordered = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
        .select("conv_id", "digest", "n_bytes", F.row_number().over(in_order).cast("long").alias("depth"),
                F.lead(F.lit(True)).over(in_order).isNull().alias("last"))
    )

    def chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = bytes(16)
        for batch in batches:
            before, after = [], []
            for digest, depth in zip(batch["digest"], batch["depth"], strict=True):
                before.append(node if depth > 1 else bytes(16))
                node = hashlib.blake2b(before[-1] + digest, digest_size=16).digest()
                after.append(node)
            (n1, n2), (p1, p2) = (np.frombuffer(b"".join(x), np.int64).reshape(-1, 2).T for x in (after, before))
            yield batch.drop(columns="digest").assign(n1=n1, n2=n2, p1=p1, p2=p2)

    return ordered.mapInPandas(
        chained, "conv_id long, n_bytes long, depth long, last boolean, n1 long, n2 long, p1 long, p2 long")


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its conv_ids in order, comma-joined.

    The ids pass as a stream, so a node may have any number of them.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for n1, n2, conv in zip(batch["n1"], batch["n2"], batch["conv_id"], strict=True):
                if node != (n1, n2):
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (n1, n2), hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*_NODE, "ends_sha256"])

    dealt = ends.select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    return dealt.mapInPandas(hashed, "n1 long, n2 long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, subtree_convs: int = 100_000, shard_nodes: int = 500_000
) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening of depth d is a sequence of first d turns, compared by role and
    text (null: empty); the one of depth 0 belongs to every conversation, and
    also to the conv_ids in ``conversations`` that have no turns.  A row has

    * ``conv_id``: the smallest conversation that starts so, ``depth``, and
      ``parent_conv_id``, the conv_id of the opening one turn shorter;
    * ``n_convs`` conversations that start so, ``n_children`` openings one turn
      longer, ``n_leaves`` openings below it, itself included, that nothing continues;
    * ``saved_tokens``: bytes of text that need not be stored or computed again
      if each opening below it, itself included, is kept once;
    * ``ends_sha256``: digest of the comma-joined conv_ids that end here, in order.

    Turns go by ``turn``, missing ones first and ties in any fixed order.  Rows
    without a conv_id don't count.  No conversations give no rows.

    Openings that more than ``subtree_convs`` conversations share are few, and
    are added up last; all below one of the others is added up in one task.
    """
    steps = stored(openings(turns))
    none = steps.where("depth = 1").select("conv_id")
    idle = saved((conversations or none).where("conv_id is not null").select("conv_id").distinct().join(
        none, "conv_id", "left_anti"))
    everyone = none.unionByName(idle)
    members, smallest = everyone.agg(F.count(F.lit(1)), F.min("conv_id")).first()

    nodes = stored(steps.groupBy(*_NODE, *_PARENT, "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    ).withColumns({name: F.lit(0).cast("long") for name in _TOTALS}))
    count, rows = nodes.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_convs"), F.lit(0))).first()
    most = max(subtree_convs, rows // 10_000)  # so fewer than 10,000 nodes are shared by more
    root = nodes.sparkSession.createDataFrame(
        [(0, 0, 0, 0, 0, 0, smallest, members, 0, 0, 0)] if members else [], nodes.schema)
    trunk = saved(nodes.where(F.col("n_convs") > most).unionByName(root))
    trunk_nodes = F.broadcast(trunk.select(*_NODE))
    below = F.broadcast(trunk.select(F.col("n1").alias("p1"), F.col("n2").alias("p2")))

    # where each conversation leaves the trunk is the top of the subtree that holds its other nodes
    tops = steps.join(below, _PARENT, "left_semi").join(trunk_nodes, _NODE, "left_anti").select(
        "conv_id", F.pmod(F.xxhash64(*_NODE), F.lit(count // shard_nodes + 1)).alias("shard"))
    branches = nodes.where(F.col("n_convs") <= most).join(tops, "conv_id")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", parent_conv_id long"
    added = stored(branches.groupBy("shard").applyInPandas(lambda group: add_up(group.drop(columns="shard")), schema))

    heads = added.where("parent_conv_id is null")
    totals = heads.groupBy(*_PARENT).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    ).withColumnsRenamed(dict(zip(_PARENT, _NODE, strict=True)))
    filled = trunk.drop(*_TOTALS).join(totals, _NODE, "left").select(
        *[F.coalesce(name, F.lit(0)).alias(name) if name in _TOTALS else name for name in nodes.columns])
    top = filled.groupBy().applyInPandas(add_up, schema)

    parents = F.broadcast(trunk.select(F.col("n1").alias("p1"), F.col("n2").alias("p2"), F.col("conv_id").alias("above")))
    whole = added.join(parents, _PARENT, "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above").unionByName(top)
    ends = steps.where("last").select(*_NODE, "conv_id").unionByName(
        idle.select(F.lit(0).cast("long").alias("n1"), F.lit(0).cast("long").alias("n2"), "conv_id"))
    return whole.join(digests_of_ends(ends), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
