"""A Merkle tree over a table: one digest for all rows, and a proof of each row.

Rows are the leaves of one tree for each group, in the order of their keys; the
groups' roots are the leaves of a last tree. A parent is the digest of its
children's digests. While it is hashed, it keeps a copy of the hash state before
each child, so that a changed child is folded in from that state with the
siblings to its right alone; nothing to its left is hashed again.

A tree is folded in blocks of consecutive nodes, each in a task of its own, so a
group may hold any share of the rows. Only digests are sorted and moved, never
the rows themselves. Rows equal in key are ordered by their digests; equal rows
are leaves of their own. An empty table gives no rows. A null group is a group.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import broadcastable, materialize
from quire.session import ship_package

FAN = 2
# Levels of a tree that one task folds at a time: 4,096 nodes.
LEVELS = 12


def row_digest(values: dict[str, Column]) -> Column:
    """SHA-256 over values in the given order: '-' for null, else length in bytes, ':' and the value as text."""
    texts = [v.cast("string") for v in values.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Block:
    """Consecutive nodes folded over some levels; every parent's hash state before each child is kept."""

    def __init__(self, nodes: list[str], levels: int):
        self.steps = []
        for _ in range(levels):
            states, left, right, parents = [], [], [], []
            for a in range(0, len(nodes), FAN):
                children = nodes[a : a + FAN]
                state = hashlib.sha256()
                for k, child in enumerate(children):
                    states.append(state.copy())
                    left.append("".join(children[:k]))
                    right.append("".join(children[k + 1 :]))
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.steps.append((states, left, right))
            nodes = parents
        self.nodes = nodes

    def path(self, at: int) -> list[tuple]:
        """(state, left siblings, right siblings) of the node at ``at`` and of the nodes above it."""
        out = []
        for states, left, right in self.steps:
            out.append((states[at], left[at], right[at]))
            at //= FAN
        return out


def fold(node: str, path: list[tuple]) -> str:
    """The digest at the end of a path whose first node is replaced."""
    for state, _, right in path:
        state = state.copy()
        state.update((node + right).encode())
        node = state.hexdigest()
    return node


def _height(size: int, levels: int) -> int:
    """Levels, at most ``levels``, that a block of a tree with ``size`` nodes is folded over."""
    height = 0
    while size > 1 and height < levels:
        size = -(-size // FAN)
        height += 1
    return height


NODES = "tree string, place bigint, size bigint, digest string"


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FAN**levels).cast("bigint").alias("block")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of nodes."""

    def parent(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        top = Block(block["digest"].tolist(), _height(size, levels)).nodes[0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // FAN**levels)], "digest": [top]})

    return materialize(nodes.groupBy("tree", _block(levels)).applyInPandas(parent, NODES), "blocks")


PATHS = "tree string, place bigint, left array<string>, right array<string>, top string"


def _paths(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """The siblings on the way from each node to the top of its tree; ``largest`` is the size of the largest tree."""
    if largest <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", none.alias("left"), none.alias("right"), F.col("digest").alias("top"))
    above = _paths(_blocks(nodes, levels), -(-largest // FAN**levels), levels).withColumnRenamed("place", "block")

    def climb(_: tuple, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        up = above.iloc[0]
        block = Block(nodes["digest"].tolist(), _height(int(nodes["size"].iloc[0]), levels))
        paths = [block.path(i) for i in range(len(nodes))]
        return pd.DataFrame({
            "tree": nodes["tree"].tolist(),
            "place": nodes["place"].tolist(),
            "left": [[left for _, left, _ in p] + list(up["left"]) for p in paths],
            "right": [[right for _, _, right in p] + list(up["right"]) for p in paths],
            "top": up["top"],
        })

    grouped = nodes.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", "block"))
    return materialize(grouped.applyInPandas(climb, PATHS), "paths")


def _placed(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Leaves with their place in their tree and the tree's size, and the size of the largest tree."""
    dealt = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = materialize(dealt.withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "leaves")
    # One row for each task and tree: where the tree's rows of that task begin.
    runs = dealt.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    runs = materialize(runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")), "runs")
    largest = runs.agg(F.max("size")).collect()[0][0] or 0
    runs = F.broadcast(runs) if broadcastable(runs) else runs
    return dealt.join(runs, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift"), largest


def prove_rows(rows: DataFrame, key: str, group: str, digest: Column, claim: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) for every row.

    ``digest`` is a row's leaf and ``claim`` the leaf that somebody presents for
    it (default: the same). ``folded_root`` is the root that the claim and the
    proof lead to; ``verified`` says whether it is the table's. The proof, given
    by its digest, is the siblings on the way to the root, left to right. A task
    folds ``levels`` levels of a tree at a time.
    """
    ship_package(rows.sparkSession)
    # The prefix keeps the order of groups and puts null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    claimed = digest if claim is None else claim
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), claimed.alias("claim"))
    # Written first: the sort below reads its input twice, and should read digests then, not rows.
    leaves = materialize(leaves.withColumn("claim", F.when(F.col("claim") != F.col("digest"), F.col("claim"))), "digests")
    placed, largest = _placed(leaves, ["key", "digest", "claim"])
    blocks = _blocks(placed.select("tree", "place", "size", "digest"), levels)
    inner = _paths(blocks, -(-largest // FAN**levels), levels)

    tops = inner.select("tree", "top").distinct()
    tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"))
    tops, groups = _placed(tops, ["key"])
    tops = materialize(tops, "subroots")
    outer = _paths(tops.select("tree", "place", "size", "digest"), groups, levels)
    outer = outer.drop("tree").join(tops.select("place", F.col("key").alias("tree")), "place").select(
        "tree", F.col("left").alias("outer_left"), F.col("right").alias("outer_right"), F.col("top").alias("root")
    )
    above = inner.join(F.broadcast(outer) if broadcastable(outer) else outer, "tree").select(
        "tree", F.col("place").alias("block"), F.col("top").alias("subroot"), "root",
        F.concat("left", "outer_left").alias("left"), F.concat("right", "outer_right").alias("right"),
    )

    def prove(_: tuple, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        up = above.iloc[0]
        block = Block(nodes["digest"].tolist(), _height(int(nodes["size"].iloc[0]), levels))
        upper = [(hashlib.sha256(left.encode()), left, right) for left, right in zip(up["left"], up["right"])]
        rest = "".join(left + right for _, left, right in upper)
        proofs, roots = [], []
        for i, (leaf, claim) in enumerate(zip(nodes["digest"], nodes["claim"])):
            path = block.path(i)
            proofs.append(_digest("".join(left + right for _, left, right in path) + rest))
            roots.append(fold(claim or leaf, path + upper))
        return pd.DataFrame({
            key: nodes["key"].tolist(), "leaf": nodes["digest"].tolist(), "subroot": up["subroot"], "root": up["root"],
            "proof_sha256": proofs, "folded_root": roots, "verified": [r == up["root"] for r in roots],
        })

    kind = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return placed.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", "block")).applyInPandas(prove, schema)
