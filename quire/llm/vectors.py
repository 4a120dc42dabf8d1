"""Near-duplicate embeddings, found in a forest of random-projection trees.

A tree parts the vectors again and again along random directions. Vectors close
to a boundary go to both sides, so that a similar pair is seldom parted, and a
pair that one tree parts meets in another. Vectors that share a leaf are compared
exactly. The trees are fitted on a bounded sample, and every vector is sent down
all of them. Leaves that are still large are split again by trees fitted on samples
of their own, so a leaf's size does not grow with the table. A node with many of
its vectors at its boundary is a group of near copies, whose rows would multiply at
every further level: it stays one leaf, which is compared block by block if it is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import smallest_keys
from quire.llm.samples import bounded_sample
from quire.operators.joins import materialize
from quire.session import ship_package

TREES = 8
# Vectors that a leaf should hold, and vectors of one block of a leaf.
LEAF, BLOCK = 800, 2048
# A node is cut where its sides, as shares of it raised to this power, add up to least, and stays whole if that is over 1.
# So both sides of an even cut may hold 1.3 times the node's vectors together, and less if the cut is uneven.
SPREAD_POWER = 1.6
# Shares of a node's vectors below the places where it may be cut. A group of near copies covers seldom all of them.
CUTS = (0.5, 0.25, 0.75)
# Vectors that the trees are fitted on, at most this many and at most this many numbers in all.
SAMPLE_VECTORS, SAMPLE_NUMBERS = 20_000, 16_000_000
# Vectors that a large leaf is split again by, and the least that a node's boundary is fitted on.
LEAF_SAMPLE, NODE_SAMPLE = 4_000, 16
# A leaf of more than so many times the wanted vectors is split again.
LARGE = 4


def _along(x: np.ndarray, seed: int, node: int) -> np.ndarray:
    """Places of vectors along the random direction of a tree's node."""
    direction = np.random.default_rng([seed, node]).standard_normal(x.shape[1])
    return x @ (direction / np.linalg.norm(direction))


def _margin(similarity: float, size: int) -> float:
    """Half the usual difference of two unit vectors of a given similarity along a random direction."""
    return 0.5 * float(np.sqrt(2 * (1 - similarity) / size))


def grow_tree(x: np.ndarray, share: float, similarity: float, seed: int, leaf: int = LEAF) -> list[float]:
    """The boundary of each node of a tree over unit vectors ``x``, which are ``share`` of all.

    A node comes before its left side, and that before its right side; a leaf is nan.
    """
    margin = _margin(similarity, x.shape[1])
    tree: list[float] = []
    stack = [np.arange(len(x))]
    while stack:
        rows = stack.pop()
        limit = float("nan")
        if len(rows) / share > leaf and len(rows) >= NODE_SAMPLE:
            value = _along(x[rows], seed, len(tree))
            sides = [(value <= cut + margin, value > cut - margin, cut) for cut in np.quantile(value, CUTS).tolist()]
            cost = [left.mean() ** SPREAD_POWER + right.mean() ** SPREAD_POWER for left, right, _ in sides]
            if min(cost) <= 1:
                left, right, limit = sides[int(np.argmin(cost))]
                stack += [rows[right], rows[left]]
        tree.append(limit)
    return tree


def leaves_of(tree: list[float], x: np.ndarray, similarity: float, seed: int) -> Iterator[np.ndarray]:
    """For each leaf, in a fixed order, the numbers of the vectors that reach it."""
    margin = _margin(similarity, x.shape[1])
    stack = [np.arange(len(x))]
    for node, limit in enumerate(tree):
        rows = stack.pop()
        if np.isnan(limit):
            yield rows
        elif len(rows):
            value = _along(x[rows], seed, node)
            stack += [rows[value > limit - margin], rows[value <= limit + margin]]
        else:
            stack += [rows, rows]


def _unit(column: pa.Array) -> np.ndarray:
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare_leaf(x: np.ndarray, copies: np.ndarray, block: np.ndarray, before: list, similarity: float) -> tuple:
    """(links, root) for each vector of a leaf.

    Links count pairs that share none of the leaves in ``before``, where they
    have been counted, each as often as the other vector occurs. Root is the
    first vector that links lead to inside the leaf.
    """
    link = x @ x.T >= similarity
    np.fill_diagonal(link, False)
    if block.min() != block.max():
        link &= block[:, None] != block[None, :]
    root = np.arange(len(x))
    while True:
        least = np.minimum(root, np.where(link, root[None, :], len(x)).min(1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    numbers = {leaf: i for i, leaf in enumerate({leaf for row in before for leaf in row})}
    member = np.zeros((len(x), len(numbers)), np.float32)
    for i, row in enumerate(before):
        member[i, [numbers[leaf] for leaf in row]] = 1
    new = link & (member @ member.T == 0)
    return new @ copies, root


def place_vectors(nodes: DataFrame, similarity: float, trees: int = TREES, leaf: int = LEAF, sample: int = SAMPLE_VECTORS) -> DataFrame:
    """(node, leaves): for every row of ``nodes`` (node, v) the leaves that it reaches in all trees.

    ``leaf`` is the wanted number of vectors in a leaf, ``sample`` the most that a tree is fitted on.
    A leaf holds vectors of one length, which is its number's part above the lowest 40 bits.
    """
    forest = {}
    fitted_on_all = True
    for size, count in nodes.groupBy(F.size("v")).count().collect():
        bound = min(sample, SAMPLE_NUMBERS // size)
        fitted_on_all &= count <= bound
        drawn = bounded_sample(nodes.where(F.size("v") == size), bound, "node").orderBy("node").select("v").toArrow()
        x = _unit(drawn.column(0).combine_chunks())
        forest[size] = [grow_tree(x, len(x) / count, similarity, t, leaf) for t in range(trees)]
    shared = nodes.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                x = _unit(part.column(1))
                found: list[list[int]] = [[] for _ in range(len(x))]
                number = size << 40
                for seed, tree in enumerate(shared.value[size]):
                    for reached in leaves_of(tree, x, similarity, seed):
                        for i in reached.tolist():
                            found[i].append(number)
                        number += 1
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "leaves"])

    placed = materialize(nodes.select("node", "v").mapInArrow(place, "node bigint, leaves array<bigint>"), "leaves")
    return placed if fitted_on_all else _split_large(placed, nodes, similarity, leaf, min(sample, LEAF_SAMPLE))


def _split_large(placed: DataFrame, nodes: DataFrame, similarity: float, leaf: int, sample: int) -> DataFrame:
    """``placed`` with every large leaf split by a tree of its own, until none is large but groups of near copies."""

    def grow(table: pa.Table) -> pa.Table:
        x, number = _unit(table["v"].combine_chunks()), table["leaf"][0].as_py()
        tree = grow_tree(x, min(1.0, len(x) / table["count"][0].as_py()), similarity, number, leaf)
        return pa.table({"leaf": pa.array([number]), "tree": pa.array([tree], pa.list_(pa.float64()))})

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.asarray(batch.column("leaf"))
            for number in np.unique(numbers).tolist():
                part = batch.filter(pa.array(numbers == number))
                x, tree = _unit(part.column("v")), part.column("tree")[0].as_py()
                for i, reached in enumerate(leaves_of(tree, x, similarity, number)):
                    # Leaves whose numbers happen to be equal are compared as one, which loses nothing.
                    inner = number >> 40 << 40 | xxhash.xxh64_intdigest(f"{number}:{i}") >> 24
                    node = part.column("node").take(pa.array(reached))
                    yield pa.RecordBatch.from_arrays([node, pa.array(np.full(len(reached), inner))], ["node", "leaf"])

    last = placed.select("node", F.explode("leaves").alias("leaf"))
    settled = None
    while True:
        large = materialize(last.groupBy("leaf").count().where(F.col("count") > LARGE * leaf), "large-leaves")
        if large.isEmpty():
            break
        inside = last.join(large, "leaf").join(nodes.select("node", "v"), "node")
        drawn = F.pmod(F.xxhash64("node", "leaf"), F.lit(1 << 30)) / (1 << 30) < F.lit(sample) / F.col("count")
        trees = inside.where(drawn).groupBy("leaf").applyInArrow(grow, "leaf bigint, tree array<double>")
        trees = materialize(trees.where(F.size("tree") > 1), "leaf-trees")
        # A merge join hands the rows of a leaf on together, so its tree is walked once for many vectors.
        split = inside.join(trees.hint("merge"), "leaf").select("node", "leaf", "v", "tree")
        whole = last.join(trees, "leaf", "left_anti").select("node", "leaf")
        settled = whole if settled is None else settled.unionByName(whole)
        last = materialize(split.mapInArrow(descend, "node bigint, leaf bigint"), "inner-leaves")
    if settled is None:
        return placed
    return materialize(settled.unionByName(last).groupBy("node").agg(F.collect_set("leaf").alias("leaves")), "leaves")


def group_near_vectors(
    df: DataFrame, similarity: float = 0.95, key: str = "vec_id", vector: str = "embedding", trees: int = TREES
) -> DataFrame:
    """Per row of ``df``: n_links, component_id and whether the row is kept.

    Rows link if the cosine of their vectors is at least ``similarity``. n_links
    counts the other rows linked to a row, component_id is the smallest key that
    links lead to, and the row with that key is kept. Equal vectors are one node,
    however many there are. Vectors that are null, empty, zero or hold a null or
    a non-finite number link with nothing; vectors of different length do not
    link. Ties between keys cannot occur: repeated keys share their component's id.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<float>").alias("v"))
    sound = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < float('inf')) and exists(v, x -> x <> 0)")
    rows = rows.withColumn("v", F.when(F.coalesce(sound, F.lit(False)), F.col("v")))
    alike = rows.where("v is not null").groupBy("v").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    nodes = materialize(alike.withColumn("node", F.monotonically_increasing_id()), "vectors")

    placed = place_vectors(nodes, similarity, trees)
    spread = placed.select("node", "leaves", F.explode("leaves").alias("leaf"))
    sizes = spread.groupBy("leaf").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (
        spread.join(sizes, "leaf")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "leaf", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node",
            F.expr("filter(leaves, x -> x < leaf)").alias("before"),
        )
        .join(nodes.select("node", "v", "copies"), "node")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = np.asarray(table["node"])
        own = np.asarray(table["own"])
        before = table["before"].to_pylist()
        x, copies = _unit(table["v"].combine_chunks()), np.asarray(table["copies"])
        between = table["i"][0] != table["j"][0]
        links, root = compare_leaf(x, copies, own if between else np.zeros(len(own)), before, similarity)
        return pa.table({"node": node, "links": links, "root": node[root]})

    found = pairs.groupBy("leaf", "i", "j").applyInArrow(compare, "node bigint, links bigint, root bigint")
    found = materialize(found.where("links > 0 or node <> root"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = smallest_keys(nodes.select("node", "first"), found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    by_vector = nodes.join(named, "node").join(links, "node", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "key")
    return rows.join(by_vector, "v", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("key") == component).alias("kept"),
    )
