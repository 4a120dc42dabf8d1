"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node that links lead to.

    Each round ties the neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones, until every component is a star.
    The number of rounds grows with the logarithm of the longest path. Every
    round is written to the shared work folder, so that a lost executor costs a
    re-read. Loops, repeated edges and rows with a null end add nothing.
    """
    one = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    now = materialize(edges.where("a <> b").select(*one).distinct(), "components")
    seen = None
    while (state := _digest(now)) != seen:
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "components")
    stars = now.groupBy("u").agg(F.min("v").alias("v"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).collect()[0])


def smallest_keys(members: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component_id) for every row of ``members`` (node, first): the smallest ``first`` in the node's component."""
    found = connected_components(edges)
    placed = members.join(found, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return placed.join(least, "component").select("node", "component_id")
