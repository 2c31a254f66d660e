"""Connected components by repeated contraction.

In each round every node joins the neighbour (or itself) that comes first in a
pseudo-random order, and the edges are rewritten to the nodes joined.  Half of
a chain's nodes disappear per round on average, whatever the order of their
ids, so the rounds grow with the logarithm of the longest chain and the edges
shrink as they go.  There is no limit on rounds: contraction ends when no edge
is left.

A node with very many edges is reduced by the map-side step of the per-node
minimum; the joins back to its edges are split by adaptive skew-join handling.
All joins shuffle, as broadcasts would pass every round's nodes through the driver.
Each round is checkpointed to the shared checkpoint folder, so a lost executor
costs at most the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.session import checkpoint_root


def components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Label each item with the smallest item id of its component.

    ``items``: one column ``item``.  ``links``: ``(item, key)`` pairs; items
    that share a key belong together.  Returns ``(item, component)``.
    """
    first = links.groupBy("key").agg(F.min("item").alias("b"))
    star = links.join(first.hint("merge"), "key").select(F.col("item").alias("a"), "b")
    labels = edge_components(star).withColumnRenamed("node", "item")
    return (items.select("item").distinct().join(labels.hint("merge"), "item", "left")
            .select("item", F.coalesce("component", "item").alias("component")))


def edge_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge to another node with the smallest node of its component.

    ``edges``: ``(a, b)`` in either direction.  Returns ``(node, component)``.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        ahead = first_neighbours(edges, len(joined))
        joined.append(ahead)
        edges = (edges.join(ahead.select(F.col("node").alias("a"), F.col("into").alias("to_a")).hint("merge"), "a")
                 .join(ahead.select(F.col("node").alias("b"), F.col("into").alias("to_b")).hint("merge"), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct().checkpoint())
    # Nodes of the later, smaller rounds know their end; pass it back to the earlier ones.
    ends = joined.pop()
    while joined:
        after = ends.select(F.col("node").alias("into"), F.col("into").alias("end"))
        ends = joined.pop().join(after.hint("merge"), "into", "left").select("node", F.coalesce("end", "into").alias("into"))
    smallest = ends.groupBy("into").agg(F.min("node").alias("component"))
    return ends.join(smallest.hint("merge"), "into").select("node", "component")


def first_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    """Each node and what it joins in this round: of itself and its neighbours, the first in the round's order."""
    def place(name: str) -> Column:
        return F.struct(F.xxhash64(F.col(name), F.lit(turn)).alias("place"), F.col(name).alias("node"))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.groupBy("a").agg(F.min(place("b")).alias("b"))
            .select(F.col("a").alias("node"), F.least(place("a"), "b")["node"].alias("into")))
