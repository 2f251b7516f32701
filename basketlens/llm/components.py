"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import materialize


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = edges.join(smallest, "a")
    if larger_only:
        linked = linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        own = smallest.select("a", F.col("m").alias("b"))
        linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)
    return linked.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) of every node with a link; the label is the smallest node it can reach.

    ``links`` has two columns of comparable ids; direction, repeats, self-links
    and links with a null end do not matter (the last two are ignored).

    Alternating star contraction: each pass links the larger neighbours of a
    node, then the smaller ones, to the smallest node in sight, until only
    stars are left.  It takes a number of passes that grows with the logarithm
    of the graph, each over the links alone; a hub's links are combined before
    the shuffle and its join is one that adaptive execution can split.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, larger_only=True)
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = materialize(_to_smallest(edges, larger_only=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(edges.select("b", "b").distinct())
