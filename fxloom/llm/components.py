"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.session import cut_lineage


def _stars(links: DataFrame) -> bool:
    """Whether every node has one parent and no parent is itself a child."""
    children = links.groupBy("node").agg(F.count("*").alias("parents"))
    doubled = children.where("parents > 1").limit(1).count()
    return not doubled and not links.join(children.select(F.col("node").alias("parent")), "parent", "left_semi").limit(1).count()


def _toward_least(links: DataFrame) -> DataFrame:
    """Link each node's parents, and the node, to the least of its parents."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    return links.join(least, "node").select(
        F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("least").alias("parent")).distinct()


def _neighbours_to_least(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node among it and its neighbours."""
    both = links.select("node", "parent").union(links.select(F.col("parent"), F.col("node")))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("parent")).alias("least"))
    return both.where("parent > node").join(least, "node").select(
        F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its least node.

    ``links`` has two long columns, ``a`` and ``b``; repeated, reversed and self
    links are allowed, null ends are not links. Every step is a shuffle join or a
    partial aggregate, written to the shared folder, so neither a hub with very
    many links nor a lost executor needs the graph in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    edges = cut_lineage(edges, "links")
    while not _stars(edges):
        edges = cut_lineage(_toward_least(_neighbours_to_least(edges)), "links")
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return edges.select("node", F.col("parent").alias("component")).union(roots.select("node", F.col("node").alias("component")))
