"""Connected components over an edge table, by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vercat.session import stored


def star_edges(memberships: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Edges ``(src, dst)`` joining every node of a group to the group's least node.

    Connecting each member to one hub keeps the edge count linear in the
    memberships, instead of emitting every pair inside a group; the components
    are the same.
    """
    hubs = memberships.groupBy(group_col).agg(F.min(node_col).alias("_hub"))
    return (memberships.join(hubs, group_col)
            .where(F.col(node_col) != F.col("_hub"))
            .select(F.col(node_col).alias("src"), F.col("_hub").alias("dst"))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; component is its least node.

    Every pass hooks each node to its least neighbour, follows the hooks to
    their ends, doubling the distance each time, and contracts the edges to
    these ends. A contracted edge joins the same components as before, and a
    component's least node never moves, so the loop ends, however long the
    chains, when no edge is left: each component is then one node, its least. Edges with a null end join nothing.
    The hooks of a pass come from a map-side aggregation and the rest are
    equi-joins, so a hub with very many edges is split across tasks. Each pass
    is stored; only "is an edge left" reaches the driver.
    """
    left = stored(_contracted(edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")))
    labels = None
    while not left.isEmpty():
        both = left.select("src", "dst").unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hooks = stored(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_near"))
                       .select("node", F.least("node", "_near").alias("label")))
        roots, moving = hooks, True
        while moving:
            ends = roots.select(F.col("node").alias("label"), F.col("label").alias("_next"))
            further = stored(roots.join(ends, "label").select(
                "node", F.col("_next").alias("label"), (F.col("_next") != F.col("label")).alias("_moved")))
            moving = not further.where("_moved").isEmpty()
            roots = further.drop("_moved")
        sources = roots.select(F.col("node").alias("src"), F.col("label").alias("_a"))
        targets = roots.select(F.col("node").alias("dst"), F.col("label").alias("_b"))
        left = stored(_contracted(left.join(sources, "src").join(targets, "dst")
                                  .select(F.col("_a").alias("src"), F.col("_b").alias("dst"))))
        labels = roots if labels is None else stored(_followed(labels, roots))
    if labels is None:
        labels = left.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return labels.select("node", F.col("label").alias("component"))


def _contracted(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, lesser end first, without loops."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def _followed(labels: DataFrame, steps: DataFrame) -> DataFrame:
    """``labels`` with each label replaced by the label that ``steps`` gives it, if any."""
    onward = steps.select(F.col("node").alias("label"), F.col("label").alias("_next"))
    return labels.join(onward, "label", "left").select("node", F.coalesce("_next", "label").alias("label"))
