"""Connected components of a large undirected graph, as DataFrame rounds.

Uses the alternating large-star / small-star rounds of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014). Each round is one aggregation (the smallest neighbour
of every node, combined on the map side) and one join of the edges with it.
Rounds repeat until the graph is a set of stars, each centred on the
smallest node of its component, which is the rounds' fixed point. The number
of rounds grows with the logarithm of the component size, not with the data.

The edges of every round are written as Parquet to the session's checkpoint
folder and read back. Each round reads its input several times, so without
that cut the plan would grow geometrically with the rounds; with it, every
round plans the same small query and a lost executor costs a re-read. Only
the result stays in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize, stored_result


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood."""
    # Stored first: a join with an aggregate on the same key can't be split where a node has very many edges.
    smallest = materialize(edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "components")
    moved = (edges.where(F.col("v") > F.col("u")).join(smallest, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return _undirected(moved)


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("v") < F.col("u"))
    smallest = materialize(smaller.groupBy("u").agg(F.min("v").alias("m")), "components")
    moved = smaller.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = smallest.select("u", F.col("m").alias("v"))
    return _undirected(moved.unionByName(centre))


@stored_result("components")
def _round(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges), "components"))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node is a centre (no smaller neighbour) or a leaf joined only to a centre."""
    per_node = edges.groupBy("u").agg(F.count(F.lit(1)).alias("degree"), F.min("v").alias("low"))
    centre = F.col("low") > F.col("u")
    leaf = (F.col("degree") == 1) & (F.col("low") < F.col("u"))
    strays = per_node.where(~centre & ~leaf).select("u")
    centres = per_node.where(centre).select("u")
    orphans = per_node.where(leaf).select(F.col("low").alias("u")).join(centres, "u", "left_anti")
    return strays.unionByName(orphans).isEmpty()


@stored_result("components")
def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: columns ``node`` and ``component`` (its smallest node).

    ``edges`` has columns ``u`` and ``v``; direction, repeats and self loops
    do not matter.
    """
    current = materialize(_undirected(edges.select("u", "v")), "components")
    while not _is_star_forest(current):
        current = _round(current)
    return current.groupBy(F.col("u").alias("node")).agg(
        F.least(F.col("u"), F.min("v")).alias("component"))


def star_edges(df: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking every node of a group to the group's smallest node (no pair explosion).

    Groups with a single distinct node contribute no edge.
    """
    members = df.select(group, node).where(F.col(group).isNotNull()).distinct()
    centres = materialize(members.groupBy(group).agg(F.min(node).alias("_centre")), "components")
    return (members.join(centres, group)
            .where(F.col(node) != F.col("_centre"))
            .select(F.col(node).alias("u"), F.col("_centre").alias("v")))
