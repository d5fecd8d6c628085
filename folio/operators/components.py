"""Connected components of an edge list, by alternating star contraction.

Each round hooks every node's larger neighbours, then its smaller ones, to the smallest node
it can see. Chains shrink geometrically, so the number of rounds grows with the logarithm of
the longest chain, and the loop runs until every component is a star around its smallest
node; there is no limit on rounds. All steps are aggregations and equi-joins on a node, so a
hub is reduced map-side and its join is one that adaptive execution can split. Every round is
checkpointed in the shared folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import work_dir


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    lowest = both.groupBy(F.col("child").alias("hub")).agg(F.min("parent").alias("least"))
    larger = edges.select(F.col("parent").alias("hub"), "child")
    return (
        larger.join(lowest, "hub")
        .select("child", F.least("hub", "least").alias("parent"))
        .distinct()
    )


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("child").agg(F.min("parent").alias("least"))
    return (
        edges.join(lowest, "child")
        .select(F.explode(F.array(F.struct("child", F.col("least").alias("parent")),
                                  F.struct(F.col("parent").alias("child"), F.col("least").alias("parent")))).alias("edge"))
        .select("edge.*")
        .filter("child != parent")
        .distinct()
    )


def _all_stars(edges: DataFrame) -> bool:
    """True when every child has one parent and no parent is itself a child."""
    roles = edges.select(F.explode(F.array(F.struct(F.col("child").alias("node"), F.lit(1).alias("below")),
                                           F.struct(F.col("parent").alias("node"), F.lit(0).alias("below")))).alias("role"))
    mixed = (
        roles.groupBy("role.node")
        .agg(F.sum("role.below").alias("parents"), F.min("role.below").alias("lowest"))
        .filter("parents > 1 or (parents = 1 and lowest = 0)")
    )
    return mixed.isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for every node with an edge to another node; the label is the smallest
    node of its component. NULL ends and self-loops link nothing, repeated edges count once,
    and an empty edge list gives no rows. Nodes without edges are not returned."""
    work_dir(edges.sparkSession)
    links = (
        edges.select(F.greatest(left, right).alias("child"), F.least(left, right).alias("parent"), F.col(left).alias("one"), F.col(right).alias("other"))
        .filter("one != other")
        .select("child", "parent")
        .distinct()
        .checkpoint()
    )
    while not _all_stars(links):
        links = _hook_smaller(_hook_larger(links)).checkpoint()
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("label")).distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("label")).unionByName(roots)
