"""Connected components of an edge table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a long, b long``).

    ``component`` is the smallest node reachable. Each round lets every node
    follow the neighbour (or itself) that comes first in an order drawn anew,
    and merges the nodes that follow one another, so a long chain shrinks as
    fast as a star. Rounds are written to shared files, which cut lineage.
    """
    edges = materialise(edges.where("a <> b").distinct(), "components")
    members = None  # node -> the node that stands for it now
    step = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        order = [F.xxhash64(F.col(c), F.lit(step)).alias("place") for c in ("b", "a")]
        first = F.min(F.struct(order[0], F.col("b").alias("node")))
        own = F.struct(order[1], F.col("a").alias("node"))
        leaders = both.groupBy("a").agg(first.alias("near")).select(
            F.col("a").alias("node"), F.least("near", own)["node"].alias("leader"))
        leaders = materialise(leaders, "components")
        if members is None:
            members = leaders
        else:
            members = materialise(
                members.withColumnRenamed("leader", "via")
                       .join(leaders.withColumnRenamed("node", "via"), "via", "left")
                       .select("node", F.coalesce("leader", "via").alias("leader")), "components")
        ends = [leaders.select(F.col("node").alias(c), F.col("leader").alias(f"{c}_leader")) for c in "ab"]
        edges = materialise(
            edges.join(ends[0], "a").join(ends[1], "b")
                 .select(F.least("a_leader", "b_leader").alias("a"), F.greatest("a_leader", "b_leader").alias("b"))
                 .where("a <> b").distinct(), "components")
        step += 1
    if members is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = members.groupBy("leader").agg(F.min("node").alias("component"))
    return members.join(smallest, "leader").select("node", "component")
