"""Connected components over links or group memberships, in few rounds.

Entities that share a group (for example the same title and year) are linked, and links are
transitive. Members are never joined pairwise, which is quadratic in the size of a group:
each member is linked to the smallest id of its group. Links are then rewired by two
alternating steps until nothing changes:

* large star: every node points its larger neighbours at the smallest id it knows;
* small star: every node points its smaller neighbours, and itself, at that smallest id.

The result is one star per component around its smallest id. Long chains shrink by a
constant factor per round, so the number of rounds grows with the logarithm of the longest
chain. Each round is checkpointed into the shared folder, so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    return (
        both.filter(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("high"), "low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").filter(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def component_labels(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``(node, component)`` for every node of ``links`` joined to another node.

    ``component`` is the smallest node of the component. Links of a node with itself, and
    links with a null end, join nothing.
    """
    current = (
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct()
    )
    current = cut_lineage(current)
    seen = _signature(current)
    while seen[0]:
        current = cut_lineage(_small_star(_large_star(current)))
        now = _signature(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``(node, component, component_size)`` for every node sharing a group with another.

    ``component`` is the smallest node id of the component. Groups with a single member
    link nothing.
    """
    members = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    smallest = members.groupBy("g").agg(F.min("n").alias("first"))
    labels = component_labels(members.join(smallest, "g"), "n", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")
