"""Connected components of a graph held as rows, by alternating large and small stars.

Every round points each node at the least node it can see: first all larger neighbours of
a node, then the node with its smaller neighbours. A component becomes a star around its
least node after a number of rounds that grows with the logarithm of its size. Only sums and
minimums are gathered per node, so a node with very many links is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloop.session import cut_lineage


def _towards_least(arcs: DataFrame, smaller: bool) -> DataFrame:
    """Point the neighbours of each node at the least of them and the node itself.

    ``arcs`` holds, for each ``node``, the neighbours that take part.
    """
    least = arcs.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = arcs.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    if smaller:
        moved = moved.union(least.select("node", F.col("least").alias("other")))
    return moved.where("node <> other").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The least node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` pairs two values of one orderable type; either order and repeated pairs are
    fine. Nodes linked only to themselves, and pairs with a null, are left out.
    """
    pairs = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
    pairs = cut_lineage(pairs.where(f"{left} is not null and {right} is not null and node <> other").distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        arcs = both.join(both.groupBy("node").agg(F.min("other").alias("least")), "node")
        large = arcs.where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        pairs = cut_lineage(_towards_least(large, smaller=True), "stars")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select("node", F.col("other").alias("root"))
        before = state
