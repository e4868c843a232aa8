"""Connected components of a graph whose nodes are numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepage.session import discard, store


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return ``node`` and ``component``, the smallest node that edges lead to.

    In each turn every node passes its label to its neighbours and then takes
    over the label of its label, so long chains take few turns.  Nodes without
    edges are not returned.
    """
    # Both directions come from one pass, as the edges may be costly to find.
    ends = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in ((left, right), (right, left))])
    links = store(edges.where(F.col(left) != F.col(right)).select(F.inline(ends)).distinct())
    labels = store(links.groupBy("node").agg(F.least(F.min("node"), F.min("other")).alias("component")))
    while True:
        offered = (links.join(labels.withColumnRenamed("node", "other"), "other")
                   .groupBy("node").agg(F.min("component").alias("offered")))
        nearer = labels.join(offered, "node").select("node", F.least("component", "offered").alias("near"), "component")
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        fresh = store(nearer.join(jump, "near").select(
            "node", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("moved")))
        moved = fresh.where("moved").limit(1).count()
        discard(labels)
        labels = fresh
        if not moved:
            discard(links)
            return labels.select("node", "component")
