"""Connected components of an arbitrary graph, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest connected id) for each node in the ``(child, parent)`` edges.

    Each child id must be greater than its parent id. The iteration count is logarithmic in component size, and each
    iteration is materialized to shared storage. A node's neighbours are only aggregated or joined, never collected.
    """
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array((child AS id, parent AS other), (parent AS id, child AS other)))"
        )
        nodes = symmetric_edges.groupBy("id").agg(
            F.min(F.least("id", "other")).alias("low"), F.max("other").alias("high")
        )
        nodes = materialize(nodes)
        # Converged when every node is either the minimum of its neighbourhood or has exactly one neighbour.
        if nodes.filter("low < id AND low < high").isEmpty():
            return nodes.select("id", F.col("low").alias("component"))
        large_star_edges = (
            symmetric_edges.filter("other > id")
            .join(nodes, "id")
            .selectExpr("other AS child", "low AS parent")
        )
        edges = materialize(_apply_small_star(large_star_edges.distinct()))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to its smallest parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("low"))
    return edges.join(min_parents, "child").selectExpr(
        "if(parent = low, child, parent) AS child", "low AS parent"
    )
