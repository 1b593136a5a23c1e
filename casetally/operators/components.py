"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is an
aggregation and a join. The edge count never grows, and long chains shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.operators.joins import size_aware_lookup
from casetally.workspace import checkpoint


def connected_components(graph: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given an edge list with columns ``a`` and ``b``.

    A component is identified by its minimum node, which has no row of its own in the result.
    """
    edges = graph.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = checkpoint(edges.distinct())
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("hub"),
            F.expr("max(low < node) AND count(*) > 1 AS unsettled"),
        )
        node_count, unconverged_count = nodes.selectExpr(
            "count(*)", "count_if(unsettled)"
        ).first()
        if not unconverged_count:
            return edges.selectExpr("high AS node", "low AS component")
        edges = _small_star(_large_star(edges, nodes, node_count), node_count)


def _large_star(edges: DataFrame, nodes: DataFrame, node_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = size_aware_lookup(
        edges, nodes.select("node", "hub"), node_count, {"node": "low"}, "high"
    )
    return joined.selectExpr("high", "hub AS low")


def _small_star(edges: DataFrame, node_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    hubs = edges.groupBy("high").agg(F.min("low").alias("hub"))
    joined = size_aware_lookup(edges, hubs, node_count, ["high"], "low")
    return joined.selectExpr("IF(low = hub, high, low) AS high", "hub AS low")
