"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and in practice even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.skew import join_summary
from adrank.runtime import iterate_with_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    The minimum node itself is omitted from the result. ``edges`` must have two columns of the same
    type. Edge direction, duplicate edges and self-loops are ignored.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    distinct_edges = oriented_edges.filter("high != low").distinct()
    iterations = iterate_with_checkpoints(
        distinct_edges, lambda edges: _small_star(_large_star(edges))
    )
    return next(filter(_is_star_forest, iterations)).toDF("node", "component")


def _with_smallest_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add the ``smallest`` lower neighbour of the node in ``node_col``, or null if it has none."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.expr("min(low) AS smallest")
    )
    return join_summary(edges, min_neighbours, [node_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = _with_smallest_neighbour(edges, "low")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other lower neighbours to its smallest neighbour."""
    joined = _with_smallest_neighbour(edges, "high")
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
