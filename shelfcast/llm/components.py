"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from shelfcast.llm.skew import with_group_totals
from shelfcast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given `node`-`parent` edges, return one edge from each node to its component's smallest node.

    The smallest node of a component has no row. The number of iterations is logarithmic in the
    component size, and each iteration is materialized in the shared scratch directory.
    """
    oriented_edges = edges.filter("node != parent").select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)), "links")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("parent AS node", "node AS parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check convergence: every node with a smaller neighbour must have exactly one neighbour."""
    is_unconverged = (F.min("parent") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], "parent", low=F.min("parent")
    )
    return neighbours.filter("parent > node").selectExpr(
        "parent AS node", "least(low, node) AS parent"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_totals(
        edges, ["node"], "parent", low=F.min("parent")
    )
    return smaller_neighbours.selectExpr(
        "if(parent = low, node, parent) AS node", "low AS parent"
    ).distinct()
