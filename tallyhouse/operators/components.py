"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. Neighbours are only aggregated to their minimum, never collected into
a list, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize


def link_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) connecting all nodes that share a ``value``.

    Each node links to the value's minimum node, so n nodes produce n edges rather than n^2.
    """
    min_nodes = aggregate_by(node_values, ["value"], other=F.min("node"))
    return lookup(node_values, min_nodes, ["value"]).select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, the minimum node ID it is connected to.

    ``edges`` holds undirected edges in the columns ``node`` and ``other``. The minimum node of each
    component is its own label and is omitted from the result.
    """
    oriented_edges = project(
        edges.filter("node <> other"),
        node=greatest("node", "other"),
        other=least("node", "other"),
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return project(oriented_edges, "node", component="other")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = aggregate_by(
        _symmetrize_edges(oriented_edges),
        ["node"],
        least=F.min("other"),
        degree=count("*"),
    )
    return node_stats.filter("least < node AND degree > 1").isEmpty()


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by(
        oriented_edges, ["node"], least=F.min("other")
    ).withColumnRenamed("node", "other")
    joined = lookup(oriented_edges, min_neighbours, ["other"], "left")
    return project(joined, "node", other=coalesce("least", "other"))


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_by(oriented_edges, ["node"], least=F.min("other"))
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return project(
        lookup(oriented_edges, min_neighbours, ["node"]),
        node=source_node,
        other="least",
    ).distinct()
