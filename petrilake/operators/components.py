"""Connected components of an arbitrary graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, and a long chain converges in a roughly
logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, inline, least, when

from petrilake.operators.grids import to_struct_array
from petrilake.operators.joins import with_group_aggregates
from petrilake.sources.workspace import checkpoint


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, other = col("node"), col("other")
    both_directions = to_struct_array(
        [{"node": node, "other": other}, {"node": other, "other": node}]
    )
    return edges.select(inline(both_directions))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], [F.min("other").alias("least")], spread="other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("other"))
    )
    return degrees.filter("links > 1 AND `min(other)` < node").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has integer columns ``node`` and ``other``. Roots and isolated nodes are omitted from
    the result.
    """
    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = checkpoint(oriented_edges.filter(col("node") != col("other")).distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")
