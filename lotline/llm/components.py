"""Connected components using the alternating large-star/small-star algorithm.

Both steps preserve connectivity and redirect edges towards each component's smallest node until
every component is a star. This takes about log n steps even for a long chain, and the edge count
never grows (Kiveris et al. 2014, "Connected Components in MapReduce and Beyond").
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from lotline.llm.scratch import materialize
from lotline.llm.skew import with_group_totals


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)``, mapping nodes to their component's smallest node.

    The smallest node itself is omitted. ``pairs`` holds undirected edges as two long columns.
    Duplicates, self-loops and edges with a null endpoint are ignored. Each iteration is
    materialized, so losing an executor only recomputes part of one iteration.
    """
    valid_pairs = pairs.toDF("a", "b").filter("a != b")
    edges = valid_pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    while not _is_star_forest(edges := materialize(edges.distinct(), "edges")):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("parent", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_node = F.min(least("centre", "neighbour"))
    min_df = with_group_totals(
        _symmetrize_edges(edges), "centre", "neighbour", smallest=min_node
    )
    return min_df.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "smallest AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_df = with_group_totals(edges, "node", "parent", smallest=F.min("parent"))
    return min_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_inner = expr("count(*) > 1 AND min(neighbour) < centre").alias("is_inner")
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(is_inner)
        .filter("is_inner")
        .count()
        == 0
    )
