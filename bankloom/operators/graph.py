"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of length n takes about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.operators.joins import enrich
from bankloom.operators.skew import skew_splittable_join
from bankloom.storage.scratch import materialize, self_cleaning


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Return edges (`node`, `neighbour`) that connect all nodes sharing a non-null value.

    Each node is linked only to the smallest node with that value, forming a star instead of a clique.
    """
    df = df.filter(F.col(value_col).isNotNull())
    min_nodes = df.groupBy(value_col).agg(F.min(node_col).alias("neighbour"))
    return (
        skew_splittable_join(df, min_nodes, [value_col])
        .select(F.col(node_col).alias("node"), "neighbour")
        .filter(F.col("node") != F.col("neighbour"))
    )


@self_cleaning
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with a `component` ID: the smallest node in its connected component."""
    edges = materialize(
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            F.greatest("node", "neighbour").alias("node"),
            F.least("node", "neighbour").alias("neighbour"),
        )
        .distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    component = F.coalesce("neighbour", "node").alias("component")
    return enrich(nodes, edges, ["node"]).select("node", component)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.unionByName(reversed_edges)


def _add_min_neighbour(edges: DataFrame, neighbourhood: DataFrame) -> DataFrame:
    min_neighbours = neighbourhood.groupBy("node").agg(
        F.min("neighbour").alias("smallest")
    )
    return skew_splittable_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = _symmetrize_edges(edges)
    edges_to_larger = symmetric_edges.filter(F.col("neighbour") > F.col("node"))
    return _add_min_neighbour(edges_to_larger, symmetric_edges).select(
        F.col("neighbour").alias("node"), F.least("node", "smallest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_smallest = F.col("neighbour") == F.col("smallest")
    source_node = F.when(is_smallest, F.col("node")).otherwise(F.col("neighbour"))
    return (
        _add_min_neighbour(edges, edges)
        .select(source_node.alias("node"), F.col("smallest").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    has_smaller_neighbour = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller_neighbour & (F.count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").isEmpty()
