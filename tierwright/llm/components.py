"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tierwright.llm.staging import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node, `root`. Edges are two columns of the same sortable type.

    Root nodes get no output row. The number of iterations is logarithmic in a component's diameter, no step
    increases the edge count, and a node's neighbours are only aggregated to their minimum, never collected.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(greatest(src_col, dst_col), least(src_col, dst_col))
    steps = cycle([_small_star, _large_star])
    while True:
        # Materialize both sides: AQE only splits a hub node's skewed partition in a join between plain tables.
        edges = materialize(
            edges.toDF("node", "root").filter(col("node") != col("root")), "links"
        )
        min_neighbours = materialize(_find_min_neighbours(edges), "neighbourhoods")
        if min_neighbours.filter("NOT is_leaf").isEmpty():
            return min_neighbours.select("node", col("smallest").alias("root"))
        edges = next(steps)(edges, min_neighbours.drop("is_leaf"))


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a `find_connected_components` result with new edges between its roots, iterating only on those edges."""
    root_mapping = find_connected_components(new_edges)
    return root_mapping.union(_large_star(components, root_mapping))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour, return its `smallest` neighbour and whether the node is a leaf."""
    is_leaf = F.min("neighbour") == F.max("neighbour")
    return (
        edges.toDF("node", "neighbour")
        .union(edges.select("root", "node"))
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), is_leaf.alias("is_leaf"))
        .filter(col("smallest") < col("node"))
    )


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    return edges.join(smallest.toDF("root", "smallest"), "root", "left").select(
        "node", coalesce("smallest", "root")
    )


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the node's smallest neighbour."""
    src_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return edges.join(smallest, "node").select(src_node, "smallest")
