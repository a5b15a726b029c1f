"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join, so high-degree nodes benefit from map-side
aggregation and adaptive query execution splits their skewed join partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import stored, join_aggregate


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return each `node` and its `root`, the smallest node in its connected component.

    Input edges have the columns `node` and `other`. Roots and isolated nodes are omitted from the
    result.
    """
    edges_df = stored(_canonicalize_edges(input_edges_df), "links")
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)), "links")
    return edges_df.withColumnRenamed("other", "root")


def update_components(components_df: DataFrame, new_edges_df: DataFrame) -> DataFrame:
    """Incrementally update a `connected_components` result with new edges.

    Each endpoint is first replaced by its current root, so the iterations process only edges
    between components rather than their members.
    """
    for endpoint_col in ("node", "other"):
        joined_df = new_edges_df.join(
            components_df.withColumnRenamed("node", endpoint_col), endpoint_col, "left"
        )
        new_edges_df = joined_df.withColumn(
            endpoint_col, F.coalesce("root", endpoint_col)
        ).drop("root")
    merged_roots_df = connected_components(new_edges_df)
    remapped_df = components_df.join(
        merged_roots_df.selectExpr("node AS root", "root AS lowest"), "root", "left"
    )
    return remapped_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).unionByName(merged_roots_df)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    oriented_df = edges_df.filter("node <> other").select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return oriented_df.distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "other")
    joined_df = join_aggregate(edges_df, min_neighbours_df, "other", "left")
    return joined_df.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_aggregate(edges_df, _min_neighbours(edges_df), "node")
    return _canonicalize_edges(
        joined_df.selectExpr(
            "if(other = lowest, node, other) AS node", "lowest AS other"
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, other, false) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
