"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from arealens.runtime.lookups import join_summary, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``component``, the minimum reachable id.

    Each component's minimum id has no output row. Each step computes minima by partial aggregation
    and joins them back, so no task holds a full adjacency list in memory. The number of iterations
    is logarithmic even for a path graph.
    """
    edges_df = pairs_df.toDF("a", "b").where("a <> b")
    edges_df = edges_df.selectExpr("greatest(a, b) AS id", "least(a, b) AS component")
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
        if _is_star_forest(edges_df):
            return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("id").alias("component")).agg(
        F.min("component").alias("least")
    )
    joined_df = join_summary(edges_df, min_neighbour_df, ["component"], "left")
    return joined_df.selectExpr("id", "coalesce(least, component) AS component")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbour_df = edges_df.groupBy("id").agg(F.min("component").alias("least"))
    joined_df = join_summary(edges_df, min_neighbour_df, ["id"])
    return joined_df.selectExpr(
        "if(component = least, id, component) AS id", "least AS component"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, id, true, component, false) AS (node, points)"
    )
    violation_flags_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1").alias("tangled")
    )
    return not violation_flags_df.where("tangled").count()
