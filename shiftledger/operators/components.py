"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiftledger.operators.skew import join_aggregate
from shiftledger.sources import scratch_table

_SYMMETRIC_EDGES_SQL = "stack(2, high, low, low, high) AS (node, neighbour)"


def components_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Find the components of nodes that are transitively connected by shared values.

    Returns `node_col` and `component`, the component's minimum node id. The minimum nodes are
    omitted. Nodes that share a value are linked to the smallest of them rather than pairwise.
    """
    bounds_df = df.groupBy(value_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("top")
    )
    linked_df = join_aggregate(df, bounds_df.filter("low < top"), [value_col], "inner")
    return connected_components(
        linked_df.selectExpr(f"{node_col} AS high", "low"), node_col
    )


def connected_components(input_edges_df: DataFrame, node_col: str) -> DataFrame:
    """Find the connected components of a graph given as edges from node `high` to node `low`.

    Returns `node_col` and `component`, the component's minimum node id. The minimum nodes are
    omitted.
    """
    edges_df = scratch_table(
        input_edges_df.filter("high > low").select("high", "low").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = scratch_table(_small_star(_large_star(edges_df)))
    return edges_df.toDF(node_col, "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined_df = join_aggregate(
        edges_df.selectExpr("high", "low AS node"), min_neighbour_df, ["node"]
    )
    return joined_df.selectExpr("high", "coalesce(lowest, node) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = join_aggregate(edges_df, min_neighbour_df, ["high"], "inner")
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        edges_df.selectExpr(_SYMMETRIC_EDGES_SQL)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
    )
    return degrees_df.filter("lowest < node AND degree > 1").isEmpty()
