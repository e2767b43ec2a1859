"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, greatest, least, posexplode

from roadrisk.llm.scratch import ScratchStore


def _large_star(edges_df: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    edges_df = edges_df.join(scratch.join_side(min_neighbour_df), "root", "left")
    return edges_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges_df: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    node_col = expr("if(root = least, node, root)").alias("node")
    return edges_df.join(scratch.join_side(min_neighbour_df), "node").select(
        node_col, col("least").alias("root")
    )


def _is_star_forest(edges_df: DataFrame, scratch: ScratchStore) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return (
        degrees_df.filter("points = 1 AND edges > 1").coalesce(scratch.files).count()
        == 0
    )


def connected_components(pairs_df: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Roots have no row of their own. To avoid skew, a high-degree node's edges are never collected in
    one task: its minimum neighbour is pre-aggregated, materialized and joined back in a way Spark
    can split. The iteration count is logarithmic in the number of nodes, and each iteration is
    written to the shared scratch directory.
    """
    id_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges_df = scratch.table(edges_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df, scratch):
        edges_df = scratch.table(
            _small_star(_large_star(edges_df, scratch), scratch).distinct()
        )
    return edges_df
