"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.llm.steps import ScratchSpace, aggregate_for_join


def connected_components(pairs_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in the edge list (``left``, ``right``) to its ``root``, the smallest node in its component.

    Root nodes are omitted. The number of iterations is logarithmic in component size, the edge count
    never increases, and no node's adjacency list is collected in one place.
    """
    directed_df = pairs_df.selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS root"
    )
    edges_df = scratch.store(directed_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = scratch.store(_small_star_step(_large_star_step(edges_df)))
    return edges_df


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbour_df = aggregate_for_join(
        edges_df, ["node"], lowest=F.min("root")
    ).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbour_df, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined_df = edges_df.join(
        aggregate_for_join(edges_df, ["node"], lowest=F.min("root")), "node"
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(is_larger) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )
