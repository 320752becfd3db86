"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import join_lookup, fits_broadcast
from holdfast.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``high`` > ``low``) to ``root``, its component's minimum node.

    Iterates until every component is a star; the iteration count grows logarithmically with the
    component size. Each step is materialized to shared storage, so losing an executor recomputes
    at most one step. A node's neighbours are only aggregated, never collected into a list.
    """
    edges = materialize(edges.select("high", "low").distinct())
    # No step adds nodes, so this size check bounds the per-node lookup table joined in every step.
    use_broadcast = fits_broadcast(_symmetrize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, use_broadcast)), use_broadcast)
        )
    return _min_neighbours(_symmetrize_edges(edges)).withColumnRenamed("lowest", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _min_neighbours(symmetric_edges: DataFrame) -> DataFrame:
    return symmetric_edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    not_converged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged.alias("open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "node", "low"
    )
    joined = join_lookup(edges, min_neighbours, ["low"], "high", small=use_broadcast)
    return joined.select("high", F.col("lowest").alias("low"))


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, min_neighbours, ["high"], "low", small=use_broadcast)
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
