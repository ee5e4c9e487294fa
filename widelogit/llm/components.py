"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.plans.lookup import lookup_join
from widelogit.storage.scratch import RollingCheckpoints


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node except the smallest in each component.

    The input has two long columns; nulls, self-loops and duplicate edges are ignored. In each
    iteration, a node takes its smallest neighbour as its parent, the edge to the parent is
    redirected to the grandparent, and every other edge is redirected to the parents of its
    endpoints (Liu and Tarjan, 2019). The edge count never grows, and long paths shrink
    geometrically.
    """
    checkpoints = RollingCheckpoints()
    metrics = [F.count("*").alias("edges"), F.count_if("moved").alias("moved")]
    edges = _canonicalize_edges(
        input_edges, *map(F.col, input_edges.columns), F.lit(True)
    )
    while True:
        edges = checkpoints.save(edges, measures=metrics)
        n_edges, n_moved = checkpoints.measured
        if not n_moved:
            return edges.select(
                F.col("upper").alias("node"), F.col("lower").alias("component")
            )
        parents = edges.groupBy("upper").agg(F.min("lower"))
        for endpoint in ("lower", "upper"):
            parent_lookup = parents.toDF(endpoint, f"{endpoint}_parent")
            edges = lookup_join(
                edges, parent_lookup, "left", key=endpoint, max_table_rows=n_edges
            )
        is_parent_edge = F.col("lower") == F.col("upper_parent")
        src = F.when(is_parent_edge, F.col("upper")).otherwise(F.col("upper_parent"))
        moved = ~is_parent_edge | F.isnotnull("lower_parent")
        edges = _canonicalize_edges(
            edges, src, F.coalesce("lower_parent", "lower"), moved
        )


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("upper"), F.least(src, dst).alias("lower")
    return (
        edges.filter(src != dst)
        .groupBy(*endpoints)
        .agg(F.bool_or(moved).alias("moved"))
    )
