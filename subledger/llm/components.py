"""Connected components, computed locally within a task or distributed across the cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.operators.skew import salted_join, scan_position
from subledger.session import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into `roots`, which maps each node to its component's smallest node."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the smallest node reachable from each node, given edges in columns `node` and `other`.

    Returns `node` and `root`, omitting nodes that are their own root. In each iteration, a node
    picks its smallest neighbour as its parent, shortcuts to its grandparent, and rewires its other
    edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never increases,
    and the number of iterations is logarithmic in component size. Edges to the root of a large
    component are salted across tasks to avoid skew.
    """
    edges = _materialize_edges(input_edges, F.col("node"), F.col("other"), F.lit(True))
    while not edges.where("moved").isEmpty():
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = join_labels(edges, parents.toDF("low", "above"), "low", "left")
        joined = joined.join(parents, "high")
        is_parent_edge = F.col("low") == F.col("parent")
        edges = _materialize_edges(
            joined,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            F.coalesce("above", "low"),
            ~is_parent_edge | F.isnotnull("above"),
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def join_labels(
    df: DataFrame, labels: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join materialized `df` to `labels` (one row per `join_key`), salting to handle skew."""
    return salted_join(df, labels, [join_key], how, scan_position())


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    edges = df.where(src != dst).select(*endpoints, changed.alias("moved"))
    return materialize(edges.groupBy("high", "low").agg(F.max("moved").alias("moved")))
