"""Connected components, using union-find within a task and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import stage
from shelfshift.llm.frames import project


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes, updating `roots` in place to map every node to its component's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. Edges must have `node > other`.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which never increases the edge count
    and halves long paths at each step. No step collects adjacency lists, so node degree can be arbitrarily high.
    """
    while True:
        edges = stage(edges.distinct())
        symmetric_edges = edges.unionByName(
            project(edges, node=F.col("other"), other=F.col("node"))
        )
        nodes = stage(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("least"), F.count("*").alias("degree")
            )
        )
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "root")

        centres = project(nodes, other=F.col("node"), centre=F.least("node", "least"))
        large_star_edges = project(
            edges.join(centres, "other"), "node", other=F.col("centre")
        )
        min_neighbours = large_star_edges.groupBy("node").agg(
            F.min("other").alias("centre")
        )
        edges = project(
            large_star_edges.join(min_neighbours, "node"),
            node=F.when(F.col("other") == F.col("centre"), F.col("node")).otherwise(
                F.col("other")
            ),
            other=F.col("centre"),
        )
