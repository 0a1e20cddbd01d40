"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart.llm.corpus import stage
from depotmart.sources.scratch import ScratchSpace


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` and ``right[i]``; ``roots`` tracks each node's smallest reachable node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest reachable node.

    Root nodes have no output row. Large-star and small-star steps alternate until every component
    is a star (Kiveris et al., 2014), which takes about log n iterations even for a long chain. No
    step collects a node's neighbours, so a large component does not need to fit in a single task.
    """
    edges_df = edges_df.select(
        F.greatest(*edges_df.columns), F.least(*edges_df.columns)
    ).toDF("node", "root")
    while True:
        edges_df = stage(edges_df.filter("node != root").distinct(), scratch)
        min_roots_df = edges_df.groupBy("node").agg(
            F.min("root").alias("up"), F.count("*").alias("roots")
        )
        min_roots_df = stage(min_roots_df, scratch)
        two_hop_df = edges_df.join(
            min_roots_df.selectExpr("node AS root", "up"), "root", "left"
        )
        unconverged_df = two_hop_df.filter("up IS NOT NULL").select("up")
        if unconverged_df.union(
            min_roots_df.filter("roots > 1").select("up")
        ).isEmpty():
            return edges_df
        edges_df = two_hop_df.select("node", F.coalesce("up", "root").alias("root"))
        min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("up"))
        edges_df = min_roots_df.union(
            edges_df.join(min_roots_df, "node").select("root", "up")
        ).toDF("node", "root")
