"""Reachability over a link table, one join per level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import checkpoint_root


def reachable(start: DataFrame, edges: DataFrame) -> DataFrame:
    """All ``node`` values reachable from ``start`` (itself included) over
    ``edges(src, dst)``.

    Breadth-first: each level joins the newest nodes to the links and keeps
    only nodes not seen before (an anti-join against the visited set), so
    cycles end.  Levels are checkpointed to the shared checkpoint folder,
    keeping the plan small however deep the graph is.
    """
    checkpoint_root(start.sparkSession)
    visited = start.select("node").distinct().checkpoint()
    frontier = visited
    while True:
        step = (frontier.join(edges, F.col("node") == F.col("src"))
                .select(F.col("dst").alias("node")).distinct()
                .join(visited, "node", "left_anti")).checkpoint()
        if step.isEmpty():
            return visited
        visited = visited.unionByName(step).checkpoint()
        frontier = step
