"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.session import cut_lineage, new_work_dir


def _star(edges: DataFrame, center: str) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy(center).agg(F.min("other").alias("least"))
    return edges.join(least, center)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Large-star and small-star steps alternate until the edges stop changing.
    Each step only groups and joins on nodes, and is written below the shared
    folder, so a lost executor repeats one step. Null ends and loops are ignored.
    """
    work, step = new_work_dir(edges.sparkSession, "components"), 0
    state = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b").distinct(), f"{work}/0")
    mark = None
    while True:
        both = state.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
            state.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = _star(both, "node").where("other > node").select(
            F.col("other").alias("node"), F.least("least", "node").alias("other"))
        small = _star(large.distinct(), "node")
        rewired = small.where("other <> least").select(F.col("other").alias("a"), F.col("least").alias("b")).unionAll(
            small.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()
        step += 1
        state = cut_lineage(rewired, f"{work}/{step}")
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    roots = state.select(F.col("b").alias("node")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionAll(
        roots.select("node", F.col("node").alias("component_id")))
