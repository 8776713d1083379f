"""Connected components of a graph given as links, with shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger neighbours (or its smaller ones and itself) to the smallest one around it."""
    if large:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.where("a != b").distinct()
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a")
    below = moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every node that has a link.

    ``links`` has two columns of ids in any order; loops and repeated links
    do no harm. Alternates large-star and small-star steps, each of which
    keeps components as they are, until every node is linked to the smallest
    one. Each round's links are written to the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    state = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen:
            break
        seen = mark
        state = cut_lineage(_star(_star(state, large=True), large=False))
    nodes = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
