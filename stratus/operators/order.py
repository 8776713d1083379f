"""Ranks and positions in tables that grow with the data, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from stratus.session import cut_lineage


def with_rank(df: DataFrame, value: str, ascending: bool = False) -> DataFrame:
    """Add ``rank`` by ``value``: equal values share a rank, NULL comes last.

    Rows are counted per distinct value first. The running total that turns
    the counts into ranks sees each value once: rounded temperatures have a
    few thousand, however many rows hold them. The rows are used for the
    counts and again for the result, so they are checkpointed first.
    """
    df = cut_lineage(df)
    order = F.col("_value").asc_nulls_last() if ascending else F.col("_value").desc_nulls_last()
    before = F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ranks = counts.select("_value", (F.coalesce(before, F.lit(0)) + 1).cast("int").alias("rank"))
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")


def with_position(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Add each row's 1-based position in ascending ``order`` (NULL first).

    Every task sorts one range of the rows; a running total over the ranges
    gives each its first position. The sorted rows are checkpointed, so a
    recomputed task can't move the ranges between the count and its use.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(ranges.select("*", F.spark_partition_id().alias("_range"),
                                       F.monotonically_increasing_id().alias("_id")))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
              .select("_range", "_first", F.coalesce(before, F.lit(0)).alias("_before")))
    position = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return placed.join(starts, "_range").select(*df.columns, position.alias(out))
