"""Joins against a dimension or a short list of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str] | object, how: str = "inner") -> DataFrame:
    """Join ``fact`` to a dimension that grows with the data.

    No broadcast is forced: Spark ships the dimension when its measured size
    allows it, and otherwise shuffles both sides and splits hot keys.
    """
    return fact.join(dim, on=on, how=how)


def semi_join_small(df: DataFrame, keys_df: DataFrame, on: Sequence[str], max_rows: int) -> DataFrame:
    """Keep rows of ``df`` whose key appears in ``keys_df``.

    ``keys_df`` is known by construction to hold at most ``max_rows`` rows
    (for example a top-n list), so it is broadcast without a count.
    """
    return df.join(F.broadcast(keys_df.select(*on)), on=list(on), how="left_semi")
