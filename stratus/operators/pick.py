"""Keep one row per key, chosen by a total order of columns.

``row_number() == 1`` over a window is planned by Spark as a group limit:
a partial ``WindowGroupLimit`` keeps the best row of each key within every
input partition before the shuffle, and a final one after it. A key that
holds a third of all rows is therefore cut to one row per partition
map-side instead of being shuffled and sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  descending: bool = False) -> DataFrame:
    """The first row of each key under ``order``; ties go to the next columns.

    Ascending order puts NULLs first and descending order puts them last,
    which is how Spark compares structs, so listing every non-key column in
    ``order`` makes the choice deterministic.
    """
    cols = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*cols))
    return df.withColumn("_pick", rank).where(F.col("_pick") == 1).drop("_pick")
