"""Compare a stated set of queries with all rows, block by block, through a shuffle.

Rows lie in blocks of a bounded size and every query goes to every block, so
a task holds one block and the queries pass by in batches. Neither side is
ever in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def ask_blocks(rows: DataFrame, queries: DataFrame, blocks: int, hold: Callable[[pa.RecordBatch], object],
               answer: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``answer`` gives for each block and each batch of queries.

    ``rows`` have a ``block`` from 0 to ``blocks`` - 1 and reach ``hold`` in
    the order of ``vec_id``; what it returns is kept while the queries pass.
    """
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asking = queries.select("*", everywhere).withColumn("asks", F.lit(True))
    both = rows.withColumn("block", F.col("block").cast("int")).withColumn("asks", F.lit(False)).unionByName(asking, allowMissingColumns=True)
    dealt = both.repartition("block").sortWithinPartitions("block", "asks", "vec_id")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = None, [], None
        for batch in batches:
            turn = np.diff(batch.column("block").to_numpy()) | np.diff(batch.column("asks").to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(turn) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(a, b - a)
                if part.column("block")[0].as_py() != number:
                    number, parts, held = part.column("block")[0].as_py(), [], None
                if not part.column("asks")[0].as_py():
                    parts.append(part)
                elif parts:  # else the block has no rows
                    held = held or hold(pa.Table.from_batches(parts).combine_chunks().to_batches()[0])
                    yield from answer(held, part)

    return dealt.mapInArrow(meet, schema)
