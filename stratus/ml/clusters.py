"""k-means from several starts at once, over blocks of rows.

One pass over the rows moves the centres of all starts. Only the sums of
each start's clusters leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.ml.forest import as_matrix
from stratus.session import cut_lineage, share_package

FIRST_ROWS = 20_000  # about so many rows propose the first centres; all rows then move them
STILL = 1e-12  # a centre that moves no farther has stopped
SLICE_ROWS = 2500  # whose distances to all centres stay in a core's cache

Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_sums(x: np.ndarray, centres: np.ndarray) -> Sums:
    """Number and sum of the rows nearest to each centre, and each start's squared distances without the rows' own squares.

    ``centres`` has the axes centre, start and input. A row between two
    centres counts for the first.
    """
    k, starts, width = centres.shape
    far = (centres.reshape(-1, width) @ x.T).reshape(k, starts, len(x))
    far *= -2
    far += (centres**2).sum(2)[:, :, None]
    least = far.min(0)
    free = np.ones(least.shape, bool)
    counts, sums = np.zeros((k, starts)), np.zeros(centres.shape)
    for j in range(k):
        mine = (far[j] == least) & free
        free ^= mine
        counts[j], sums[j] = mine.sum(1), mine.astype(float) @ x
    return counts, sums, least.sum(1)


def settle(add_up: Callable[[np.ndarray], Sums], centres: np.ndarray, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Move centres to the means of their rows until they stop; returns them with each start's cost."""
    centres, cost = centres.copy(), np.full(centres.shape[1], np.inf)
    moving = np.arange(centres.shape[1])
    for _ in range(max_iter):
        old = centres[:, moving]
        counts, sums, cost[moving] = add_up(old)
        new = np.where(counts[:, :, None] > 0, sums / np.maximum(counts, 1)[:, :, None], old)
        centres[:, moving] = new
        moving = moving[((new - old) ** 2).sum(2).max(0) > STILL**2]
        if not len(moving):
            break
    return centres, cost


def first_centres(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means++: each further centre is drawn by its squared distance to those there are."""
    rng = np.random.default_rng(seed)
    found = [x[rng.integers(len(x))]]
    away = np.full(len(x), np.inf)
    while len(found) < k:
        away = np.minimum(away, ((x - found[-1]) ** 2).sum(1))
        total = away.sum()
        found.append(x[rng.choice(len(x), p=away / total) if total > 0 else 0])
    return np.array(found)


@dataclass
class ClusterModel:
    """Centres by cluster and input."""

    features: str
    centres: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``_cluster``, the index of the nearest centre."""
        share_package(df.sparkSession)
        centres = self.centres

        @F.pandas_udf("int")
        def nearest(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype="int32")
            x = np.stack(rows.to_numpy())
            return pd.Series(np.argmin([((x - c) ** 2).sum(1) for c in centres], axis=0).astype("int32"))

        return df.withColumn("_cluster", nearest(vector_to_array(self.features)))

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centres)

    def save(self, path: str) -> None:
        rows = [(self.features, i, c.tolist()) for i, c in enumerate(self.centres)]
        SparkSession.active().createDataFrame(rows, "features string, cluster int, centre array<double>").write.parquet(path)

    @classmethod
    def load(cls, path: str) -> ClusterModel:
        rows = SparkSession.active().read.parquet(path).orderBy("cluster").collect()
        return cls(rows[0].features, np.array([r.centre for r in rows]))


def fit_clusters(df: DataFrame, features: str, k: int, starts: int, seed: int, max_iter: int = 300) -> ClusterModel:
    """The clusters of the start with the lowest cost over all rows; ties go to the earlier start."""
    share_package(df.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([pa.array([len(batch)]), pa.array([as_matrix(batch.column(0)).tobytes()])], names=["n", "x"])

    blocks = cut_lineage(df.select(vector_to_array(features)).mapInArrow(pack, "n long, x binary"))
    count = blocks.agg(F.sum("n")).first()[0]
    if not count:
        raise ValueError("no rows to cluster")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for n, block in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                x = np.frombuffer(block.as_buffer()).reshape(n, -1)
                yield pa.record_batch([pa.array([n]), pa.array([x[rng.random(n) * count < FIRST_ROWS].tobytes()])], names=["n", "x"])

    block = blocks.first()
    width = len(block.x) // 8 // block.n
    some = np.frombuffer(b"".join(blocks.mapInArrow(draw, "n long, x binary").toArrow()["x"].to_pylist())).reshape(-1, width)
    middle = some.mean(0)  # distances between rows that lie far off would lose digits
    some = some - middle

    def add_up(centres: np.ndarray) -> Sums:
        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch.column(0):
                    x = np.frombuffer(block.as_buffer()).reshape(-1, width) - middle
                    for at in range(0, len(x), SLICE_ROWS):
                        found = nearest_sums(x[at : at + SLICE_ROWS], centres)
                        total = found if total is None else tuple(a + b for a, b in zip(total, found, strict=True))
            if total:
                yield pa.record_batch([pa.array([a.tobytes()]) for a in total], names=["counts", "sums", "cost"])

        found = blocks.select("x").mapInArrow(parts, "counts binary, sums binary, cost binary").toArrow()
        shapes = {"counts": centres.shape[:2], "sums": centres.shape, "cost": centres.shape[1:2]}
        return tuple(sum(np.frombuffer(v.as_py()) for v in found[name]).reshape(shape) for name, shape in shapes.items())

    centres = np.stack([first_centres(some, k, seed + i) for i in range(starts)], axis=1)
    centres, _ = settle(lambda c: nearest_sums(some, c), centres, max_iter)
    centres, cost = settle(add_up, centres, max_iter)
    return ClusterModel(features, centres[:, cost.argmin()] + middle)
