"""Gradient boosting for regression over blocks of binned rows.

A tree is fitted to what the trees before it leave unexplained. One pass over
the rows per level sums that rest by node, input and bin; only the sums of one
tree's level reach the driver. Each round hands its rest on to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.ml.forest import (BINS, ForestModel, Tree, best_splits, bin_rows, bin_sums, bin_tops, joint_codes, joint_inputs,
                               shared_gains, walk, with_siblings)
from stratus.session import cut_lineage, share_package

BLOCK = "bins binary, y binary"
KEPT_ROUNDS = 10  # after which the rows are stored anew, so that plans stay short


def _whole_blocks(blocks: DataFrame) -> DataFrame:
    """One row a partition, its bins by input instead of by row."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.as_py(), y.as_py()) for batch in batches for b, y in zip(batch.column("bins"), batch.column("y"), strict=True)]
        if parts:
            y = b"".join(p[1] for p in parts)
            bins = np.frombuffer(b"".join(p[0] for p in parts), np.uint8).reshape(len(y) // 8, -1)
            yield pa.record_batch([pa.array([np.ascontiguousarray(bins.T).tobytes()]), pa.array([y])], names=["bins", "y"])

    return cut_lineage(blocks.mapInArrow(join, BLOCK))


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for bins, y in zip(batch.column("bins"), batch.column("y"), strict=True):
            y = np.frombuffer(y.as_buffer())
            yield np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, len(y)), y


def _less_tree(blocks: DataFrame, tree: Tree, depth: int, rate: float) -> DataFrame:
    """Blocks whose targets are reduced by the share ``rate`` of what a tree predicts."""
    feature, cut, value = tree.feature, tree.cut, tree.value.copy()
    for node in np.flatnonzero(feature[: 1 << depth] < 0):  # rows walk on below a leaf
        value[2 * node : 2 * node + 2] = value[node]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, y in _arrays(batches):
            rest = y - rate * value[walk(bins.ravel(), np.arange(len(y)), len(y), feature, cut, depth)]
            yield pa.record_batch([pa.array([bins.tobytes()]), pa.array([rest.tobytes()])], names=["bins", "y"])

    return blocks.mapInArrow(reduce, BLOCK)


@dataclass
class Boosting:
    """Trees of squared loss, each on a random share of the rows."""

    features: str
    label: str
    rounds: int
    depth: int
    rate: float
    share: float
    seed: int

    def fit(self, df: DataFrame) -> ForestModel:
        """The sum of all trees, scaled to be read as a forest's mean."""
        share_package(df.sparkSession)
        binned = bin_rows(df, self.features, self.label)
        widths = [len(q) + 1 for q in binned.limits]
        rest, held, trees = _whole_blocks(binned.blocks), None, []
        for number in range(self.rounds):
            trees.append(self._grow(rest, widths, number))
            if held is not None:
                held.unpersist()  # the round's passes have filled the next one's
            held = rest if number % KEPT_ROUNDS else None
            rest = _less_tree(rest, trees[-1], self.depth, self.rate)
            rest = rest.persist() if (number + 1) % KEPT_ROUNDS else cut_lineage(rest)
        for left in (held, rest):
            if left is not None:
                left.unpersist()
        feature, cut, value = (np.stack([getattr(t, name) for t in trees]) for name in ("feature", "cut", "value"))
        return ForestModel(self.features, feature, bin_tops(binned.limits)[feature, cut], binned.mean + self.rounds * self.rate * value,
                           shared_gains(np.stack([t.gains for t in trees])))

    def _grow(self, blocks: DataFrame, widths: list[int], number: int) -> Tree:
        tree, counted, above = Tree(self.depth, len(widths)), np.array([1]), None
        for level in range(self.depth):
            w, s = self._sums(blocks, widths, tree, level, counted, number)
            above = with_siblings(counted, w, s, *above) if above else (counted, w, s)
            counted = tree.split(above[0], best_splits(*above[1:], least_rows=1), least_rows=1)
            if not len(counted):
                break
        return tree

    def _sums(self, blocks: DataFrame, widths: list[int], tree: Tree, level: int, counted: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and summed targets of the counted nodes by input and bin."""
        feature, cut, share, seed = tree.feature, tree.cut, self.share, self.seed
        groups = joint_inputs(widths)
        slot_of = np.full(2 << self.depth, -1)
        slot_of[counted] = np.arange(len(counted))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            drawn = np.random.default_rng([seed, number, TaskContext.get().partitionId()])
            for bins, y in _arrays(batches):
                rows = np.flatnonzero(drawn.random(len(y), np.float32) < share)
                slot = slot_of[walk(bins.ravel(), rows, len(y), feature, cut, level)]
                mine = np.flatnonzero(slot >= 0)
                rows, slot = rows[mine], slot[mine]
                found = bin_sums(joint_codes(bins, groups, widths), groups, widths, rows, slot, len(counted), None, y[rows])
                yield pa.record_batch([pa.array([a.tobytes()]) for a in found], names=["counts", "sums"])

        found = blocks.mapInArrow(add_up, "counts binary, sums binary").toArrow()
        shape = (len(counted), len(widths), BINS)
        return (sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in found["counts"]).reshape(shape),
                sum(np.frombuffer(c.as_py()) for c in found["sums"]).reshape(shape))
