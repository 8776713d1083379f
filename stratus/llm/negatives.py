"""Mine hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Anchors go to blocks of rows, never all rows to one place. Each block offers
an anchor only what can still count: its best rows of the same label, then
for every positive its best rows within the window below that positive's
score. The offers are keyed by anchor, descending score and id, and a shuffle
partitions by the anchor and sorts by the whole key. An iterator then reads
every anchor's offers once, best first: a positive opens a window, and the
negatives that follow are given out until it is full. No anchor's rows are
ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.blocks import ask_blocks, matrix
from stratus.session import cut_lineage

OFFERS = "anchor_id long, down long, negative boolean, vec_id long"
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Whole components are clipped here, so scores of up to 4096 of them, times 100, fit a long.
LARGEST = 2.0**22

Pick = Callable[[np.ndarray, np.ndarray, dict], Iterator[np.ndarray]]


def by_anchor(offers: DataFrame) -> DataFrame:
    """Partition by anchor and sort by (anchor, descending score, positives first, id)."""
    return offers.repartition("anchor_id").sortWithinPartitions("anchor_id", "down", "negative", "vec_id")


def offers(rows: DataFrame, anchors: DataFrame, blocks: int, pick: Pick, negative: bool) -> DataFrame:
    """Offers that ``pick`` makes from the scores of each anchor in each block.

    ``pick`` gets a block's scores for one anchor, which of its rows share the
    anchor's label, and the anchor's columns; it yields positions in the block.
    """
    names = anchors.columns

    def hold(block: pa.RecordBatch) -> tuple:
        vectors = matrix(block.column("embedding"))
        exact = vectors.shape[1] * np.abs(vectors).max() * LARGEST < 2**53  # then doubles add up without rounding
        return block.column("vec_id").to_numpy(), block.column("label").to_numpy(), vectors if exact else vectors.astype(np.int64)

    def answer(held: tuple, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = held
        for at in range(0, len(asked), 64):
            some = asked.slice(at, 64)
            scores = (matrix(some.column("embedding")).astype(vectors.dtype) @ vectors.T).astype(np.int64)
            out = [[np.zeros(0, np.int64)] for _ in range(3)]
            for row, anchor in zip(scores, some.select(names).to_pylist(), strict=True):
                for found in pick(np.where(ids == anchor["vec_id"], np.iinfo(np.int64).min, row), labels == anchor["label"], anchor):
                    for column, new in zip(out, (np.full(len(found), anchor["vec_id"]), -row[found], ids[found]), strict=True):
                        column.append(new)
            who, down, row = (pa.array(np.concatenate(c)) for c in out)
            yield pa.record_batch([who, down, pa.array(np.full(len(who), negative)), row], names=["anchor_id", "down", "negative", "vec_id"])

    return ask_blocks(rows, anchors, blocks, hold, answer, OFFERS)


def best(scores: np.ndarray, able: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores among ``able`` rows; ties go to the first."""
    at = np.flatnonzero(able & (scores > np.iinfo(np.int64).min))
    if len(at) > k:
        least = np.partition(scores[at], -k)[-k]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def first_positives(k: int):
    """The first ``k`` offers of every anchor, from a sorted stream."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, taken = None, 0
        for batch in batches:
            out = []
            for who, down, row in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "down", "vec_id")), strict=True):
                anchor, taken = (who, taken + 1) if who == anchor else (who, 1)
                if taken <= k:
                    out.append((who, row, -down))
            yield _batch(out, ["anchor_id", "positive_id", "positive_score"])

    return take


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for c, n in zip(columns, names, strict=True)], names=names)


def fill_windows(k: int, low: int, high: int):
    """Give each positive the first ``k`` negatives between ``low`` and ``high`` percent of its score, from a sorted stream."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for who, down, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if who != anchor:
                    anchor, windows = who, []
                score = -down
                if not negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, top, given = window
                    if given < k and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        out.append((who, positive, given + 1, row, top, score))
            yield _batch(out, ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return fill


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, block: int = 4096) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, up to ``negatives`` hard negatives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; anchors are the
    rows where ``is_anchor`` holds. Components count as whole numbers,
    ``floor(scale * x)``, so scores (inner products) are whole numbers too and
    equal ones tie everywhere; ties go to the smaller ``vec_id``. A negative
    has another label and between ``low`` and ``high`` percent of the
    positive's score; ``rank`` counts from 1, best first. Positives at or
    below zero have no such window unless both scores are zero.

    Rows take no part if their id, label or vector is null, if a component is
    null or not finite, or if their vector's length is not the most common
    one. Of rows that share a ``vec_id`` one counts. Whole components beyond
    ``LARGEST`` count as that.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("anchor")).where(fine)
    width = sound.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale).cast("double"))))
    one = sound.where(F.size("embedding") == (width.n if width else 1)).groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding", "anchor")).alias("row")).select("vec_id", "row.label", "row.anchor", F.col("row.embedding"))
    one = cut_lineage(one.withColumn("embedding", whole))
    blocks = 1 + one.count() // block
    rows = one.select("vec_id", "label", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    anchors = one.where("anchor").select("vec_id", "label", "embedding")

    alike = offers(rows, anchors, blocks, lambda scores, same, _: [best(scores, same, positives)], negative=False)
    chosen = cut_lineage(by_anchor(alike).mapInArrow(first_positives(positives), POSITIVES))

    def in_windows(scores: np.ndarray, same: np.ndarray, anchor: dict) -> Iterator[np.ndarray]:
        found = [best(scores, ~same & (100 * scores >= low * top) & (100 * scores <= high * top), negatives) for top in anchor["tops"]]
        yield np.unique(np.concatenate(found))

    tops = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("tops"))
    near = offers(rows, anchors.join(tops, "vec_id"), blocks, in_windows, negative=True)
    opened = chosen.select("anchor_id", (-F.col("positive_score")).alias("down"), F.lit(False).alias("negative"), F.col("positive_id").alias("vec_id"))
    return by_anchor(opened.union(near)).mapInArrow(fill_windows(negatives, low, high), NEGATIVES)
