"""Nearest neighbours by inner product over shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift. Spark range-partitions each
ordering; a query is compared with the keys around it on every curve, and
what the windows find is merged and ranked again. Vectors without any
structure have no neighbourhoods that a curve could keep, so an exact check
follows: the queries go to every block of one of the orderings, a stretch of
the curve whose bounding ball can't beat a query's worst match is skipped, and
the rest adds the rows that the windows missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.blocks import ask_blocks, matrix
from stratus.session import cut_lineage

AXES, BITS = 8, 7
FOUND = "query_id long, vec_id long, score double"
STRETCH = 256


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            swap = (x[0] ^ x[axis]) & low
            turned = (x[axis] & bit) != 0
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= np.where(turned, 0, swap)
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def best_matches(ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, k: int, own: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """For each query the ``k`` best rows that reach its floor, its own row left out; ties go to the smaller id."""
    out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    if len(ids) and len(own):
        rough = vectors @ rows.T
        rough[ids[:, None] == own[None]] = -np.inf
        if len(own) > k:
            floor = np.maximum(floor, np.partition(rough, -k, axis=1)[:, -k])
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(floor), floor, 0)))
        q, r = np.nonzero((rough >= (floor - slack)[:, None]) & np.isfinite(rough))
        score = np.zeros(len(q))
        for a, b in zip(vectors.T, rows.T, strict=True):  # the same order of additions everywhere, so equal vectors tie
            score += a[q] * b[r]
        out = [ids[q], own[r], score]
    return pa.record_batch([pa.array(c) for c in out], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 4, block: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest rows to each query.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows where
    ``is_query`` holds. Nearness is the inner product in double precision,
    ties go to the smaller ``vec_id``. Vectors that are null, zero, of
    another length than most, or that hold null or non-finite numbers take no
    part. Of rows that share a ``vec_id`` one counts. A query gets fewer rows
    where there are fewer others. The exact check compares them with blocks
    of about ``block`` rows.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    sound = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("query")).where(fine)
    sizes = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = sizes.n if sizes else 1
    one = sound.where(F.size("embedding") == width).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("query").alias("query"))
    # Of equal vectors only the k + 1 smallest ids can ever be among the k nearest.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    some = one.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "embedding")
    queries = one.where("query").select("vec_id", "embedding")
    both = cut_lineage(some.withColumn("query", F.lit(False)).union(queries.withColumn("query", F.lit(True))))

    random = np.random.default_rng(7)
    ways = [(random.normal(size=(width, AXES)) / width**0.5, random.uniform(0, 0.5, AXES)) for _ in range(curves)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True) * width**0.5
            for curve, (axes, shift) in enumerate(ways):
                cells = np.clip(((unit @ axes) / 8 + 0.25 + shift) * 2**BITS, 0, 2**BITS - 1)
                yield pa.record_batch(
                    [pa.array(np.full(len(rows), curve, np.int32)), pa.array(hilbert_keys(cells)), *batch.columns], names=["curve", "key", *batch.schema.names]
                )

    placed = both.mapInArrow(place, "curve int, key long, vec_id long, embedding array<double>, query boolean")
    ordered = cut_lineage(placed.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key", "vec_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each stretch of the curve against itself and the stretches before and after it."""
        before = here = None
        cut = (b.slice(a, STRETCH) for b in batches for a in range(0, len(b), STRETCH))
        for after in chain(cut, [None]):
            around = [x for x in (before, here, after) if x is not None]
            if here is not None:
                asked = here.filter(here.column("query"))
                rows = pa.Table.from_batches(around).combine_chunks().to_batches()[0]
                rows = rows.filter(pa.compute.invert(rows.column("query")))
                yield best_matches(asked.column("vec_id").to_numpy(), matrix(asked.column("embedding")), np.full(len(asked), -np.inf), k, rows.column("vec_id").to_numpy(), matrix(rows.column("embedding")))
            before, here = here, after

    near = ordered.mapInArrow(compare, FOUND).distinct()
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = near.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    line = ordered.where("curve = 0 and not query").select("vec_id", "embedding", "key")
    line = line.repartitionByRange(1 + some.count() // block, "key", "vec_id")
    line = cut_lineage(line.select("vec_id", "embedding", "key", F.spark_partition_id().alias("block")))
    blocks = 1 + (line.agg(F.max("block")).first()[0] or 0)
    missed = ask_blocks(line, queries.join(floors, "vec_id", "left"), blocks, stretches, better(k), FOUND)
    # Scores are added up in the same order everywhere, so a row found twice is the same row.
    ranked = near.union(missed).distinct().withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def stretches(block: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """Ids and vectors of each stretch of the curve in a block, with its middle and reach."""
    block = block.take(pa.compute.sort_indices(block.column("key")))
    out = []
    for at in range(0, len(block), STRETCH):
        part = block.slice(at, STRETCH)
        rows = matrix(part.column("embedding"))
        middle = rows.mean(0)
        out.append((part.column("vec_id").to_numpy(), rows, middle, np.linalg.norm(rows - middle, axis=1).max()))
    return out


def better(k: int):
    """The rows of a block that reach a query's floor."""

    def answer(held: list, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, vectors = asked.column("vec_id").to_numpy(), matrix(asked.column("embedding"))
        floor = asked.column("floor").fill_null(-np.inf).to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        for own, rows, middle, reach in held:
            able = vectors @ middle + norms * reach >= floor - 1e-9 * (1 + norms)
            yield best_matches(ids[able], vectors[able], floor[able], k, own, rows)

    return answer
