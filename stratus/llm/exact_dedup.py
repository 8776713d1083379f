"""Find equal texts with counting quotient filters, and verify them byte by byte.

Each partition keeps its 64-bit fingerprints in a counting quotient filter:
the high bits (the quotient) name a slot, which holds the sorted low bits
(the remainders) with a count each. Filters of different partitions merge
slot by slot without loss. Only texts whose fingerprint was counted more than
once are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.words import lower_ascii
from stratus.session import cut_lineage

SLOTS = "quotient long, remainders binary, counts binary"


def merge_counts(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with their counts added up."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def build_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """The slots of one filter per partition of a single column of fingerprints."""
    low = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy().view(np.uint64)
            values, counts = merge_counts(np.append(values, new), np.append(counts, np.ones(len(new), np.int64)))
        quotients, starts = np.unique(values >> low, return_index=True)
        ends = np.append(starts[1:], len(values)).astype(int)
        remainders = values & np.uint64((1 << int(low)) - 1)
        cut = lambda x: [x[a:b].tobytes() for a, b in zip(starts, ends, strict=False)]
        yield pa.record_batch(
            [pa.array(quotients.astype(np.int64)), pa.array(cut(remainders), pa.binary()), pa.array(cut(counts), pa.binary())],
            names=["quotient", "remainders", "counts"],
        )

    return fingerprints.mapInArrow(build, SLOTS)


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge filters slot by slot; the fingerprints whose count is above one (column ``fingerprint``)."""
    low = 64 - quotient_bits

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, remainders, counts = None, [], []

        def close() -> pa.RecordBatch:
            values, total = merge_counts(np.frombuffer(b"".join(remainders), np.uint64), np.frombuffer(b"".join(counts), np.int64))
            found = values[total > 1] | np.uint64((slot or 0) << low)
            return pa.record_batch([pa.array(found.view(np.int64))], names=["fingerprint"])

        for batch in batches:
            for quotient, some, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if quotient != slot and remainders:
                    yield close()
                    remainders, counts = [], []
                slot = quotient
                remainders.append(some)
                counts.append(n)
        yield close()

    return filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(merge, "fingerprint long")


def dedup_texts(docs: DataFrame, quotient_bits: int = 12, at_hand: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per row of ``docs``.

    Texts are equal when they agree after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest ``doc_id`` stays; of rows
    that share that id too, one. A null ``doc_id`` is smaller than any other.

    Up to ``at_hand`` repeated fingerprints (8 bytes each) go to every task, so
    that texts without a copy never leave theirs. More are joined.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    rows = docs.select(F.col("doc_id"), text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    repeated = cut_lineage(repeated_fingerprints(build_filters(rows.select("fingerprint"), quotient_bits), quotient_bits))
    repeated = F.broadcast(repeated) if repeated.count() <= at_hand else repeated
    # Grouping by the text itself compares every byte, and copies collapse within each task
    # before they meet, however many there are.
    groups = (
        rows.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    one = Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id")
    hashed = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256")).withColumn("copy", F.row_number().over(one))
    keep = F.coalesce("keep_id", "doc_id")
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )
