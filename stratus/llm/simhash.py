"""Near-duplicate documents by 64-bit similarity fingerprints, looked up through a Golay code.

A fingerprint is cut into three segments, each read as a word of the binary
Golay code (23 bits, 4096 codewords, every word within three bits of exactly
one). Of at most three differing bits, some two segments hold at most one
each. If a segment differs by at most one bit, the codeword nearest to one
version lies within four bits of the other. So one side looks up its nearest
codewords for each pair of segments, and the other side is filed under all
codewords within four bits: no link can be missed. Matches are then verified
on the whole fingerprint.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.session import cut_lineage

#: The largest distance that the segment argument above covers.
MAX_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, width
GENERATOR = 0b110001110101  # of the Golay code, as a polynomial


def fingerprint(text: str, shingle: int) -> int:
    """Majority vote, bit by bit, over the XXH64 hashes of all word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    ends = ends[shingle - 1 :] - 1 if len(words) >= shingle else ends[-1:] - 1
    starts = [0, *np.cumsum([len(w) + 1 for w in words[: len(ends) - 1]]).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends.tolist(), strict=True)], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row; null text has no words."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(digest, "doc_id long, fingerprint long")


def _remainder(word: int) -> int:
    for k in range(22, 10, -1):
        if word >> k & 1:
            word ^= GENERATOR << (k - 11)
    return word


@functools.cache
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of 12 high and of 11 low bits; per remainder up to six errors of at most four bits, lightest first."""
    errors = np.full((2048, 6), -1, np.int64)
    used = [0] * 2048
    bits = [_remainder(1 << k) for k in range(23)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            r = functools.reduce(lambda x, k: x ^ bits[k], places, 0)
            errors[r, used[r]] = sum(1 << k for k in places)
            used[r] += 1
    return np.array([_remainder(x << 11) for x in range(4096)]), np.arange(2048), errors


def codewords(segment: np.ndarray) -> np.ndarray:
    """Indices of all codewords within four bits of each 23-bit word, nearest first; -1 fills up."""
    high, low, errors = _code()
    found = errors[high[segment >> 11] ^ low[segment & 2047]]
    return np.where(found < 0, -1, (segment[:, None] ^ found) >> 11)


def lookup_keys(values: np.ndarray, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: one key per pair of segments, or ``every`` key within reach."""
    bits = values.view(np.uint64)
    near = [codewords(((bits >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64)) for a, n in SEGMENTS]
    rows, keys = [], []
    for pair, (x, y) in enumerate(combinations(near, 2)):
        for i in range(6 if every else 1):
            for j in range(6 if every else 1):
                there = np.flatnonzero((x[:, i] >= 0) & (y[:, j] >= 0))
                rows.append(there)
                keys.append(pair << 24 | x[there, i] << 12 | y[there, j])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(values: DataFrame, name: str, every: bool) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            rows, keys = lookup_keys(own, every)
            yield pa.record_batch([pa.array(own[rows]), pa.array(keys.astype(np.int32))], names=[name, "key"])

    return values.mapInArrow(emit, f"{name} long, key int")


def near_pairs(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``x < y`` of distinct fingerprints (one long column) that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    # A fingerprint grows into dozens of keys, so few bytes must not mean few tasks.
    values = values.repartition(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), values.columns[0])
    close = (F.col("x") < F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits)
    asking, filed = _keyed(values, "x", every=False).alias("l"), _keyed(values, "y", every=True).alias("r")
    # Spark judges the keys by the size of the bare fingerprints and would broadcast them all through its driver.
    found = asking.join(filed.hint("merge"), (F.col("l.key") == F.col("r.key")) & close)
    return found.select("x", "y").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, one row per row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    over links. Copies share a fingerprint and are searched once, so a group
    of any size costs one search. Texts without words have fingerprint zero,
    linked like any other. An empty table gives an empty result.
    """
    rows = cut_lineage(fingerprints(docs, shingle))
    first = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    pairs = cut_lineage(near_pairs(first.select("fingerprint"), max_bits))
    a = first.select(F.col("fingerprint").alias("x"), F.col("first").alias("a"))
    b = first.select(F.col("fingerprint").alias("y"), F.col("first").alias("b"))
    found = connected_components(pairs.join(a, "x").join(b, "y").select("a", "b"))
    classes = cut_lineage(
        first.join(found, F.col("first") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    )
    return rows.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
