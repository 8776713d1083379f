"""Language-model scores by prediction by partial matching (PPM) over bytes.

The bytes in front of a byte are its context. What follows each context in
the training text is counted, however rare the context is. A byte seen after
the longest known context is predicted from there. For any other an escape is
paid, one count for each distinct byte seen, and the next shorter context
predicts it among the bytes not ruled out.

A context with the byte after it is a path, written as a little-endian
number. The counts of all paths are a table that grows with the training
text. It is dealt into shards by the last bytes of the contexts, so a shard
holds all that its paths fall back on, down to contexts of ``NEAR`` bytes.
Shorter ones are few in any text and go to every task, and so do the most
frequent paths. The other paths of the texts are looked up shard by shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import cut_lineage

TEXT_END = b"\n"  # cannot occur inside words
TOKENS = "word binary, n long, train long"
PARTS = "doc_id long, version long, word binary, n long, copies long, tokens long, own_known long, own_base double"
HELD_WORDS = 200_000
HELD_PATHS = 4_000_000
RUN = 4_000_000
NEAR = 3
SHARD_BYTES = 16_000_000
#: Rows of a shard. COUNTS: paths and how often each occurs. TEXTS: ids, versions and the scores so far of a
#: run of texts. PATHS: which text of a run each path is from, and the paths; after the look-up the texts and what to add.
COUNTS, TEXTS, PATHS = range(3)
SHARDS = "shard int, kind int, run long, a binary, b binary, ids array<long>, versions array<long>"
SHARD_TYPES = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))


def normal_bytes(text: pa.StringScalar) -> bytes:
    """The words of a text with A-Z lower-cased, one space between them."""
    return b" ".join(text.as_buffer().to_pybytes().lower().split())


def padded_runs(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts one after the other, each behind ``order`` end bytes and closed by one; where each starts."""
    at = 0
    while at < len(texts):
        parts, starts, held = [], [], 0
        while at < len(texts) and held < RUN:
            parts.append(TEXT_END * order + texts[at] + TEXT_END)
            starts.append(held)
            held += len(parts[-1])
            at += 1
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(starts)


def paths_of(run: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The path that ends at each byte from the first ``order`` on, and whether it lies within one text."""
    room = np.append(run, np.zeros(8, np.uint8))
    paths = np.ndarray(len(run) - order, "<u8", room, strides=(1,)) & np.uint64((1 << 8 * (order + 1)) - 1)
    inside = np.ones(len(paths), bool)
    inside[(starts[1:, None] - 1 - np.arange(order)).ravel()] = False
    return paths, inside


def add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in order, and the sum of each one's counts."""
    paths, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return paths, np.bincount(at, np.concatenate([n for _, n in parts]), len(paths)).astype("<i8")


def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the sorted ``known``, and where those are."""
    at = np.minimum(np.searchsorted(known, wanted), max(0, len(known) - 1))
    held = known[at] == wanted if len(known) else np.zeros(len(wanted), bool)
    return held, at[held]


@dataclass
class ByteModel:
    """Chances of the next byte after contexts of up to ``order`` bytes.

    ``levels`` has for each context length, from 0 on: the paths seen, their
    chances, the contexts, and the factor that each puts on the chance after
    the next shorter context when the byte was not seen.
    """

    order: int
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def chance(self, paths: np.ndarray) -> np.ndarray:
        """Chance of each path's last byte. Without training all bytes are equally likely."""
        found = np.full(len(paths), 1 / 256)
        for k, (seen, chances, contexts, factors) in enumerate(self.levels):
            short = paths >> np.uint64(8 * (self.order - k))
            held, at = find(contexts, short & np.uint64((1 << 8 * k) - 1))
            found[held] *= factors[at]
            held, at = find(seen, short)
            found[held] = chances[at]
        return found

    def learn(self, paths: np.ndarray, counts: np.ndarray, longest: int) -> ByteModel:
        """This model with contexts of up to ``longest`` bytes, from the counts of all paths that end in them."""
        model = ByteModel(self.order, [*self.levels])
        for k in range(len(self.levels), longest + 1):
            cut = np.uint64(8 * (self.order - k))
            seen, n = add_counts([(paths >> cut, counts)])
            contexts, at = np.unique(seen & np.uint64((1 << 8 * k) - 1), return_inverse=True)
            distinct = np.bincount(at, minlength=len(contexts))
            total = np.bincount(at, n, len(contexts)) + distinct
            left = np.maximum(1 - np.bincount(at, model.chance(seen << cut), len(contexts)), 1e-12)
            model.levels.append((seen, n / total[at], contexts, distinct / total / left))
        return model


class FrequentPaths:
    """A table of one path and its log10 chance per slot. Of paths that share a slot the last one given stays."""

    def __init__(self, paths: np.ndarray, log10: np.ndarray):
        self.bits = max(1, (4 * len(paths)).bit_length())
        self.paths = np.full(1 << self.bits, np.iinfo(np.uint64).max, "<u8")
        self.log10 = np.zeros(1 << self.bits, "f4")
        slots = self.slots(paths)
        self.paths[slots], self.log10[slots] = paths, log10

    def slots(self, paths: np.ndarray) -> np.ndarray:
        return (paths * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)


def deal(paths: np.ndarray, others: np.ndarray, order: int, shards: int) -> tuple[pa.Array, pa.Array]:
    """Paths and what belongs to each, as one binary value per shard."""
    near = paths >> np.uint64(8 * (order - NEAR)) & np.uint64((1 << 8 * NEAR) - 1)
    shard = ((near * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) >> np.uint64(8)) % np.uint64(shards)
    shard = shard.astype(np.min_scalar_type(shards))
    by_shard = np.argsort(shard, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(shard, minlength=shards)))
    cut = lambda x: pa.Array.from_buffers(pa.binary(), shards, [None, pa.py_buffer((ends * x.itemsize).astype("<i4")), pa.py_buffer(x[by_shard])])
    return cut(paths), cut(others)


def shard_rows(kind: int, run: int, a: pa.Array, b: pa.Array) -> pa.RecordBatch:
    """One row for each shard that has any paths."""
    n = len(a)
    columns = [pa.array(range(n), pa.int32()), pa.array([kind] * n, pa.int32()), pa.array([run] * n, pa.int64()), a, b, *(pa.nulls(n, t) for t in SHARD_TYPES[5:])]
    rows = pa.record_batch(columns, names=[x.split()[0] for x in SHARDS.split(", ")])
    return rows.filter(pa.compute.greater(pa.compute.binary_length(a), 0))


def count_paths(docs: DataFrame, order: int, shards: int) -> DataFrame:
    """A COUNTS row for each shard: all paths of whole texts, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for run, starts in padded_runs([normal_bytes(t) for t in batch.column(0)], order):
                paths, inside = paths_of(run, starts, order)
                held.append(np.unique(paths[inside], return_counts=True))
                if sum(len(p) for p, _ in held) > HELD_PATHS:
                    held = [add_counts(held)]
                    if len(held[0][0]) > HELD_PATHS // 2:
                        yield shard_rows(COUNTS, 0, *deal(*held.pop(), order, shards))
        if held:
            yield shard_rows(COUNTS, 0, *deal(*add_counts(held), order, shards))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_each(batches), lambda r: r[0]):
            held = []
            for r in rows:
                held.append((np.frombuffer(r[3], "<u8"), np.frombuffer(r[4], "<i8")))
                if sum(len(p) for p, _ in held[1:]) > HELD_PATHS:
                    held = [add_counts(held)]
            paths, counts = add_counts(held)
            yield _rows([(shard, COUNTS, 0, paths.tobytes(), counts.tobytes(), None, None)], SHARD_TYPES, SHARDS)

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, SHARDS).repartition("shard").sortWithinPartitions("shard").mapInArrow(add, SHARDS)


def score_paths(docs: DataFrame, training: Column, order: int, frequent: float, shards: int) -> DataFrame:
    """``doc_id``, ``version`` and ``own_score`` of every text of ``docs``: its log10 probability after training."""
    counted = cut_lineage(count_paths(docs.where(training), order, shards))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _each(batches):
            paths, n = add_counts([(np.frombuffer(r[3], "<u8") >> np.uint64(8 * (order - NEAR + 1)), np.frombuffer(r[4], "<i8"))])
            yield pa.record_batch([pa.array(paths.view("<i8")), pa.array(n)], names=["path", "n"])

    short = counted.mapInArrow(shorten, "path long, n long").groupBy("path").agg(F.sum("n").alias("n")).toArrow()
    paths, n = (short.column(c).to_numpy() for c in ("path", "n"))
    nearest = ByteModel(order).learn(paths.astype("<u8") << np.uint64(8 * (order - NEAR + 1)), n, NEAR - 1)
    least = max(1, frequent * n.sum())
    near = docs.sparkSession.sparkContext.broadcast(nearest)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _each(batches):
            paths, n = np.frombuffer(r[3], "<u8"), np.frombuffer(r[4], "<i8")
            often = n >= least
            log10 = np.log10(near.value.learn(paths, n, order).chance(paths[often]))
            yield pa.record_batch([pa.array(paths[often].view("<i8")), pa.array(n[often]), pa.array(log10)], names=["path", "n", "log10"])

    chosen = counted.mapInArrow(choose, "path long, n long, log10 double").toArrow().sort_by([("n", "ascending"), ("path", "ascending")])
    common = docs.sparkSession.sparkContext.broadcast(FrequentPaths(chosen.column("path").to_numpy().astype("<u8"), chosen.column("log10").to_numpy()))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up each text's frequent paths and send the others to their shards."""
        number, table = TaskContext.get().partitionId() << 32, common.value
        for batch in batches:
            done, ids, versions = 0, batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for run, starts in padded_runs([normal_bytes(t) for t in batch.column(2)], order):
                paths, inside = paths_of(run, starts, order)
                slots = table.slots(paths)
                held = table.paths[slots] == paths
                sums = np.add.reduceat(np.where(held & inside, table.log10[slots], 0), starts, dtype=float)
                others = np.flatnonzero(~held & inside)
                texts = (np.searchsorted(starts, others, "right") - 1).astype("<u4")
                part = slice(done, done + len(starts))
                yield _rows([((number ^ number >> 32) % shards, TEXTS, number, None, sums.tobytes(), ids[part], versions[part])], SHARD_TYPES, SHARDS)
                b, a = deal(paths[others], texts, order, shards)
                yield shard_rows(PATHS, number, a, b)
                done, number = part.stop, number + 1

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_each(batches), lambda r: r[0]):
            model = near.value
            for r in rows:
                if r[1] == COUNTS:
                    model = model.learn(np.frombuffer(r[3], "<u8"), np.frombuffer(r[4], "<i8"), order)
                    continue
                if r[1] == PATHS:
                    texts, at = np.unique(np.frombuffer(r[3], "<u4"), return_inverse=True)
                    sums = np.bincount(at, np.log10(model.chance(np.frombuffer(r[4], "<u8"))))
                    r = (*r[:3], texts.tobytes(), sums.tobytes(), None, None)
                yield _rows([r], SHARD_TYPES, SHARDS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_each(batches), lambda r: r[2]):
            first = next(rows)
            sums = np.frombuffer(first[4], "<f8").copy()
            for r in rows:
                sums[np.frombuffer(r[3], "<u4")] += np.frombuffer(r[4], "<f8")
            yield pa.record_batch([pa.array(first[5], pa.int64()), pa.array(first[6], pa.int64()), pa.array(sums)], names=["doc_id", "version", "own_score"])

    # Stored, so that a task run again finds the same texts in each run.
    asked = cut_lineage(docs.select("doc_id", "version", "text").mapInArrow(ask, SHARDS))
    found = counted.union(asked).repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(look_up, SHARDS)
    return found.repartition("run").sortWithinPartitions("run", "kind").mapInArrow(add_up, "doc_id long, version long, own_score double")


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """``word``, ``n`` and ``train`` (its count in training texts) over all texts, with A-Z lower-cased.

    Every text also has one end token, ``TEXT_END``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())

        def flush() -> pa.RecordBatch:
            words = list(held[0].keys() | held[1].keys())
            columns = [words, [held[0][w] + held[1][w] for w in words], [held[1][w] for w in words]]
            for c in held:
                c.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], names=["word", "n", "train"])

        for batch in batches:
            for train, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held[train].update(text.as_buffer().to_pybytes().lower().split())
                held[train][TEXT_END] += 1
                if len(held[0]) + len(held[1]) > HELD_WORDS:
                    yield flush()
        yield flush()

    rows = docs.select(training.alias("train"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, TOKENS).groupBy("word").agg(F.sum("n").alias("n"), F.sum("train").alias("train"))


def score_texts(docs: DataFrame, training: Column, order: int = 5, frequent: float = 2e-6, frequent_paths: float = 2.5e-7) -> DataFrame:
    """Score every text with a model of the texts where ``training`` holds; one row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by single
    token counts with one added to each) and ``score`` (after contexts of up to
    ``order`` bytes, from 3 to 7). Null text is empty: the end token alone.
    Words that make up at least the share ``frequent`` of all tokens go to
    every task, so at most ``1 / frequent``, and likewise paths. Neither share
    changes the result.
    """
    training = F.coalesce(training, F.lit(False))
    words = cut_lineage(count_words(docs, training))
    size = F.sum((F.octet_length("word") + 1) * F.col("train"))
    totals = words.agg(
        F.coalesce(F.sum("train"), F.lit(0)).alias("n"), F.count_if(F.col("train") > 0).alias("v"), F.sum("n").alias("every"), F.coalesce(size, F.lit(0)).alias("bytes")
    ).first()
    measured = words.select(
        "word", "n", (F.col("train") > 0).cast("long").alias("known"), F.log10((F.col("train") + 1) / F.lit(totals.n + totals.v + 1)).alias("base")
    )
    # Only the other words are joined.
    common = {bytes(r.word): (r.known, r.base) for r in measured.where(F.col("n") >= frequent * (totals.every or 0)).collect()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums per text, and one per other word of it. The sums' own key cannot be a word."""
        kinds = (pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.float64())
        for batch in batches:
            rows = []
            texts = [normal_bytes(t) for t in batch.column(2)]
            for doc_id, version, text in zip(*(c.to_pylist() for c in batch.columns[:2]), texts, strict=True):
                counts = Counter(text.split())
                counts[TEXT_END] += 1
                known, base = 0, 0.0
                for word, n in counts.items():
                    found = common.get(word)
                    if found:
                        known, base = known + n * found[0], base + n * found[1]
                    else:
                        rows.append((doc_id, version, word, n, 0, 0, 0, 0.0))
                rows.append((doc_id, version, f" {doc_id}".encode(), 0, 1, counts.total(), known, base))
                if len(rows) > HELD_WORDS:
                    yield _rows(rows, kinds, PARTS)
                    rows = []
            yield _rows(rows, kinds, PARTS)

    text = F.coalesce("text", F.lit(""))
    versions = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"), training.alias("training"))
    parts = versions.select("doc_id", "version", "text").mapInArrow(add_up, PARTS)
    scores = score_paths(versions, F.col("training"), order, frequent_paths, max(256, totals.bytes // SHARD_BYTES))
    # Rows that agree in id and text fall together here: their sums are shared out again.
    joined = lambda name: F.sum(F.col("own_" + name) + F.coalesce(F.col("n") * F.col(name), F.lit(0)))
    copies = F.sum("copies")
    sums = parts.join(measured.drop("n"), "word", "left").unionByName(scores, allowMissingColumns=True).groupBy("doc_id", "version").agg(
        copies.alias("copies"),
        (F.sum("tokens") / copies).cast("long").alias("n_tokens"),
        (joined("known") / copies).cast("long").alias("n_known"),
        (joined("base") / copies).alias("base_score"),
        (F.sum("own_score") / copies).alias("score"),
    )
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_tokens", "n_known", F.lit(totals.n).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _rows(rows: list[tuple], kinds: tuple, schema: str) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in schema.split(", ")])
