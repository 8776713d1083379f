"""A random forest for regression, grown level by level over blocks of binned rows.

Rows are stored once, as one byte per input. For each level, every block sums
the targets of its rows by tree, node, input and bin; a shuffle adds the sums
up and finds each node's best split. Only the smaller child of a node is
counted: its sibling has the rest of their parent's sums. Rows keep no state between levels: a
row's draws follow from its block's seed and its node from the splits so far.
So neither the shuffle nor the memory grows with rows times trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import cut_lineage, share_package

BINS = 32
BLOCK_ROWS = 2_000_000  # at most, so that a block's bytes and its sums fit a small worker
CHUNK_NODES = 64  # nodes whose sums travel as one row
JOINT_CELLS = 1024  # bins of inputs that are summed together
JOINT_ROWS = 256  # drawn rows a node from which that is less work than one input at a time

SPLIT = ["feature", "bin", "gain", "left_rows", "left_mean", "right_rows", "right_mean"]
LEVEL_SCHEMA = "tree int, chunk int, nodes binary, counts binary, sums binary, splits binary"
LEVEL = pa.schema([("tree", pa.int32()), ("chunk", pa.int32()), *[(c, pa.binary()) for c in ("nodes", "counts", "sums", "splits")]])


def as_matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _bin_limits(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Upper limits of the bins of each input: its least value and up to 30 evenly spaced quantiles of all rows."""
    shares = [k / (BINS - 1) for k in range(BINS - 1)]
    found = rows.agg(*[F.percentile_approx(F.col("x")[i], shares, 2000).alias(f"q{i}") for i in range(width)]).first()
    return [np.unique(np.array(q, float)) for q in found]


def _blocks(rows: DataFrame, limits: list[np.ndarray], mean: float, count: int) -> DataFrame:
    """Binned rows with their centred targets, in parts of a block; one partition is one block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = as_matrix(batch.column(0))
                bins = np.stack([np.searchsorted(q, x[:, i]) for i, q in enumerate(limits)], axis=1).astype(np.uint8)
                y = batch.column(1).to_numpy() - mean
                yield pa.record_batch([pa.array([bins.tobytes()]), pa.array([y.tobytes()])], names=["bins", "y"])

    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // BLOCK_ROWS))
    return cut_lineage(rows.repartition(parts).mapInArrow(pack, "bins binary, y binary"))


@dataclass
class BinnedRows:
    """Blocks of binned rows, the upper limits of the bins, and mean and range of the targets."""

    blocks: DataFrame
    limits: list[np.ndarray]
    mean: float
    low: float
    high: float


def bin_rows(df: DataFrame, features: str, label: str) -> BinnedRows:
    rows = df.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"))
    about = rows.agg(F.count("y").alias("n"), F.avg("y").alias("mean"), F.min("y").alias("low"), F.max("y").alias("high"), F.max(F.size("x")).alias("width")).first()
    if not about.n:
        raise ValueError("no rows to grow trees from")
    limits = _bin_limits(rows, about.width)
    return BinnedRows(_blocks(rows, limits, about.mean, about.n), limits, about.mean, about.low, about.high)


def joint_inputs(widths: list[int], cells: int = JOINT_CELLS) -> list[list[int]]:
    """Groups of inputs whose numbers of bins multiply to at most ``cells``, each input in one group."""
    groups: list[list[int]] = []
    for i in sorted(range(len(widths)), key=lambda i: -widths[i]):
        fits = (g for g in groups if math.prod(widths[j] for j in g) * widths[i] <= cells)
        group = next(fits, None)
        if group is None:
            groups.append([i])
        else:
            group.append(i)
    return groups


def bin_sums(codes: list[np.ndarray], groups: list[list[int]], widths: list[int], rows: np.ndarray, slot: np.ndarray, nodes: int,
             w: np.ndarray | None, wy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``w`` (1 if None) and ``wy`` by node, input and bin.

    ``codes`` number the joint bins of each group of inputs. A row is added
    once a group; the sums of a single input are those over the others' bins.
    """
    counts, sums = np.zeros((nodes, len(widths), BINS), np.int32), np.zeros((nodes, len(widths), BINS))
    for code, group in zip(codes, groups, strict=True):
        shape = [widths[i] for i in group]
        cells = math.prod(shape)
        at = slot * cells
        at += code[rows]
        for out, weights in ((counts, w), (sums, wy)):
            table = np.bincount(at, weights, nodes * cells).reshape(nodes, *shape)
            for axis, i in enumerate(group, 1):
                others = tuple(a for a in range(1, len(shape) + 1) if a != axis)
                out[:, i, : widths[i]] = table.sum(others) if others else table
    return counts, sums


def walk(flat: np.ndarray, starts: np.ndarray, step: int, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Node that each row reaches after so many levels; below a leaf the numbers mean nothing.

    The bin of input ``f`` of a row lies at the row's start plus ``f * step``.
    """
    node = np.ones(len(starts), np.int64)
    offset = feature.astype(np.int64) * step
    for _ in range(levels):
        at = offset[node]
        at += starts
        right = flat.take(at, mode="wrap") > cut[node]
        node *= 2
        node += right
    return node


def joint_codes(columns: np.ndarray, groups: list[list[int]], widths: list[int]) -> list[np.ndarray]:
    """Joint bin numbers of each group of inputs, from one row of bins an input."""
    codes = []
    for group in groups:
        code = columns[group[0]].astype(np.uint16)
        for i in group[1:]:
            code *= np.uint16(widths[i])
            code += columns[i]
        codes.append(code)
    return codes


def _draws() -> np.ndarray:
    """How often a row is drawn, by a random 16-bit number: a Poisson variable of mean 1."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    return np.searchsorted(upto, (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


def _level_sums(blocks: DataFrame, widths: list[int], feature: np.ndarray, cut: np.ndarray, level: int, counted: np.ndarray, seed: int) -> DataFrame:
    """Drawn rows and summed targets per tree, node, input and bin of the ``counted`` nodes of one level."""
    first = 1 << level
    joint, single = joint_inputs(widths), [[i] for i in range(len(widths))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = [(b.as_py(), y.as_py()) for batch in batches for b, y in zip(batch.column("bins"), batch.column("y"), strict=True)]
        if not parts:
            return
        y = np.frombuffer(b"".join(p[1] for p in parts))
        bins = np.frombuffer(b"".join(p[0] for p in parts), np.uint8).reshape(len(y), -1)
        columns, flat = np.ascontiguousarray(bins.T), bins.ravel()
        joined = joint_codes(columns, joint, widths)
        starts = np.arange(len(y)) * len(widths)
        block, draws = TaskContext.get().partitionId(), _draws()
        for tree in range(len(feature)):
            nodes = np.flatnonzero(counted[tree])
            if not len(nodes):
                continue
            slot_of = np.full(first, -1)
            slot_of[nodes] = np.arange(len(nodes))
            drawn = draws[np.random.default_rng([seed, tree, block]).integers(0, 65536, len(y), np.uint16)]
            rows = np.flatnonzero(drawn)
            slot = slot_of[walk(flat, starts[rows], 1, feature[tree], cut[tree], level) - first]
            mine = np.flatnonzero(slot >= 0)
            rows, slot = rows[mine], slot[mine]
            if not len(rows):
                continue
            w = drawn[rows].astype(float)
            codes, groups = (joined, joint) if len(rows) >= JOINT_ROWS * len(nodes) else (columns, single)
            counts, sums = bin_sums(codes, groups, widths, rows, slot, len(nodes), w, w * y[rows])
            chunks = nodes // 2 // CHUNK_NODES
            for chunk in np.unique(chunks):
                a, b = np.searchsorted(chunks, [chunk, chunk + 1])
                yield pa.record_batch([pa.array([tree], pa.int32()), pa.array([chunk], pa.int32()),
                                       pa.array([(nodes[a:b] + first).astype(np.int32).tobytes()]),
                                       pa.array([counts[a:b].tobytes()]), pa.array([sums[a:b].tobytes()]), pa.array([None], pa.binary())],
                                      schema=LEVEL)

    return blocks.mapInArrow(add_up, LEVEL_SCHEMA)


def with_siblings(nodes: np.ndarray, w: np.ndarray, s: np.ndarray, parents: np.ndarray, parent_w: np.ndarray, parent_s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes and their siblings in ascending order; a sibling has what its parent's sums hold beyond the node's."""
    at = np.searchsorted(parents, nodes // 2)
    both = np.concatenate([nodes, nodes ^ 1])
    order = np.argsort(both)
    return both[order], np.concatenate([w, parent_w[at] - w])[order], np.concatenate([s, parent_s[at] - s])[order]


def best_splits(w: np.ndarray, s: np.ndarray, least_rows: int) -> np.ndarray:
    """For each node the split that lowers the squared error most, in the columns of ``SPLIT``; feature -1 if none does."""
    n = len(w)
    left_w, left_s = w.cumsum(2, dtype=float), s.cumsum(2)
    all_w, all_s = left_w[:, :1, -1:], left_s[:, :1, -1:]
    right_w, right_s = all_w - left_w, all_s - left_s
    fits = (left_w >= least_rows) & (right_w >= least_rows)
    gain = left_s**2 / np.maximum(left_w, 1) + right_s**2 / np.maximum(right_w, 1) - all_s**2 / np.maximum(all_w, 1)
    gain = np.where(fits, gain, -1.0).reshape(n, -1)
    best = gain.argmax(1)
    k = np.arange(n)
    won = gain[k, best]
    lw, ls, rw, rs = (a.reshape(n, -1)[k, best] for a in (left_w, left_s, right_w, right_s))
    # Sums of equal targets differ in their last digits, which is no gain.
    feature = np.where(won > 1e-9 * (1 + (all_s**2 / np.maximum(all_w, 1)).ravel()), best // BINS, -1)
    return np.column_stack([feature, best % BINS, won, lw, ls / np.maximum(lw, 1), rw, rs / np.maximum(rw, 1)])


def _add_level(least_rows: int):
    """Sums and best splits of a level's nodes, from the counted ones and the level above."""
    def add(part: pa.Table) -> pa.Table:
        def read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            nodes = np.frombuffer(row["nodes"], np.int32)
            shape = (len(nodes), -1, BINS)
            return nodes, np.frombuffer(row["counts"], np.int32).reshape(shape), np.frombuffer(row["sums"]).reshape(shape)

        above, found = None, None
        for batch in part.to_batches(1):
            row = batch.to_pylist()[0]
            if row["splits"] is not None:
                above = read(row)
            elif found is None:
                found = read(row)
            else:
                _, w, s = read(row)
                found = found[0], found[1] + w, found[2] + s
        if found is None:
            return LEVEL.empty_table()
        nodes, w, s = with_siblings(*found, *above) if above else found
        splits = best_splits(w, s, least_rows)
        chunks = (nodes - (1 << int(nodes[0]).bit_length() - 1)) // CHUNK_NODES
        out = []
        for chunk in np.unique(chunks):
            mine = chunks == chunk
            out.append({"tree": part["tree"][0].as_py(), "chunk": int(chunk), "nodes": nodes[mine].astype(np.int32).tobytes(),
                        "counts": w[mine].tobytes(), "sums": s[mine].tobytes(), "splits": splits[mine].tobytes()})
        return pa.Table.from_pylist(out, LEVEL)

    return add


class Tree:
    """A tree being grown: splits by node, mean targets of the nodes and gains of the inputs."""

    def __init__(self, depth: int, width: int):
        self.feature, self.cut = np.full(2 << depth, -1, np.int16), np.zeros(2 << depth, np.uint8)
        self.value, self.gains = np.full(2 << depth, np.nan), np.zeros(width)
        self.value[1] = 0.0

    def split(self, nodes: np.ndarray, splits: np.ndarray, least_rows: int) -> np.ndarray:
        """Apply the splits found for some nodes; returns the smaller child of each that has a child to split further."""
        if nodes[0] == 1:
            _, _, _, left, left_mean, right, right_mean = splits[0]
            self.value[1] = (left * left_mean + right * right_mean) / max(left + right, 1)
        won = splits[:, 0] >= 0
        nodes, (feature, cut, gain, left, left_mean, right, right_mean) = nodes[won].astype(np.int64), splits[won].T
        self.feature[nodes], self.cut[nodes] = feature, cut
        np.add.at(self.gains, feature.astype(int), gain)
        self.value[2 * nodes], self.value[2 * nodes + 1] = left_mean, right_mean
        return (2 * nodes + (right < left))[np.maximum(left, right) >= 2 * least_rows]


def bin_tops(limits: list[np.ndarray]) -> np.ndarray:
    """Upper limits by input and bin."""
    padded = np.full((len(limits), BINS), np.inf)
    for i, q in enumerate(limits):
        padded[i, : len(q)] = q
    return padded


def shared_gains(gains: np.ndarray) -> np.ndarray:
    """Share of each input in the gains, every tree counting the same."""
    shares = gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)
    return shares.sum(0) / max(shares.sum(), 1e-300)


@dataclass
class ForestModel:
    """Trees as arrays by tree and node. Node 1 is the root, 2n and 2n + 1 follow node n; a leaf has feature -1."""

    features: str
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    importance: np.ndarray

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.importance)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``_pred``, the mean of all trees."""
        share_package(df.sparkSession)
        feature, limit, value = self.feature, self.limit, self.value

        @F.pandas_udf("double")
        def predict(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            x = np.stack(rows.to_numpy())
            flat, starts, total = x.ravel(), np.arange(len(x)) * x.shape[1], np.zeros(len(x))
            for f, t, v in zip(feature, limit, value, strict=True):
                node = np.ones(len(x), np.int64)
                inner = np.arange(len(x))
                while len(inner := inner[f[node[inner]] >= 0]):
                    at = node[inner]
                    node[inner] = 2 * at + (flat[starts[inner] + f[at]] > t[at])
                total += v[node]
            return pd.Series(total / len(feature))

        return df.withColumn("_pred", predict(vector_to_array(self.features)))

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        tree, node = np.nonzero(~np.isnan(self.value))
        nodes = {"tree": tree, "node": node, "feature": self.feature[tree, node], "threshold": self.limit[tree, node], "value": self.value[tree, node]}
        spark.createDataFrame(pa.table(nodes)).write.parquet(f"{path}/nodes")
        about = [(self.features, *self.feature.shape, self.importance.tolist())]
        spark.createDataFrame(about, "features string, trees int, nodes int, importance array<double>").write.parquet(f"{path}/about")

    @classmethod
    def load(cls, path: str) -> ForestModel:
        spark = SparkSession.active()
        about = spark.read.parquet(f"{path}/about").first()
        rows = spark.read.parquet(f"{path}/nodes").toArrow()
        tree, node = rows["tree"].to_numpy(), rows["node"].to_numpy()
        shape = (about.trees, about.nodes)
        model = cls(about.features, np.full(shape, -1, np.int16), np.zeros(shape), np.full(shape, np.nan), np.array(about.importance))
        model.feature[tree, node], model.limit[tree, node] = rows["feature"].to_numpy(), rows["threshold"].to_numpy()
        model.value[tree, node] = rows["value"].to_numpy()
        return model


@dataclass
class Forest:
    """Bootstrapped regression trees that consider every input at each split."""

    features: str
    label: str
    trees: int
    depth: int
    least_rows: int
    seed: int

    def fit(self, df: DataFrame) -> ForestModel:
        share_package(df.sparkSession)
        binned = bin_rows(df, self.features, self.label)
        blocks, widths = binned.blocks, [len(q) + 1 for q in binned.limits]
        grown = [Tree(self.depth, len(widths)) for _ in range(self.trees)]
        feature, cut = np.stack([t.feature for t in grown]), np.stack([t.cut for t in grown])
        counted = np.ones((self.trees, 1), bool)
        above = None
        for level in range(self.depth):
            sums = _level_sums(blocks, widths, feature, cut, level, counted, self.seed)
            nodes = (sums if above is None else sums.union(above)).groupBy("tree", "chunk").applyInArrow(_add_level(self.least_rows), LEVEL_SCHEMA).persist()
            counted = np.zeros((self.trees, 2 << level), bool)
            for row in nodes.select("tree", "nodes", "splits").toArrow().to_pylist():
                at = grown[row["tree"]].split(np.frombuffer(row["nodes"], np.int32), np.frombuffer(row["splits"]).reshape(-1, len(SPLIT)), self.least_rows)
                counted[row["tree"], at - (2 << level)] = True
            feature, cut = np.stack([t.feature for t in grown]), np.stack([t.cut for t in grown])
            if above is not None:
                above.unpersist()
            above = nodes
            if not counted.any():
                break
        above.unpersist()
        value = np.clip(np.stack([t.value for t in grown]) + binned.mean, binned.low, binned.high)
        return ForestModel(self.features, feature, bin_tops(binned.limits)[feature, cut], value, shared_gains(np.stack([t.gains for t in grown])))
