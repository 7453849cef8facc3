"""Boosted trees for many settings and folds, grown side by side.

A tuning search needs hundreds of fits over the same rows. Fitted one by one, each
tree level of each fit costs Spark jobs of its own. Here all fits grow together: one
aggregation per tree level sums the gradients of every open node by feature and bin,
the tasks pick the best splits, and only those reach the Spark driver. The models
themselves aren't kept, only how well they do on the held-out rows.

Trees are grown by second-order gradients of the logistic loss, with a penalty of one
on leaf weights and a least curvature of one per child. Gradients are summed as whole
numbers, so scores don't depend on how rows are partitioned.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
WHOLE = 2.0**20
PENALTY = 1.0
LEAST_CURVATURE = 1.0
LEAST_GAIN = 1e-6
ROWS_PER_PARTITION = 200_000
# Open nodes that one aggregation covers: their sums take about 130 MB in a task.
NODES_PER_PASS = 8192
TREES_PER_CHECKPOINT = 25

BLOCK_SCHEMA = "fold int, bins binary, label binary, held binary, draw binary"


@dataclass(frozen=True)
class Setting:
    """What tells one model from another, but for its number of trees."""

    max_depth: int
    learning_rate: float
    subsample: float
    colsample: float


@dataclass(frozen=True)
class Block:
    """Some rows of one fold, with every setting's margin for them."""

    fold: int
    bins: np.ndarray  # rows x features
    label: np.ndarray
    held: np.ndarray
    draw: np.ndarray
    margin: np.ndarray  # rows x settings


@dataclass(frozen=True)
class Trees:
    """One tree per setting; node n has the children 2n + 1 and 2n + 2, a leaf the feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    weight: np.ndarray

    @classmethod
    def stumps(cls, settings: int, depth: int) -> Trees:
        shape = (settings, 2 ** (depth + 1) - 1)
        return cls(np.full(shape, -1, np.int16), np.zeros(shape, np.uint8), np.zeros(shape, np.float32))

    def nodes(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row reaches in each setting's tree."""
        rows, fits = np.arange(len(bins))[:, None], np.arange(len(self.feature))
        node = np.zeros((len(bins), len(fits)), np.int32)
        for _ in range(levels):
            feature = self.feature[fits, node]
            right = bins[rows, feature] > self.cut[fits, node]
            node = np.where(feature >= 0, 2 * node + 1 + right, node)
        return node


def bin_edges(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per fold, features x (BINS - 1) quantiles of the rows that aren't held out."""
    width = len(rows.select("features").first()["features"])
    shares = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    quantiles = [F.percentile_approx(F.col("features")[i], shares, F.lit(10_000)).alias(f"f{i}") for i in range(width)]
    found = rows.where(~F.col("held")).groupBy("fold").agg(*quantiles).collect()
    return {row["fold"]: np.array(row[1:], np.float64) for row in found}


def row_blocks(rows: DataFrame, n_rows: int, settings: int) -> RDD:
    """Blocks of binned rows from (fold, held, label, draw, features)."""
    edges = bin_edges(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds, held, label, draw = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            values = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(len(folds), -1)
            for fold in np.unique(folds):
                own = folds == fold
                bins = np.array([np.searchsorted(e, v, "left") for e, v in zip(edges[fold], values[own].T)], np.uint8)
                parts = [np.ascontiguousarray(bins.T), label[own].astype(np.uint8), held[own].astype(bool), draw[own]]
                columns = [pa.array([fold], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)]
                yield pa.RecordBatch.from_arrays(columns, ["fold", "bins", "label", "held", "draw"])

    def unpack(row) -> Block:
        label = np.frombuffer(row["label"], np.uint8)
        bins = np.frombuffer(row["bins"], np.uint8).reshape(len(label), -1)
        margin = np.zeros((len(label), settings), np.float32)
        return Block(row["fold"], bins, label, np.frombuffer(row["held"], bool), np.frombuffer(row["draw"], np.uint64), margin)

    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_PARTITION))
    spread = rows.select("fold", "held", "label", "draw", "features").repartition(parts, "draw")
    return spread.mapInArrow(pack, BLOCK_SCHEMA).rdd.map(unpack)


def row_shares(draw: np.ndarray, tree: int) -> np.ndarray:
    """A number in [0, 1) for each row and tree: rows below a setting's share are its sample."""
    mixed = draw ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) / 2.0**53


def chosen_features(share: float, width: int, tree: int) -> np.ndarray:
    """The features that one tree may split on."""
    many = max(1, round(share * width))
    return np.sort(np.random.default_rng(tree).permutation(width)[:many])


def node_sums(block: Block, settings: list[Setting], trees: Trees, level: int, slots: np.ndarray,
              tree: int) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Per setting, whole gradients and curvatures by (open node, feature, bin) over a block's fitting rows.

    ``slots`` numbers the open nodes of each setting's tree; it is -1 for all others.
    """
    width = block.bins.shape[1]
    slot = slots[np.arange(len(settings)), trees.nodes(block.bins, level)]
    shares = row_shares(block.draw, tree)
    for s, setting in enumerate(settings):
        at = np.flatnonzero((slot[:, s] >= 0) & ~block.held & (shares < setting.subsample))
        if not len(at):
            continue
        chance = 1 / (1 + np.exp(-block.margin[at, s].astype(np.float64)))
        features = chosen_features(setting.colsample, width, tree)
        cells = ((slot[at, s, None] * width + features) * BINS + block.bins[np.ix_(at, features)]).ravel()
        size = int(slots[s].max() + 1) * width * BINS
        sums = [np.bincount(cells, np.repeat(np.rint(part * WHOLE), len(features)), size)
                for part in (chance - block.label[at], chance * (1 - chance))]
        yield (block.fold, s), np.array(sums).reshape(2, -1, width, BINS)


def best_splits(sums: np.ndarray) -> np.ndarray:
    """Per node: feature (-1: none is worth it), cut, then gradient and curvature, left and right."""
    gradient, curvature = sums / WHOLE
    left_g, left_h = gradient.cumsum(2), curvature.cumsum(2)
    # Features that the tree may not use have no rows; any other one holds the node's total.
    used = left_h[:, :, -1].argmax(1)
    nodes = np.arange(len(used))
    total_g, total_h = left_g[nodes, used, -1], left_h[nodes, used, -1]
    right_g, right_h = total_g[:, None, None] - left_g, total_h[:, None, None] - left_h
    gain = left_g**2 / (left_h + PENALTY) + right_g**2 / (right_h + PENALTY)
    gain -= (total_g**2 / (total_h + PENALTY))[:, None, None]
    gain[(left_h < LEAST_CURVATURE) | (right_h < LEAST_CURVATURE)] = -np.inf
    best = gain.reshape(len(nodes), -1).argmax(1)
    feature, cut = np.divmod(best, BINS)
    at = (nodes, feature, cut)
    worth = gain[at] > LEAST_GAIN
    children = [np.where(worth, part[at], total) for part, total in
                ((left_g, total_g), (left_h, total_h), (right_g, 0.0), (right_h, 0.0))]
    return np.array([np.where(worth, feature, -1), cut, *children]).T


def grow_trees(blocks: RDD, settings: list[Setting], folds: list[int], tree: int) -> dict[int, Trees]:
    """The next tree of every fold and setting; each level is one aggregation over all of them."""
    depth = max(s.max_depth for s in settings)
    grown = {fold: Trees.stumps(len(settings), depth) for fold in folds}
    nodes = [(fold, s, 0) for fold in folds for s in range(len(settings))]
    tasks = blocks.getNumPartitions()
    for level in range(depth):
        below = []
        for first in range(0, len(nodes), NODES_PER_PASS):
            slots = {fold: np.full(grown[fold].feature.shape, -1, np.int32) for fold in folds}
            opened: dict[tuple[int, int], list[int]] = {}
            for fold, s, node in nodes[first : first + NODES_PER_PASS]:
                own = opened.setdefault((fold, s), [])
                slots[fold][s, node] = len(own)
                own.append(node)

            def sums(block: Block, level=level, slots=slots):
                return node_sums(block, settings, grown[block.fold], level, slots[block.fold], tree)

            found = blocks.flatMap(sums).reduceByKey(np.add, min(tasks, len(opened))).mapValues(best_splits).collect()
            for (fold, s), splits in found:
                trees, rate = grown[fold], settings[s].learning_rate
                for node, (feature, cut, *children) in zip(opened[fold, s], splits):
                    if level == 0:
                        trees.weight[s, 0] = -rate * (children[0] + children[2]) / (children[1] + children[3] + PENALTY)
                    if feature < 0:
                        continue
                    trees.feature[s, node], trees.cut[s, node] = feature, cut
                    for child, (g, h) in enumerate((children[:2], children[2:]), 2 * node + 1):
                        trees.weight[s, child] = -rate * g / (h + PENALTY)
                        if level + 1 < settings[s].max_depth and h >= 2 * LEAST_CURVATURE:
                            below.append((fold, s, child))
        nodes = below
        if not nodes:
            break
    return grown


def with_trees(block: Block, grown: dict[int, Trees]) -> Block:
    """The block with the trees' weights added to its margins."""
    trees = grown[block.fold]
    depth = int(math.log2(trees.feature.shape[1] + 1)) - 1
    return replace(block, margin=block.margin + trees.weight[np.arange(len(trees.weight)), trees.nodes(block.bins, depth)])


def held_out_counts(block: Block) -> tuple[int, np.ndarray]:
    """(fold, settings x (true positives, false positives, false negatives)) of the held-out rows."""
    said, label = block.margin[block.held] >= 0, block.label[block.held, None] == 1
    return block.fold, np.array([(said & label).sum(0), (said & ~label).sum(0), (~said & label).sum(0)]).T


def score_settings(rows: DataFrame, n_rows: int, settings: list[Setting],
                   tree_counts: list[int]) -> Iterator[tuple[int, dict[int, np.ndarray]]]:
    """Fit every setting on every fold; after each of ``tree_counts`` trees, yield the held-out counts per fold.

    ``rows`` holds (fold, held, label, draw, features): for each fold all rows, as that
    fold's encoders see them, with ``held`` marking those to measure on and ``draw`` a
    hash of the row's key. The counts are those of :func:`held_out_counts`.
    """
    blocks = row_blocks(rows, n_rows, len(settings)).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()
    folds = sorted(blocks.map(lambda b: b.fold).distinct().collect())
    # Python workers collect garbage after every task. The modules they have loaded take
    # longer to look through than a small tree level to sum, so they are set aside once.
    blocks.foreachPartition(lambda _: gc.freeze())
    before = None
    for tree in range(max(tree_counts, default=0)):
        grown = grow_trees(blocks, settings, folds, tree)
        if before is not None:
            before.unpersist()
        # The new margins are computed by the next job that reads them.
        before, blocks = blocks, blocks.map(lambda b, grown=grown: with_trees(b, grown)).persist(StorageLevel.MEMORY_AND_DISK)
        if (tree + 1) % TREES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        if tree + 1 in tree_counts:
            yield tree + 1, blocks.map(held_out_counts).reduceByKey(np.add, 1).collectAsMap()
    for kept in (before, blocks):
        if kept is not None:
            kept.unpersist()
