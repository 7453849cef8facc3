"""Boosted trees of second order, fitted on binned rows that stay spread over the cluster.

Every feature is cut into at most ``maxBins`` bins at quantiles of all rows, and features
with few bins share a byte: a row then takes about half as many bytes as it has features.
For each tree level the tasks sum gradients, curvatures and rows of one child of every
split by byte value; the other child's sums are what its parent has left. Only these sums
reach the Spark driver, which picks the splits. Up to ``ROWS_PER_TASK`` rows make one
partition, whose trees are grown in its task without a job per level.

Gradients are summed as whole numbers, so their order doesn't matter. Leaf weights
bear a penalty of one, and a child needs a curvature of at least one.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.ml.joint_boosting import BINS, LEAST_CURVATURE, LEAST_GAIN, PENALTY, WHOLE, row_shares
from fraudwatch.schema import DEFAULT_SEED, LABEL
from fraudwatch.session import shared_dir

ROWS_PER_TASK = 1_000_000
ROWS_PER_BLOCK = 500_000
ROWS_AT_ONCE = 65_536
ROW = np.float64(ROWS_AT_ONCE * WHOLE)
ROWS_SORTED = 100_000
POINTS = 1024
TREES_PER_CHECKPOINT = 25
# Beyond this many partitions their sums are added up in tasks before they reach the driver.
SUMS_TO_DRIVER = 64


@dataclass(frozen=True)
class Plan:
    """How trees are grown; ``subset`` is 'all', 'sqrt' (drawn per node) or a share (drawn per tree)."""

    depth: int
    rate: float
    subsample: float = 1.0
    subset: str = "all"
    least_rows: int = 1
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Layout:
    """The bins of each feature, and the byte that holds them: bin = byte // stride % bins."""

    edges: list[np.ndarray]
    byte: np.ndarray
    stride: np.ndarray

    @classmethod
    def of(cls, edges: list[np.ndarray]) -> Layout:
        byte, stride, taken = np.zeros(len(edges), int), np.ones(len(edges), int), []
        for f in sorted(range(len(edges)), key=lambda f: -len(edges[f])):
            bins = len(edges[f]) + 1
            at = next((i for i, size in enumerate(taken) if size * bins <= 256), len(taken))
            if at == len(taken):
                taken.append(1)
            byte[f], stride[f] = at, taken[at]
            taken[at] *= bins
        return cls(edges, byte, stride)

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Bytes x rows from rows x features."""
        out = np.zeros((self.byte.max() + 1, len(values)), np.uint8)
        for f, edges in enumerate(self.edges):
            out[self.byte[f]] += (np.searchsorted(edges, values[:, f], "left") * self.stride[f]).astype(np.uint8)
        return out

    def by_feature(self, sums: np.ndarray) -> np.ndarray:
        """Sums by (..., feature, bin) from sums by (..., byte, value)."""
        most = max(len(e) for e in self.edges) + 1
        out = np.zeros((*sums.shape[:-2], len(self.edges), most))
        for f, edges in enumerate(self.edges):
            bins, stride = len(edges) + 1, self.stride[f]
            own = sums[..., self.byte[f], : 256 // (bins * stride) * bins * stride]
            # Values beyond the last whole cycle do not occur.
            out[..., f, :bins] = own.reshape(*own.shape[:-1], -1, bins, stride).sum((-3, -1))
        return out


@dataclass(frozen=True)
class Tree:
    """A full binary tree: inner node n has the children 2n + 1 and 2n + 2; unsplit nodes send all rows left."""

    feature: np.ndarray
    cut: np.ndarray  # the last bin that goes left; 255 for all
    gain: np.ndarray
    weight: np.ndarray  # per node, the lowest level's are the leaves'

    @classmethod
    def blank(cls, depth: int) -> Tree:
        inner = 2**depth - 1
        return cls(np.zeros(inner, int), np.full(inner, 255), np.zeros(inner), np.zeros(2 * inner + 1))

    def turns(self, layout: Layout) -> np.ndarray:
        """Whether a row goes right, by inner node and byte value."""
        turns = np.zeros((len(self.feature), 256), bool)
        split = np.flatnonzero(self.cut < 255)
        bins = np.array([len(e) + 1 for e in layout.edges])[self.feature[split], None]
        turns[split] = np.arange(256) // layout.stride[self.feature[split], None] % bins > self.cut[split, None]
        return turns


@dataclass
class Block:
    """Binned rows with their margins, and where in the growing tree those are that it learns from."""

    codes: np.ndarray  # bytes x rows
    label: np.ndarray
    held: np.ndarray  # rows that are measured on, not learned from
    draw: np.ndarray
    margin: np.ndarray
    places: dict[int, np.ndarray] | None = None  # rows by node
    level: int = 0
    steps: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def joined(cls, parts: list[Block]) -> Block:
        columns = [[getattr(p, name) for p in parts] for name in ("codes", "label", "held", "draw", "margin")]
        return cls(*[np.concatenate(c, axis=-1) for c in columns])

    def below(self, places: dict[int, np.ndarray], tree: Tree, turns: np.ndarray, layout: Layout) -> dict[int, np.ndarray]:
        """The same rows by the nodes of the next level."""
        found = {}
        for node, rows in places.items():
            if tree.cut[node] == 255:
                found[2 * node + 1] = rows
                continue
            right = turns[node].take(self.codes[layout.byte[tree.feature[node]]].take(rows))
            found[2 * node + 1], found[2 * node + 2] = rows[~right], rows[right]
        return found

    def learned(self, plan: Plan, number: int) -> np.ndarray:
        """The rows that a tree learns from."""
        own = ~self.held
        if plan.subsample < 1:
            own &= row_shares(self.draw.astype(np.uint64), number) < plan.subsample
        return np.flatnonzero(own)

    def gradients(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Gradients and curvatures."""
        scale = np.float32(WHOLE)  # up to which single precision holds whole numbers exactly
        chance = 1 / (1 + np.exp(-self.margin[rows]))
        return np.rint((chance - self.label[rows].astype(np.float32)) * scale), np.rint(chance * (1 - chance) * scale)

    def sums(self, tree: Tree, layout: Layout, plan: Plan, number: int, level: int, nodes: list[int]) -> np.ndarray:
        """Gradients, curvatures and rows of ``nodes`` by (node, kind, byte, value)."""
        if level == 0 or self.places is None:
            self.places, self.level = {0: self.learned(plan, number)}, 0
        if level == 0:
            self.steps = self.gradients(slice(None))
        turns = tree.turns(layout)
        for self.level in range(self.level + 1, level + 1):
            self.places = self.below(self.places, tree, turns, layout)
        own = [self.places[node] for node in nodes]
        rows, starts = np.concatenate(own), np.repeat(np.arange(len(nodes)) * 256, [len(r) for r in own])
        out = np.zeros((3, len(self.codes), len(nodes) * 256))
        for first in range(0, len(rows), ROWS_AT_ONCE):
            at, start = rows[first : first + ROWS_AT_ONCE], starts[first : first + ROWS_AT_ONCE]
            steps = [s.take(at) for s in self.steps] if self.steps else self.gradients(at)
            gradient = steps[0].astype(np.float64)
            # Curvatures of this many rows stay below ROW, so one sum holds them and the number of rows.
            curvature = steps[1].astype(np.float64) + ROW
            # Rows are in order of their nodes, so only these cells occur.
            low, high = start[0], start[-1] + 256
            start = start - low
            for i, codes in enumerate(self.codes):
                cells = start + codes.take(at)
                out[0, i, low:high] += np.bincount(cells, gradient, high - low)
                both = np.bincount(cells, curvature, high - low)
                count = np.floor(both / ROW)
                out[1, i, low:high] += both - count * ROW
                out[2, i, low:high] += count
        return out.reshape(3, len(self.codes), len(nodes), 256).transpose(2, 0, 1, 3)

    def with_tree(self, tree: Tree, layout: Layout) -> Block:
        depth, turns = int(math.log2(len(tree.weight) + 1)) - 1, tree.turns(layout)
        margin, places = self.margin.copy(), {0: np.arange(len(self.label))}
        for _ in range(depth):
            places = self.below(places, tree, turns, layout)
        for node, rows in places.items():
            margin[rows] += np.float32(tree.weight[node])
        return replace(self, margin=margin, places=None, level=0, steps=None)


class SpreadRows:
    """Blocks over the cluster, with the two steps of :class:`Block` as jobs."""

    def __init__(self, blocks: RDD, before: SpreadRows | None = None, trees: int = 0):
        self.blocks, self.before, self.trees = blocks.persist(StorageLevel.MEMORY_AND_DISK), before, trees
        if trees % TREES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()

    def sums(self, *step) -> np.ndarray:
        def add(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
            gc.freeze()  # what the worker has loaded takes longer to look through than a level to sum
            yield from [reduce(np.add, (b.sums(*step) for b in blocks), 0)]

        found = self.blocks.mapPartitions(add)
        parts = found.getNumPartitions()
        total = found.treeReduce(np.add, depth=1 if parts <= SUMS_TO_DRIVER else 2)
        if self.before is not None:
            self.before.release()
            self.before = None
        return total

    def with_tree(self, tree: Tree, layout: Layout) -> SpreadRows:
        return SpreadRows(self.blocks.map(lambda b: b.with_tree(tree, layout)), self, self.trees + 1)

    def release(self) -> None:
        self.blocks.unpersist()


def allowed_features(plan: Plan, width: int, number: int, nodes: list[int]) -> np.ndarray:
    """Which features each node may split on."""
    allowed = np.ones((len(nodes), width), bool)
    if plan.subset != "all":
        per_node = plan.subset == "sqrt"
        many = math.ceil(math.sqrt(width)) if per_node else max(1, round(float(plan.subset) * width))
        for i, node in enumerate(nodes):
            seed = (plan.seed, number, node) if per_node else (plan.seed, number)
            allowed[i, np.random.default_rng(seed).permutation(width)[many:]] = False
    return allowed


def grow_tree(rows: Block | SpreadRows, layout: Layout, plan: Plan, number: int) -> Tree:
    tree = Tree.blank(plan.depth)
    nodes, summed, above = [0], [0], {}
    for level in range(plan.depth):
        found = dict(zip(summed, rows.sums(tree, layout, plan, number, level, summed)))
        for node in nodes:
            if node not in found:
                found[node] = above[(node - 1) // 2] - found[node + 1 if node % 2 else node - 1]
        sums = layout.by_feature(np.array([found[n] for n in nodes]))
        left = sums.cumsum(-1)
        total = left[:, :, :1, -1:]
        right = total - left
        (lg, lh, ln), (rg, rh, rn), (tg, th, _) = (x.swapaxes(0, 1) for x in (left, right, total))
        lg, lh, rg, rh, tg, th = (x / WHOLE for x in (lg, lh, rg, rh, tg, th))
        gain = lg**2 / (lh + PENALTY) + rg**2 / (rh + PENALTY) - tg**2 / (th + PENALTY)
        ok = (np.minimum(lh, rh) >= LEAST_CURVATURE) & (np.minimum(ln, rn) >= plan.least_rows)
        ok &= allowed_features(plan, len(layout.edges), number, nodes)[:, :, None]
        gain = np.where(ok, gain, -np.inf).reshape(len(nodes), -1)
        best, below, summed = gain.argmax(1), [], []
        if level == 0:
            tree.weight[0] = -plan.rate * tg[0, 0, 0] / (th[0, 0, 0] + PENALTY)
        for i, node in enumerate(nodes):
            f, cut = divmod(int(best[i]), sums.shape[-1])
            if gain[i, best[i]] > LEAST_GAIN:
                tree.feature[node], tree.cut[node], tree.gain[node] = f, cut, gain[i, best[i]]
                children = (2 * node + 1, 2 * node + 2)
                for child, g, h in zip(children, (lg, rg), (lh, rh)):
                    tree.weight[child] = -plan.rate * g[i, f, cut] / (h[i, f, cut] + PENALTY)
                below += children
                summed.append(children[int(rn[i, f, cut] < ln[i, f, cut])])
        # Rows of unsplit nodes go on to the left.
        for node in range(2**level - 1, 2 ** (level + 1) - 1):
            if tree.cut[node] == 255:
                tree.weight[2 * node + 1] = tree.weight[node]
        above, nodes = found, below
        if not nodes:
            for node in range(2 ** (level + 1) - 1, len(tree.feature)):
                tree.weight[2 * node + 1] = tree.weight[node]
            break
    return tree


def matrix(column: pa.ListArray) -> np.ndarray:
    """Rows x features."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bin_edges(rows: DataFrame, max_bins: int) -> tuple[int, list[np.ndarray]]:
    """How many rows there are, and the quantiles that part each feature's bins.

    Each task sends as many as ``POINTS`` evenly spaced values of every feature; they come from
    the sorted values of ``ROWS_SORTED`` rows at a time. All rows are read.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def points(parts: list[np.ndarray]) -> np.ndarray:
            ordered = np.sort(np.concatenate(parts).T, axis=1)
            return ordered[:, ((np.arange(POINTS) + 0.5) / POINTS * ordered.shape[1]).astype(int)]

        waiting, found, seen = [], [], []
        for batch in batches:
            if len(batch):
                waiting.append(matrix(batch.column(0)))
            if sum(map(len, waiting)) >= ROWS_SORTED:
                seen.append(sum(map(len, waiting)))
                found.append(points(waiting))
                waiting = []
        if waiting:
            seen.append(sum(map(len, waiting)))
            found.append(points(waiting))
        if found:
            together = weighted_quantiles(found, seen, (np.arange(POINTS) + 0.5) / POINTS)
            yield pa.RecordBatch.from_arrays([pa.array([sum(seen)]), pa.array([together.tobytes()], pa.binary())],
                                             ["n", "points"])

    found = rows.select("features").mapInArrow(summarise, "n long, points binary").collect()
    counts = [r["n"] for r in found]
    points = [np.frombuffer(r["points"]).reshape(-1, POINTS) for r in found]
    return sum(counts), [np.unique(q) for q in weighted_quantiles(points, counts, np.arange(1, max_bins) / max_bins)]


def weighted_quantiles(parts: list[np.ndarray], counts: list[int], shares: np.ndarray) -> np.ndarray:
    """Features x shares from parts (features x POINTS) that stand for ``counts`` rows each."""
    weights, out = np.repeat(np.array(counts, float), POINTS), []
    for values in np.concatenate(parts, axis=1):
        order = np.argsort(values, kind="stable")
        below = weights[order].cumsum()
        out.append(values[order[np.searchsorted(below, shares * below[-1])]])
    return np.array(out)


def packed(rows: DataFrame, layout: Layout, partitions: int) -> RDD:
    """Blocks from (label, held, draw, features), dealt evenly over ``partitions``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, held, draw = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if len(label):
                parts = (layout.codes(matrix(batch.column(3))), label.astype(np.uint8), held.astype(bool), draw.astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                                 ["codes", "label", "held", "draw"])

    def unpack(row) -> Block:
        label = np.frombuffer(row["label"], np.uint8)
        return Block(np.frombuffer(row["codes"], np.uint8).reshape(-1, len(label)), label, np.frombuffer(row["held"], bool),
                     np.frombuffer(row["draw"], np.uint32), np.zeros(len(label), np.float32))

    def join(blocks: Iterator) -> Iterator[Block]:
        waiting = []
        for row in blocks:
            waiting.append(unpack(row))
            if partitions > 1 and sum(len(b.label) for b in waiting) >= ROWS_PER_BLOCK:
                yield Block.joined(waiting)
                waiting = []
        if waiting:
            yield Block.joined(waiting)

    binned = rows.select("label", "held", "draw", "features").mapInArrow(
        pack, "codes binary, label binary, held binary, draw binary")
    return binned.repartition(partitions).rdd.mapPartitions(join)


def grow_trees(rows: Block | SpreadRows, layout: Layout, plan: Plan, trees: int) -> Iterator[tuple[Tree, Block | SpreadRows]]:
    """One tree after the other, each with the rows as they stand after it."""
    for number in range(trees):
        tree = grow_tree(rows, layout, plan, number)
        rows = rows.with_tree(tree, layout)
        yield tree, rows


def fit_trees(rows: DataFrame, plan: Plan, trees: int, max_bins: int) -> tuple[Layout, list[Tree]]:
    """Trees fitted on all rows of (label, held, draw, features)."""
    n_rows, edges = bin_edges(rows, max_bins)
    layout = Layout.of(edges)
    if n_rows <= ROWS_PER_TASK:
        def fit(blocks: Iterator[Block]) -> Iterator[Tree]:
            for block in blocks:
                yield from (tree for tree, _ in grow_trees(block, layout, plan, trees))

        return layout, packed(rows, layout, 1).mapPartitions(fit).collect()
    shared_dir(rows.sparkSession)
    slots = rows.sparkSession.sparkContext.defaultParallelism
    spread, grown = SpreadRows(packed(rows, layout, slots)), []
    for tree, after in grow_trees(spread, layout, plan, trees):
        grown.append(tree)
        spread = after
    if spread.before is not None:
        spread.before.release()
    spread.release()
    return layout, grown


def score_fits(rows: DataFrame, folds: list[int], plans: list[Plan], tree_counts: list[int]) -> dict[int, dict[int, np.ndarray]]:
    """Fit every plan on every fold, each fit in a task of its own, and count how the held-out rows are told apart.

    ``rows`` holds (fold, held, label, draw, features), up to ``ROWS_PER_TASK`` a fold. Per number of
    trees and fold: plans x (true positives, false positives, false negatives).
    """
    def binned(fold: int) -> RDD:
        own = rows.where(F.col("fold") == fold)
        layout = Layout.of(bin_edges(own.where(~F.col("held")), BINS)[1])
        return packed(own, layout, 1).map(lambda block: (fold, layout, block))

    def score(pair: tuple) -> Iterator[tuple[int, int, int, np.ndarray]]:
        number, (fold, layout, block) = pair
        for grown, (_, after) in enumerate(grow_trees(block, layout, plans[number], max(tree_counts)), 1):
            if grown in tree_counts:
                said, label = after.margin[block.held] >= 0, block.label[block.held] == 1
                yield grown, fold, number, np.array([(said & label).sum(), (said & ~label).sum(), (~said & label).sum()])

    context = rows.sparkSession.sparkContext
    with ThreadPoolExecutor(len(folds)) as pool:
        blocks = context.union(list(pool.map(binned, folds))).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    # The deepest trees take longest and are begun first.
    order = sorted(range(len(plans)), key=lambda i: -plans[i].depth)
    found = context.parallelize(order, len(order)).cartesian(blocks).flatMap(score).collect()
    blocks.unpersist()
    out = {trees: {fold: np.zeros((len(plans), 3), int) for fold in folds} for trees in tree_counts}
    for trees, fold, number, counts in found:
        out[trees][fold][number] = counts
    return out


class _TreesParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "vector of features", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "0 or 1", TypeConverters.toString)
    maxIter = Param(Params._dummy(), "maxIter", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "learning rate", TypeConverters.toFloat)
    subsamplingRate = Param(Params._dummy(), "subsamplingRate", "share of rows a tree learns from", TypeConverters.toFloat)
    featureSubsetStrategy = Param(Params._dummy(), "featureSubsetStrategy",
                                  "all, sqrt (drawn per node) or a share (drawn per tree)", TypeConverters.toString)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "least rows of a node", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a feature, up to 256", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of all draws", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol=LABEL, maxIter=100, maxDepth=6, stepSize=0.3, subsamplingRate=1.0,
                         featureSubsetStrategy="all", minInstancesPerNode=1, maxBins=256, seed=DEFAULT_SEED)


class BoostedTrees(Estimator, _TreesParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits boosted trees for a label of 0 or 1."""

    @keyword_only
    def __init__(self, *, featuresCol=None, labelCol=None, maxIter=None, maxDepth=None, stepSize=None, subsamplingRate=None,
                 featureSubsetStrategy=None, minInstancesPerNode=None, maxBins=None, seed=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def plan(self) -> Plan:
        names = ("maxDepth", "stepSize", "subsamplingRate", "featureSubsetStrategy", "minInstancesPerNode", "seed")
        return Plan(*[self.getOrDefault(name) for name in names])

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        values = dataset.select(F.col(self.getOrDefault("labelCol")).cast("int").alias("label"), F.lit(False).alias("held"),
                                vector_to_array(self.getOrDefault("featuresCol")).alias("features"))
        rows = values.withColumn("draw", F.hash("features"))
        layout, trees = fit_trees(rows, self.plan(), self.getOrDefault("maxIter"), self.getOrDefault("maxBins"))
        model = BoostedTreesModel()
        model.width = len(layout.edges)
        model.feature = np.array([t.feature for t in trees])
        model.threshold = np.array([[layout.edges[f][c] if c < len(layout.edges[f]) else np.inf
                                     for f, c in zip(t.feature, t.cut)] for t in trees])
        model.gain = np.array([t.gain for t in trees])
        model.leaf = np.array([t.weight[len(t.feature):] for t in trees])
        return self._copyValues(model)


class BoostedTreesModel(Model, _TreesParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``rawPrediction``, ``probability`` (vectors by class) and ``prediction``."""

    width: int
    feature: np.ndarray  # trees x inner nodes, as are threshold and gain
    threshold: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray  # trees x leaves

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total split gain."""
        gain = np.bincount(self.feature.ravel(), self.gain.ravel(), self.width)
        return DenseVector(gain / (gain.sum() or 1.0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature, threshold, leaf = self.feature, self.threshold, self.leaf
        depth = int(math.log2(leaf.shape[1]))

        @F.arrow_udf("double")
        def margin(features: pa.Array) -> pa.Array:
            values = features.flatten().to_numpy(zero_copy_only=False)
            rows = np.arange(len(features)) * (len(values) // max(1, len(features)))
            total = np.zeros(len(features))
            for f, cut, weight in zip(feature, threshold, leaf):
                node = np.zeros(len(features), np.intp)
                for _ in range(depth):
                    node = 2 * node + 1 + (values[rows + f[node]] > cut[node])
                total += weight[node - len(f)]
            return pa.array(total)

        scored = dataset.withColumn("_margin", margin(vector_to_array(self.getOrDefault("featuresCol"))))
        chance = 1 / (1 + F.exp(-F.col("_margin")))
        return scored.withColumns({
            "rawPrediction": array_to_vector(F.array(-F.col("_margin"), F.col("_margin"))),
            "probability": array_to_vector(F.array(1 - chance, chance)),
            "prediction": (chance >= 0.5).cast("double"),
        }).drop("_margin")

    def write(self):
        return _TreesWriter(self)

    @classmethod
    def read(cls):
        return _TreesReader(cls)


class _TreesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        m = self.instance
        rows = [(i, m.width, *(part[i].tolist() for part in (m.feature, m.threshold, m.gain, m.leaf)))
                for i in range(len(m.feature))]
        schema = "tree int, width int, feature array<int>, threshold array<double>, gain array<double>, leaf array<double>"
        self.sparkSession.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")


class _TreesReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        rows = self.sparkSession.read.parquet(f"{path}/trees").orderBy("tree").collect()
        model.width = rows[0]["width"]
        for name in ("feature", "threshold", "gain", "leaf"):
            setattr(model, name, np.array([r[name] for r in rows]))
        return model
