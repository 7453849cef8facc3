"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Every vector is projected on many random directions. Along each direction only
the outer tail is sorted, as near vectors stand out together while others rarely
do. One pass over the sorted places meets, for each vector, those in a window
centred on it; pairs that meet often enough are compared exactly. The count is
calibrated so that pairs at the similarity threshold pass with a stated
probability. With these settings about two in a million unrelated pairs do.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.llm.common import stored
from fraudwatch.llm.components import connected_components

DIRECTIONS = 12288
TAIL = 3.0
WINDOW = 0.8
RECALL = 0.99
SEED = 17
PAIRS_AT_ONCE = 1 << 20


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors in double precision at length one; None for those that can't be compared."""
    out: list[np.ndarray | None] = []
    for value in column:
        own = value.as_py()
        vector = np.array([np.nan if x is None else x for x in own], float) if own else np.zeros(1)
        peak = np.abs(vector).max()
        scaled = vector / peak if np.isfinite(peak) and peak else None
        out.append(None if scaled is None else scaled / np.linalg.norm(scaled))
    return out


def collision_chance(cosine: float) -> float:
    """The chance that two vectors of this similarity collide along one random direction."""
    places = np.linspace(TAIL, TAIL + 8, 4001)
    density = np.exp(-(places**2) / 2) / np.sqrt(2 * np.pi)
    spread = np.sqrt(2 * (1 - cosine**2))
    ends = np.maximum(places - WINDOW, TAIL), places + WINDOW
    low, high = (np.array([erf(z) for z in (end - cosine * places) / spread]) / 2 for end in ends)
    return float(np.trapezoid((high - low) * density, places))


def least_collisions(cosine: float, directions: int = DIRECTIONS, recall: float = RECALL) -> int:
    """The largest count that pairs at ``cosine`` reach with probability ``recall``, 1 at least."""
    share = collision_chance(min(cosine, 1 - 1e-9))
    missed, count = 0.0, 0
    while missed <= 1 - recall and count < directions:
        missed += comb(directions, count) * share**count * (1 - share) ** (directions - count)
        count += 1
    return max(1, count - 1)


def _tails(vectors: DataFrame, directions: int) -> DataFrame:
    """(label, size, direction, row, place): where each vector stands out."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes: dict[int, np.ndarray] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                units = unit_vectors(batch.column(2))
                for size in {len(u) for u in units if u is not None}:
                    if size not in axes:
                        axes[size] = np.random.default_rng([SEED, size]).standard_normal((size, directions))
                    own = np.array([i for i, u in enumerate(units) if u is not None and len(u) == size])
                    places = np.stack([units[i] for i in own]) @ axes[size]
                    i, direction = np.nonzero(places >= TAIL)
                    picked = pa.array(own[i])
                    columns = [batch.column(1).take(picked), pa.array(np.full(len(i), size, np.int32)),
                               pa.array(direction.astype(np.int32)), batch.column(0).take(picked),
                               pa.array(places[i, direction])]
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["label", "size", "direction", "row", "place"]
    schema = "label int, size int, direction int, row bigint, place double"
    return vectors.select("row", "label", "embedding").mapInArrow(project, schema)


def _collisions(tails: DataFrame) -> DataFrame:
    """(a, b), a < b, once for each direction along which the two rows lie within the window."""
    axis = ["label", "size", "direction"]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows that the next batch can still meet: axis, row and place.
        axes, rows, places = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            if not batch.num_rows:
                continue
            old = len(rows)
            own = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)], axis=1)
            axes = np.concatenate([axes, own])
            rows = np.concatenate([rows, batch.column(3).to_numpy()])
            places = np.concatenate([places, batch.column(4).to_numpy()])
            turns = np.concatenate([[0], np.cumsum((axes[1:] != axes[:-1]).any(axis=1))])
            # Places along successive axes, laid end to end with gaps wider than the window.
            line = places + turns * (places.max() + 2 * WINDOW)
            first = np.searchsorted(line, line - WINDOW)
            met = np.arange(len(rows)) - first
            met[:old] = 0
            ends = np.cumsum(met)
            start = old
            while start < len(rows):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, "right")))
                counts = met[start:stop]
                later = np.repeat(np.arange(start, stop), counts)
                steps = np.arange(len(later)) - np.repeat(np.cumsum(counts) - counts, counts)
                one, two = rows[np.repeat(first[start:stop], counts) + steps], rows[later]
                pair = [pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))]
                yield pa.RecordBatch.from_arrays(pair, ["a", "b"])
                start = stop
            axes, rows, places = axes[first[-1]:], rows[first[-1]:], places[first[-1]:]

    ordered = tails.repartition(*axis).sortWithinPartitions(*axis, "place")
    return ordered.select(*axis, "row", "place").mapInArrow(sweep, "a bigint, b bigint")


def _cosines(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """The cosine of each row's two vectors, which are equally long, finite and not zero."""
    lengths = left.value_lengths().to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    scaled = []
    for column in (left, right):
        values = column.flatten().to_numpy().astype(float)
        # Scaling by the largest component keeps squares from overflowing.
        scaled.append(values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths))
    x, y = scaled
    squares = np.add.reduceat(x * x, starts) * np.add.reduceat(y * y, starts)
    return np.add.reduceat(x * y, starts) / np.sqrt(squares)


def _linked(pairs: DataFrame, cosine: float) -> DataFrame:
    """The (a, b) of (a, b, left, right) whose vectors are near."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _cosines(batch.column(2), batch.column(3)) >= cosine
                yield batch.select([0, 1]).filter(pa.array(near))

    return pairs.select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint")


def _vector_classes(vectors: DataFrame) -> DataFrame:
    """(label, embedding, row, first, copies): one row per label and equal vector that can link."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    classes = vectors.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    return classes.withColumn("row", F.monotonically_increasing_id())


def link_near_vectors(vectors: DataFrame, cosine: float = 0.93, directions: int = DIRECTIONS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of (vec_id, embedding, label).

    Rows link when their labels are equal and not null, their vectors equally long,
    and the cosine is at least ``cosine``. Vectors that are null, zero or hold null
    or non-finite numbers link with nothing. Rows that repeat an id count singly.
    Equal vectors are searched for once, however often they occur.
    """
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("int").alias("label"))
    classes = stored(_vector_classes(vectors), "vector_classes")
    tails = stored(_tails(classes, directions), "tails")

    met = _collisions(tails).groupBy("a", "b").count()
    often = met.where(F.col("count") >= least_collisions(cosine, directions))
    left = classes.select(F.col("row").alias("a"), F.col("embedding").alias("left"))
    right = classes.select(F.col("row").alias("b"), F.col("embedding").alias("right"))
    links = stored(_linked(often.join(left, "a").join(right, "b"), cosine), "vector_links")

    ends = links.union(links.select("b", "a")).toDF("row", "other")
    partners = ends.join(classes.select(F.col("row").alias("other"), "copies"), "other")
    partners = partners.groupBy("row").agg(F.sum("copies").alias("partners"))
    parts = connected_components(links).withColumnRenamed("node", "row")
    placed = classes.join(partners, "row", "left").join(parts, "row", "left")
    placed = placed.withColumn("component", F.coalesce("component", "row"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    named = placed.join(smallest, "component").select("label", "embedding", n_links.alias("n_links"), "component_id")

    found = vectors.join(named, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
