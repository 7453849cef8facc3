"""Centroid clustering by Lloyd's rounds, with the dimensions dealt to column blocks.

Vectors hold integers, so every sum is exact and no result depends on how rows are
partitioned. They are stored in chunks of rows, each cut into blocks of columns. A
task knows one block's slice of the centroids and finds its part of the squared
distances; the parts of a chunk are added up, and the nearest centroid follows. The
block then sums its own columns per cluster and moves its own slice. Only the
centroids pass through the Spark driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.llm.common import stored

BLOCK_COLUMNS = 16
CHUNK_ROWS = 4096
# Beyond this size a squared distance over thousands of columns might not fit 64 bits.
LARGEST = 2**24


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int, vector: str = "embedding") -> DataFrame:
    """(vec_id, values): each component x as floor(scale * x).

    Vectors of another length, null ones and those with null or non-finite
    components are left out; every row of a repeated id is kept.
    """
    whole = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.abs(x) < float("inf"))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.coalesce(whole, F.lit(False))).select(F.col("vec_id").cast("bigint"), values.alias("values"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``<seed>:<vec_id>``, in that order.

    There are fewer if the table has fewer rows. A missing id counts as empty text;
    rows of one id follow each other by their components.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select(key.alias("key"), "values").orderBy("key", "values").limit(clusters).collect()
    return np.array([row["values"] for row in chosen], np.int64)


def _column_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Stored (chunk, block, ids, data); the ids stand with a chunk's first block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                ids, values = batch.slice(at, CHUNK_ROWS).columns
                matrix = values.flatten().to_numpy().reshape(len(ids), -1)
                if np.abs(matrix).max() > LARGEST:
                    raise ValueError(f"vector components are larger than {LARGEST} after scaling")
                blocks = [matrix[:, start : start + width].tobytes() for start in range(0, matrix.shape[1], width)]
                columns = [
                    pa.array([uuid.uuid4().hex] * len(blocks)), pa.array(range(len(blocks)), pa.int32()),
                    pa.array([ids.to_pylist()] + [None] * (len(blocks) - 1), pa.list_(pa.int64())), pa.array(blocks),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "block", "ids", "data"])

    return stored(vectors.mapInArrow(cut, "chunk string, block int, ids array<bigint>, data binary"), "column_blocks")


def _assigned(slices: RDD, centroids: np.ndarray, width: int, parts: int) -> RDD:
    """(chunk, (cluster of each row, squared distance of each row)); the smaller number wins ties."""

    def partial(item: tuple) -> tuple:
        (chunk, block), values = item
        own = centroids[:, block * width : (block + 1) * width]
        return chunk, np.stack([((values - centre) ** 2).sum(axis=1) for centre in own], axis=1)

    added = slices.map(partial).reduceByKey(np.add, parts)
    return added.mapValues(lambda distances: (distances.argmin(axis=1), distances.min(axis=1)))


def _moved(slices: RDD, assigned: RDD, centroids: np.ndarray, width: int, parts: int) -> np.ndarray:
    """The floored mean of every cluster's vectors, found block by block; empty clusters stay."""
    clusters, blocks = len(centroids), -(-centroids.shape[1] // width)
    own_rows = assigned.flatMap(lambda item: [((item[0], block), item[1][0]) for block in range(blocks)])

    def sums(item: tuple) -> tuple:
        (_, block), (values, own) = item
        member = (own == np.arange(clusters)[:, None]).astype(np.int64)
        return block, np.column_stack([member.sum(axis=1), member @ values])

    def mean(item: tuple) -> tuple:
        block, totals = item
        counts, old = totals[:, :1], centroids[:, block * width : (block + 1) * width]
        return block, np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), old)

    # Both sides are dealt alike, so only the cluster numbers travel to the blocks.
    added = slices.join(own_rows.partitionBy(parts), parts).map(sums).reduceByKey(np.add, blocks)
    return np.hstack([own for _, own in sorted(added.map(mean).collect(), key=lambda item: item[0])])


def cluster_vectors(
    vectors: DataFrame, centroids: np.ndarray, rounds: int, width: int = BLOCK_COLUMNS
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of each row of (vec_id, values), and the final centroids.

    Each round assigns every vector to its nearest centroid by squared distance and
    moves the centroids; a last assignment follows. Without centroids there are no rows.
    """
    spark = vectors.sparkSession
    schema = "chunk string, cluster array<int>, distance array<bigint>"
    if not len(centroids):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centroids
    table = _column_blocks(vectors, width)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = table.select("chunk", "block", "data").rdd.map(lambda row: ((row[0], row[1]), row[2]))
    columns = centroids.shape[1]

    def matrix(item: tuple) -> tuple:
        (_, block), data = item
        return item[0], np.frombuffer(data, np.int64).reshape(-1, min(width, columns - block * width))

    slices = keyed.map(matrix).partitionBy(parts).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        centroids = _moved(slices, _assigned(slices, centroids, width, parts), centroids, width, parts)
    found = _assigned(slices, centroids, width, parts).map(lambda i: (i[0], i[1][0].tolist(), i[1][1].tolist()))
    ids = table.where("block = 0").select("chunk", "ids")
    rows = spark.createDataFrame(found, schema).join(ids, "chunk")
    each = F.explode(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance"))
    result = stored(rows.select(each.alias("row")).select("row.*"), "clusters")
    slices.unpersist()
    return result, centroids


def with_inertia(assigned: DataFrame, clusters: int) -> DataFrame:
    """Add the distances summed over each row's cluster and over all rows."""
    totals = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    own = F.element_at(F.array(*[F.lit(totals.get(c, 0)).cast("bigint") for c in range(max(clusters, 1))]), F.col("cluster") + 1)
    return assigned.withColumns({"cluster_inertia": own, "inertia": F.lit(sum(totals.values())).cast("bigint")})
