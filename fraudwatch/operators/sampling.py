"""Repeatable sampling and ranking: seeded orders, exact-size splits, stratified folds.

A row's random draw is a 64-bit hash of the seed, a purpose tag and the row's
key, so it does not depend on partitioning or input order. Exact positions in a
global order come from :func:`exclusive_prefix`: the rows are range-partitioned
by the order (Spark samples the bounds, so every partition gets a similar share
even when values cluster), each partition computes its own running totals, and
the partitions' totals (one row per partition) supply the offsets. No step
moves all rows into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.schema import DEFAULT_SEED, LABEL
from fraudwatch.session import shared_dir

KEY = ["source", "row_id"]


def seeded_hash(seed: int, purpose: str, *cols: str | Column) -> Column:
    """A partition-independent pseudo-random 64-bit draw for each row."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def exclusive_prefix(
    df: DataFrame,
    order: list[Column],
    values: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add, per named value, the sum of that value over all rows strictly earlier in ``order``.

    ``order`` must be a total order (end it with a unique key).
    """
    n = partitions or _partitions(df)
    names = list(values)
    base = df.withColumns({f"_v_{k}": v for k, v in values.items()})
    ranged = base.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns(
        {f"_in_{k}": F.coalesce(F.sum(f"_v_{k}").over(before), F.lit(0)) for k in names}
    )
    # Partition ids must agree between the running sums and the partition totals.
    # Two lazy branches could each re-plan (and coalesce) the range shuffle on
    # their own, so the ranked rows are checkpointed once into the shared folder.
    shared_dir(df.sparkSession)
    local = local.checkpoint(eager=True)
    totals = local.groupBy("_pid").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in names])
    # One row per partition: this window is as small as the partition count.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{k}").over(earlier), F.lit(0)).alias(f"_o_{k}") for k in names]
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    out = joined.withColumns({k: F.col(f"_o_{k}") + F.col(f"_in_{k}") for k in names})
    drop = ["_pid"] + [f"_{p}_{k}" for k in names for p in ("v", "in", "o")]
    return out.drop(*drop)


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based consecutive positions of the rows in a total ``order``."""
    out = exclusive_prefix(df, order, {"_before": F.lit(1).cast("bigint")})
    return out.withColumn(name, (F.col("_before") + 1).cast("bigint")).drop("_before")


def shuffle_rows(rows: DataFrame, seed: int = DEFAULT_SEED, key: list[str] = KEY) -> DataFrame:
    """A seeded permutation 1..n of the rows: (key..., position)."""
    h = seeded_hash(seed, "shuffle", *key)
    keyed = rows.select(*key).withColumn("_h", h)
    return global_positions(keyed, [F.col("_h"), *[F.col(k) for k in key]]).select(*key, "position")


def train_test_split(
    rows: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED, key: list[str] = KEY
) -> DataFrame:
    """(key..., split): exactly ceil(test_share * n) rows 'test', the rest 'train'; unstratified."""
    keyed = rows.select(*key).withColumn("_h", seeded_hash(seed, "split", *key))
    n = keyed.count()
    n_test = math.ceil(round(test_share * n, 9))
    ranked = global_positions(keyed, [F.col("_h"), *[F.col(k) for k in key]])
    split = F.when(F.col("position") <= F.lit(n_test), F.lit("test")).otherwise(F.lit("train"))
    return ranked.select(*key, split.alias("split"))


def stratified_folds(
    rows: DataFrame, k: int = 3, seed: int = DEFAULT_SEED, key: list[str] = KEY, label: str = LABEL
) -> DataFrame:
    """(key..., label, fold): each class dealt round-robin in seeded order, so its fold counts differ by at most one."""
    keyed = rows.select(*key, label).withColumn("_h", seeded_hash(seed, "folds", *key))
    ranked = global_positions(keyed, [F.col(label), F.col("_h"), *[F.col(c) for c in key]])
    starts = ranked.groupBy(label).agg(F.min("position").alias("_start"))
    # One row per class; the broadcast side is as small as the number of labels.
    with_start = ranked.join(F.broadcast(starts), label)
    fold = ((F.col("position") - F.col("_start")) % F.lit(k)).cast("int")
    return with_start.select(*key, label, fold.alias("fold"))


def rank_by(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a gap-free 1-based rank under a total ``order`` (ties must be broken by the order)."""
    return global_positions(df, order, "_position").withColumn(name, F.col("_position").cast("int")).drop("_position")
