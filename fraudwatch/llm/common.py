"""Helpers the corpus operators share: stored intermediate tables and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.session import run_dir

# ASCII white space ends a word; every other byte belongs to one.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_CHUNKS = 1024


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Work behind them runs once, and a lost executor costs no more than its tasks.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hash_chunk(hashed: str | Column, chunks: int = HASH_CHUNKS) -> Column:
    """The top bits of a 64-bit hash: chunks that follow the hash's unsigned order."""
    bits = chunks.bit_length() - 1
    return F.shiftrightunsigned(hashed, 64 - bits).cast("int")


def running_totals(
    rows: DataFrame, group: str, chunk: str, order: list[str], weight: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the earlier rows of the same group.

    Rows are ordered by ``chunk``, then by ``order``. Each (group, chunk) is
    summed by itself and shifted by the totals of the group's earlier chunks, so
    a group that holds most rows is still spread over many tasks. ``rows`` are
    read twice: pass a stored table. ``group`` and ``chunk`` hold no nulls.
    """
    totals = rows.groupBy(group, chunk).agg(F.sum(weight).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(group, chunk, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"))
    before = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    placed = inside.join(shifts, [group, chunk])
    return placed.withColumn(name, (F.col("_inside") + F.col("_shift")).cast("bigint")).drop("_inside", "_shift")
