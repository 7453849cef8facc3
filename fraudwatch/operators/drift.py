"""How far two sets of values lie apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudwatch.operators.sampling import exclusive_prefix


def value_counts(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(column_name, value, n): how often each value occurs; null and NaN are left out."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), c.cast("double").alias("value")) for name, c in columns.items()])
    long = rows.select(F.explode(entries).alias("e")).select("e.*")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def greatest_gaps(training: DataFrame, scoring: DataFrame, names: list[str]) -> DataFrame:
    """Per column, the greatest gap between the two cumulative distributions (Kolmogorov and Smirnov).

    Both inputs come from :func:`value_counts`. Distinct values are merged in order and
    their counts run through all of them, with no binning; the running sums are found
    range by range. The distance is null where a side has no values.
    """
    both = training.select("column_name", "value", F.col("n").alias("a"), F.lit(0).alias("b")).union(
        scoring.select("column_name", "value", F.lit(0).alias("a"), F.col("n").alias("b")))
    merged = both.groupBy("column_name", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    running = exclusive_prefix(merged, [F.col("column_name"), F.col("value")], {"a_below": F.col("a"), "b_below": F.col("b")})
    totals = running.groupBy("column_name").agg(
        F.sum("a").alias("training_values"), F.sum("b").alias("scoring_values"),
        F.min("a_below").alias("a_start"), F.min("b_below").alias("b_start"))
    # One row per column.
    running = running.join(F.broadcast(totals), "column_name")
    share_a = F.try_divide(F.col("a_below") - F.col("a_start") + F.col("a"), F.col("training_values"))
    share_b = F.try_divide(F.col("b_below") - F.col("b_start") + F.col("b"), F.col("scoring_values"))
    gaps = running.groupBy("column_name", "training_values", "scoring_values").agg(F.max(F.abs(share_a - share_b)).alias("distance"))
    every = running.sparkSession.createDataFrame([(name,) for name in names], "column_name string")
    return every.join(gaps, "column_name", "left").select(
        "column_name", F.coalesce("training_values", F.lit(0)).alias("training_values"),
        F.coalesce("scoring_values", F.lit(0)).alias("scoring_values"), "distance")
