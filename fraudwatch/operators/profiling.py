"""Profiles and grouped fraud-rate reports.

Each report is one aggregation over the rows it describes. The per-column
profile computes every missing count in a single pass and only then turns the
one-row result into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fraudwatch.functions.dates import calendar_parts, holder_age
from fraudwatch.schema import DEFAULT_AS_OF, LABEL


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count_if(c.isNull() | F.isnan(c))
    return F.count_if(c.isNull())


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: name, 1-based ordinal, type name, missing (null or NaN) and total rows."""
    cols = columns if columns is not None else df.columns
    totals = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[_missing(df, c).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_m{i}").cast("bigint").alias("missing"),
        )
        for i, c in enumerate(cols)
    ]
    return totals.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        "e.column_name", "e.ordinal", "e.data_type", "e.missing", F.col("_rows").cast("bigint").alias("rows")
    )


def fraud_rate_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """rows, frauds, fraud_rate and mean_amount per key value (null forms its own group)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(LABEL).cast("bigint").alias("frauds"),
        (F.sum(LABEL) / F.count(F.lit(1))).alias("fraud_rate"),
        F.avg("amt").alias("mean_amount"),
    )


def fraud_rate_by_category(cleaned: DataFrame) -> DataFrame:
    return fraud_rate_by(cleaned.select("category", LABEL, "amt"), "category")


def fraud_rate_by_hour(cleaned: DataFrame) -> DataFrame:
    hours = cleaned.select(F.hour("trans_date_trans_time").cast("int").alias("hour"), LABEL, "amt")
    return fraud_rate_by(hours, "hour")


def fraud_rate_by_weekday(cleaned: DataFrame) -> DataFrame:
    parts = calendar_parts("trans_date_trans_time")
    days = cleaned.select(parts["weekday"].alias("weekday"), parts["weekend"].alias("weekend"), LABEL, "amt")
    return fraud_rate_by(days, "weekday", "weekend")


def fraud_rate_by_age_band(cleaned: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    age = holder_age("dob", as_of)
    bands = cleaned.select((F.floor(age / 10) * 10).cast("int").alias("age_band"), LABEL, "amt")
    return fraud_rate_by(bands, "age_band")


def class_balance(cleaned: DataFrame) -> DataFrame:
    """Rows and share per label value, largest class first (ties by label)."""
    counts = cleaned.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the handful of distinct labels, not over the rows.
    total = F.sum("rows").over(Window.partitionBy())
    return (
        counts.withColumn("share", F.col("rows") / total)
        .orderBy(F.desc("rows"), F.asc(LABEL))
        .select(LABEL, F.col("rows").cast("bigint").alias("rows"), "share")
    )


def label_histogram(cleaned: DataFrame, label: str = LABEL) -> DataFrame:
    """Counts of the label in two equal-width bins; the top bin is closed.

    Rows are first counted per distinct label value, so the binning itself works
    on a table as small as the label's range. When every label is equal the range
    widens to [v - 0.5, v + 0.5], so all rows fall into the second bin.
    """
    counts = (
        cleaned.select(F.col(label).cast("double").alias("y"))
        .where(F.col("y").isNotNull())
        .groupBy("y")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    whole = Window.partitionBy()
    lo0, hi0 = F.min("y").over(whole), F.max("y").over(whole)
    spread = counts.select(
        "y",
        "n",
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    ).withColumn("mid", F.col("lo") + (F.col("hi") - F.col("lo")) / 2)
    bins = spread.agg(
        F.first("lo", ignorenulls=True).alias("lo"),
        F.first("mid", ignorenulls=True).alias("mid"),
        F.first("hi", ignorenulls=True).alias("hi"),
        F.sum(F.when(F.col("y") < F.col("mid"), F.col("n")).otherwise(0)).alias("b1"),
        F.sum(F.when(F.col("y") >= F.col("mid"), F.col("n")).otherwise(0)).alias("b2"),
    )
    return bins.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("bin"), F.col("lo").alias("lower"), F.col("mid").alias("upper"),
                         F.coalesce(F.col("b1"), F.lit(0)).cast("bigint").alias("rows")),
                F.struct(F.lit(2).alias("bin"), F.col("mid").alias("lower"), F.col("hi").alias("upper"),
                         F.coalesce(F.col("b2"), F.lit(0)).cast("bigint").alias("rows")),
            )
        ).alias("b")
    ).select("b.bin", "b.lower", "b.upper", "b.rows")
