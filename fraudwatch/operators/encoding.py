"""Encoders fitted on labelled rows and applied to any transactions.

Fitted state that grows with the data (per-value fraud rates, the gender
vocabulary) stays a DataFrame and is attached with left joins, never collected
to the driver. A lookup is broadcast only after its row count is checked
against a limit; larger lookups fall back to a shuffle join, where adaptive
skew handling splits hot merchants.
Only the category vocabulary, a bounded set of levels that fixes the output
columns, is brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.schema import CATEGORY_LEVELS, FEATURE_COLUMNS, LABEL, RATE_KEYS


def key_text(c: str) -> Column:
    """A key column as text (zip as its decimal digits), the form lookups are stored in."""
    return F.col(c).cast("string")


def rate_table(labelled: DataFrame, keys: list[str] = RATE_KEYS) -> DataFrame:
    """Mean label per value of each key column: (key_column, key_value, rows, frauds, fraud_rate).

    One scan feeds all key columns: each row is unpivoted into one entry per key,
    then a single aggregation (partial on the map side) counts them. Null values
    form no group.
    """
    entries = F.array(
        *[F.struct(F.lit(k).alias("key_column"), key_text(k).alias("key_value")) for k in keys]
    )
    stacked = labelled.select(F.explode(entries).alias("e"), F.col(LABEL).alias("y")).select("e.*", "y")
    return (
        stacked.where(F.col("key_value").isNotNull())
        .groupBy("key_column", "key_value")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("y").cast("bigint").alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("rows"))
        .select("key_column", "key_value", F.col("rows").cast("bigint"), "frauds", "fraud_rate")
    )


# Lookups up to this many rows are broadcast to every task: at about 200 bytes a
# row that is a few hundred megabytes, which executors hold comfortably. Larger
# lookups are joined with a shuffle, where adaptive skew handling splits hot keys.
BROADCAST_MAX_ROWS = 2_000_000


def attach_rates(df: DataFrame, rates: DataFrame, keys: list[str] = RATE_KEYS,
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``<key>_rate`` for each key: the stored rate of the row's exact value, else null.

    The lookup sizes are counted first (one small aggregation over the lookup
    table); each lookup small enough is broadcast, so the probe rows are not
    shuffled once per key.
    """
    sizes = {r["key_column"]: r["n"] for r in rates.where(F.col("key_column").isin(*keys))
             .groupBy("key_column").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for k in keys:
        tmp = f"_key_{k}"
        lookup = rates.where(F.col("key_column") == F.lit(k)).select(
            F.col("key_value").alias(tmp), F.col("fraud_rate").cast("double").alias(f"{k}_rate")
        )
        if sizes.get(k, 0) <= broadcast_max_rows:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, key_text(k) == F.col(tmp), "left").drop(tmp)
    return out


def target_encode(labelled: DataFrame, keys: list[str] = RATE_KEYS) -> DataFrame:
    """Each row with its groups' mean labels, its own label included (null key, null rate).

    Equal to a window average per key, but computed as one aggregation plus
    lookups, which avoids one full shuffle of the rows per key column.
    """
    return attach_rates(labelled, rate_table(labelled, keys), keys)


def gender_vocabulary(labelled: DataFrame) -> DataFrame:
    """Distinct non-null genders coded 0, 1, ... in code-point order: (key, code, rows)."""
    counts = (
        labelled.where(F.col("gender").isNotNull())
        .groupBy(F.col("gender").alias("key"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    # Ranks the handful of distinct genders, not the rows.
    code = (F.row_number().over(Window.orderBy("key")) - 1).cast("int")
    return counts.select("key", code.alias("code"), "rows")


def attach_gender_code(df: DataFrame, vocabulary: DataFrame,
                       broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``gender_code`` from a fitted vocabulary; null or unseen genders give null."""
    lookup = vocabulary.select(F.col("key").alias("_gender_key"), F.col("code").cast("int").alias("gender_code"))
    if vocabulary.count() <= broadcast_max_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, F.col("gender") == F.col("_gender_key"), "left").drop("_gender_key")


def category_levels(labelled: DataFrame) -> list[str]:
    """Distinct non-null categories in code-point order (a small, bounded vocabulary)."""
    rows = labelled.where(F.col("category").isNotNull()).select("category").distinct().collect()
    return sorted(r[0] for r in rows)


def one_hot_columns(levels: list[str], source: str = "category") -> dict[str, Column]:
    """Indicator columns for every level but the first; null and unseen values give all zeros."""
    return {f"{source}_{lvl}": F.col(source).eqNullSafe(F.lit(lvl)).cast("int") for lvl in levels[1:]}


def one_hot_fixed(source: str = "category") -> dict[str, Column]:
    """The standard 13 category indicators: 1 where the category is the level, else 0."""
    return {f"{source}_{lvl}": F.col(source).eqNullSafe(F.lit(lvl)).cast("int") for lvl in CATEGORY_LEVELS[1:]}


def encoder_table(labelled: DataFrame) -> DataFrame:
    """All lookups scoring needs, as one table: (encoder, key, value, rows).

    Rate encoders hold the mean label as value; the gender encoder holds the code.
    """
    rates = rate_table(labelled).select(
        F.col("key_column").alias("encoder"),
        F.col("key_value").alias("key"),
        F.col("fraud_rate").cast("double").alias("value"),
        "rows",
    )
    genders = gender_vocabulary(labelled).select(
        F.lit("gender").alias("encoder"), "key", F.col("code").cast("double").alias("value"), "rows"
    )
    return rates.unionByName(genders)


def rates_from_encoders(encoders: DataFrame) -> DataFrame:
    return encoders.where(F.col("encoder").isin(*RATE_KEYS)).select(
        F.col("encoder").alias("key_column"), F.col("key").alias("key_value"), F.col("value").alias("fraud_rate")
    )


def gender_from_encoders(encoders: DataFrame) -> DataFrame:
    return encoders.where(F.col("encoder") == "gender").select(
        "key", F.col("value").cast("int").alias("code"), "rows"
    )


def encoding_coverage(requests: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per upload file and encoded column: rows, nulls, unseen values and distinct unseen values.

    Request values are unpivoted and counted per file first, so a value that most
    rows share is one row when it meets the vocabulary of the labelled rows.
    """
    cols = ["merchant", "city", "state", "job", "zip", "category", "gender"]

    def unpivot(df: DataFrame, *extra: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), key_text(c).alias("value")) for c in cols])
        return df.select(*extra, F.explode(entries).alias("e")).select(*extra, "e.column_name", "e.value")

    vocab = unpivot(labelled).where(F.col("value").isNotNull()).distinct().withColumn("_seen", F.lit(True))
    req = unpivot(requests, "upload_name").groupBy("upload_name", "column_name", "value").count()
    joined = req.join(vocab, ["column_name", "value"], "left")
    unseen = F.col("value").isNotNull() & F.col("_seen").isNull()
    return joined.groupBy("upload_name", "column_name").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("nulls"),
        F.sum(F.when(unseen, F.col("count")).otherwise(0)).alias("unseen"),
        F.count_if(unseen).cast("bigint").alias("distinct_unseen"),
    )


def fit_scaler(df: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column over its non-null values.

    The fitted state is two numbers per feature, so it is brought to the driver.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]]) -> dict[str, Column]:
    """(x - mean) / sd per column, 0 when sd is 0, null for null input."""
    out = {}
    for c, (mean, sd) in stats.items():
        x = F.col(c).cast("double")
        if mean is None:
            out[c] = F.lit(None).cast("double")
        elif sd is None or sd == 0:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(mean)) / F.lit(sd)
    return out
