"""Feature jobs: the 32 model features, their profile, scaling and the sampling of rows.

``build_features`` fits the encoders on the cleaned rows it encodes, so every
row's rates include its own label; models trained on these rows therefore see
the same encodings at training and at test time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudwatch.ml.stages import TransactionEncoder, TransactionEncoderModel
from fraudwatch.operators import encoding, profiling, sampling
from fraudwatch.plans.preparation import CLEANED_ROWS_SQL, _sql_age, _sql_calendar, cleaned_rows
from fraudwatch.schema import (
    CATEGORY_COLUMNS,
    CATEGORY_LEVELS,
    DEFAULT_AS_OF,
    DEFAULT_SEED,
    FEATURE_COLUMNS,
    LABEL,
    RATE_KEYS,
)
from fraudwatch.session import run_dir, shared_dir

KEY = ["source", "row_id"]

# Integer-valued features keep their integer type in the feature table.
_INT_FEATURES = {"gender_code", "age", "weekday", "weekend", "hour", "month", "year", "day", *CATEGORY_COLUMNS}


def feature_table(encoded: DataFrame) -> DataFrame:
    """Key, the 32 features in model order with their table types, and the label."""
    cols = []
    for c in FEATURE_COLUMNS:
        if c == "city_pop":
            cols.append(F.col(c).cast("bigint").alias(c))
        elif c in _INT_FEATURES:
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return encoded.select(*KEY, *cols, F.col(LABEL).cast("int").alias(LABEL))


def fit_encoder(rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> TransactionEncoderModel:
    return TransactionEncoder(asOf=as_of).fit(rows)


def encoded_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF
                     ) -> tuple[DataFrame, TransactionEncoderModel]:
    """Cleaned rows as features, with the encoder fitted on those same rows."""
    shared_dir(spark)
    rows = cleaned_rows(spark, root, as_of).checkpoint(eager=True)
    model = fit_encoder(rows, as_of)
    return feature_table(model.transform(rows)), model


def build_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """The 32 model features and the label for every cleaned row.

    Saves the fitted encoder (five rate tables and the gender vocabulary) and
    the feature order under ``out_dir``, so training and scoring share them.
    """
    out = out_dir or run_dir(spark, "build_features")
    features, model = encoded_features(spark, root, as_of)
    model.write().overwrite().save(f"{out}/encoder")
    spark.createDataFrame([(i + 1, c) for i, c in enumerate(FEATURE_COLUMNS)], "position INT, feature STRING") \
        .write.mode("overwrite").parquet(f"{out}/feature_order")
    return features


def _sql_features(rows_sql: str, fit_sql: str) -> str:
    """SQL: the 32 features of ``rows_sql`` with encodings fitted on ``fit_sql``."""
    rates = ",\n".join(
        f"m_{k} AS (SELECT {k} AS k, avg(is_fraud) AS r FROM ({fit_sql}) WHERE {k} IS NOT NULL GROUP BY {k})"
        for k in RATE_KEYS
    )
    joins = "\n".join(f"LEFT JOIN m_{k} ON p.{k} = m_{k}.k" for k in RATE_KEYS)
    onehot = ", ".join(
        f"CASE WHEN p.category = '{lvl}' THEN 1 ELSE 0 END AS {col}"
        for lvl, col in zip(CATEGORY_LEVELS[1:], CATEGORY_COLUMNS)
    )
    cal = _sql_calendar("p.trans_date_trans_time")
    return f"""
WITH {rates},
g AS (SELECT gender, (row_number() OVER (ORDER BY gender) - 1)::INTEGER AS code
      FROM (SELECT DISTINCT gender FROM ({fit_sql}) WHERE gender IS NOT NULL))
SELECT p.source, p.row_id, p.amt, g.code AS gender_code, p.lat, p.long, p.city_pop, p.merch_lat, p.merch_long,
       m_merchant.r AS merchant_rate, {onehot},
       m_city.r AS city_rate, m_state.r AS state_rate, m_job.r AS job_rate,
       {_sql_age('p.dob')} AS age, {cal}, m_zip.r AS zip_rate, p.is_fraud
FROM ({rows_sql}) p
LEFT JOIN g ON p.gender = g.gender
{joins}
"""


BUILD_FEATURES_SQL = _sql_features(CLEANED_ROWS_SQL, CLEANED_ROWS_SQL)


def profile_features(spark: SparkSession, root: str) -> DataFrame:
    """Type and missing count (null or NaN) of each feature and the label, in model order."""
    features, _ = encoded_features(spark, root)
    return profiling.profile_columns(features, [*FEATURE_COLUMNS, LABEL])


def _profile_sql(source_sql: str, cols: list[str], types: dict[str, str]) -> str:
    parts = []
    for i, c in enumerate(cols):
        missing = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if types[c] == "double" else "")
        parts.append(f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{types[c]}' AS data_type, "
                     f"count(*) FILTER (WHERE {missing})::BIGINT AS missing, count(*)::BIGINT AS rows FROM f")
    return f"WITH f AS ({source_sql})\n" + "\nUNION ALL\n".join(parts)


_FEATURE_TYPES = {c: ("bigint" if c == "city_pop" else "int" if c in _INT_FEATURES else "double")
                  for c in FEATURE_COLUMNS}
_FEATURE_TYPES[LABEL] = "int"
PROFILE_FEATURES_SQL = _profile_sql(BUILD_FEATURES_SQL, [*FEATURE_COLUMNS, LABEL], _FEATURE_TYPES)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Features centred on history-row means and divided by their population deviations."""
    features, _ = encoded_features(spark, root)
    stats = encoding.fit_scaler(features.where(F.col("source") == "history"))
    scaled = encoding.apply_scaler(features, stats)
    return features.select(*KEY, *[scaled[c].alias(c) for c in FEATURE_COLUMNS], LABEL)


STANDARD_SCALE_SQL = (
    f"WITH f AS ({BUILD_FEATURES_SQL}),\n"
    "s AS (SELECT " + ", ".join(
        f'avg("{c}"::DOUBLE) AS m_{c}, stddev_pop("{c}"::DOUBLE) AS s_{c}' for c in FEATURE_COLUMNS
    ) + " FROM f WHERE source = 'history')\n"
    "SELECT f.source, f.row_id, " + ", ".join(
        f'CASE WHEN f."{c}" IS NULL THEN NULL WHEN s.s_{c} = 0 THEN 0.0 '
        f'ELSE (f."{c}"::DOUBLE - s.m_{c}) / s.s_{c} END AS "{c}"'
        for c in FEATURE_COLUMNS
    ) + ", f.is_fraud FROM f, s"
)


def shuffle_rows(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded permutation of the cleaned rows that does not depend on partitioning."""
    return sampling.shuffle_rows(cleaned_rows(spark, root).select(*KEY), seed)


def train_test_split(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                     test_share: float = 0.2) -> DataFrame:
    """Feature rows split into train and test sets of exact sizes (ceil of 20% test)."""
    return sampling.train_test_split(cleaned_rows(spark, root).select(*KEY), test_share, seed)


def stratified_folds(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, k: int = 3) -> DataFrame:
    """Train rows in three shuffled folds with each class's counts as even as possible."""
    rows = cleaned_rows(spark, root).select(*KEY, LABEL)
    split = sampling.train_test_split(rows.select(*KEY), seed=seed)
    train = rows.join(split.where(F.col("split") == "train"), KEY, "left_semi")
    return sampling.stratified_folds(train, k, seed)
