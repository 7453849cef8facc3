"""Fraud-rate reports and encoders over cleaned labelled transactions.

Every job here starts from the cleaned rows (see
:func:`fraudwatch.plans.preparation.cleaned_rows`). The SQL constants state the
same results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.operators import encoding, profiling
from fraudwatch.operators.sampling import rank_by
from fraudwatch.plans.preparation import CLEANED_ROWS_SQL, _sql_age, cleaned_rows
from fraudwatch.schema import CATEGORY_COLUMNS, CATEGORY_LEVELS, DEFAULT_AS_OF, RATE_COLUMNS, RATE_KEYS
from fraudwatch.session import run_dir, shared_dir
from fraudwatch.sources.tables import score_requests

_CLEAN = f"({CLEANED_ROWS_SQL})"
_RATE_AGGS = ("count(*)::BIGINT AS rows, sum(is_fraud)::BIGINT AS frauds, "
              "sum(is_fraud) / count(*) AS fraud_rate, avg(amt) AS mean_amount")


def fraud_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Rows, frauds, fraud rate and mean amount per merchant category (null is its own row)."""
    return profiling.fraud_rate_by_category(cleaned_rows(spark, root))


FRAUD_RATE_BY_CATEGORY_SQL = f"SELECT category, {_RATE_AGGS} FROM {_CLEAN} GROUP BY category"


def fraud_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows, frauds, fraud rate and mean amount per hour of the day."""
    return profiling.fraud_rate_by_hour(cleaned_rows(spark, root))


FRAUD_RATE_BY_HOUR_SQL = (
    f"SELECT hour(trans_date_trans_time)::INTEGER AS hour, {_RATE_AGGS} FROM {_CLEAN} GROUP BY 1"
)


def fraud_rate_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Rows, frauds, fraud rate and mean amount per day of week (Monday 0), with the weekend flag."""
    return profiling.fraud_rate_by_weekday(cleaned_rows(spark, root))


FRAUD_RATE_BY_WEEKDAY_SQL = (
    "SELECT (isodow(trans_date_trans_time) - 1)::INTEGER AS weekday, "
    "CASE WHEN isodow(trans_date_trans_time) >= 6 THEN 1 ELSE 0 END AS weekend, "
    f"{_RATE_AGGS} FROM {_CLEAN} GROUP BY 1, 2"
)


def fraud_rate_by_age_band(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows, frauds, fraud rate and mean amount per ten-year band of holder age at ``as_of``."""
    return profiling.fraud_rate_by_age_band(cleaned_rows(spark, root, as_of), as_of)


FRAUD_RATE_BY_AGE_BAND_SQL = (
    f"SELECT (floor({_sql_age('dob')} / 10) * 10)::INTEGER AS age_band, {_RATE_AGGS} FROM {_CLEAN} GROUP BY 1"
)


def merchant_fraud_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Merchants by fraud rate, highest first; ties by more transactions, then name."""
    rows = cleaned_rows(spark, root).where(F.col("merchant").isNotNull())
    per_merchant = rows.groupBy("merchant").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("is_fraud").cast("bigint").alias("frauds"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
    order = [F.col("fraud_rate").desc(), F.col("transactions").desc(), F.col("merchant").asc()]
    return rank_by(per_merchant, order).select("merchant", "transactions", "frauds", "fraud_rate", "rank")


MERCHANT_FRAUD_RANKING_SQL = f"""
SELECT merchant, transactions, frauds, fraud_rate,
       row_number() OVER (ORDER BY fraud_rate DESC, transactions DESC, merchant ASC)::INTEGER AS rank
FROM (SELECT merchant, count(*)::BIGINT AS transactions, sum(is_fraud)::BIGINT AS frauds,
             sum(is_fraud) / count(*) AS fraud_rate
      FROM {_CLEAN} WHERE merchant IS NOT NULL GROUP BY merchant)
"""


def merchant_category_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each merchant's category mix and fraud rate moved from history to holdout.

    ``mix_distance`` is 0 for equal mixes and 1 for mixes without a common category.
    """
    rows = cleaned_rows(spark, root).where(F.col("merchant").isNotNull())
    periods = ("history", "holdout")
    counts = rows.groupBy("merchant", "category").agg(*[
        F.count_if(F.col("source") == p).alias(f"{p}_rows") for p in periods
    ], *[F.sum(F.when(F.col("source") == p, F.col("is_fraud"))).alias(f"{p}_frauds") for p in periods])
    whole = Window.partitionBy("merchant")
    shares = {p: F.try_divide(f"{p}_rows", F.sum(f"{p}_rows").over(whole)) for p in periods}
    moved = counts.withColumn("_moved", F.abs(shares["holdout"] - shares["history"]))
    totals = moved.groupBy("merchant").agg(
        *[F.sum(f"{p}_rows").alias(f"{p}_rows") for p in periods],
        *[F.try_divide(F.sum(f"{p}_frauds"), F.sum(f"{p}_rows")).alias(f"{p}_fraud_rate") for p in periods],
        (F.sum("_moved") / 2).alias("mix_distance"),
    )
    change = F.col("holdout_fraud_rate") - F.col("history_fraud_rate")
    return totals.select("merchant", "history_rows", "holdout_rows", "history_fraud_rate", "holdout_fraud_rate",
                         change.alias("fraud_rate_change"), "mix_distance")


MERCHANT_CATEGORY_DRIFT_SQL = f"""
WITH clean AS (SELECT * FROM {_CLEAN} WHERE merchant IS NOT NULL),
totals AS (
    SELECT merchant, count(*) FILTER (source = 'history') AS h, count(*) FILTER (source = 'holdout') AS o,
           avg(is_fraud) FILTER (source = 'history') AS hr, avg(is_fraud) FILTER (source = 'holdout') AS hor
    FROM clean GROUP BY merchant),
mixes AS (
    SELECT merchant, category, count(*) FILTER (source = 'history') AS ch, count(*) FILTER (source = 'holdout') AS co
    FROM clean GROUP BY merchant, category)
SELECT merchant, any_value(h) AS history_rows, any_value(o) AS holdout_rows, any_value(hr) AS history_fraud_rate,
       any_value(hor) AS holdout_fraud_rate, any_value(hor - hr) AS fraud_rate_change,
       CASE WHEN any_value(h) > 0 AND any_value(o) > 0 THEN sum(abs(co / o - ch / h)) / 2 END AS mix_distance
FROM mixes JOIN totals USING (merchant) GROUP BY merchant
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per fraud label, largest class first."""
    return profiling.class_balance(cleaned_rows(spark, root))


CLASS_BALANCE_SQL = f"""
SELECT is_fraud, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM {_CLEAN} GROUP BY is_fraud ORDER BY rows DESC, is_fraud ASC
"""


def label_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The label's counts in two equal-width bins, as a two-bar chart of the classes shows them."""
    return profiling.label_histogram(cleaned_rows(spark, root))


LABEL_HISTOGRAM_SQL = f"""
WITH b AS (
  SELECT CASE WHEN min(is_fraud) = max(is_fraud) THEN min(is_fraud) - 0.5 ELSE min(is_fraud) END::DOUBLE AS lo,
         CASE WHEN min(is_fraud) = max(is_fraud) THEN max(is_fraud) + 0.5 ELSE max(is_fraud) END::DOUBLE AS hi
  FROM {_CLEAN}
), m AS (SELECT lo, hi, lo + (hi - lo) / 2 AS mid FROM b)
SELECT 1 AS bin, lo AS lower, mid AS upper,
       (SELECT count(*) FROM {_CLEAN} c WHERE c.is_fraud < m.mid)::BIGINT AS rows FROM m
UNION ALL
SELECT 2 AS bin, mid AS lower, hi AS upper,
       (SELECT count(*) FROM {_CLEAN} c WHERE c.is_fraud >= m.mid)::BIGINT AS rows FROM m
"""

# ---------------------------------------------------------------- target encodings


def target_means(spark: SparkSession, root: str) -> DataFrame:
    """Unsmoothed mean fraud label per value of merchant, city, state, job and zip."""
    return encoding.rate_table(cleaned_rows(spark, root))


TARGET_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, count(*)::BIGINT AS rows, "
    f"sum(is_fraud)::BIGINT AS frauds, sum(is_fraud) / count(*) AS fraud_rate "
    f"FROM {_CLEAN} WHERE {k} IS NOT NULL GROUP BY {k}"
    for k in RATE_KEYS
)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a table several branches read, so it is computed once."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned row with the mean label of its merchant, city, state, job and zip groups."""
    rows = materialise(cleaned_rows(spark, root).select("source", "row_id", *RATE_KEYS, "is_fraud"))
    rates = materialise(encoding.rate_table(rows))
    return encoding.attach_rates(rows, rates).select("source", "row_id", *RATE_COLUMNS)


def _rates_from(rows_sql: str, probe_sql: str, probe_cols: str) -> str:
    """SQL: probe rows left-joined to the per-key mean labels of ``rows_sql``."""
    ctes = ",\n".join(
        f"m_{k} AS (SELECT {k} AS k, avg(is_fraud) AS r FROM ({rows_sql}) WHERE {k} IS NOT NULL GROUP BY {k})"
        for k in RATE_KEYS
    )
    joins = "\n".join(f"LEFT JOIN m_{k} ON p.{k} = m_{k}.k" for k in RATE_KEYS)
    cols = ", ".join(f"m_{k}.r AS {k}_rate" for k in RATE_KEYS)
    return f"WITH {ctes}\nSELECT {probe_cols}, {cols} FROM ({probe_sql}) p\n{joins}"


TARGET_ENCODE_SQL = _rates_from(CLEANED_ROWS_SQL, CLEANED_ROWS_SQL, "p.source, p.row_id")


def target_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests with the fraud rates learned from cleaned labelled rows (unseen: null)."""
    rates = materialise(encoding.rate_table(cleaned_rows(spark, root)))
    requests = score_requests(spark, root).select("upload_name", "trans_num", *RATE_KEYS)
    return encoding.attach_rates(requests, rates).select("upload_name", "trans_num", *RATE_COLUMNS)


TARGET_LOOKUP_SQL = _rates_from(CLEANED_ROWS_SQL, "SELECT * FROM score_requests", "p.upload_name, p.trans_num")


def holdout_target_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned holdout rows encoded with rates fitted on cleaned history rows only."""
    rows = materialise(cleaned_rows(spark, root).select("source", "row_id", *RATE_KEYS, "is_fraud"))
    fitted = materialise(encoding.rate_table(rows.where(F.col("source") == "history")))
    probe = rows.where(F.col("source") == "holdout").drop("is_fraud")
    return encoding.attach_rates(probe, fitted).select("row_id", *RATE_COLUMNS)


HOLDOUT_TARGET_LOOKUP_SQL = _rates_from(
    f"SELECT * FROM ({CLEANED_ROWS_SQL}) WHERE source = 'history'",
    f"SELECT * FROM ({CLEANED_ROWS_SQL}) WHERE source = 'holdout'",
    "p.row_id",
)

# ---------------------------------------------------------------- categorical encodings


def one_hot_category(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests with one indicator per trained category level but the first."""
    levels = encoding.category_levels(cleaned_rows(spark, root))
    requests = score_requests(spark, root).select("upload_name", "trans_num", "category")
    return requests.select("upload_name", "trans_num", "category",
                           *[(v if k.removeprefix("category_") in levels else F.lit(0)).alias(k)
                             for k, v in encoding.one_hot_fixed().items()])


ONE_HOT_CATEGORY_SQL = (
    f"WITH lv AS (SELECT DISTINCT category FROM {_CLEAN} WHERE category IS NOT NULL)\n"
    "SELECT upload_name, trans_num, category, "
    + ", ".join(
        f"CASE WHEN category = '{lvl}' AND EXISTS (SELECT 1 FROM lv WHERE lv.category = '{lvl}') "
        f"AND (SELECT min(category) FROM lv) < '{lvl}' THEN 1 ELSE 0 END AS {col}"
        for lvl, col in zip(CATEGORY_LEVELS[1:], CATEGORY_COLUMNS)
    )
    + " FROM score_requests"
)


def label_encode_gender(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests with the gender code of the vocabulary fitted on cleaned labelled rows."""
    vocabulary = encoding.gender_vocabulary(cleaned_rows(spark, root))
    requests = score_requests(spark, root).select("upload_name", "trans_num", "gender")
    return encoding.attach_gender_code(requests, vocabulary).select("upload_name", "trans_num", "gender",
                                                                     "gender_code")


LABEL_ENCODE_GENDER_SQL = f"""
WITH v AS (SELECT gender, (row_number() OVER (ORDER BY gender) - 1)::INTEGER AS code
           FROM (SELECT DISTINCT gender FROM {_CLEAN} WHERE gender IS NOT NULL))
SELECT s.upload_name, s.trans_num, s.gender, v.code AS gender_code
FROM score_requests s LEFT JOIN v ON s.gender = v.gender
"""


def encoding_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring file and encoded column: rows, nulls and values the encoders never saw."""
    requests = score_requests(spark, root)
    return encoding.encoding_coverage(requests, cleaned_rows(spark, root))


_COVERAGE_COLUMNS = ["merchant", "city", "state", "job", "zip", "category", "gender"]
ENCODING_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT upload_name, '{c}' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE s.{c} IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE s.{c} IS NOT NULL AND v.k IS NULL)::BIGINT AS unseen,
       count(DISTINCT CASE WHEN s.{c} IS NOT NULL AND v.k IS NULL THEN CAST(s.{c} AS VARCHAR) END)::BIGINT
         AS distinct_unseen
FROM score_requests s
LEFT JOIN (SELECT DISTINCT {c} AS k FROM {_CLEAN} WHERE {c} IS NOT NULL) v ON s.{c} = v.k
GROUP BY upload_name"""
    for c in _COVERAGE_COLUMNS
)


def save_encoders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the five rate lookups and the gender vocabulary, write them, and read them back.

    The rate lookups are written as ``rates`` and the gender vocabulary as
    ``gender``, each a Parquet table; the result is both, as read back.
    """
    out = out_dir or run_dir(spark, "save_encoders")
    cleaned = cleaned_rows(spark, root)
    table = encoding.encoder_table(cleaned)
    table.where(F.col("encoder") != "gender").write.mode("overwrite").parquet(f"{out}/rates")
    table.where(F.col("encoder") == "gender").write.mode("overwrite").parquet(f"{out}/gender")
    return spark.read.parquet(f"{out}/rates").unionByName(spark.read.parquet(f"{out}/gender"))


SAVE_ENCODERS_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{k}' AS encoder, CAST({k} AS VARCHAR) AS key, avg(is_fraud)::DOUBLE AS value, "
        f"count(*)::BIGINT AS rows FROM {_CLEAN} WHERE {k} IS NOT NULL GROUP BY {k}"
        for k in RATE_KEYS
    )
    + f"""
UNION ALL
SELECT 'gender' AS encoder, gender AS key,
       (row_number() OVER (ORDER BY gender) - 1)::DOUBLE AS value, rows
FROM (SELECT gender, count(*)::BIGINT AS rows FROM {_CLEAN} WHERE gender IS NOT NULL GROUP BY gender)
"""
)
