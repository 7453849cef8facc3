"""Jobs that watch payments and data over time: card history, late rows, drift and ageing models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudwatch.functions.dates import calendar_parts, holder_age, parse_birth_date, parse_transaction_time
from fraudwatch.ml import models
from fraudwatch.operators import drift, history, metrics
from fraudwatch.plans.features import KEY, feature_table, fit_encoder
from fraudwatch.plans.preparation import CLEANED_ROWS_SQL, TAGGED_ROWS_SQL, _sql_age, _sql_dob, cleaned_rows, tagged_rows
from fraudwatch.plans.training import fit_classifier, materialise, with_encoder
from fraudwatch.schema import DEFAULT_AS_OF, LABEL
from fraudwatch.session import run_dir
from fraudwatch.sources.tables import score_requests


def card_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned payment with its card's payments of the last day, the time since the last one and the usual amount."""
    return history.card_history(cleaned_rows(spark, root))


_PAST = "PARTITION BY cc_num ORDER BY trans_date_trans_time RANGE BETWEEN"
CARD_HISTORY_FEATURES_SQL = f"""
SELECT source, row_id, count(*) OVER day AS payments_24h, coalesce(sum(amt) OVER day, 0) AS amount_24h,
       date_diff('second', max(trans_date_trans_time) OVER past, trans_date_trans_time) AS seconds_since_last,
       amt / avg(amt) OVER past AS amount_ratio
FROM ({CLEANED_ROWS_SQL})
WINDOW day AS ({_PAST} INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       past AS ({_PAST} UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
"""


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows whose time lies before that of a row shortly above them in their file, with the lag in days."""
    time = parse_transaction_time("trans_date_trans_time").alias("trans_time")
    return history.late_rows(tagged_rows(spark, root).select("source", "row_id", "trans_num", time))


LATE_ROW_REPORT_SQL = f"""
SELECT *, date_diff('second', trans_time, neighbour_time) / 86400 AS lag_days FROM (
  SELECT source, row_id, trans_num, trans_time,
         max(trans_time) OVER (PARTITION BY source ORDER BY row_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS neighbour_time
  FROM (SELECT *, strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS trans_time FROM ({TAGGED_ROWS_SQL}))
) WHERE trans_time < neighbour_time
"""

_MEASURED = ["amt", "lat", "long", "city_pop", "merch_lat", "merch_long"]
DRIFT_COLUMNS = [*_MEASURED, "age", "hour", "weekday"]


def scoring_drift(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How far the numeric values sent for scoring lie from those of the cleaned labelled rows, per column."""

    def columns(dob, ts) -> dict:
        parts = calendar_parts(ts)
        return {c: F.col(c) for c in _MEASURED} | {
            "age": holder_age(dob, as_of), "hour": parts["hour"], "weekday": parts["weekday"]}

    training = drift.value_counts(cleaned_rows(spark, root, as_of), columns(F.col("dob"), F.col("trans_date_trans_time")))
    sent = score_requests(spark, root)
    scoring = drift.value_counts(sent, columns(parse_birth_date("dob"), parse_transaction_time("trans_date_trans_time")))
    return drift.greatest_gaps(training, scoring, DRIFT_COLUMNS)


def _sql_values(rows: str, dob: str, ts: str) -> str:
    values = {c: c for c in _MEASURED} | {"age": _sql_age(dob), "hour": f"hour({ts})", "weekday": f"isodow({ts}) - 1"}
    return " UNION ALL ".join(f"SELECT '{name}' AS column_name, ({v})::DOUBLE AS value FROM {rows}" for name, v in values.items())


SCORING_DRIFT_SQL = f"""
WITH cleaned AS ({CLEANED_ROWS_SQL}),
both_sides AS (
  SELECT column_name, value, 1 AS a, 0 AS b FROM ({_sql_values('cleaned', 'dob', 'trans_date_trans_time')})
  UNION ALL
  SELECT column_name, value, 0, 1
  FROM ({_sql_values('score_requests', _sql_dob(), "strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')")})
),
merged AS (SELECT column_name, value, sum(a) AS a, sum(b) AS b FROM both_sides
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
running AS (SELECT column_name, sum(a) OVER below AS a, sum(b) OVER below AS b,
                   sum(a) OVER (PARTITION BY column_name) AS all_a, sum(b) OVER (PARTITION BY column_name) AS all_b
            FROM merged WINDOW below AS (PARTITION BY column_name ORDER BY value))
SELECT column_name, all_a::BIGINT AS training_values, all_b::BIGINT AS scoring_values, max(abs(a / all_a - b / all_b)) AS distance
FROM running GROUP BY ALL
"""


def measure_by_month(scored: DataFrame) -> DataFrame:
    """Counts, precision, recall, F1 and exact AUC per ``month`` of scored, labelled rows."""
    counts = metrics.precision_recall_f1(scored, ["month"])
    areas = metrics.exact_auc(scored, ["month"]).select("month", "auc")
    return counts.join(areas, "month").select(
        "month", F.col("pairs").alias("rows"), (F.col("tp") + F.col("fn")).alias("frauds"),
        "tp", "fp", "fn", "precision", "recall", "f1", "auc")


def evaluate_by_month(spark: SparkSession, root: str, classifier=None, out_dir: str | None = None) -> DataFrame:
    """A model fitted on the history alone, measured on every later month of the holdout.

    Lookups, vocabularies and fill values come from the history too, so no holdout
    label changes a prediction. The model with its encoders (``model``) and the scored
    holdout rows (``scored``) are written under ``out_dir``. ``classifier`` is the
    default boosted trees unless given.
    """
    out = out_dir or run_dir(spark, "evaluate_by_month")
    rows = materialise(cleaned_rows(spark, root))
    past, later = rows.where("source = 'history'"), rows.where("source = 'holdout'")
    encoder = fit_encoder(past)
    fitted = fit_classifier(feature_table(encoder.transform(past)), classifier or models.boosted_trees())
    model = with_encoder(encoder, fitted)
    model.write().save(f"{out}/model")
    # The model has a feature named month.
    dated = later.withColumn("paid_in", F.date_format("trans_date_trans_time", "yyyy-MM"))
    scored = models.score(model, dated, [*KEY, "paid_in", LABEL]).withColumnRenamed("paid_in", "month")
    scored.write.parquet(f"{out}/scored")
    return measure_by_month(spark.read.parquet(f"{out}/scored"))
