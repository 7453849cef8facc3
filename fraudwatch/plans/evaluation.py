"""Jobs that measure saved model scores against the holdout labels.

Scores are paired with labels on the holdout row id. Exact repeats of a score
row count once; a row id with two different predictions fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudwatch.operators import comparison, metrics
from fraudwatch.plans.preparation import read_labelled
from pyspark.sql import types as T

SCORES_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType(), True),
    T.StructField("row_id", T.LongType(), True),
    T.StructField("trans_num", T.StringType(), True),
    T.StructField("fraud_probability", T.DoubleType(), True),
    T.StructField("fraud_prediction", T.IntegerType(), True),
    T.StructField("scored_at", T.TimestampNTZType(), True),
])


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return read_labelled(spark, root, "txn_holdout").select("row_id", "is_fraud")


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{root.rstrip('/')}/model_scores.parquet")


def _pairs(spark: SparkSession, root: str, check_probability: bool = False) -> DataFrame:
    return metrics.pair_with_labels(_labels(spark, root), _scores(spark, root), check_probability)


# Score rows paired with holdout labels, one per (model, row id), as the SQL below starts from them.
PAIRS_SQL = """
SELECT s.model_name, s.row_id, s.fraud_prediction, s.fraud_probability, h.is_fraud
FROM (SELECT DISTINCT model_name, row_id, fraud_prediction, fraud_probability FROM model_scores) s
JOIN txn_holdout h ON s.row_id = h.row_id
"""


def _sql_ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END"


_SQL_COUNTS = (
    "count(*)::BIGINT AS pairs, "
    "count(*) FILTER (WHERE is_fraud = 1 AND fraud_prediction = 1)::BIGINT AS tp, "
    "count(*) FILTER (WHERE is_fraud <> 1 AND fraud_prediction = 1)::BIGINT AS fp, "
    "count(*) FILTER (WHERE is_fraud = 1 AND fraud_prediction <> 1)::BIGINT AS fn, "
    "count(*) FILTER (WHERE is_fraud <> 1 AND fraud_prediction <> 1)::BIGINT AS tn"
)
_SQL_RATIOS = (
    f"{_sql_ratio('tp', 'tp + fp')} AS precision, {_sql_ratio('tp', 'tp + fn')} AS recall, "
    f"{_sql_ratio('2 * tp', '2 * tp + fp + fn')} AS f1"
)


def precision_recall_f1(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model: paired rows, confusion counts, fraud-class precision, recall, F1, accuracy."""
    out = metrics.precision_recall_f1(_pairs(spark, root))
    return out.select("model_name", "pairs", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy")


PRECISION_RECALL_F1_SQL = f"""
SELECT model_name, pairs, tp, fp, fn, tn, {_SQL_RATIOS}, {_sql_ratio('tp + tn', 'pairs')} AS accuracy
FROM (SELECT model_name, {_SQL_COUNTS} FROM ({PAIRS_SQL}) GROUP BY model_name)
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model: positives, negatives and the exact ROC AUC (ties count half)."""
    return metrics.exact_auc(_pairs(spark, root, check_probability=True))


# Exact AUC by its definition: the share of (fraud, non-fraud) combinations ranked correctly.
ROC_AUC_SQL = f"""
WITH p AS ({PAIRS_SQL}),
c AS (SELECT model_name, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS positives,
             count(*) FILTER (WHERE is_fraud <> 1)::BIGINT AS negatives FROM p GROUP BY model_name),
w AS (SELECT a.model_name,
             sum(CASE WHEN a.fraud_probability > b.fraud_probability THEN 1.0
                      WHEN a.fraud_probability = b.fraud_probability THEN 0.5 ELSE 0.0 END) AS wins
      FROM p a JOIN p b ON a.model_name = b.model_name AND a.is_fraud = 1 AND b.is_fraud <> 1
      GROUP BY a.model_name)
SELECT c.model_name, positives, negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE wins / (positives * negatives) END AS auc
FROM c LEFT JOIN w ON c.model_name = w.model_name
"""


def roc_auc_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model: exact class counts and a histogram-based ROC AUC for cheap monitoring."""
    return metrics.approx_auc(_pairs(spark, root, check_probability=True))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model and threshold 0.05 ... 0.95: flagged rows, counts, precision, recall, F1."""
    out = metrics.threshold_sweep(_pairs(spark, root, check_probability=True))
    return out.select("model_name", "threshold", "flagged", "tp", "fp", "fn", "precision", "recall", "f1")


THRESHOLD_SWEEP_SQL = f"""
WITH p AS ({PAIRS_SQL}), t AS (SELECT k, (k::DECIMAL(20,10) / 20) AS thr FROM range(1, 20) r(k)),
c AS (
  SELECT model_name, thr::DOUBLE AS threshold,
         count(*) FILTER (WHERE fraud_probability::DECIMAL(20,10) >= thr)::BIGINT AS flagged,
         count(*) FILTER (WHERE fraud_probability::DECIMAL(20,10) >= thr AND is_fraud = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE fraud_probability::DECIMAL(20,10) >= thr AND is_fraud <> 1)::BIGINT AS fp,
         count(*) FILTER (WHERE fraud_probability::DECIMAL(20,10) < thr AND is_fraud = 1)::BIGINT AS fn
  FROM p, t GROUP BY model_name, thr)
SELECT model_name, threshold, flagged, tp, fp, fn, {_SQL_RATIOS} FROM c
"""


def calibration_by_bin(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model and tenth of the probability range: rows, mean probability, fraud rate."""
    out = metrics.calibration_by_bin(_pairs(spark, root, check_probability=True))
    return out.select("model_name", "bin", "rows", "mean_probability", "fraud_rate")


CALIBRATION_BY_BIN_SQL = f"""
SELECT model_name, (least(floor(fraud_probability::DECIMAL(20,10) * 10), 9) + 1)::INTEGER AS bin,
       count(*)::BIGINT AS rows, avg(fraud_probability) AS mean_probability, avg(is_fraud::DOUBLE) AS fraud_rate
FROM ({PAIRS_SQL}) GROUP BY 1, 2
"""


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Saved models ranked by holdout AUC, then F1, then name."""
    return metrics.model_leaderboard(_pairs(spark, root, check_probability=True))


MODEL_LEADERBOARD_SQL = f"""
WITH f AS (SELECT model_name, pairs, {_sql_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
           FROM (SELECT model_name, {_SQL_COUNTS} FROM ({PAIRS_SQL}) GROUP BY model_name)),
a AS ({ROC_AUC_SQL})
SELECT f.model_name, f.pairs, f.f1, a.auc,
       row_number() OVER (ORDER BY a.auc DESC NULLS LAST, f.f1 DESC, f.model_name ASC)::INTEGER AS rank
FROM f LEFT JOIN a ON f.model_name = a.model_name
"""


def align_predictions(spark: SparkSession, root: str, model_name: str = "gbt_tuned") -> DataFrame:
    """Every holdout or scored row id of one model with its label, prediction and pairing status."""
    return metrics.align_predictions(_labels(spark, root), _scores(spark, root), model_name)


ALIGN_PREDICTIONS_SQL = """
WITH s AS (SELECT row_id, min(fraud_prediction) AS pmin, max(fraud_prediction) AS pmax
           FROM model_scores WHERE model_name = 'gbt_tuned' GROUP BY row_id)
SELECT coalesce(h.row_id, s.row_id) AS row_id, h.is_fraud,
       CASE WHEN s.pmin <> s.pmax THEN NULL ELSE s.pmin END AS fraud_prediction,
       CASE WHEN s.row_id IS NOT NULL AND s.pmin <> s.pmax THEN 'conflict'
            WHEN s.row_id IS NULL THEN 'unscored'
            WHEN h.row_id IS NULL THEN 'no_label' ELSE 'paired' END AS status
FROM (SELECT row_id, is_fraud FROM txn_holdout) h FULL OUTER JOIN s ON h.row_id = s.row_id
"""


def verify_predictions(spark: SparkSession, root: str, model_name: str = "gbt_tuned") -> DataFrame:
    """One model's confusion counts and ratios; fails on unmatched or conflicting row ids."""
    return metrics.verify_predictions(_labels(spark, root), _scores(spark, root), model_name)


# The counts of the default model when every holdout row and every score row pair up.
VERIFY_PREDICTIONS_SQL = f"""
SELECT model_name, pairs, tp, fp, fn, tn, {_SQL_RATIOS}
FROM (SELECT model_name, {_SQL_COUNTS} FROM ({PAIRS_SQL}) WHERE model_name = 'gbt_tuned' GROUP BY model_name)
"""


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Whether the AUC of every two saved models differs by more than chance over the holdout rows both scored."""
    scores = _scores(spark, root)
    return comparison.compare_areas(comparison.score_pairs(_labels(spark, root), scores), scores)


def _sql_place(score: str) -> str:
    """A row's place among those of the other class, equal scores counting half."""
    equal = f"OVER (PARTITION BY model_a, model_b, {score})"
    upto = f"OVER (PARTITION BY model_a, model_b ORDER BY {score}"
    return (f"CASE WHEN is_fraud = 1 THEN (sum(neg) {upto}) - sum(neg) {equal} / 2) / nullif(n, 0) "
            f"ELSE (sum(pos) {upto} DESC) - sum(pos) {equal} / 2) / nullif(m, 0) END")


COMPARE_MODELS_SQL = f"""
WITH p AS (SELECT DISTINCT model_name, row_id, fraud_probability AS score, is_fraud,
                  (is_fraud = 1)::INTEGER AS pos, (is_fraud <> 1)::INTEGER AS neg
           FROM model_scores JOIN txn_holdout USING (row_id) WHERE NOT isnan(fraud_probability)),
both_scored AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.is_fraud, a.pos, a.neg, a.score AS score_a, b.score AS score_b,
         sum(a.pos) OVER (PARTITION BY a.model_name, b.model_name) AS m,
         sum(a.neg) OVER (PARTITION BY a.model_name, b.model_name) AS n
  FROM p a JOIN p b ON a.row_id = b.row_id AND a.model_name < b.model_name),
placed AS (SELECT *, {_sql_place('score_a')} AS place_a, {_sql_place('score_b')} AS place_b FROM both_scored),
measured AS (
  SELECT model_a, model_b, sum(pos) AS frauds, sum(neg) AS non_frauds,
         avg(place_a) FILTER (WHERE is_fraud = 1) AS auc_a, avg(place_b) FILTER (WHERE is_fraud = 1) AS auc_b,
         sqrt(var_samp(place_a - place_b) FILTER (WHERE is_fraud = 1) / sum(pos)
              + var_samp(place_a - place_b) FILTER (WHERE is_fraud <> 1) / sum(neg)) AS standard_error
  FROM placed GROUP BY model_a, model_b),
names AS (SELECT DISTINCT model_name FROM model_scores)
SELECT a.model_name AS model_a, b.model_name AS model_b, coalesce(frauds, 0)::BIGINT AS frauds,
       coalesce(non_frauds, 0)::BIGINT AS non_frauds, auc_a, auc_b, auc_a - auc_b AS difference, standard_error,
       (auc_a - auc_b) / nullif(standard_error, 0) AS z
FROM names a JOIN names b ON a.model_name < b.model_name
LEFT JOIN measured ON model_a = a.model_name AND model_b = b.model_name
"""
