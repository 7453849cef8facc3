"""Every job with a reference statement returns the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff_rows
from fraudwatch.plans import cases, evaluation, features, monitoring, preparation, reports

CASES = [
    (preparation.union_sources, preparation.UNION_SOURCES_SQL),
    (preparation.rename_to_local_names, preparation.RENAME_TO_LOCAL_NAMES_SQL),
    (preparation.profile_columns, preparation.PROFILE_COLUMNS_SQL),
    (preparation.count_duplicates, preparation.COUNT_DUPLICATES_SQL),
    (preparation.drop_duplicates, preparation.DROP_DUPLICATES_SQL),
    (preparation.flag_anomalies, preparation.FLAG_ANOMALIES_SQL),
    (preparation.export_without_identifiers, preparation.EXPORT_WITHOUT_IDENTIFIERS_SQL),
    (preparation.invalid_transactions, preparation.INVALID_TRANSACTIONS_SQL),
    (preparation.clean_transactions, preparation.CLEAN_TRANSACTIONS_SQL),
    (preparation.duplicate_key_conflicts, preparation.DUPLICATE_KEY_CONFLICTS_SQL),
    (preparation.train_test_overlap, preparation.TRAIN_TEST_OVERLAP_SQL),
    (preparation.parse_birth_date_job, preparation.PARSE_BIRTH_DATE_SQL),
    (preparation.parse_transaction_time_job, preparation.PARSE_TRANSACTION_TIME_SQL),
    (preparation.holder_age_job, preparation.HOLDER_AGE_SQL),
    (preparation.calendar_features_job, preparation.CALENDAR_FEATURES_SQL),
    (reports.fraud_rate_by_category, reports.FRAUD_RATE_BY_CATEGORY_SQL),
    (reports.fraud_rate_by_hour, reports.FRAUD_RATE_BY_HOUR_SQL),
    (reports.fraud_rate_by_weekday, reports.FRAUD_RATE_BY_WEEKDAY_SQL),
    (reports.fraud_rate_by_age_band, reports.FRAUD_RATE_BY_AGE_BAND_SQL),
    (reports.merchant_fraud_ranking, reports.MERCHANT_FRAUD_RANKING_SQL),
    (reports.merchant_category_drift, reports.MERCHANT_CATEGORY_DRIFT_SQL),
    (reports.class_balance, reports.CLASS_BALANCE_SQL),
    (reports.label_histogram, reports.LABEL_HISTOGRAM_SQL),
    (reports.target_means, reports.TARGET_MEANS_SQL),
    (reports.target_encode, reports.TARGET_ENCODE_SQL),
    (reports.target_lookup, reports.TARGET_LOOKUP_SQL),
    (reports.holdout_target_lookup, reports.HOLDOUT_TARGET_LOOKUP_SQL),
    (reports.one_hot_category, reports.ONE_HOT_CATEGORY_SQL),
    (reports.label_encode_gender, reports.LABEL_ENCODE_GENDER_SQL),
    (reports.encoding_coverage, reports.ENCODING_COVERAGE_SQL),
    (reports.save_encoders, reports.SAVE_ENCODERS_SQL),
    (evaluation.precision_recall_f1, evaluation.PRECISION_RECALL_F1_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.roc_auc_approx, evaluation.ROC_AUC_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.calibration_by_bin, evaluation.CALIBRATION_BY_BIN_SQL),
    (evaluation.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL),
    (evaluation.compare_models, evaluation.COMPARE_MODELS_SQL),
    (evaluation.align_predictions, evaluation.ALIGN_PREDICTIONS_SQL),
    (features.build_features, features.BUILD_FEATURES_SQL),
    (features.profile_features, features.PROFILE_FEATURES_SQL),
    (features.standard_scale, features.STANDARD_SCALE_SQL),
    (cases.fraud_cases_by_card, cases.FRAUD_CASES_BY_CARD_SQL),
    (cases.missed_fraud_by_category, cases.MISSED_FRAUD_BY_CATEGORY_SQL),
    (cases.recover_birth_dates, cases.RECOVER_BIRTH_DATES_SQL),
    (monitoring.card_history_features, monitoring.CARD_HISTORY_FEATURES_SQL),
    (monitoring.late_row_report, monitoring.LATE_ROW_REPORT_SQL),
    (monitoring.scoring_drift, monitoring.SCORING_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert diff_rows(job(spark, root), root, sql) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verify_predictions_matches_when_everything_pairs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert diff_rows(evaluation.verify_predictions(spark, root), root, evaluation.VERIFY_PREDICTIONS_SQL) is None


def test_class_balance_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert diff_rows(reports.class_balance(spark, root), root, reports.CLASS_BALANCE_SQL, ordered=True) is None


def test_cleaning_side_tables_agree_with_their_jobs(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    cleaned = preparation.clean_transactions(spark, root, out_dir=scratch)
    assert cleaned.count() == spark.read.parquet(f"{scratch}/cleaned").count()
    written = spark.read.parquet(f"{scratch}/duplicates").collect()
    assert written == preparation.count_duplicates(spark, root).collect()
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    deduplicated = preparation.drop_duplicates(spark, root)
    assert quarantine.count() + cleaned.count() == deduplicated.count()
    profile = spark.read.parquet(f"{scratch}/profile")
    assert sorted(profile.collect()) == sorted(preparation.profile_columns(spark, root).collect())
