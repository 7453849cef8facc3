"""Run one job from the command line and write its result as Parquet.

    python -m fraudwatch <job> <tables folder> <output folder>
    spark-submit --master yarn fraudwatch/__main__.py clean_transactions s3://bucket/tables s3://bucket/out

The session comes from the launcher (``spark-submit`` settings, or local mode
with the library's defaults when run with plain ``python``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fraudwatch.plans import cases, evaluation, features, monitoring, preparation, reports, scoring, training, tuning
from fraudwatch.session import RECOMMENDED_CONF

JOBS = {
    "union_sources": preparation.union_sources,
    "rename_to_local_names": preparation.rename_to_local_names,
    "profile_columns": preparation.profile_columns,
    "count_duplicates": preparation.count_duplicates,
    "drop_duplicates": preparation.drop_duplicates,
    "flag_anomalies": preparation.flag_anomalies,
    "export_without_identifiers": preparation.export_without_identifiers,
    "invalid_transactions": preparation.invalid_transactions,
    "clean_transactions": preparation.clean_transactions,
    "duplicate_key_conflicts": preparation.duplicate_key_conflicts,
    "train_test_overlap": preparation.train_test_overlap,
    "parse_birth_date": preparation.parse_birth_date_job,
    "parse_transaction_time": preparation.parse_transaction_time_job,
    "holder_age": preparation.holder_age_job,
    "calendar_features": preparation.calendar_features_job,
    "fraud_rate_by_category": reports.fraud_rate_by_category,
    "fraud_rate_by_hour": reports.fraud_rate_by_hour,
    "fraud_rate_by_weekday": reports.fraud_rate_by_weekday,
    "fraud_rate_by_age_band": reports.fraud_rate_by_age_band,
    "merchant_fraud_ranking": reports.merchant_fraud_ranking,
    "merchant_category_drift": reports.merchant_category_drift,
    "class_balance": reports.class_balance,
    "label_histogram": reports.label_histogram,
    "target_means": reports.target_means,
    "target_encode": reports.target_encode,
    "target_lookup": reports.target_lookup,
    "holdout_target_lookup": reports.holdout_target_lookup,
    "one_hot_category": reports.one_hot_category,
    "label_encode_gender": reports.label_encode_gender,
    "encoding_coverage": reports.encoding_coverage,
    "save_encoders": reports.save_encoders,
    "precision_recall_f1": evaluation.precision_recall_f1,
    "roc_auc": evaluation.roc_auc,
    "roc_auc_approx": evaluation.roc_auc_approx,
    "threshold_sweep": evaluation.threshold_sweep,
    "calibration_by_bin": evaluation.calibration_by_bin,
    "model_leaderboard": evaluation.model_leaderboard,
    "compare_models": evaluation.compare_models,
    "align_predictions": evaluation.align_predictions,
    "verify_predictions": evaluation.verify_predictions,
    "build_features": features.build_features,
    "profile_features": features.profile_features,
    "standard_scale": features.standard_scale,
    "shuffle_rows": features.shuffle_rows,
    "train_test_split": features.train_test_split,
    "stratified_folds": features.stratified_folds,
    "fraud_cases_by_card": cases.fraud_cases_by_card,
    "missed_fraud_by_category": cases.missed_fraud_by_category,
    "recover_birth_dates": cases.recover_birth_dates,
    "card_history_features": monitoring.card_history_features,
    "late_row_report": monitoring.late_row_report,
    "scoring_drift": monitoring.scoring_drift,
    "evaluate_by_month": monitoring.evaluate_by_month,
    "train_boosted_trees": training.train_boosted_trees,
    "train_boosted_trees_light": training.train_boosted_trees_light,
    "train_random_forest": training.train_random_forest,
    "train_logistic_regression": training.train_logistic_regression,
    "train_linear_svm": training.train_linear_svm,
    "cross_validate": training.cross_validate_job,
    "fold_summary": training.fold_summary,
    "smote_oversample": training.smote_oversample,
    "smote_oversample_approx": training.smote_oversample_approx,
    "train_oversampled_boosted_trees": training.train_oversampled_boosted_trees,
    "cross_validate_oversampled": training.cross_validate_oversampled,
    "train_and_evaluate": tuning.train_and_evaluate,
    "grid_search": tuning.grid_search,
    "feature_importance": tuning.feature_importance,
    "top_features": tuning.top_features,
    "reload_saved_model": scoring.reload_saved_model,
    "score_batch": scoring.score_batch,
    "predict_label": scoring.predict_label,
    "predict_probability": scoring.predict_probability,
    "write_predictions_csv": scoring.write_predictions_csv,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fraudwatch", description="Run one fraudwatch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the Parquet tables")
    parser.add_argument("output", help="folder to write the job's result to, as Parquet")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"fraudwatch-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
