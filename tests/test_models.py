"""Model pipeline properties on the smallest tables, with small classifiers."""

import os
from pyspark.sql import functions as F

from fraudwatch.ml import models
from fraudwatch.plans import training
from fraudwatch.plans.preparation import cleaned_rows


def same_rows(a, b):
    """Equal as multisets of rows (Spark's set operations treat NaN as equal to NaN)."""
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def small_model(spark, root):
    rows = cleaned_rows(spark, root)
    return models.fraud_pipeline(models.boosted_trees(max_iter=5, max_depth=3)).fit(rows), rows


def test_importances_sum_to_one(spark, data_dir):
    model, _ = small_model(spark, os.path.join(data_dir, "sf0.001"))
    imps = models.feature_importances(model)
    assert len(imps) == 32 and abs(sum(v for _, v in imps) - 1.0) < 1e-9 and min(v for _, v in imps) >= 0


def test_search_flags_the_best_mean_f1(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    grid = spark.createDataFrame(
        [(1, 2, 0.1, 3, 1.0, 1.0), (2, 3, 0.3, 4, 0.8, 0.8)],
        "setting_id int, max_depth int, learning_rate double, n_estimators int, subsample double, colsample_bytree double",
    )
    out = training.search_settings(spark, root, grid).collect()
    assert len(out) == 2 and sum(r["best"] for r in out) == 1
    best = max(out, key=lambda r: (r["mean_f1"], -r["setting_id"]))
    assert [r for r in out if r["best"]][0]["setting_id"] == best["setting_id"]


def test_boosted_trees_rank_held_out_fraud_well(spark, data_dir):
    from fraudwatch.operators import metrics

    scored = training.train_boosted_trees_light(spark, os.path.join(data_dir, "sf0.01"))
    auc = metrics.exact_auc(scored.withColumn("g", F.lit(1)), ["g"], "is_fraud", "fraud_probability").collect()[0]
    assert auc["positives"] > 0 and auc["auc"] >= 0.8
    assert scored.where((F.col("fraud_probability") >= 0.5) != (F.col("fraud_prediction") == 1)).count() == 0


def test_fits_see_the_same_rows_in_the_same_places(spark):
    """Arrival order doesn't matter, more rows move none, and rows without a key are spread too."""
    rows = spark.range(600).select(
        F.lit("history").alias("source"), F.when(F.col("id") < 500, F.col("id")).alias("row_id"), F.col("id").alias("amt"))

    def places(df):
        placed = training.dealt_rows(df).withColumn("part", F.spark_partition_id())
        return [tuple(r) for r in placed.withColumn("at", F.monotonically_increasing_id()).orderBy("at").drop("at").collect()]

    first = places(rows)
    assert places(rows.repartition(5).orderBy(F.desc("amt"))) == first and len(first) == 600
    few = places(rows.where("amt % 3 = 0"))
    assert few == [r for r in first if r[2] % 3 == 0]
    assert len({part for _, key, _, part in first if key is None}) > 1


def test_fold_summary_uses_the_population_deviation(spark):
    folds = spark.createDataFrame([(0.6, 0.6, 0.6), (0.7, 0.7, 0.7), (0.8, 0.8, 0.8)], "precision double, recall double, f1 double")
    for row in training.summarise_folds(folds).collect():
        assert round(row["mean"], 4) == 0.7 and round(row["std"], 4) == 0.0816


def test_other_classifiers_rank_held_out_fraud_well(spark, data_dir):
    from fraudwatch.operators import metrics

    for job, floor in ((training.train_logistic_regression, 0.7), (training.train_linear_svm, 0.7)):
        scored = job(spark, os.path.join(data_dir, "sf0.01"))
        score = "margin" if "margin" in scored.columns else "fraud_probability"
        auc = metrics.exact_auc(scored.withColumn("g", F.lit(1)), ["g"], "is_fraud", score).collect()[0]
        assert auc["positives"] > 0 and auc["auc"] >= floor, job.__name__


def test_search_shares_fits_and_resumes(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    columns = "setting_id int, max_depth int, learning_rate double, n_estimators int, subsample double, colsample_bytree double"
    grid = spark.createDataFrame([(1, 3, 0.3, 2, 0.8, 0.8), (2, 3, 0.3, 5, 0.8, 0.8)], columns)
    rows = training.fold_assignments(spark, root)
    folds = [training.fold_data(rows, f) for f in range(3)]
    first = training.search_settings(spark, root, grid, folds=folds, progress=f"{scratch}/search").collect()
    assert spark.read.parquet(f"{scratch}/search").count() == 6
    assert training.search_settings(spark, root, grid, folds=folds, progress=f"{scratch}/search").collect() == first
    assert spark.read.parquet(f"{scratch}/search").count() == 6
    alone = training.search_settings(spark, root, grid.where("setting_id = 1"), folds=folds).first()
    assert alone["mean_f1"] == next(r["mean_f1"] for r in first if r["setting_id"] == 1)
    training.release(folds)


def test_forest_keeps_the_nodes_of_its_rows():
    assert models.random_forest().getCacheNodeIds()
