"""Training jobs: classifiers, cross-validation, the tuning search and holdout evaluation.

Rows are the cleaned labelled transactions. A seeded hash split puts exactly
ceil(20%) of them in test; three stratified folds divide the rest. Models are
Spark ML pipelines (missing-value filler, vector assembly, classifier) fitted on
training rows only; the saved model also carries the fitted encoder, so that
scoring needs nothing else.

The fits of cross-validation run concurrently from a thread pool: each is a
sequence of Spark jobs, and submitting several at once keeps the cluster busy
while each job is small. The tuning search has a task per fit on small tables and
grows the trees of all settings and folds together on larger ones. Training rows are dealt over the cluster's task slots by a hash
of their keys, see :func:`dealt_rows`.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.ml import boosting, joint_boosting, models
from fraudwatch.ml.boosting import BoostedTrees
from fraudwatch.ml.stages import MissingValueFiller, TransactionEncoderModel
from fraudwatch.operators import metrics, oversampling, sampling
from fraudwatch.plans.features import KEY, encoded_features, feature_table, fit_encoder
from fraudwatch.plans.preparation import cleaned_rows
from fraudwatch.schema import DEFAULT_AS_OF, DEFAULT_SEED, FEATURE_COLUMNS, LABEL
from fraudwatch.session import run_dir, shared_dir
from fraudwatch.sources.tables import tuning_grid

SCORE_SCHEMA = "setting_id INT, fold INT, f1 DOUBLE"

log = logging.getLogger(__name__)


def dealt_rows(rows: DataFrame) -> DataFrame:
    """The rows in one partition per task slot, dealt and sorted by a hash of their keys.

    MLlib draws its samples partition by partition, so that neither the number of
    rows nor their order on arrival changes which ones a fit sees. Synthetic rows
    have no key and go by all their values.
    """
    draw = F.when(F.col("row_id").isNotNull(), F.xxhash64(*KEY)).otherwise(F.xxhash64(*rows.columns))
    slots = rows.sparkSession.sparkContext.defaultParallelism
    dealt = rows.withColumn("_draw", draw).repartition(slots, "_draw").sortWithinPartitions("_draw")
    return dealt.drop("_draw")


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint into the shared folder: cuts lineage and survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class Prepared:
    """Feature rows with their split, and the encoder fitted on all cleaned rows."""

    features: DataFrame  # key, 32 features, label, split
    encoder: TransactionEncoderModel
    n_train: int
    n_test: int

    def part(self, split: str) -> DataFrame:
        return self.features.where(F.col("split") == split)


def prepare(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, as_of: str = DEFAULT_AS_OF) -> Prepared:
    features, encoder = encoded_features(spark, root, as_of)
    split = sampling.train_test_split(features.select(*KEY), seed=seed)
    joined = materialise(features.join(split, KEY))
    counts = {r["split"]: r["n"] for r in joined.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return Prepared(joined, encoder, counts.get("train", 0), counts.get("test", 0))


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="keep")


def fit_classifier(train: DataFrame, classifier) -> PipelineModel:
    """Filler, assembler and classifier fitted on the given feature rows."""
    pipeline = Pipeline(stages=[MissingValueFiller(inputCols=list(FEATURE_COLUMNS)), assembler(), classifier])
    return pipeline.fit(train if isinstance(classifier, BoostedTrees) else dealt_rows(train))


def with_encoder(encoder: TransactionEncoderModel, fitted: PipelineModel) -> PipelineModel:
    """The deployable model: encoder first, then the fitted filler, assembler and classifier."""
    return PipelineModel(stages=[encoder, *fitted.stages])


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Add ``class_weight`` = n / (2 * rows of the row's class)."""
    counts = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n_class"))
    # One row per class: a bounded broadcast.
    total = F.sum("_n_class").over(Window.partitionBy())
    weights = counts.select(LABEL, (total / (F.lit(2.0) * F.col("_n_class"))).alias(models.CLASS_WEIGHT))
    return rows.join(F.broadcast(weights), LABEL)


def _train_and_score(spark: SparkSession, root: str, make_classifier, job: str,
                     kind: str = "probability") -> DataFrame:
    prep = prepare(spark, root)
    classifier = make_classifier(prep.n_train)
    train = prep.part("train")
    if classifier.hasParam("weightCol") and classifier.isSet("weightCol"):
        train = balanced_weights(train)
    fitted = fit_classifier(train, classifier)
    with_encoder(prep.encoder, fitted).write().overwrite().save(f"{run_dir(spark, job)}/model")
    test = prep.part("test")
    keep = [*KEY, LABEL]
    return models.margin(fitted, test, keep) if kind == "margin" else models.score(fitted, test, keep)


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (100 trees, depth 6, rate 0.3) fitted on train rows; test rows scored."""
    return _train_and_score(spark, root, lambda n: models.boosted_trees(), "train_boosted_trees")


def train_boosted_trees_light(spark: SparkSession, root: str) -> DataFrame:
    """Shallow boosted trees (depth 5, rate 0.1, 20 rows per leaf) fitted on train rows; test rows scored."""
    return _train_and_score(spark, root, lambda n: models.light_boosted_trees(), "train_boosted_trees_light")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """A 100-tree random forest fitted on train rows; test rows scored."""
    return _train_and_score(spark, root, lambda n: models.random_forest(), "train_random_forest")


def train_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression (unscaled, L2 of strength 1/n) fitted on train rows; test rows scored."""
    return _train_and_score(spark, root, models.logistic_regression, "train_logistic_regression")


def train_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """A linear SVM fitted on train rows; test rows get a margin and a prediction (margin > 0)."""
    return _train_and_score(spark, root, lambda n: models.linear_svm(), "train_linear_svm", kind="margin")


# ---------------------------------------------------------------- folds


@dataclass
class FoldData:
    """One cross-validation fold: filled, assembled vectors to fit on and to validate."""

    fold: int
    fit_rows: DataFrame
    held_out: DataFrame
    n_fit: int
    n_held: int


def fold_assignments(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, k: int = 3,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned train rows with their fold, checkpointed."""
    rows = cleaned_rows(spark, root, as_of)
    split = sampling.train_test_split(rows.select(*KEY), seed=seed)
    train = rows.join(split.where(F.col("split") == "train"), KEY, "left_semi")
    folds = sampling.stratified_folds(train.select(*KEY, LABEL), k, seed)
    return materialise(train.join(folds.drop(LABEL), KEY))


def fold_data(rows_with_folds: DataFrame, fold: int, as_of: str = DEFAULT_AS_OF,
              oversample=None) -> FoldData:
    """Encoders and filler fitted on the other folds only; both sides assembled and checkpointed.

    ``oversample``, when given, maps the filled fitting rows to a balanced set
    (the held-out fold is never resampled).
    """
    fit_raw = rows_with_folds.where(F.col("fold") != fold)
    held_raw = rows_with_folds.where(F.col("fold") == fold)
    encoder = fit_encoder(fit_raw, as_of)
    fit_feat = feature_table(encoder.transform(fit_raw))
    held_feat = feature_table(encoder.transform(held_raw))
    filler = MissingValueFiller(inputCols=list(FEATURE_COLUMNS)).fit(fit_feat)
    fit_filled = filler.transform(fit_feat)
    if oversample is not None:
        fit_filled = oversample(fit_filled)
    asm = assembler()
    fit_vec = materialise(asm.transform(fit_filled).select(*KEY, "features", LABEL))
    held_vec = materialise(asm.transform(filler.transform(held_feat)).select(*KEY, "features", LABEL))
    n_fit, n_held = fit_vec.count(), held_vec.count()
    return FoldData(fold, dealt_rows(fit_vec).cache(), dealt_rows(held_vec).cache(), n_fit, n_held)


def release(folds: list[FoldData]) -> None:
    """Drop the cached fold vectors once every fit that reads them is done."""
    for fd in folds:
        fd.fit_rows.unpersist()
        fd.held_out.unpersist()


def _ratios(c: dict[str, int]) -> tuple[float, float, float]:
    tp, fp, fn = c["tp"], c["fp"], c["fn"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0
    return precision, recall, f1


def cross_validate(spark: SparkSession, root: str, parallelism: int = 3, out_dir: str | None = None,
                   oversample=None, folds: list[FoldData] | None = None) -> DataFrame:
    """Default boosted trees fitted on each two of three folds, measured on the third.

    Each fold's held-out predictions are written under ``out_dir``. ``folds``,
    when given, are prepared fold vectors to reuse (the caller releases them).
    """
    out = out_dir or run_dir(spark, "cross_validate")
    owned = folds is None
    rows = fold_assignments(spark, root) if owned or oversample else None
    if owned:
        folds = [fold_data(rows, f, oversample=oversample) for f in range(3)]

    def run(fd: FoldData):
        model = models.boosted_trees().fit(fd.fit_rows)
        scored = models.score_vectors(model, fd.held_out).select(*KEY, LABEL, "fraud_probability",
                                                                   "fraud_prediction")
        path = f"{out}/predictions/fold={fd.fold}"
        scored.withColumn("fold", F.lit(fd.fold)).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        counts = written.agg(*metrics.confusion_aggs(F.col(LABEL), F.col("fraud_prediction"))).collect()[0].asDict()
        synthetic = fd.n_fit - rows.where(F.col("fold") != fd.fold).count() if oversample else 0
        return (fd.fold, fd.n_held, synthetic, *_ratios(counts))

    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        results = list(pool.map(run, folds))
    if owned:
        release(folds)
    schema = "fold INT, rows BIGINT, synthetic BIGINT, precision DOUBLE, recall DOUBLE, f1 DOUBLE"
    table = spark.createDataFrame(sorted(results), schema)
    table.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def cross_validate_job(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: held-out size and fraud-class precision, recall and F1 of the default model."""
    return cross_validate(spark, root).select("fold", "rows", "precision", "recall", "f1")


def summarise_folds(fold_metrics: DataFrame) -> DataFrame:
    """Mean and population standard deviation of precision, recall and F1 over the folds."""
    long = fold_metrics.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("precision", "recall", "f1")
    ])).alias("m")).select("m.*")
    return long.groupBy("metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validation metrics summarised by their mean and population deviation."""
    return summarise_folds(cross_validate(spark, root))


# ---------------------------------------------------------------- tuning search


def _setting_classifier(s: dict):
    colsample = float(s["colsample_bytree"])
    subset = "all" if colsample >= 1.0 else repr(colsample)
    return models.boosted_trees(
        max_iter=int(s["n_estimators"]), max_depth=int(s["max_depth"]), step_size=float(s["learning_rate"]),
        subsampling_rate=float(s["subsample"]), feature_subset=subset,
    )


def _fold_rows(folds: list[FoldData]) -> DataFrame:
    """Every fold's fitting and held-out rows in one table, for fits that grow together."""
    parts = [
        rows.select(F.lit(fd.fold).alias("fold"), F.lit(held).alias("held"), F.col(LABEL).cast("int").alias("label"),
                    F.xxhash64(*KEY).alias("draw"), vector_to_array("features").alias("features"))
        for fd in folds for held, rows in ((False, fd.fit_rows), (True, fd.held_out))
    ]
    return reduce(DataFrame.unionAll, parts)


def _finished_scores(spark: SparkSession, progress: str | None) -> dict[tuple[int, int], float]:
    if progress is None:
        return {}
    try:
        rows = spark.read.schema(SCORE_SCHEMA).parquet(progress).collect()
    except AnalysisException:  # nothing has been stored yet
        return {}
    return {(r["setting_id"], r["fold"]): r["f1"] for r in rows}


def _held_out_counts(folds: list[FoldData], settings: list[joint_boosting.Setting],
                     tree_counts: list[int]) -> Iterable[tuple[int, dict[int, np.ndarray]]]:
    """Counts of each setting's held-out rows: a task per fit if a fold fits into one, else all fits grow together."""
    rows, sizes = _fold_rows(folds), [fd.n_fit + fd.n_held for fd in folds]
    if max(sizes) > boosting.ROWS_PER_TASK:
        return joint_boosting.score_settings(rows, sum(sizes), settings, tree_counts)
    plans = [boosting.Plan(s.max_depth, s.learning_rate, s.subsample, "all" if s.colsample >= 1 else repr(s.colsample))
             for s in settings]
    return boosting.score_fits(rows, [fd.fold for fd in folds], plans, tree_counts).items()


def search_settings(spark: SparkSession, root: str, grid: DataFrame, folds: list[FoldData] | None = None,
                    progress: str | None = None) -> DataFrame:
    """Mean fraud-class F1 over three folds for every setting of ``grid``; the best is flagged.

    The grid holds one row per setting (setting_id, max_depth, learning_rate,
    n_estimators, subsample, colsample_bytree); it is small and bounded, so it
    is read to the driver. Small tables have a task for every fit, see
    :func:`fraudwatch.ml.boosting.score_fits`; over larger ones all settings and folds are
    fitted together, see :mod:`fraudwatch.ml.joint_boosting`. Scores are stored under ``progress``, if
    given, as soon as they are known, and a search that finds some there leaves them out.
    """
    owned = folds is None
    if owned:
        rows = fold_assignments(spark, root)
        folds = [fold_data(rows, f) for f in range(3)]
    settings = [r.asDict() for r in grid.orderBy("setting_id").collect()]
    scores = _finished_scores(spark, progress)
    open_settings = [s for s in settings if any((s["setting_id"], fd.fold) not in scores for fd in folds)]
    shared: dict[joint_boosting.Setting, dict[int, list[int]]] = {}
    for s in open_settings:
        same = joint_boosting.Setting(s["max_depth"], s["learning_rate"], s["subsample"], s["colsample_bytree"])
        shared.setdefault(same, {}).setdefault(s["n_estimators"], []).append(s["setting_id"])
    if shared:
        tree_counts = sorted({s["n_estimators"] for s in open_settings})
        for trees, counts in _held_out_counts(folds, list(shared), tree_counts):
            found = [(sid, fold, _ratios(dict(zip(("tp", "fp", "fn"), own[i].tolist())))[2])
                     for fold, own in counts.items() for i, ids in enumerate(shared.values()) for sid in ids.get(trees, [])]
            scores.update({(sid, fold): f1 for sid, fold, f1 in found})
            log.info("%d trees: %d scores", trees, len(found))
            if progress is not None:
                path = f"{progress}/part={uuid.uuid4().hex}"
                spark.createDataFrame(found, SCORE_SCHEMA).coalesce(1).write.parquet(path)
    by_fold = {fd.fold: fd for fd in folds}
    if owned:
        release(folds)
    f1_by_setting: dict[int, list[float]] = {}
    for s in settings:
        f1_by_setting[s["setting_id"]] = [scores[s["setting_id"], fold] for fold in sorted(by_fold)]
    means = {sid: sum(v) / len(v) for sid, v in f1_by_setting.items()}
    best = min(means, key=lambda sid: (-means[sid], sid)) if means else None
    out = [
        (int(s["setting_id"]), int(s["max_depth"]), float(s["learning_rate"]), int(s["n_estimators"]),
         float(s["subsample"]), float(s["colsample_bytree"]), means[s["setting_id"]], s["setting_id"] == best)
        for s in settings
    ]
    schema = ("setting_id INT, max_depth INT, learning_rate DOUBLE, n_estimators INT, subsample DOUBLE, "
              "colsample_bytree DOUBLE, mean_f1 DOUBLE, best BOOLEAN")
    return spark.createDataFrame(out, schema)


def importance_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    pairs = models.feature_importances(model)
    return spark.createDataFrame(pairs, "feature STRING, importance DOUBLE")


def top_ten(importances: DataFrame) -> DataFrame:
    """The ten most important features (ties by name), ranked 1 to 10."""
    ranked = importances.orderBy(F.desc("importance"), F.asc("feature")).limit(10)
    return sampling.rank_by(ranked, [F.desc("importance"), F.asc("feature")]).select("rank", "feature", "importance")


def holdout_metrics(model: PipelineModel, test: DataFrame) -> dict:
    scored = models.score(model, test, [*KEY, LABEL]).withColumn("_g", F.lit(1))
    counts = scored.agg(*metrics.confusion_aggs(F.col(LABEL), F.col("fraud_prediction"))).collect()[0].asDict()
    auc = metrics.exact_auc(scored, ["_g"], LABEL, "fraud_probability").collect()[0]["auc"]
    precision, recall, f1 = _ratios(counts)
    return {"precision": precision, "recall": recall, "f1": f1, "auc": auc}


def train_and_evaluate(spark: SparkSession, root: str, grid: DataFrame | None = None,
                       out_dir: str | None = None, progress: str | None = None) -> DataFrame:
    """The full training run, written under ``out_dir``.

    Splits the feature rows, cross-validates the default model (``folds`` and
    ``fold_summary``), searches the grid (``grid``), fits the default and the
    best setting on all train rows, reports both on the test rows (``report``,
    the result), and saves the tuned model with its encoder (``model``) and its
    feature importances (``importance``, ``top_features``). ``progress`` is where
    an interrupted search left its scores, see :func:`search_settings`.
    """
    out = out_dir or run_dir(spark, "train_and_evaluate")
    grid = grid if grid is not None else tuning_grid(spark, root)
    prep = prepare(spark, root)
    rows = fold_assignments(spark, root)
    shared = [fold_data(rows, f) for f in range(3)]
    train, test = prep.part("train"), prep.part("test")
    # The search's many short jobs leave cores idle, which the fits of the default model use.
    with ThreadPoolExecutor(2) as pool:
        crossed = pool.submit(cross_validate, spark, root, out_dir=f"{out}/cv", folds=shared)
        fitted = pool.submit(fit_classifier, train, models.boosted_trees())
        searched = search_settings(spark, root, grid, folds=shared, progress=progress)
        fold_metrics, default = crossed.result(), fitted.result()
    release(shared)
    summarise_folds(fold_metrics).write.mode("overwrite").parquet(f"{out}/fold_summary")
    searched.write.mode("overwrite").parquet(f"{out}/grid")
    best = spark.read.parquet(f"{out}/grid").where("best").collect()
    rows = [("default", prep.n_train, prep.n_test, None, holdout_metrics(default, test))]
    tuned = default
    if best:
        tuned = fit_classifier(train, _setting_classifier(best[0].asDict()))
        rows.append(("tuned", prep.n_train, prep.n_test, int(best[0]["setting_id"]), holdout_metrics(tuned, test)))
    with_encoder(prep.encoder, tuned).write().overwrite().save(f"{out}/model")
    importances = importance_table(spark, tuned)
    importances.write.mode("overwrite").parquet(f"{out}/importance")
    top_ten(spark.read.parquet(f"{out}/importance")).write.mode("overwrite").parquet(f"{out}/top_features")
    report = spark.createDataFrame(
        [(m, tr, te, sid, r["precision"], r["recall"], r["f1"], r["auc"]) for m, tr, te, sid, r in rows],
        "model STRING, train_rows BIGINT, test_rows BIGINT, setting_id INT, precision DOUBLE, recall DOUBLE, "
        "f1 DOUBLE, auc DOUBLE",
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# ---------------------------------------------------------------- oversampling


def _as_array(filled: DataFrame) -> DataFrame:
    return filled.select(*KEY, LABEL, F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))


def _as_columns(arrays: DataFrame) -> DataFrame:
    return arrays.select(*KEY, LABEL, *[F.col("features")[i].alias(c) for i, c in enumerate(FEATURE_COLUMNS)])


def oversampled_train_rows(spark: SparkSession, root: str, approximate: bool = False,
                           rate_from_label: bool = False) -> DataFrame:
    """Train rows (filled with training means) plus synthetic fraud rows up to equal classes."""
    prep = prepare(spark, root)
    train = prep.part("train")
    filler = MissingValueFiller(inputCols=list(FEATURE_COLUMNS), rateFromLabel=rate_from_label).fit(train)
    return oversampling.smote(_as_array(filler.transform(train)), approximate=approximate)


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Train rows kept as they are, plus synthetic fraud rows from exact nearest fraud neighbours."""
    return oversampled_train_rows(spark, root).select("source", "row_id", "synthetic", LABEL, "features")


def smote_oversample_approx(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`smote_oversample`, drawing neighbours from near (not always nearest) fraud rows."""
    return oversampled_train_rows(spark, root, approximate=True).select(
        "source", "row_id", "synthetic", LABEL, "features")


def train_oversampled_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Default boosted trees fitted on SMOTE-balanced train rows; untouched test rows scored."""
    from pyspark.ml.functions import array_to_vector

    prep = prepare(spark, root)
    train = prep.part("train")
    filler = MissingValueFiller(inputCols=list(FEATURE_COLUMNS)).fit(train)
    balanced = materialise(oversampling.smote(_as_array(filler.transform(train))))
    vectors = dealt_rows(balanced).select(array_to_vector("features").alias("features"), LABEL)
    # Large leaves and few features a split keep trees from telling synthetic rows by their fractions.
    trees = models.boosted_trees(feature_subset="sqrt", min_instances=100)
    model = trees.fit(vectors)
    fitted = PipelineModel(stages=[filler, assembler(), model])
    with_encoder(prep.encoder, fitted).write().overwrite().save(
        f"{run_dir(spark, 'train_oversampled_boosted_trees')}/model")
    return models.score(fitted, prep.part("test"), [*KEY, LABEL])


def _balance_columns(filled: DataFrame) -> DataFrame:
    return _as_columns(oversampling.smote(_as_array(filled)).drop("synthetic"))


def cross_validate_oversampled(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validation with each fitting set SMOTE-balanced; held-out folds untouched."""
    return cross_validate(spark, root, oversample=_balance_columns).select(
        "fold", "rows", "synthetic", "precision", "recall", "f1")
