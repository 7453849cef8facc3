"""Fraud classifiers as Spark ML pipelines: encoder, filler, vector assembly, classifier.

One fitted ``PipelineModel`` serves training evaluation, batch scoring and
stream scoring, and is saved and loaded as a whole.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.ml.boosting import BoostedTrees
from fraudwatch.ml.stages import MissingValueFiller, TransactionEncoder
from fraudwatch.schema import DEFAULT_AS_OF, DEFAULT_SEED, FEATURE_COLUMNS, LABEL


def boosted_trees(max_iter: int = 100, max_depth: int = 6, step_size: float = 0.3,
                  subsampling_rate: float = 1.0, feature_subset: str = "all",
                  min_instances: int = 1, max_bins: int = 256, seed: int = DEFAULT_SEED) -> BoostedTrees:
    """Boosted trees; the defaults are the standard fraud model (100 trees, depth 6, rate 0.3)."""
    return BoostedTrees(
        featuresCol="features", labelCol=LABEL, maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
        subsamplingRate=subsampling_rate, featureSubsetStrategy=feature_subset,
        minInstancesPerNode=min_instances, maxBins=max_bins, seed=seed,
    )


def light_boosted_trees(seed: int = DEFAULT_SEED) -> BoostedTrees:
    """The lighter variant: 100 shallow trees (depth 5), rate 0.1, at least 20 rows per leaf."""
    return boosted_trees(max_iter=100, max_depth=5, step_size=0.1, min_instances=20, max_bins=255, seed=seed)


def random_forest(seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    """100 deep trees, square root of the feature count tried per split.

    Each row's nodes are kept between levels, so tasks needn't be sent the whole forest.
    """
    return RandomForestClassifier(featuresCol="features", labelCol=LABEL, numTrees=100,
                                  featureSubsetStrategy="sqrt", maxDepth=30, maxBins=256, seed=seed,
                                  cacheNodeIds=True)


def logistic_regression(n_rows: int) -> LogisticRegression:
    """Logistic regression on the unscaled features with an L2 penalty of strength 1/n.

    No scaling stage precedes it; the optimiser works on internally
    standardised coordinates (MLlib's default), which converges in far fewer
    iterations on features of very different magnitudes, and reports
    coefficients for the unscaled inputs.
    """
    return LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=1.0 / max(n_rows, 1),
                              elasticNetParam=0.0, standardization=True, maxIter=100)


CLASS_WEIGHT = "class_weight"


def linear_svm() -> LinearSVC:
    """A linear support-vector machine with class-balanced weights; it yields a margin, not a probability.

    With fraud under one percent of the rows, an unweighted hinge loss is
    minimised by a nearly constant margin; weighting each class by n / (2 n_class)
    makes both classes count equally.
    """
    return LinearSVC(featuresCol="features", labelCol=LABEL, maxIter=100, regParam=0.0, weightCol=CLASS_WEIGHT)


def fraud_pipeline(classifier, as_of: str = DEFAULT_AS_OF) -> Pipeline:
    """Encoder, missing-value filler, assembler and classifier as one estimator."""
    return Pipeline(stages=[
        TransactionEncoder(asOf=as_of),
        MissingValueFiller(inputCols=list(FEATURE_COLUMNS)),
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="keep"),
        classifier,
    ])


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus fraud_probability and fraud_prediction (1 when probability >= 0.5)."""
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select(*keep, p.alias("fraud_probability")).withColumn(
        "fraud_prediction", (F.col("fraud_probability") >= 0.5).cast("int")
    )


def margin(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the class-1 margin and fraud_prediction (1 when margin > 0)."""
    out = model.transform(rows)
    m = vector_to_array("rawPrediction")[1]
    return out.select(*keep, m.alias("margin")).withColumn(
        "fraud_prediction", (F.col("margin") > 0).cast("int")
    )


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) for each of the 32 features, normalised to sum to 1."""
    vec = classifier_of(model).featureImportances.toArray()
    total = float(vec.sum())
    return [(name, (float(v) / total) if total > 0 else 0.0) for name, v in zip(FEATURE_COLUMNS, vec)]


def score_vectors(model, rows: DataFrame) -> DataFrame:
    """Rows of assembled vectors scored by a bare classifier model: adds probability and prediction."""
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.withColumn("fraud_probability", p).withColumn(
        "fraud_prediction", (F.col("fraud_probability") >= 0.5).cast("int")
    )
