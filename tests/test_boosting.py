"""Boosted trees on made-up rows: small inputs in one task, larger ones over the cluster."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fraudwatch.ml import boosting


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(3)
    values = np.column_stack([draw.integers(0, 40, 3000), draw.integers(0, 2, 3000), draw.normal(0, 1, 3000)]).astype(float)
    label = (values[:, 0] + 9 * values[:, 1] + 4 * values[:, 2] > 35).astype(int)
    data = [(int(y), v.tolist()) for y, v in zip(label, values)]
    return spark.createDataFrame(data, "is_fraud int, f array<double>").select("is_fraud", array_to_vector("f").alias("features"))


@pytest.mark.parametrize("subset", ["all", "sqrt", "0.7"])
def test_trees_over_the_cluster_equal_those_of_one_task(rows, monkeypatch, subset):
    trees = boosting.BoostedTrees(maxIter=6, maxDepth=4, subsamplingRate=0.8, featureSubsetStrategy=subset)
    alone = trees.fit(rows.coalesce(1))
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "SUMS_TO_DRIVER", 1)
    spread = trees.fit(rows.coalesce(1))
    for part in ("feature", "threshold", "gain", "leaf"):
        assert (getattr(alone, part) == getattr(spread, part)).all()


def test_model_learns_and_reloads(rows, scratch):
    model = boosting.BoostedTrees(maxIter=30, maxDepth=4).fit(rows)
    scored = model.transform(rows)
    assert scored.where(F.col("prediction") == F.col("is_fraud")).count() > 2900
    model.write().save(f"{scratch}/trees")
    again = boosting.BoostedTreesModel.load(f"{scratch}/trees").transform(rows)
    assert again.exceptAll(scored).count() == 0
    assert abs(model.featureImportances.toArray().sum() - 1) < 1e-9


def test_leaves_keep_the_least_number_of_rows(rows):
    model = boosting.BoostedTrees(maxIter=1, maxDepth=4, minInstancesPerNode=400).fit(rows)
    sizes = model.transform(rows).groupBy("probability").count()
    assert sizes.agg(F.min("count")).first()[0] >= 400 and sizes.count() > 1


def test_rows_serve_several_fits():
    draw = np.random.default_rng(5)
    values = draw.normal(0, 1, (500, 2))
    layout = boosting.Layout.of([np.linspace(-1, 1, 9)] * 2)
    block = boosting.Block(layout.codes(values), (values.sum(1) > 0).astype(np.uint8), np.zeros(500, bool),
                           np.arange(500, dtype=np.uint32), np.zeros(500, np.float32))
    first, again = ([tree.weight.tolist() for tree, _ in boosting.grow_trees(block, layout, boosting.Plan(3, 0.3), 3)]
                    for _ in range(2))
    assert first == again
