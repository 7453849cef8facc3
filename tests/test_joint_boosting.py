"""Fits that grow together against trees grown one by one in plain Python, on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudwatch.ml import boosting
from fraudwatch.ml import joint_boosting as jb

SETTINGS = [jb.Setting(2, 0.3, 1.0, 1.0), jb.Setting(4, 0.5, 0.7, 0.67), jb.Setting(1, 0.1, 0.5, 1.0)]


@pytest.fixture(scope="module")
def rows(spark):
    # A third feature that never varies, and labels that follow the first two with some noise.
    draw = np.random.default_rng(5)
    values = np.column_stack([draw.integers(0, 9, 600), draw.integers(0, 6, 600), np.full(600, 3)]).astype(float)
    label = (values[:, 0] * values[:, 1] + draw.normal(0, 4, 600) > 16).astype(int)
    keys = draw.integers(-(2**62), 2**62, 600)
    data = [(fold, bool(i % 2 == fold), int(label[i]), int(keys[i]), values[i].tolist()) for fold in (0, 1) for i in range(600)]
    return spark.createDataFrame(data, "fold int, held boolean, label int, draw bigint, features array<double>")


def grow(values, gradient, curvature, features, depth):
    """A function from rows to leaf weights, by trying every threshold of every feature."""
    g, h = gradient.sum(), curvature.sum()
    best = (jb.LEAST_GAIN, None, None)
    for feature in features if depth else ():
        for cut in np.unique(values[:, feature]):
            left = values[:, feature] <= cut
            gl, hl = gradient[left].sum(), curvature[left].sum()
            if hl >= 1 and h - hl >= 1:
                gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                if gain > best[0]:
                    best = (gain, feature, cut)
    _, feature, cut = best
    if feature is None:
        return lambda rows: np.full(len(rows), -g / (h + 1))
    left = values[:, feature] <= cut
    below, above = (grow(values[s], gradient[s], curvature[s], features, depth - 1) for s in (left, ~left))
    return lambda rows: np.where(rows[:, feature] <= cut, below(rows), above(rows))


def plain_counts(rows, setting, trees):
    values = np.array([r["features"] for r in rows])
    label, held = np.array([r["label"] for r in rows]), np.array([r["held"] for r in rows])
    draw = np.array([r["draw"] for r in rows]).astype(np.uint64)
    margin = np.zeros(len(rows), np.float32)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin.astype(float)))
        gradient, curvature = (np.rint(x * jb.WHOLE) / jb.WHOLE for x in (chance - label, chance * (1 - chance)))
        at = ~held & (jb.row_shares(draw, tree) < setting.subsample)
        features = jb.chosen_features(setting.colsample, values.shape[1], tree)
        leaf = grow(values[at], gradient[at], curvature[at], features, setting.max_depth)
        margin += (setting.learning_rate * leaf(values)).astype(np.float32)
    said = margin[held] >= 0
    label = label[held] == 1
    return [int((said & label).sum()), int((said & ~label).sum()), int((~said & label).sum())]


def test_joint_fits_equal_fits_one_by_one(rows):
    found = dict(jb.score_settings(rows, 1200, SETTINGS, [1, 6]))
    assert sorted(found) == [1, 6]
    for trees, counts in found.items():
        for fold in (0, 1):
            own = rows.where(F.col("fold") == fold).collect()
            assert counts[fold].tolist() == [plain_counts(own, s, trees) for s in SETTINGS]


def test_scores_depend_neither_on_partitions_nor_on_nodes_per_pass(rows, monkeypatch):
    whole = dict(jb.score_settings(rows, 1200, SETTINGS, [5]))[5]
    monkeypatch.setattr(jb, "NODES_PER_PASS", 3)
    monkeypatch.setattr(jb, "ROWS_PER_PARTITION", 60)
    monkeypatch.setattr(jb, "TREES_PER_CHECKPOINT", 2)
    parts = dict(jb.score_settings(rows, 1200, SETTINGS, [5]))[5]
    assert all((whole[fold] == parts[fold]).all() for fold in (0, 1))


def test_one_class_gives_no_split(rows):
    negative = rows.withColumn("label", F.lit(0))
    counts = dict(jb.score_settings(negative, 1200, SETTINGS, [3]))[3]
    assert all((own == 0).all() for own in counts.values())


def test_fits_in_tasks_of_their_own_score_as_joint_ones(rows):
    settings = [jb.Setting(2, 0.3, 1.0, 1.0), jb.Setting(4, 0.5, 1.0, 1.0)]
    plans = [boosting.Plan(s.max_depth, s.learning_rate) for s in settings]
    joint = dict(jb.score_settings(rows, 1200, settings, [1, 6]))
    alone = boosting.score_fits(rows, [0, 1], plans, [1, 6])
    assert sorted(alone) == [1, 6]
    assert all((alone[trees][fold] == joint[trees][fold]).all() for trees in (1, 6) for fold in (0, 1))
