"""Card history, late rows, drift, monthly evaluation and model comparison against brute force on small made-up rows."""

import datetime as dt
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fraudwatch.functions.dates import parse_transaction_time
from fraudwatch.ml import models
from fraudwatch.operators import comparison, drift, history
from fraudwatch.plans import monitoring
from fraudwatch.sources.tables import history as history_table
from fraudwatch.sources.tables import holdout


def test_card_history_equals_brute_force_with_one_busy_card(spark):
    draw, start = random.Random(4), dt.datetime(2024, 3, 9)
    rows = []
    for i in range(300):
        card = 1 if i % 3 == 0 else draw.randrange(2, 40)
        # Whole hours give ties and gaps of exactly a day.
        rows.append(("s", i, card, start + dt.timedelta(hours=draw.randrange(120)), float(draw.randrange(1, 90))))
    table = spark.createDataFrame(rows, "source string, row_id long, cc_num long, trans_date_trans_time timestamp_ntz, amt double")
    found = {r["row_id"]: r for r in history.card_history(table).collect()}
    assert len(found) == 300
    for _, i, card, time, amount in rows:
        past = [(t, a) for _, _, c, t, a in rows if c == card and t < time]
        day = [a for t, a in past if time - t <= dt.timedelta(days=1)]
        got = found[i]
        assert (got["payments_24h"], got["amount_24h"]) == (len(day), pytest.approx(sum(day)))
        if past:
            assert got["seconds_since_last"] == (time - max(t for t, _ in past)).total_seconds()
            assert got["amount_ratio"] == pytest.approx(amount / (sum(a for _, a in past) / len(past)))
        else:
            assert got["seconds_since_last"] is None and got["amount_ratio"] is None


@pytest.mark.parametrize("partitions,block", [("1", 10), ("7", 13), ("8", 1000)])
def test_late_rows_do_not_depend_on_partitions_or_blocks(spark, partitions, block):
    draw, start = random.Random(6), dt.datetime(2024, 1, 1)
    rows = [(s, 3 * i, f"{s}{i}", start + dt.timedelta(hours=i - draw.choice([0, 0, 0, 5, 30]))) for s in "ab" for i in range(90)]
    table = spark.createDataFrame(rows, "source string, row_id long, trans_num string, trans_time timestamp_ntz")
    expected = []
    for i, (source, row_id, _, time) in enumerate(rows):
        near = [t for s, _, _, t in rows[max(0, i - 10) : i] if s == source]
        if near and time < max(near):
            expected.append((source, row_id, max(near)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = history.late_rows(table, block=block).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r["source"], r["row_id"], r["neighbour_time"]) for r in found) == expected
    assert all(r["lag_days"] == (r["neighbour_time"] - r["trans_time"]).total_seconds() / 86_400 for r in found)


def test_drift_is_the_greatest_gap(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1.0, 5.0), (2.0, None), (2.0, nan), (4.0, 5.0)], "x double, y double")
    new = spark.createDataFrame([(2.0, nan), (3.0, None), (9.0, None)], "x double, y double")

    def counts(rows):
        return drift.value_counts(rows, {"x": F.col("x"), "y": F.col("y")})

    found = {r["column_name"]: tuple(r)[1:] for r in drift.greatest_gaps(counts(old), counts(new), ["x", "y", "z"]).collect()}
    assert found["x"] == (4, 3, pytest.approx(3 / 4 - 1 / 3))
    assert found["y"] == (2, 0, None) and found["z"] == (0, 0, None)
    again = drift.greatest_gaps(counts(old), counts(old.union(old)), ["x"]).first()
    assert again["distance"] == 0


def test_times_keep_the_hour_that_a_zone_skips(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string").select(
            parse_transaction_time("t").cast("string").alias("t"), parse_transaction_time("t").alias("time")).select(
            "t", history.epoch_seconds("time").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2024-03-10 02:30:00", 1_710_037_800)


def test_holdout_labels_change_no_monthly_prediction(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    history_table(spark, root).write.parquet(f"{scratch}/txn_history.parquet")
    flipped = (1 - F.col("is_fraud")).cast("int")
    holdout(spark, root).withColumn("is_fraud", flipped).write.parquet(f"{scratch}/txn_holdout.parquet")
    small = models.boosted_trees(max_iter=3, max_depth=3)
    report = monitoring.evaluate_by_month(spark, root, small, f"{scratch}/a").collect()
    monitoring.evaluate_by_month(spark, scratch, small, f"{scratch}/b")
    columns = ["row_id", "month", "fraud_probability"]
    one, two = (spark.read.parquet(f"{scratch}/{run}/scored").select(columns) for run in "ab")
    both = one.join(two.withColumnRenamed("fraud_probability", "other"), ["row_id", "month"])
    assert both.count() > 0 and both.where("fraud_probability <> other").count() == 0
    assert all(len(r["month"]) == 7 and r["tp"] + r["fn"] == r["frauds"] for r in report)


def test_models_are_compared_over_the_rows_both_scored(spark):
    """Ties, equal models, a NaN score, a repeated row and a model that shares no rows; all made up."""
    labels = spark.createDataFrame([(i, int(i < 3)) for i in range(8)], "row_id long, is_fraud int")
    a = [0.9, 0.5, 0.4, 0.5, 0.1, 0.2, 0.3, 0.1]
    b = [0.7, 0.1, 0.4, 0.5, 0.1, 0.6, 0.3, 0.1]
    rows = [(name, i, p) for name, own in (("a", a), ("b", b), ("same", a)) for i, p in enumerate(own)]
    rows += [("a", 3, 0.5), ("none", 99, 0.5), ("none", 1, float("nan"))]
    scores = spark.createDataFrame(rows, "model_name string, row_id long, fraud_probability double")
    found = {(r["model_a"], r["model_b"]): r for r in
             comparison.compare_areas(comparison.score_pairs(labels, scores), scores).collect()}
    assert len(found) == 6
    same = found["a", "same"]
    assert same["difference"] == same["standard_error"] == 0 and same["z"] is None
    assert found["a", "none"]["frauds"] == 0 and found["a", "none"]["auc_a"] is None

    def place(own, i):
        others = [own[j] for j in range(8) if (j < 3) != (i < 3)]
        sign = 1 if i < 3 else -1
        return sum(0.5 if o == own[i] else float(sign * o < sign * own[i]) for o in others) / len(others)

    gaps = [place(a, i) - place(b, i) for i in range(8)]
    error = math.sqrt(statistics.variance(gaps[:3]) / 3 + statistics.variance(gaps[3:]) / 5)
    row = found["a", "b"]
    assert math.isclose(row["difference"], statistics.mean(gaps[:3])) and math.isclose(row["standard_error"], error)
    assert math.isclose(row["z"], row["difference"] / error)
    assert comparison.compare_areas(comparison.score_pairs(labels, scores.limit(0)), scores.limit(0)).count() == 0
