"""Cleaning, encoding, sampling and metric operators on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from fraudwatch.operators import cleaning, encoding, metrics, sampling
from fraudwatch.schema import DATA_COLUMNS


def labelled_rows(spark, rows):
    """Rows of (source, row_id, amt, merchant, is_fraud); other data columns are fixed."""
    base = {c: None for c in DATA_COLUMNS}
    base.update({"trans_date_trans_time": "2024-01-01 10:00:00", "cc_num": 1, "trans_num": "t", "unix_time": 0})
    data = []
    for source, row_id, amt, merchant, y in rows:
        r = dict(base, amt=amt, merchant=merchant, is_fraud=y)
        data.append((source, row_id, *[r[c] for c in DATA_COLUMNS]))
    schema = "source string, row_id bigint, " + ", ".join(
        f"{c} {t}" for c, t in zip(DATA_COLUMNS, [
            "string", "bigint", "string", "string", "double", "string", "string", "string", "string", "string",
            "string", "bigint", "double", "double", "bigint", "string", "string", "string", "bigint", "double",
            "double", "int"]))
    return spark.createDataFrame(data, schema)


def test_copies_with_nulls_collapse_to_the_least_key(spark):
    nan = float("nan")
    df = labelled_rows(spark, [("holdout", 3, None, "m", 0), ("history", 9, None, "m", 0),
                               ("history", 4, None, "m", 0), ("history", 1, nan, "m", 0),
                               ("history", 2, nan, "m", 0), ("history", 5, 1.0, "m", 0)])
    counts = cleaning.count_duplicates(df).collect()[0]
    assert (counts["rows"], counts["duplicates"], counts["groups"], counts["largest"]) == (6, 3, 2, 3)
    kept = {(r["source"], r["row_id"]): r["copies"] for r in cleaning.drop_duplicates(df).collect()}
    assert kept == {("history", 4): 3, ("history", 1): 2, ("history", 5): 1}


def test_target_means_ignore_null_keys(spark):
    df = labelled_rows(spark, [("history", 1, 1.0, "a", 1), ("history", 2, 1.0, "a", 0),
                               ("history", 3, 1.0, "b", 0), ("history", 4, 1.0, None, 1)])
    rates = encoding.rate_table(df, ["merchant"])
    assert {r["key_value"]: r["fraud_rate"] for r in rates.collect()} == {"a": 0.5, "b": 0.0}
    encoded = encoding.target_encode(df, ["merchant"]).orderBy("row_id").collect()
    assert [r["merchant_rate"] for r in encoded] == [0.5, 0.5, 0.0, None]
    probe = spark.createDataFrame([("a",), ("z",), (None,)], "merchant string")
    looked = encoding.attach_rates(probe, rates, ["merchant"]).collect()
    assert sorted([(r["merchant"], r["merchant_rate"]) for r in looked], key=str) == sorted(
        [("a", 0.5), ("z", None), (None, None)], key=str)


def test_gender_codes_come_from_the_fitted_vocabulary(spark):
    fitted = spark.createDataFrame([("M",), ("F",), ("M",), (None,)], "gender string")
    vocab = encoding.gender_vocabulary(fitted)
    probe = spark.createDataFrame([("M",), ("M",), ("X",), (None,)], "gender string")
    codes = [r["gender_code"] for r in encoding.attach_gender_code(probe, vocab).collect()]
    assert sorted(codes, key=lambda v: (v is None, v)) == [1, 1, None, None]


def test_one_hot_drops_the_first_level_and_zeroes_unknowns(spark):
    levels = ["b", "a", "c"]
    probe = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), (None,)], "category string")
    cols = encoding.one_hot_columns(sorted(levels))
    rows = probe.select("category", *[v.alias(k) for k, v in cols.items()]).collect()
    assert list(cols) == ["category_b", "category_c"]
    assert [(r["category_b"], r["category_c"]) for r in rows] == [(0, 0), (1, 0), (0, 1), (0, 0), (0, 0)]


def test_split_sizes_are_exact_and_partitioning_does_not_matter(spark):
    rows = spark.range(11).select(F.lit("history").alias("source"), F.col("id").alias("row_id"))
    a = sampling.train_test_split(rows)
    b = sampling.train_test_split(rows.repartition(7).orderBy(F.desc("row_id")))
    assert a.where("split = 'test'").count() == 3
    assert sorted(a.collect()) == sorted(b.collect())


def test_shuffle_is_a_seeded_permutation(spark):
    rows = spark.range(1000).select(F.lit("h").alias("source"), F.col("id").alias("row_id"))
    a = {(r[0], r[1]): r[2] for r in sampling.shuffle_rows(rows, 42).collect()}
    b = {(r[0], r[1]): r[2] for r in sampling.shuffle_rows(rows.repartition(5), 42).collect()}
    c = {(r[0], r[1]): r[2] for r in sampling.shuffle_rows(rows, 7).collect()}
    assert sorted(a.values()) == list(range(1, 1001))
    assert a == b and a != c


def test_stratified_folds_balance_each_class(spark):
    rows = spark.createDataFrame([("h", i, 1 if i < 3 else 0) for i in range(12)], "source string, row_id long, is_fraud int")
    folds = sampling.stratified_folds(rows)
    counts = {(r[0], r[1]): r[2] for r in folds.groupBy("is_fraud", "fold").count().collect()}
    assert counts == {(0, 0): 3, (0, 1): 3, (0, 2): 3, (1, 0): 1, (1, 1): 1, (1, 2): 1}


def test_precision_recall_f1_and_zero_denominators(spark):
    pairs = spark.createDataFrame([("m", 1, 1), ("m", 1, 0), ("m", 1, 0), ("m", 0, 1), ("m", 0, 0),
                                   ("n", 0, 0), ("n", 1, 0)], "model_name string, is_fraud int, fraud_prediction int")
    out = {r["model_name"]: r for r in metrics.precision_recall_f1(pairs).collect()}
    assert out["m"]["precision"] == 0.5 and abs(out["m"]["recall"] - 1 / 3) < 1e-12 and abs(out["m"]["f1"] - 0.4) < 1e-12
    assert (out["n"]["precision"], out["n"]["recall"], out["n"]["f1"]) == (0.0, 0.0, 0.0)


def test_exact_auc_counts_ties_half(spark):
    pairs = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9), ("k", 0, 0.3)],
                                  "model_name string, is_fraud int, fraud_probability double")
    out = {r["model_name"]: r for r in metrics.exact_auc(pairs).collect()}
    assert out["m"]["auc"] == 0.875 and out["k"]["auc"] is None
    approx = {r["model_name"]: r for r in metrics.approx_auc(pairs).collect()}
    assert approx["m"]["auc"] == 0.875


def test_exact_auc_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    data = [("m", rnd.random() < 0.2, round(rnd.random(), 2)) for _ in range(400)]
    pos = [p for _, y, p in data if y]
    neg = [p for _, y, p in data if not y]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame([(m, int(y), p) for m, y, p in data], "model_name string, is_fraud int, fraud_probability double")
    got = metrics.exact_auc(df.repartition(5)).collect()[0]["auc"]
    assert abs(got - brute) < 1e-12


def test_conflicting_saved_predictions_fail(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "row_id long, is_fraud int")
    scores = spark.createDataFrame([("m", 1, 0.9, 1), ("m", 1, 0.9, 1), ("m", 1, 0.2, 0), ("m", 2, 0.1, 0)],
                                   "model_name string, row_id long, fraud_probability double, fraud_prediction int")
    with pytest.raises(Exception):
        metrics.precision_recall_f1(metrics.pair_with_labels(labels, scores)).collect()
    aligned = {r["row_id"]: r["status"] for r in metrics.align_predictions(labels, scores, "m").collect()}
    assert aligned == {1: "conflict", 2: "paired"}
    with pytest.raises(Exception):
        metrics.verify_predictions(labels, scores, "m").collect()


def test_verify_fails_on_unmatched_rows(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "row_id long, is_fraud int")
    scores = spark.createDataFrame([("m", 1, 0.9, 1), ("m", 2, 0.1, 0)],
                                   "model_name string, row_id long, fraud_probability double, fraud_prediction int")
    with pytest.raises(Exception):
        metrics.verify_predictions(labels, scores, "m").collect()
    ok = metrics.verify_predictions(labels.where("row_id < 3"), scores, "m").collect()[0]
    assert (ok["tp"], ok["tn"], ok["f1"]) == (1, 1, 1.0)


def test_positions_are_consecutive_under_skew(spark):
    # A third of the rows share one sort value; the key breaks ties.
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("v"), F.col("id").alias("k"))
    ranked = sampling.global_positions(rows.repartition(11), [F.col("v"), F.col("k")])
    got = sorted((r["v"], r["k"], r["position"]) for r in ranked.collect())
    assert [p for _, _, p in got] == list(range(1, 3001))


def test_running_sums_match_a_sequential_pass(spark):
    import random

    rnd = random.Random(5)
    data = [(rnd.randrange(50), i, rnd.randrange(10)) for i in range(2000)]
    df = spark.createDataFrame(data, "g int, k long, w long")
    out = sampling.exclusive_prefix(df, [F.col("g"), F.col("k")], {"before": F.col("w")}).collect()
    got = {(r["g"], r["k"]): r["before"] for r in out}
    total = 0
    for g, k, w in sorted(data):
        assert got[(g, k)] == total
        total += w


def test_column_operators(spark):
    from fraudwatch.operators.columns import booleans_to_int, drop_columns

    df = spark.createDataFrame([(True, None, "x", 1)], "a boolean, b boolean, first string, n int")
    out = booleans_to_int(drop_columns(df, ["first", "missing"]))
    assert out.columns == ["a", "b", "n"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "int", "int"]
    assert tuple(out.first()) == (1, None, 1)


def test_approximate_auc_stays_within_its_bound(spark):
    import random

    rnd = random.Random(11)
    # Scores crowded into the lowest bin force the exact refinement.
    data = [("m", int(rnd.random() < 0.3), rnd.random() * 1e-6) for _ in range(600)]
    data += [("n", int(rnd.random() < 0.3), round(rnd.random(), 3)) for _ in range(600)]
    df = spark.createDataFrame(data, "model_name string, is_fraud int, fraud_probability double")
    exact = {r["model_name"]: r["auc"] for r in metrics.exact_auc(df).collect()}
    approx = {r["model_name"]: r for r in metrics.approx_auc(df).collect()}
    for m in ("m", "n"):
        assert abs(approx[m]["auc"] - exact[m]) <= 0.005 * exact[m]
    assert abs(approx["m"]["auc"] - exact["m"]) < 1e-12


def test_values_that_only_change_columns_are_a_conflict(spark):
    """Made-up rows: the same text under first and under last, and two copies that don't conflict."""
    rows = spark.createDataFrame([("t1", "x", None), ("t1", None, "x"), ("t2", "x", None), ("t2", "x", None)],
                                 "trans_num string, first string, last string")
    tagged = rows.withColumns({c: F.lit(None).cast("string") for c in DATA_COLUMNS if c not in rows.columns})
    assert [tuple(r) for r in cleaning.duplicate_key_conflicts(tagged).collect()] == [("t1", 2, 2, ["first", "last"])]
