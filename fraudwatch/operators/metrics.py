"""Evaluation of saved predictions against labels.

Saved score rows are first reduced to one row per (model, row id): exact repeats
collapse, and a row id carrying two different predictions (or probabilities)
makes the job fail through ``raise_error`` inside the column every metric is
computed from, so the check cannot be skipped by the optimizer.

Counts are conditional aggregates in a single pass. The exact ROC AUC sums, over
distinct scores, positives times the negatives ranked below; the running sum is
distributed with :func:`fraudwatch.operators.sampling.exclusive_prefix`, so a
model with billions of distinct scores is not ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudwatch.operators.sampling import exclusive_prefix, rank_by


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def unique_scores(scores: DataFrame, check_probability: bool = False) -> DataFrame:
    """One row per (model_name, row_id) with its prediction and probability.

    Fails the job when a pair carries two different predictions (and, if asked,
    two different probabilities).
    """
    per_pair = scores.select("model_name", "row_id", "fraud_prediction", "fraud_probability").groupBy(
        "model_name", "row_id"
    ).agg(
        F.min("fraud_prediction").alias("_pmin"),
        F.max("fraud_prediction").alias("_pmax"),
        F.min("fraud_probability").alias("_qmin"),
        F.max("fraud_probability").alias("_qmax"),
    )
    conflict = F.col("_pmin") != F.col("_pmax")
    if check_probability:
        conflict = conflict | (F.col("_qmin") != F.col("_qmax"))
    msg = F.concat(F.lit("conflicting saved scores for model "), F.col("model_name"), F.lit(" row "),
                   F.col("row_id").cast("string"))
    pred = F.when(conflict, F.raise_error(msg)).otherwise(F.col("_pmin")).cast("int")
    prob = F.when(conflict, F.raise_error(msg)).otherwise(F.col("_qmin")).cast("double")
    return per_pair.select("model_name", "row_id", pred.alias("fraud_prediction"), prob.alias("fraud_probability"))


def pair_with_labels(labels: DataFrame, scores: DataFrame, check_probability: bool = False) -> DataFrame:
    """Score rows joined to labelled rows on row_id; unpaired rows on either side are left out."""
    truth = labels.select("row_id", "is_fraud")
    return unique_scores(scores, check_probability).join(truth, "row_id", "inner")


def confusion_aggs(label: Column, predicted: Column) -> list[Column]:
    """pairs, tp, fp, fn, tn as aggregate expressions.

    ``pairs`` counts the prediction column itself, which evaluates it on every
    row, so a failing check inside it always fires.
    """
    pos, hit = label == 1, predicted == 1
    return [
        F.count(predicted).cast("bigint").alias("pairs"),
        F.count_if(pos & hit).cast("bigint").alias("tp"),
        F.count_if(~pos & hit).cast("bigint").alias("fp"),
        F.count_if(pos & ~hit).cast("bigint").alias("fn"),
        F.count_if(~pos & ~hit).cast("bigint").alias("tn"),
    ]


def ratio_columns() -> dict[str, Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": _safe_div(tp, tp + fp),
        "recall": _safe_div(tp, tp + fn),
        "f1": _safe_div(2 * tp, 2 * tp + fp + fn),
    }


def precision_recall_f1(pairs: DataFrame, group: list[str] = ["model_name"],
                        label: str = "is_fraud", predicted: str = "fraud_prediction") -> DataFrame:
    """Fraud-class precision, recall, F1 and accuracy per group, each 0 on a zero denominator."""
    counts = pairs.groupBy(*group).agg(*confusion_aggs(F.col(label), F.col(predicted)))
    return counts.withColumns(ratio_columns()).withColumn(
        "accuracy", _safe_div(F.col("tp") + F.col("tn"), F.col("pairs"))
    )


def exact_auc(pairs: DataFrame, group: list[str] = ["model_name"], label: str = "is_fraud",
              score: str = "fraud_probability") -> DataFrame:
    """Exact area under the ROC curve per group; ties count one half; null without both classes.

    Returns the group columns, positives, negatives and auc.
    """
    by_score = pairs.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("_neg"),
    )
    order = [*[F.col(g) for g in group], F.col(score)]
    ranked = exclusive_prefix(by_score, order, {"_neg_before_all": F.col("_neg")})
    starts = ranked.groupBy(*group).agg(F.min("_neg_before_all").alias("_neg_start"))
    # One row per group (model): small enough to broadcast.
    ranked = ranked.join(F.broadcast(starts), group)
    below = F.col("_neg_before_all") - F.col("_neg_start")
    contrib = F.col("_pos").cast("double") * (below.cast("double") + F.col("_neg").cast("double") / 2)
    sums = ranked.groupBy(*group).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(contrib).alias("_area"),
    )
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_area") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))
    )
    return sums.select(*group, "positives", "negatives", auc.alias("auc"))


def approx_auc(pairs: DataFrame, group: list[str] = ["model_name"], label: str = "is_fraud",
               score: str = "fraud_probability", bins: int = 100_000, rel_error: float = 0.005) -> DataFrame:
    """ROC AUC within ``rel_error`` of the exact value, from a histogram of scores in [0, 1].

    One aggregation builds per-model histograms; the area follows from running
    sums over at most ``bins`` rows per model, counting pairs that share a bin as
    ties. That tie share bounds the error. For any model whose bound is above
    ``rel_error`` times the smallest possible exact value, the bins holding both
    classes are resolved exactly over their distinct scores; other bins are
    never sorted.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    binned = pairs.select(*group, F.col(label).alias("_y"), F.col(score).alias("_s"), b.alias("_bin"))
    hist = binned.groupBy(*group, "_bin").agg(
        F.count_if(F.col("_y") == 1).cast("bigint").alias("_pos"),
        F.count_if(F.col("_y") != 1).cast("bigint").alias("_neg"),
        (F.min("_s") < F.max("_s")).alias("_spread"),
    )
    earlier = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(earlier), F.lit(0)).cast("double")
    hist = hist.withColumn("_below", below).withColumn(
        "_tie", F.col("_pos").cast("double") * F.col("_neg").cast("double") / 2)
    sums = hist.groupBy(*group).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * F.col("_below")).alias("_ordered"),
        F.sum("_tie").alias("_ties"),
        # A bin holding a single distinct score is a true tie: only spread bins can be off.
        F.sum(F.when(F.col("_spread"), F.col("_tie")).otherwise(F.lit(0.0))).alias("_uncertain"),
    )
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    sums = sums.withColumn("_slack", F.try_divide(F.col("_uncertain"), pn)).withColumn(
        "_auc", F.try_divide(F.col("_ordered") + F.col("_ties"), pn))
    # Certified when the worst case tie error is within tolerance of the lowest possible exact value.
    certified = F.col("_slack") <= F.lit(rel_error) * (F.col("_auc") - F.col("_slack"))
    sums = sums.withColumn("_ok", F.coalesce(certified, F.lit(True)))
    refine = [tuple(r) for r in sums.where(~F.col("_ok")).select(*group).collect()]
    if refine:
        # Exact pair counts inside the bins that hold both classes, for the uncertified models only.
        mixed = hist.where((F.col("_pos") > 0) & (F.col("_neg") > 0) & F.col("_spread")).select(*group, "_bin")
        todo = binned.join(sums.where(~F.col("_ok")).select(*group), group, "left_semi") \
            .join(mixed, [*group, "_bin"], "left_semi")
        exact_in_bins = exact_auc(
            todo.withColumn("_g", F.struct(*[F.col(g) for g in group], F.col("_bin"))),
            ["_g"], "_y", "_s",
        ).select("_g.*", (F.col("auc") * F.col("positives").cast("double")
                          * F.col("negatives").cast("double")).alias("_within"))
        fixed = hist.join(exact_in_bins, [*group, "_bin"], "left").withColumn(
            "_tie", F.coalesce(F.col("_within"), F.col("_tie"))
        ).groupBy(*group).agg(F.sum("_tie").alias("_ties_exact"))
        sums = sums.join(fixed, group, "left").withColumn(
            "_auc", F.when(F.col("_ok"), F.col("_auc")).otherwise(
                F.try_divide(F.col("_ordered") + F.col("_ties_exact"), pn)))
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("_auc"))
    return sums.select(*group, "positives", "negatives", auc.alias("auc"))


def threshold_sweep(pairs: DataFrame, steps: int = 20) -> DataFrame:
    """Per model and threshold k/steps (k = 1..steps-1): flagged, tp, fp, fn and ratios.

    All thresholds are counted in one pass with conditional aggregates; scores
    and thresholds are compared as decimals.
    """
    p = F.col("fraud_probability").cast("decimal(20,10)")
    pos = F.col("is_fraud") == 1
    aggs = []
    for k in range(1, steps):
        t = F.lit(k).cast("decimal(20,10)") / F.lit(steps)
        hit = p >= t
        aggs += [
            F.count_if(hit).alias(f"f{k}"),
            F.count_if(hit & pos).alias(f"tp{k}"),
            F.count_if(hit & ~pos).alias(f"fp{k}"),
            F.count_if(~hit & pos).alias(f"fn{k}"),
        ]
    wide = pairs.groupBy("model_name").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(k / steps).cast("double").alias("threshold"),
            F.col(f"f{k}").cast("bigint").alias("flagged"),
            F.col(f"tp{k}").cast("bigint").alias("tp"),
            F.col(f"fp{k}").cast("bigint").alias("fp"),
            F.col(f"fn{k}").cast("bigint").alias("fn"),
        )
        for k in range(1, steps)
    ])
    long = wide.select("model_name", F.explode(rows).alias("r")).select("model_name", "r.*")
    return long.withColumns(ratio_columns())


def calibration_by_bin(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Rows, mean probability and observed fraud rate per model and equal-width probability bin."""
    p = F.col("fraud_probability").cast("decimal(20,10)")
    b = (F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)) + 1).cast("int")
    return pairs.groupBy("model_name", b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
    )


def model_leaderboard(pairs: DataFrame) -> DataFrame:
    """Models ranked by AUC (null last), then F1, then name; with pairs and F1."""
    prf = precision_recall_f1(pairs).select("model_name", "pairs", "f1")
    auc = exact_auc(pairs).select("model_name", "auc")
    board = prf.join(auc, "model_name", "left")
    order = [F.col("auc").desc_nulls_last(), F.col("f1").desc(), F.col("model_name").asc()]
    return rank_by(board, order).select("model_name", "pairs", "f1", "auc", "rank")


def align_predictions(labels: DataFrame, scores: DataFrame, model_name: str) -> DataFrame:
    """Every row id of the labels or the model's scores, with its pairing status.

    status: 'paired', 'unscored' (no prediction), 'no_label' (no labelled row) or
    'conflict' (two different predictions; the prediction is then null).
    """
    per_id = (
        scores.where(F.col("model_name") == F.lit(model_name))
        .groupBy("row_id")
        .agg(F.min("fraud_prediction").alias("_pmin"), F.max("fraud_prediction").alias("_pmax"))
        .withColumn("_scored", F.lit(True))
    )
    truth = labels.select("row_id", "is_fraud").withColumn("_labelled", F.lit(True))
    joined = truth.join(per_id, "row_id", "full_outer")
    conflict = F.col("_scored") & (F.col("_pmin") != F.col("_pmax"))
    status = (
        F.when(F.coalesce(conflict, F.lit(False)), F.lit("conflict"))
        .when(F.col("_scored").isNull(), F.lit("unscored"))
        .when(F.col("_labelled").isNull(), F.lit("no_label"))
        .otherwise(F.lit("paired"))
    )
    pred = F.when(F.coalesce(conflict, F.lit(False)), F.lit(None)).otherwise(F.col("_pmin")).cast("int")
    return joined.select("row_id", F.col("is_fraud").cast("int"), pred.alias("fraud_prediction"),
                         status.alias("status"))


def verify_predictions(labels: DataFrame, scores: DataFrame, model_name: str) -> DataFrame:
    """One model's confusion counts and ratios; fails on any unmatched or conflicting row id."""
    aligned = align_predictions(labels, scores, model_name)
    msg = F.concat(F.lit("cannot verify row "), F.col("row_id").cast("string"), F.lit(": "), F.col("status"))
    checked = F.when(F.col("status") == "paired", F.col("fraud_prediction")).otherwise(
        F.raise_error(msg)
    ).cast("int")
    counts = aligned.agg(*confusion_aggs(F.col("is_fraud"), checked))
    return counts.withColumns(ratio_columns()).select(
        F.lit(model_name).alias("model_name"), "pairs", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )
