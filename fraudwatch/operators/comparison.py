"""Whether two models rank the same labelled rows differently by more than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudwatch.operators.sampling import exclusive_prefix
from fraudwatch.session import shared_dir

PAIR = ["model_a", "model_b"]


def score_pairs(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """(model_name, row_id, is_fraud, fraud_probability) once for each model and labelled row it scored.

    NaN scores are left out. A row that one model gave two different scores fails the job.
    """
    real = scores.where(~F.isnan("fraud_probability")).groupBy("model_name", "row_id").agg(
        F.min("fraud_probability").alias("least"), F.max("fraud_probability").alias("most"))
    message = F.concat(F.lit("different scores by model "), "model_name", F.lit(" for row "), F.col("row_id").cast("string"))
    score = F.when(F.col("least") != F.col("most"), F.raise_error(message)).otherwise(F.col("least")).cast("double")
    scored = real.select("model_name", "row_id", score.alias("fraud_probability"))
    return scored.join(labels.select("row_id", "is_fraud"), "row_id")


def _each_two(models: str, name: str) -> list[Column]:
    """For select: every entry of a sorted array with the later ones, still as an array."""
    later = F.transform(models, lambda m, i: F.struct(m.alias("a"), F.slice(models, i + 2, F.size(models)).alias("later")))
    return [F.explode(later).alias(name)]


def compare_areas(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """AUC of every two models of ``names`` over the rows both scored, and their difference in standard errors.

    The variance is that of DeLong, DeLong and Clarke-Pearson: a fraud's place is the
    share of the non-frauds below it, a non-fraud's the share of the frauds above it,
    equal scores counting half. Rows with equal scores are counted together before any
    ranking, and the running counts are found range by range, so that no score that
    most rows share, nor any model, is ranked in one task.
    """
    by_row = pairs.groupBy("row_id", "is_fraud").agg(
        F.sort_array(F.collect_list(F.struct("model_name", "fraud_probability"))).alias("models"))
    twos = by_row.select("is_fraud", *_each_two("models", "two")).select(
        "is_fraud", F.col("two.a").alias("a"), F.explode("two.later").alias("b"))
    fraud = F.col("is_fraud") == 1
    joint = twos.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b"),
        F.col("a.fraud_probability").alias("score_a"), F.col("b.fraud_probability").alias("score_b"),
    ).agg(F.count_if(fraud).alias("pos"), F.count_if(~fraud).alias("neg"))
    shared_dir(joint.sparkSession)
    joint = joint.checkpoint()

    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"]))
    values = joint.select(*PAIR, "pos", "neg", sides.alias("v")).groupBy(*PAIR, "v.side", "v.score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    order = [F.col(c) for c in (*PAIR, "side", "score")]
    running = exclusive_prefix(values, order, {"pos_below": F.col("pos"), "neg_below": F.col("neg")})
    totals = running.groupBy(*PAIR, "side").agg(
        F.sum("pos").alias("frauds"), F.sum("neg").alias("non_frauds"),
        F.min("pos_below").alias("pos_start"), F.min("neg_below").alias("neg_start"))
    # Two rows for every two models. Places are doubled, which keeps them whole numbers.
    running = running.join(F.broadcast(totals), [*PAIR, "side"])
    places = running.select(
        *PAIR, "side", "score", (2 * (F.col("neg_below") - F.col("neg_start")) + F.col("neg")).alias("fraud"),
        (2 * (F.col("frauds") - F.col("pos_below") + F.col("pos_start")) - F.col("pos")).alias("other"))
    placed = joint
    for s in "ab":
        own = places.where(F.col("side") == s).select(
            *PAIR, F.col("score").alias(f"score_{s}"), F.col("fraud").alias(f"fraud_{s}"), F.col("other").alias(f"other_{s}"))
        placed = placed.join(own, [*PAIR, f"score_{s}"])

    def spread(kind: str, count: str) -> list[Column]:
        gap, n = (F.col(f"{kind}_a") - F.col(f"{kind}_b")).cast("double"), F.col(count)
        there = F.when(n > 0, gap)
        return [F.sum(n * gap).alias(f"{kind}_sum"), F.sum(n * gap * gap).alias(f"{kind}_squares"),
                (F.min(there) == F.max(there)).alias(f"{kind}_flat")]

    sums = placed.groupBy(*PAIR).agg(
        F.sum("pos").alias("frauds"), F.sum("neg").alias("non_frauds"),
        *[F.sum(F.col("pos") * F.col(f"fraud_{s}").cast("double")).alias(f"area_{s}") for s in "ab"],
        *spread("fraud", "pos"), *spread("other", "neg"))

    def variance(kind: str, count: str, against: str) -> Column:
        """Of the mean gap between a row's two places."""
        n, total = F.col(count), F.col(f"{kind}_sum")
        squares = F.greatest(F.col(f"{kind}_squares") - total * total / n, F.lit(0.0))
        doubled = 2 * F.col(against).cast("double")
        return F.when(F.col(f"{kind}_flat"), 0.0).otherwise(squares / (n - 1) / n / doubled / doubled)

    m, n = F.col("frauds"), F.col("non_frauds")
    both = (m > 0) & (n > 0)
    area = {s: F.when(both, F.col(f"area_{s}") / (2.0 * m * n)) for s in "ab"}
    error = F.sqrt(variance("fraud", "frauds", "non_frauds") + variance("other", "non_frauds", "frauds"))
    measured = sums.select(
        *PAIR, "frauds", "non_frauds", area["a"].alias("auc_a"), area["b"].alias("auc_b"),
        F.when((m > 1) & (n > 1), error).alias("standard_error"))
    measured = measured.withColumn("difference", F.col("auc_a") - F.col("auc_b"))
    known = names.select("model_name").distinct().agg(F.sort_array(F.collect_set("model_name")).alias("models"))
    every = known.select(*_each_two("models", "two")).select(
        F.col("two.a").alias("model_a"), F.explode("two.later").alias("model_b"))
    return every.join(measured, PAIR, "left").select(
        *PAIR, F.coalesce("frauds", F.lit(0)).alias("frauds"), F.coalesce("non_frauds", F.lit(0)).alias("non_frauds"),
        "auc_a", "auc_b", "difference", "standard_error",
        F.when(F.col("standard_error") > 0, F.col("difference") / F.col("standard_error")).alias("z"))
