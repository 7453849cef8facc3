"""Reports that people work through: fraud cases, missed fraud and rows worth mending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudwatch.functions import rules
from fraudwatch.functions.dates import parse_birth_date, parse_transaction_time
from fraudwatch.operators import cleaning, metrics
from fraudwatch.plans.preparation import _SQL_KEEP, DEDUPLICATED_ROWS_SQL, _sql_dob, read_labelled, tagged_rows
from fraudwatch.schema import DATA_COLUMNS, DEFAULT_AS_OF, LABEL
from fraudwatch.sources.tables import model_scores

DEFAULT_MODEL = "gbt_tuned"
_PAYMENT = [c for c in DATA_COLUMNS if c != LABEL]


def _money(amount: str = "amt") -> Column:
    """The amount where it is a positive number, else 0."""
    return F.when((F.col(amount) > 0) & ~F.isnan(amount), F.col(amount)).otherwise(F.lit(0.0))


def fraud_cases_by_card(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """One case per card that a saved model suspects: its suspected payments and the money at stake.

    Copies of a payment count once. The true labels play no part.
    """
    scores = model_scores(spark, root).where(F.col("model_name") == model_name)
    probability = F.when(~F.isnan("fraud_probability"), F.col("fraud_probability"))
    suspected = scores.groupBy("row_id").agg(
        F.max("fraud_prediction").alias("predicted"), F.max(probability).alias("probability")).where("predicted = 1")
    rows = read_labelled(spark, root, "txn_holdout").join(suspected, "row_id")
    payments = rows.groupBy(*_PAYMENT).agg(F.max("probability").alias("probability"))
    time = parse_transaction_time("trans_date_trans_time")
    return payments.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(_money()).alias("amount"), F.min(time).alias("first_time"),
        F.max(time).alias("last_time"), F.max("probability").alias("highest_probability"))


_SQL_MONEY = "CASE WHEN amt > 0 AND NOT isnan(amt) THEN amt ELSE 0 END"
FRAUD_CASES_BY_CARD_SQL = f"""
WITH suspected AS (
  SELECT row_id, max(fraud_probability) FILTER (WHERE NOT isnan(fraud_probability)) AS p
  FROM model_scores WHERE model_name = '{DEFAULT_MODEL}' GROUP BY row_id HAVING max(fraud_prediction) = 1),
payments AS (
  SELECT {', '.join(f'"{c}"' for c in _PAYMENT)}, max(p) AS p FROM txn_holdout JOIN suspected USING (row_id)
  GROUP BY {', '.join(f'"{c}"' for c in _PAYMENT)})
SELECT cc_num, count(*) AS payments, sum({_SQL_MONEY}) AS amount,
       min(strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')) AS first_time,
       max(strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')) AS last_time, max(p) AS highest_probability
FROM payments GROUP BY cc_num
"""


def missed_fraud_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Caught and missed fraud of each saved model per merchant category, in payments and money."""
    truth = read_labelled(spark, root, "txn_holdout").select("row_id", "category", "amt", LABEL)
    pairs = metrics.unique_scores(model_scores(spark, root)).join(truth, "row_id")
    fraud, flagged = F.col(LABEL) == 1, F.col("fraud_prediction") == 1
    counts = pairs.groupBy("model_name", "category").agg(
        F.count("fraud_prediction").alias("pairs"),
        F.count_if(fraud & flagged).alias("caught"), F.count_if(fraud & ~flagged).alias("missed"),
        F.count_if(~fraud & flagged).alias("false_alarms"),
        F.sum(F.when(fraud & flagged, _money()).otherwise(0.0)).alias("caught_amount"),
        F.sum(F.when(fraud & ~flagged, _money()).otherwise(0.0)).alias("missed_amount"))
    recall = F.coalesce(F.try_divide(F.col("caught"), F.col("caught") + F.col("missed")), F.lit(0.0))
    return counts.withColumn("recall", recall)


MISSED_FRAUD_BY_CATEGORY_SQL = f"""
WITH pairs AS (
  SELECT model_name, category, is_fraud = 1 AS fraud, y = 1 AS flagged, {_SQL_MONEY} AS money
  FROM (SELECT model_name, row_id, min(fraud_prediction) AS y FROM model_scores GROUP BY ALL) JOIN txn_holdout USING (row_id))
SELECT model_name, category, count(*) AS pairs, count(*) FILTER (fraud AND flagged) AS caught,
       count(*) FILTER (fraud AND NOT flagged) AS missed, count(*) FILTER (NOT fraud AND flagged) AS false_alarms,
       coalesce(sum(money) FILTER (fraud AND flagged), 0) AS caught_amount,
       coalesce(sum(money) FILTER (fraud AND NOT flagged), 0) AS missed_amount,
       coalesce(count(*) FILTER (fraud AND flagged) / nullif(count(*) FILTER (fraud), 0), 0) AS recall
FROM pairs GROUP BY ALL
"""


def recover_birth_dates(spark: SparkSession, root: str, date_format: str = "MM/dd/yyyy",
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows that cleaning drops only because their birth date is written as ``date_format``."""
    rows = cleaning.drop_duplicates(tagged_rows(spark, root)).withColumn("dob_text", F.col("dob"))
    other = F.try_to_date("dob_text", date_format)
    # Writing the date back rules out lenient readings such as 1/5/1970 or 30 February.
    found = rows.withColumn("dob", F.when(F.date_format(other, date_format) == F.col("dob_text"), other))
    unread = parse_birth_date("dob_text").isNull()
    return found.where(unread & rules.keep_predicate(F.col("dob"), as_of)).select(
        "source", "row_id", "trans_num", "dob_text", "dob")


RECOVER_BIRTH_DATES_SQL = f"""
SELECT source, row_id, trans_num, dob_text, dob FROM (
  SELECT * REPLACE (CASE WHEN strftime(d, '%m/%d/%Y') = dob THEN d::DATE END AS dob), dob AS dob_text, {_sql_dob()} AS iso
  FROM (SELECT *, try_strptime(dob, '%m/%d/%Y') AS d FROM ({DEDUPLICATED_ROWS_SQL})))
WHERE iso IS NULL AND {_SQL_KEEP}
"""
