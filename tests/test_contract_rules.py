"""Rules that hold whatever else a row or file contains. All input rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from fraudwatch.functions.dates import parse_transaction_time
from fraudwatch.operators import cleaning, encoding


def test_a_malformed_time_fails_even_on_an_implausible_row(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00:00", 5.0), ("yesterday", -1.0)], "trans_date_trans_time string, amt double")
    cleaning.check_times(rows.limit(1))
    with pytest.raises(Exception, match="malformed transaction time"):
        cleaning.check_times(rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_an_impossible_date_fails_in_either_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="malformed transaction time"):
        session.sql("select '2024-02-30 10:00:00' as t").select(parse_transaction_time("t")).collect()


def test_category_indicators_do_not_depend_on_other_rows(spark):
    rows = spark.sql("select 'food_dining' as category").select(*[c.alias(k) for k, c in encoding.one_hot_fixed().items()])
    found = rows.first().asDict()
    assert found["category_food_dining"] == 1 and sum(found.values()) == 1


def test_coverage_counts_repeated_values(spark):
    keys = ["merchant", "city", "state", "job", "category", "gender"]
    known = spark.range(1).select(*[F.lit("x").alias(k) for k in keys], F.lit(1).cast("long").alias("zip"))
    asked = known.union(known).union(known.withColumn("city", F.lit("y"))).withColumn("upload_name", F.lit("u"))
    rows = {r["column_name"]: tuple(r)[2:] for r in encoding.encoding_coverage(asked, known).collect()}
    assert rows["city"] == (3, 0, 1, 1) and rows["merchant"] == (3, 0, 0, 0)
