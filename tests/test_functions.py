"""Scalar rules on small hand-built rows."""

import datetime as dt

import pytest

from fraudwatch.functions import dates, rules


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_birth_date_parsing(spark):
    texts = ["2001-02-03", "2024-02-29", "2023-02-29", "", "unknown", "0000-00-00", "1970-13-45",
             "03/03/1955", " 2001-02-03", "2001-02-03 ", "1899-12-31", "2090-01-01", None]
    got = [r[0] for r in one_col(spark, texts).select(dates.parse_birth_date("v")).collect()]
    assert got == [dt.date(2001, 2, 3), dt.date(2024, 2, 29), None, None, None, None, None,
                   None, None, None, dt.date(1899, 12, 31), dt.date(2090, 1, 1), None]


def test_transaction_time_is_strict(spark):
    ok = one_col(spark, ["2024-01-06 23:10:00", None]).select(dates.parse_transaction_time("v")).collect()
    assert ok[0][0] == dt.datetime(2024, 1, 6, 23, 10) and ok[1][0] is None
    with pytest.raises(Exception):
        one_col(spark, ["not-a-time"]).select(dates.parse_transaction_time("v")).collect()
    with pytest.raises(Exception):
        one_col(spark, ["2024-02-30 10:00:00"]).select(dates.parse_transaction_time("v")).collect()


def test_holder_age_floors_towards_minus_infinity(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 28),), (dt.date(2024, 1, 27),), (dt.date(2025, 1, 27),),
                                (dt.date(2024, 1, 26),), (None,)], "d date")
    got = [r[0] for r in df.select(dates.holder_age("d", "2025-01-26")).collect()]
    assert got == [0, 1, -1, 1, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, d, 23, 10),) for d in (1, 5, 6, 7)], "t timestamp_ntz")
    parts = dates.calendar_parts("t")
    rows = df.select(*[v.alias(k) for k, v in parts.items()]).collect()
    assert [r["weekday"] for r in rows] == [0, 4, 5, 6]
    assert [r["weekend"] for r in rows] == [0, 0, 1, 1]
    assert rows[2]["hour"] == 23 and rows[2]["day"] == 6 and rows[2]["month"] == 1 and rows[2]["year"] == 2024


def test_nan_and_null_never_flag_but_always_fail_cleaning(spark):
    nan = float("nan")
    rows = [
        # amt, lat, long, merch_lat, merch_long, dob
        (10.0, 1.0, 1.0, 1.0, 1.0, "1990-01-01"),   # fine
        (0.0, 1.0, 1.0, 1.0, 1.0, "1990-01-01"),    # zero amount: flagged, dropped
        (nan, 1.0, 1.0, 1.0, 1.0, "1990-01-01"),    # NaN amount: not flagged, dropped
        (None, 1.0, 1.0, 1.0, 1.0, "1990-01-01"),   # null amount: not flagged, dropped
        (10.0, 91.0, 1.0, 1.0, 1.0, "1990-01-01"),  # holder latitude out
        (10.0, 90.0, -180.0, 1.0, 1.0, "1990-01-01"),  # bounds are inclusive
        (10.0, nan, 1.0, 1.0, 1.0, "1990-01-01"),   # NaN latitude: not flagged, dropped
        (10.0, 1.0, 1.0, 1.0, 181.0, "1990-01-01"),  # merchant longitude out
        (10.0, 1.0, 1.0, 1.0, 1.0, "1905-02-25"),   # on the cutoff: flagged, dropped
        (10.0, 1.0, 1.0, 1.0, 1.0, "1905-02-26"),   # after the cutoff: kept
        (10.0, 1.0, 1.0, 1.0, 1.0, "2025-01-27"),   # future birth date: kept, not flagged
        (10.0, 1.0, 1.0, 1.0, 1.0, "not-a-date"),   # unparseable: not flagged, dropped
    ]
    df = spark.createDataFrame(rows, "amt double, lat double, long double, merch_lat double, merch_long double, dob string")
    out = df.select(
        rules.aberrant_flag("dob").alias("flag"),
        (rules.positive_amount() & rules.plausible_birth(dates.parse_birth_date("dob"))
         & rules.holder_coords_ok() & rules.merchant_coords_ok()).alias("keep"),
        rules.first_failed_rule(dates.parse_birth_date("dob")).alias("reason"),
    ).collect()
    assert [r["flag"] for r in out] == [False, True, False, False, True, False, False, True, True, False, False, False]
    assert [r["keep"] for r in out] == [True, False, False, False, False, True, False, False, False, True, True, False]
    assert [r["reason"] for r in out] == [None, "amount", "amount", "amount", "holder_coords", None,
                                          "holder_coords", "merchant_coords", "birth_date", None, None, "birth_date"]
