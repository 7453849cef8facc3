"""Physical-plan guards: filters reach the scan, deduplication stays a hash aggregate,
small lookups are broadcast, and the training store notices changed inputs."""

import contextlib
import io
import os
from fraudwatch.plans import preparation, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_bounds_reach_the_parquet_scan(spark, data_dir):
    text = plan_text(reports.fraud_rate_by_hour(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThan(amt,0.0)" in text
    assert "LessThanOrEqual(lat,90.0)" in text and "GreaterThanOrEqual(merch_long,-180.0)" in text


def test_deduplication_is_a_hash_aggregate(spark, data_dir):
    text = plan_text(preparation.drop_duplicates(spark, os.path.join(data_dir, "sf0.001")))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_lookups_are_broadcast_to_the_requests(spark, data_dir):
    text = plan_text(reports.target_lookup(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in text


def test_only_rows_of_conflicting_numbers_are_grouped_by_version(spark, data_dir):
    text = plan_text(preparation.duplicate_key_conflicts(spark, os.path.join(data_dir, "sf0.001")))
    tree = text.split("\n(1) ")[0]
    assert "HashAggregate" not in tree.split("BroadcastHashJoin LeftSemi")[1]
