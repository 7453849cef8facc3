"""Readers for the Parquet tables a fraud job starts from.

Tables are read by name from a folder (``<root>/<name>.parquet``). Callers select
only the columns they need, so Catalyst prunes the Parquet scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudwatch.schema import DATA_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def history(spark: SparkSession, root: str) -> DataFrame:
    """Labelled transactions used for training (row_id plus the 22 data columns)."""
    return read_table(spark, root, "txn_history")


def holdout(spark: SparkSession, root: str) -> DataFrame:
    """Labelled transactions of the later period (same columns as the history)."""
    return read_table(spark, root, "txn_holdout")


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled transactions sent for scoring, with their upload file name."""
    return read_table(spark, root, "score_requests")


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Saved holdout predictions of several models."""
    return read_table(spark, root, "model_scores")


def tuning_grid(spark: SparkSession, root: str) -> DataFrame:
    """Hyper-parameter settings for the boosted-tree search."""
    return read_table(spark, root, "tuning_grid")


def tag_source(df: DataFrame, source: str) -> DataFrame:
    """Prefix a labelled table with its ``source`` tag, keeping row_id and the data columns."""
    return df.select(F.lit(source).alias("source"), "row_id", *DATA_COLUMNS)
