"""Cleaning operators: union, duplicate detection, plausibility flags and filters.

All operators are DataFrame-to-DataFrame functions. Copies are found with one
``groupBy`` over the 22 data columns: Spark groups null with null and NaN with
NaN, compares text byte for byte, and aggregates partially before the shuffle,
so a large group of identical rows collapses on the map side instead of landing
whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudwatch.functions.dates import parse_birth_date, parse_transaction_time
from fraudwatch.functions import rules
from fraudwatch.operators.encoding import BROADCAST_MAX_ROWS
from fraudwatch.schema import DATA_COLUMNS, DEFAULT_AS_OF, LOCAL_NAMES
from fraudwatch.session import shared_dir


def union_sources(tagged: DataFrame) -> DataFrame:
    """Both labelled files appended by name, repeats kept, without their row ids."""
    return tagged.select("source", *DATA_COLUMNS)


def rename_to_local_names(df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Rename columns by a fixed map; names the map lacks are kept, order unchanged."""
    mapping = LOCAL_NAMES if names is None else names
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


SOURCES = ("history", "holdout")


def copy_groups(tagged: DataFrame, sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """One row per group of rows equal in all 22 data columns.

    Keeps the data columns, ``copies`` (the group size) and the least
    (source, row_id) of the group as the surviving copy. The least key is
    computed as one numeric minimum per source (sources in ascending order), so
    the aggregation stays a hash aggregation with partial results on the map side.
    """
    ordered = sorted(sources)
    mins = [F.min(F.when(F.col("source") == F.lit(src), F.col("row_id"))).alias(f"_min{i}")
            for i, src in enumerate(ordered)]
    groups = tagged.groupBy(*DATA_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), *mins)
    first_source = F.coalesce(*[F.when(F.col(f"_min{i}").isNotNull(), F.lit(src)) for i, src in enumerate(ordered)])
    first_row = F.coalesce(*[F.col(f"_min{i}") for i in range(len(ordered))])
    return groups.select(*DATA_COLUMNS, "copies", F.struct(first_source.alias("source"),
                                                           first_row.alias("row_id")).alias("_first"))


def count_duplicates(tagged: DataFrame) -> DataFrame:
    """rows, duplicates (rows beyond the first of each group), groups with copies, largest group."""
    sizes = tagged.groupBy(*DATA_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return duplicate_counts(sizes)


def duplicate_counts(groups: DataFrame) -> DataFrame:
    """The copy counts of :func:`count_duplicates` from a table with one ``copies`` per group."""
    sizes = groups.select(F.col("copies").alias("n"))
    return sizes.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("n") - 1).cast("bigint").alias("duplicates"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("groups"),
        F.max("n").cast("bigint").alias("largest"),
    ).select(
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("duplicates", F.lit(0)).alias("duplicates"),
        F.coalesce("groups", F.lit(0)).alias("groups"),
        F.coalesce("largest", F.lit(0)).alias("largest"),
    )


def drop_duplicates(tagged: DataFrame) -> DataFrame:
    """One row per group of copies: its least (source, row_id), the 22 columns and ``copies``."""
    groups = copy_groups(tagged)
    return groups.select(
        F.col("_first.source").alias("source"),
        F.col("_first.row_id").alias("row_id"),
        *DATA_COLUMNS,
        "copies",
    )


def flag_anomalies(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add ``flag_aberrant``: a present value breaks a plausibility rule. Every row is kept."""
    return df.withColumn("flag_aberrant", rules.aberrant_flag("dob", as_of))


def parse_rows(df: DataFrame) -> DataFrame:
    """Replace the dob and transaction-time texts by a DATE and a TIMESTAMP_NTZ."""
    return df.withColumns(
        {
            "trans_date_trans_time": parse_transaction_time("trans_date_trans_time"),
            "dob": parse_birth_date("dob"),
        }
    )


def check_times(rows: DataFrame) -> None:
    """Fail if any transaction time is malformed, whatever else its row holds.

    Spark drops implausible rows before it parses their times. This scan reads the
    time column alone, so the main job keeps its filters in the scan.
    """
    rows.agg(F.max(parse_transaction_time("trans_date_trans_time"))).collect()


def keep_plausible(parsed: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose amount, birth date and coordinates are present and plausible."""
    return parsed.where(rules.keep_predicate(F.col("dob"), as_of))


def clean(deduplicated: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Parse times and birth dates, then drop implausible rows.

    The input holds distinct rows (see :func:`drop_duplicates`); the output keeps
    source, row_id and the 22 columns with dob and trans_date_trans_time parsed.
    """
    return keep_plausible(parse_rows(deduplicated.select("source", "row_id", *DATA_COLUMNS)), as_of)


def invalid_transactions(deduplicated: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows cleaning drops, each with the first rule it breaks (a quarantine table)."""
    reason = rules.first_failed_rule(parse_birth_date("dob"), as_of)
    return (
        deduplicated.select("source", "row_id", "trans_num", "amt", "dob", "lat", "long", "merch_lat", "merch_long")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("source", "row_id", "trans_num", "reason")
    )


def _differs(c: str) -> Column:
    """Within a group: values are not all equal, a null counting as a value."""
    some_null = F.count_if(F.col(c).isNull()) > 0
    some_value = F.count(c) > 0
    return (some_null & some_value) | F.coalesce(F.min(c) != F.max(c), F.lit(False))


def duplicate_key_conflicts(tagged: DataFrame) -> DataFrame:
    """Transaction numbers carried by several differing rows, with the columns that differ.

    Only each row's number and two hashes of its values are shuffled to find the numbers
    whose rows differ. Those are few as a rule and are broadcast up to a limit, so that
    only their rows go through the grouping by version and the comparison by column.
    """
    # Hashes skip nulls, so it counts too which values are missing.
    values = [*DATA_COLUMNS, *[F.col(c).isNull() for c in DATA_COLUMNS]]
    marks = tagged.select("trans_num", F.xxhash64(*values).alias("_a"), F.hash(*values).alias("_b"))
    spread = marks.groupBy("trans_num").agg(*[f(c).alias(f"{n}{c}") for c in ("_a", "_b") for n, f in (("least", F.min), ("most", F.max))])
    differing = spread.where("least_a <> most_a OR least_b <> most_b").select("trans_num")
    shared_dir(tagged.sparkSession)
    differing = differing.checkpoint(eager=True)
    if differing.count() <= BROADCAST_MAX_ROWS:
        differing = F.broadcast(differing)
    versions = tagged.join(differing, "trans_num", "left_semi").groupBy(*DATA_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    names = sorted(DATA_COLUMNS)
    flags = [F.when(_differs(c), F.lit(c)) for c in names]
    per_key = versions.groupBy("trans_num").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("differing"),
    )
    return per_key.where(F.col("versions") > 1).select("trans_num", "rows", "versions", "differing")


def train_test_overlap(history: DataFrame, holdout: DataFrame) -> DataFrame:
    """Holdout rows identical (all 22 columns, null-safe) to at least one history row.

    History rows are first reduced to one row per distinct version, so the join
    side stays unique per key and a hot group of copies cannot blow up the join.
    """
    hist = history.groupBy(*DATA_COLUMNS).agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.min("row_id").alias("min_history_row_id"),
    )
    h = hist.alias("h")
    t = holdout.select("row_id", *DATA_COLUMNS).alias("t")
    cond = [F.col(f"t.{c}").eqNullSafe(F.col(f"h.{c}")) for c in DATA_COLUMNS]
    return t.join(h, cond, "inner").select(
        F.col("t.row_id").alias("holdout_row_id"),
        F.col("t.trans_num").alias("trans_num"),
        F.col("h.history_rows").cast("bigint").alias("history_rows"),
        F.col("h.min_history_row_id").alias("min_history_row_id"),
    )
