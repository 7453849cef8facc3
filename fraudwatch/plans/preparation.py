"""Jobs that load, profile, deduplicate, validate and clean labelled transactions.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame. The SQL constants state the same results in plain SQL over the
tables (registered as views under their names); tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudwatch.functions.dates import calendar_parts, holder_age, parse_birth_date, parse_transaction_time
from fraudwatch.operators import cleaning, columns, profiling
from fraudwatch.schema import DATA_COLUMNS, DEFAULT_AS_OF, LABELLED_SCHEMA
from fraudwatch.session import run_dir
from fraudwatch.sources.tables import tag_source


def read_labelled(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One labelled table read with the declared schema (a type change fails the read)."""
    return spark.read.schema(LABELLED_SCHEMA).parquet(f"{root.rstrip('/')}/{name}.parquet")


def tagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both labelled tables, tagged 'history' / 'holdout', with row_id and the 22 columns."""
    return tag_source(read_labelled(spark, root, "txn_history"), "history").unionByName(
        tag_source(read_labelled(spark, root, "txn_holdout"), "holdout")
    )


def cleaned_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct, plausible labelled rows with parsed dob and transaction time."""
    rows = tagged_rows(spark, root)
    cleaning.check_times(rows)
    return cleaning.clean(cleaning.drop_duplicates(rows), as_of)


# ---------------------------------------------------------------- union / rename


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both labelled files appended by column name, repeats kept, row ids dropped."""
    return cleaning.union_sources(tagged_rows(spark, root))


UNION_SOURCES_SQL = f"""
SELECT 'history' AS source, {', '.join(DATA_COLUMNS)} FROM txn_history
UNION ALL
SELECT 'holdout' AS source, {', '.join(DATA_COLUMNS)} FROM txn_holdout
"""


def rename_to_local_names(spark: SparkSession, root: str) -> DataFrame:
    """The history table with its columns renamed to the French export names."""
    return cleaning.rename_to_local_names(read_labelled(spark, root, "txn_history"))


RENAME_TO_LOCAL_NAMES_SQL = """
SELECT row_id, trans_date_trans_time AS DateHeure_transaction, cc_num AS Num_carte_credit,
       merchant AS Nom_marchand, category AS Categorie_marchand, amt AS Montant_transaction,
       "first" AS Prenom_titulaire, "last" AS Nom_titulaire, gender AS Sexe_titulaire,
       street AS Adresse_titulaire, city AS Ville_titulaire, state AS Etat_titulaire,
       zip AS Code_postal, lat AS Latitude_titulaire, long AS Longitude_titulaire,
       city_pop AS Population_ville, job AS Emploi_titulaire, dob AS Date_naissance_titulaire,
       trans_num AS Numero_transaction, unix_time AS Heure_UNIX_transaction,
       merch_lat AS Latitude_marchand, merch_long AS Longitude_marchand, is_fraud AS Indicateur_fraude
FROM txn_history
"""

# ---------------------------------------------------------------- profile / duplicates


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Type and missing-value count (null, or NaN in a double column) of each data column."""
    return profiling.profile_columns(tagged_rows(spark, root), DATA_COLUMNS)


_DOUBLE_COLUMNS = {"amt", "lat", "long", "merch_lat", "merch_long"}
_TYPE_NAMES = {c: ("double" if c in _DOUBLE_COLUMNS else "bigint") for c in DATA_COLUMNS}
_TYPE_NAMES.update({c: "string" for c in [
    "trans_date_trans_time", "merchant", "category", "first", "last", "gender", "street", "city",
    "state", "job", "dob", "trans_num"]})
_TYPE_NAMES["is_fraud"] = "int"

PROFILE_COLUMNS_SQL = (
    "WITH u AS (SELECT * FROM txn_history UNION ALL SELECT * FROM txn_holdout)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{_TYPE_NAMES[c]}' AS data_type, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL"
        + (f" OR isnan(\"{c}\")" if c in _DOUBLE_COLUMNS else "")
        + ") AS missing, count(*) AS rows FROM u"
        for i, c in enumerate(DATA_COLUMNS)
    )
)

_QUOTED = ", ".join(f'"{c}"' for c in DATA_COLUMNS)

# Rows of both files, tagged by source, as the SQL statements below start from them.
TAGGED_ROWS_SQL = f"""
SELECT 'history' AS source, row_id, {_QUOTED} FROM txn_history
UNION ALL
SELECT 'holdout' AS source, row_id, {_QUOTED} FROM txn_holdout
"""


def count_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Total rows, rows repeating an earlier row, groups with copies and the largest group."""
    return cleaning.count_duplicates(tagged_rows(spark, root))


COUNT_DUPLICATES_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM ({TAGGED_ROWS_SQL}) GROUP BY {_QUOTED})
SELECT sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicates,
       count(*) FILTER (WHERE n > 1)::BIGINT AS groups, max(n)::BIGINT AS largest
FROM g
"""


def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One row per group of identical labelled rows: the least (source, row_id) and the group size."""
    return cleaning.drop_duplicates(tagged_rows(spark, root))


DEDUPLICATED_ROWS_SQL = f"""
SELECT first_copy.source AS source, first_copy.row_id AS row_id, {_QUOTED}, copies
FROM (
  SELECT {_QUOTED}, count(*)::BIGINT AS copies,
         min(struct_pack(source := source, row_id := row_id)) AS first_copy
  FROM ({TAGGED_ROWS_SQL}) GROUP BY {_QUOTED}
)
"""
DROP_DUPLICATES_SQL = DEDUPLICATED_ROWS_SQL


def flag_anomalies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every labelled row with ``flag_aberrant``: a present value breaks a plausibility rule."""
    rows = tagged_rows(spark, root)
    return cleaning.flag_anomalies(rows, as_of).select("source", "row_id", "flag_aberrant")


def _sql_dob(col: str = "dob") -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END")


_SQL_CUTOFF = f"(DATE '{DEFAULT_AS_OF}' - 43800)"


def _sql_out(c: str, bound: int) -> str:
    return f"coalesce(NOT isnan({c}) AND NOT ({c} BETWEEN -{bound} AND {bound}), false)"


def _sql_in(c: str, bound: int) -> str:
    return f"coalesce(NOT isnan({c}) AND {c} BETWEEN -{bound} AND {bound}, false)"


SQL_FLAG_EXPR = (
    f"(coalesce(NOT isnan(amt) AND amt <= 0, false) OR coalesce({_sql_dob()} <= {_SQL_CUTOFF}, false) "
    f"OR {_sql_out('lat', 90)} OR {_sql_out('long', 180)} "
    f"OR {_sql_out('merch_lat', 90)} OR {_sql_out('merch_long', 180)})"
)

FLAG_ANOMALIES_SQL = f"SELECT source, row_id, {SQL_FLAG_EXPR} AS flag_aberrant FROM ({TAGGED_ROWS_SQL})"


def export_without_identifiers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Labelled rows to share outside the fraud team, also written under the shared folder.

    Columns that identify a holder or a payment are dropped, the birth date gives
    way to the age, and the flag for implausible rows is 0 or 1.
    """
    rows = cleaning.flag_anomalies(tagged_rows(spark, root), as_of)
    rows = rows.withColumn("age", holder_age(parse_birth_date("dob"), as_of))
    shared = columns.booleans_to_int(columns.drop_columns(rows, columns.IDENTIFYING_COLUMNS))
    path = f"{run_dir(spark, 'export_without_identifiers')}/transactions"
    shared.select(EXPORTED_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


EXPORTED_COLUMNS = [
    "source", "row_id", *[c for c in DATA_COLUMNS if c not in columns.IDENTIFYING_COLUMNS], "age", "flag_aberrant",
]
EXPORT_WITHOUT_IDENTIFIERS_SQL = f"""
SELECT source, row_id, trans_date_trans_time, merchant, category, amt, gender, city, state, city_pop, job,
       merch_lat, merch_long, is_fraud,
       floor(datediff('day', {_sql_dob()}, DATE '{DEFAULT_AS_OF}') / 365)::INTEGER AS age,
       {SQL_FLAG_EXPR}::INTEGER AS flag_aberrant
FROM ({TAGGED_ROWS_SQL})
"""

_SQL_KEEP = (
    f"coalesce(NOT isnan(amt) AND amt > 0, false) AND coalesce(dob > {_SQL_CUTOFF}, false) "
    f"AND {_sql_in('lat', 90)} AND {_sql_in('long', 180)} "
    f"AND {_sql_in('merch_lat', 90)} AND {_sql_in('merch_long', 180)}"
)

_PARSED_COLUMNS = ", ".join(
    "strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS trans_date_trans_time" if c == "trans_date_trans_time"
    else f"{_sql_dob()} AS dob" if c == "dob" else f'"{c}"'
    for c in DATA_COLUMNS
)

# Rows as cleaning keeps them: deduplicated, times and birth dates parsed, plausible values only.
CLEANED_ROWS_SQL = f"""
SELECT * FROM (SELECT source, row_id, {_PARSED_COLUMNS} FROM ({DEDUPLICATED_ROWS_SQL}))
WHERE {_SQL_KEEP}
"""


def invalid_transactions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Deduplicated rows that cleaning drops, each with the first rule it breaks.

    Writes the quarantine table beside the cleaned table (``quarantine`` and
    ``cleaned`` under ``out_dir``) and returns the quarantine as written.
    """
    out = out_dir or run_dir(spark, "invalid_transactions")
    _write_cleaning_outputs(spark, root, out, as_of, profile=False)
    return spark.read.parquet(f"{out}/quarantine")


def _write_cleaning_outputs(spark: SparkSession, root: str, out: str, as_of: str, profile: bool) -> None:
    """Write the deduplicated rows once, then the tables derived from them.

    The 22-column deduplication is the one full shuffle; the copy counts, the
    cleaned rows and the quarantine all read its written result.
    """
    tagged = tagged_rows(spark, root)
    if profile:
        profiling.profile_columns(tagged, DATA_COLUMNS).write.mode("overwrite").parquet(f"{out}/profile")
    cleaning.drop_duplicates(tagged).write.mode("overwrite").parquet(f"{out}/deduplicated")
    deduplicated = spark.read.parquet(f"{out}/deduplicated")
    cleaning.duplicate_counts(deduplicated).write.mode("overwrite").parquet(f"{out}/duplicates")
    cleaning.clean(deduplicated, as_of).write.mode("overwrite").parquet(f"{out}/cleaned")
    cleaning.invalid_transactions(deduplicated, as_of).write.mode("overwrite").parquet(f"{out}/quarantine")


INVALID_TRANSACTIONS_SQL = f"""
SELECT source, row_id, trans_num, reason FROM (
  SELECT source, row_id, trans_num,
    CASE WHEN NOT coalesce(NOT isnan(amt) AND amt > 0, false) THEN 'amount'
         WHEN NOT coalesce({_sql_dob()} > {_SQL_CUTOFF}, false) THEN 'birth_date'
         WHEN NOT ({_sql_in('lat', 90)} AND {_sql_in('long', 180)}) THEN 'holder_coords'
         WHEN NOT ({_sql_in('merch_lat', 90)} AND {_sql_in('merch_long', 180)}) THEN 'merchant_coords'
    END AS reason
  FROM ({DEDUPLICATED_ROWS_SQL})
) WHERE reason IS NOT NULL
"""


def clean_transactions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Load both files with a declared schema, profile them, drop copies and implausible rows.

    Writes, under ``out_dir`` (a new folder in the shared checkpoint folder by
    default): ``profile`` (type and missing count per column), ``deduplicated``
    (one row per group of copies), ``duplicates`` (the copy counts), ``cleaned``
    (the kept rows) and ``quarantine`` (dropped rows with their reason). Returns
    the cleaned table as written, which also cuts the lineage for anything
    built on it.
    """
    out = out_dir or run_dir(spark, "clean_transactions")
    cleaning.check_times(tagged_rows(spark, root))
    _write_cleaning_outputs(spark, root, out, as_of, profile=True)
    return spark.read.parquet(f"{out}/cleaned")


CLEAN_TRANSACTIONS_SQL = CLEANED_ROWS_SQL


def duplicate_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transaction numbers on several differing labelled rows, naming the differing columns."""
    return cleaning.duplicate_key_conflicts(tagged_rows(spark, root))


def _sql_differs(c: str) -> str:
    return (f"(count(*) FILTER (WHERE \"{c}\" IS NULL) > 0 AND count(\"{c}\") > 0) "
            f"OR coalesce(min(\"{c}\") <> max(\"{c}\"), false)")


DUPLICATE_KEY_CONFLICTS_SQL = f"""
WITH v AS (SELECT {_QUOTED}, count(*) AS copies FROM ({TAGGED_ROWS_SQL}) GROUP BY {_QUOTED})
SELECT trans_num, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions,
  list_filter([{', '.join(f"CASE WHEN {_sql_differs(c)} THEN '{c}' END" for c in sorted(DATA_COLUMNS))}],
              lambda x: x IS NOT NULL) AS differing
FROM v GROUP BY trans_num HAVING count(*) > 1
"""


def train_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Holdout rows identical in all 22 columns to some history row, with how many and the least id."""
    return cleaning.train_test_overlap(read_labelled(spark, root, "txn_history"),
                                       read_labelled(spark, root, "txn_holdout"))


TRAIN_TEST_OVERLAP_SQL = f"""
WITH h AS (SELECT {_QUOTED}, count(*) AS n, min(row_id) AS m FROM txn_history GROUP BY {_QUOTED})
SELECT t.row_id AS holdout_row_id, t.trans_num, h.n::BIGINT AS history_rows, h.m AS min_history_row_id
FROM txn_holdout t JOIN h ON {' AND '.join(f't."{c}" IS NOT DISTINCT FROM h."{c}"' for c in DATA_COLUMNS)}
"""

# ---------------------------------------------------------------- scalar parsing


def parse_birth_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Each history row's raw birth-date text and the ISO calendar date it denotes, else null."""
    rows = read_labelled(spark, root, "txn_history")
    return rows.select("row_id", F.col("dob").alias("dob_text"), parse_birth_date("dob").alias("dob"))


PARSE_BIRTH_DATE_SQL = f"SELECT row_id, dob AS dob_text, {_sql_dob()} AS dob FROM txn_history"


def parse_transaction_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Each history row's transaction time as a zone-less timestamp; malformed text fails the job."""
    rows = read_labelled(spark, root, "txn_history")
    return rows.select("row_id", parse_transaction_time("trans_date_trans_time").alias("trans_time"))


PARSE_TRANSACTION_TIME_SQL = (
    "SELECT row_id, strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS trans_time FROM txn_history"
)


def holder_age_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each history row's parsed birth date and the holder's age in whole years at ``as_of``."""
    rows = read_labelled(spark, root, "txn_history").select("row_id", parse_birth_date("dob").alias("dob"))
    return rows.select("row_id", "dob", holder_age("dob", as_of).alias("age"))


def _sql_age(col: str) -> str:
    return f"floor(datediff('day', {col}, DATE '{DEFAULT_AS_OF}') / 365)::INTEGER"


HOLDER_AGE_SQL = f"SELECT row_id, d AS dob, {_sql_age('d')} AS age FROM (SELECT row_id, {_sql_dob()} AS d FROM txn_history)"


def calendar_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekday (Monday 0), weekend flag, hour, month, year and day of each history transaction."""
    rows = read_labelled(spark, root, "txn_history").select(
        "row_id", parse_transaction_time("trans_date_trans_time").alias("ts")
    )
    return rows.select("row_id", *[v.alias(k) for k, v in calendar_parts("ts").items()])


def _sql_calendar(ts: str) -> str:
    return (f"(isodow({ts}) - 1)::INTEGER AS weekday, "
            f"CASE WHEN isodow({ts}) >= 6 THEN 1 ELSE 0 END AS weekend, "
            f"hour({ts})::INTEGER AS hour, month({ts})::INTEGER AS month, "
            f"year({ts})::INTEGER AS year, day({ts})::INTEGER AS day")


CALENDAR_FEATURES_SQL = (
    f"SELECT row_id, {_sql_calendar('ts')} FROM "
    "(SELECT row_id, strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS ts FROM txn_history)"
)
