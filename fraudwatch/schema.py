"""Column names, declared schemas and fixed vocabularies of card-transaction data.

Everything a job needs to know about the shape of its input lives here, so that
readers, cleaning rules, encoders and models agree on one feature order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 data columns of a labelled transaction file, in file order (the leading
# row id is not data).
DATA_COLUMNS: list[str] = [
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "lat",
    "long",
    "city_pop",
    "job",
    "dob",
    "trans_num",
    "unix_time",
    "merch_lat",
    "merch_long",
    "is_fraud",
]

# The 21 transaction fields a scoring request carries (no label).
REQUEST_COLUMNS: list[str] = [c for c in DATA_COLUMNS if c != "is_fraud"]

_TYPES = {
    "row_id": T.LongType(),
    "trans_date_trans_time": T.StringType(),
    "cc_num": T.LongType(),
    "merchant": T.StringType(),
    "category": T.StringType(),
    "amt": T.DoubleType(),
    "first": T.StringType(),
    "last": T.StringType(),
    "gender": T.StringType(),
    "street": T.StringType(),
    "city": T.StringType(),
    "state": T.StringType(),
    "zip": T.LongType(),
    "lat": T.DoubleType(),
    "long": T.DoubleType(),
    "city_pop": T.LongType(),
    "job": T.StringType(),
    "dob": T.StringType(),
    "trans_num": T.StringType(),
    "unix_time": T.LongType(),
    "merch_lat": T.DoubleType(),
    "merch_long": T.DoubleType(),
    "is_fraud": T.IntegerType(),
    "upload_name": T.StringType(),
    "received_at": T.TimestampNTZType(),
    "channel": T.StringType(),
}


def column_type(name: str) -> T.DataType:
    """Declared Spark type of a known transaction column."""
    return _TYPES[name]


def struct_of(columns: list[str]) -> T.StructType:
    """A nullable StructType of known columns, in the given order."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


# A labelled transaction file: leading row id, then the 22 data columns.
LABELLED_SCHEMA = struct_of(["row_id", *DATA_COLUMNS])

# One uploaded scoring file: the 21 request fields plus the extra channel field.
UPLOAD_FILE_COLUMNS: list[str] = [*REQUEST_COLUMNS, "channel"]
UPLOAD_FILE_SCHEMA = struct_of(UPLOAD_FILE_COLUMNS)

# The scoring-request table: file name and arrival time, then the file's fields.
SCORE_REQUEST_COLUMNS: list[str] = ["upload_name", "received_at", *UPLOAD_FILE_COLUMNS]

# Columns target-encoded by their mean fraud label. City is encoded by name alone.
RATE_KEYS: list[str] = ["merchant", "city", "state", "job", "zip"]

# The 14 merchant categories in code-point order; the first gets no indicator column.
CATEGORY_LEVELS: list[str] = [
    "entertainment",
    "food_dining",
    "gas_transport",
    "grocery_net",
    "grocery_pos",
    "health_fitness",
    "home",
    "kids_pets",
    "misc_net",
    "misc_pos",
    "personal_care",
    "shopping_net",
    "shopping_pos",
    "travel",
]
CATEGORY_COLUMNS: list[str] = [f"category_{lvl}" for lvl in CATEGORY_LEVELS[1:]]

CALENDAR_COLUMNS: list[str] = ["weekday", "weekend", "hour", "month", "year", "day"]

# The 32 model features, in the one order shared by training and scoring.
FEATURE_COLUMNS: list[str] = [
    "amt",
    "gender_code",
    "lat",
    "long",
    "city_pop",
    "merch_lat",
    "merch_long",
    "merchant_rate",
    *CATEGORY_COLUMNS,
    "city_rate",
    "state_rate",
    "job_rate",
    "age",
    *CALENDAR_COLUMNS,
    "zip_rate",
]

RATE_COLUMNS: list[str] = [f"{k}_rate" for k in RATE_KEYS]

LABEL = "is_fraud"

# Column names of the French-language export, keyed by the English input name.
LOCAL_NAMES: dict[str, str] = {
    "merchant": "Nom_marchand",
    "category": "Categorie_marchand",
    "first": "Prenom_titulaire",
    "last": "Nom_titulaire",
    "street": "Adresse_titulaire",
    "city": "Ville_titulaire",
    "state": "Etat_titulaire",
    "job": "Emploi_titulaire",
    "gender": "Sexe_titulaire",
    "trans_date_trans_time": "DateHeure_transaction",
    "unix_time": "Heure_UNIX_transaction",
    "merch_lat": "Latitude_marchand",
    "merch_long": "Longitude_marchand",
    "is_fraud": "Indicateur_fraude",
    "lat": "Latitude_titulaire",
    "long": "Longitude_titulaire",
    "cc_num": "Num_carte_credit",
    "trans_num": "Numero_transaction",
    "amt": "Montant_transaction",
    "city_pop": "Population_ville",
    "zip": "Code_postal",
    "dob": "Date_naissance_titulaire",
}

# Birth dates on or before as_of minus this many days (about 120 years) are implausible.
MAX_AGE_DAYS = 43_800
DEFAULT_AS_OF = "2025-01-26"
DEFAULT_SEED = 42
