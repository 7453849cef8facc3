"""Column-level operators: dropping columns and turning boolean columns into 0/1 integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that identify the holder or the transaction and play no part in the model.
PERSONAL_COLUMNS = ["first", "last", "street", "cc_num", "trans_num", "unix_time"]

# Columns that identify the holder or a single payment, alone or together.
IDENTIFYING_COLUMNS = [*PERSONAL_COLUMNS, "zip", "lat", "long", "dob"]


def drop_columns(df: DataFrame, columns: list[str] = PERSONAL_COLUMNS) -> DataFrame:
    """The frame without the given columns; names it lacks are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Every boolean column cast to 1 (true) and 0 (false); null stays null."""
    flags = [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]
    return df.withColumns({c: F.col(f"`{c}`").cast("int") for c in flags}) if flags else df
