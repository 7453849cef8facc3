"""Plausibility rules for amounts, birth dates and coordinates.

Two readings of the same rules exist. Cleaning keeps a row only when every value
is present and inside its bounds, so null and NaN fail. Flagging marks a row only
when a present value is outside its bounds, so null and NaN never raise a flag.
In Spark NaN sorts above every number, so ``NaN > 90`` is true; each rule
therefore tests NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudwatch.functions.dates import birth_cutoff, parse_birth_date
from fraudwatch.schema import DEFAULT_AS_OF, MAX_AGE_DAYS

LAT_BOUND = 90.0
LONG_BOUND = 180.0


def _num(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = _num(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c), F.lit(False))


def within(c: str | Column, bound: float) -> Column:
    """True when the value is a number in [-bound, bound]; null and NaN give false."""
    c = _num(c)
    return is_number(c) & F.coalesce(c.between(-bound, bound), F.lit(False))


def outside(c: str | Column, bound: float) -> Column:
    """True when the value is a number outside [-bound, bound]; null and NaN give false."""
    c = _num(c)
    return is_number(c) & F.coalesce(~c.between(-bound, bound), F.lit(False))


def positive_amount(amt: str | Column = "amt") -> Column:
    return is_number(amt) & F.coalesce(_num(amt) > 0, F.lit(False))


def bad_amount(amt: str | Column = "amt") -> Column:
    return is_number(amt) & F.coalesce(_num(amt) <= 0, F.lit(False))


def plausible_birth(dob_date: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """Parsed birth date strictly after the cutoff; null fails. Future dates pass."""
    return F.coalesce(dob_date > birth_cutoff(as_of, MAX_AGE_DAYS), F.lit(False))


def bad_birth(dob_date: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """Parsed birth date on or before the cutoff; null never breaks the rule."""
    return F.coalesce(dob_date <= birth_cutoff(as_of, MAX_AGE_DAYS), F.lit(False))


def holder_coords_ok() -> Column:
    return within("lat", LAT_BOUND) & within("long", LONG_BOUND)


def merchant_coords_ok() -> Column:
    return within("merch_lat", LAT_BOUND) & within("merch_long", LONG_BOUND)


def bad_holder_coords() -> Column:
    return outside("lat", LAT_BOUND) | outside("long", LONG_BOUND)


def bad_merchant_coords() -> Column:
    return outside("merch_lat", LAT_BOUND) | outside("merch_long", LONG_BOUND)


def rule_breaks(dob_text: str | Column = "dob", as_of: str = DEFAULT_AS_OF) -> dict[str, Column]:
    """Per-rule flags over raw rows: only present values out of bounds count."""
    dob_date = parse_birth_date(dob_text)
    return {
        "bad_amount": bad_amount(),
        "bad_birth": bad_birth(dob_date, as_of),
        "bad_holder_coords": bad_holder_coords(),
        "bad_merchant_coords": bad_merchant_coords(),
    }


def aberrant_flag(dob_text: str | Column = "dob", as_of: str = DEFAULT_AS_OF) -> Column:
    """True when any present value breaks a plausibility rule."""
    breaks = list(rule_breaks(dob_text, as_of).values())
    flag = breaks[0]
    for b in breaks[1:]:
        flag = flag | b
    return flag


def keep_predicate(dob_date: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """The cleaning rules as one filter condition.

    Written as plain comparisons so the bounds reach the Parquet scan as pushed
    filters; inside a filter a null comparison already drops the row, so no
    explicit null handling is needed. NaN is excluded explicitly.
    """
    cond = (F.col("amt") > 0) & ~F.isnan("amt") & (dob_date > birth_cutoff(as_of, MAX_AGE_DAYS))
    for c, bound in (("lat", LAT_BOUND), ("long", LONG_BOUND), ("merch_lat", LAT_BOUND), ("merch_long", LONG_BOUND)):
        cond = cond & (F.col(c) >= -bound) & (F.col(c) <= bound) & ~F.isnan(c)
    return cond


def first_failed_rule(dob_date: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """Name of the first cleaning rule a row fails, or null when it passes all of them."""
    return (
        F.when(~positive_amount(), F.lit("amount"))
        .when(~plausible_birth(dob_date, as_of), F.lit("birth_date"))
        .when(~holder_coords_ok(), F.lit("holder_coords"))
        .when(~merchant_coords_ok(), F.lit("merchant_coords"))
    )
