"""Date and time column functions: strict parsing, holder age and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudwatch.schema import DEFAULT_AS_OF

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_birth_date(c: Column | str) -> Column:
    """A yyyy-MM-dd text as a DATE; any other text, or an impossible date, gives null.

    The shape check comes first so that white space, other layouts and extra
    digits never reach the lenient parts of the parser.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_transaction_time(c: Column | str) -> Column:
    """A yyyy-MM-dd HH:mm:ss text as a zone-less TIMESTAMP_NTZ; bad text fails the job.

    Null stays null. Anything else that is not a real time of that form raises an
    error when the rows are computed, so a corrupt export never trains a model.
    """
    c = _col(c)
    # Parsing without a zone keeps times that a session's zone skips in spring.
    parsed = c.try_cast("timestamp_ntz")
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(c.rlike(TIMESTAMP_PATTERN) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("malformed transaction time: "), c)))
    )


def birth_cutoff(as_of: str = DEFAULT_AS_OF, max_age_days: int = 43_800) -> Column:
    """The last implausible birth date: as_of minus ``max_age_days`` days."""
    return F.date_sub(F.lit(as_of).cast("date"), max_age_days)


def holder_age(dob: Column | str, as_of: str = DEFAULT_AS_OF) -> Column:
    """Whole years from a parsed birth date to ``as_of``: floor(days / 365), may be negative."""
    days = F.datediff(F.lit(as_of).cast("date"), _col(dob))
    return F.floor(days / F.lit(365)).cast("int")


def weekday(ts: Column | str) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def weekend_flag(ts: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0 (also 0 for a null time)."""
    return F.when(F.weekday(_col(ts)) >= 5, F.lit(1)).otherwise(F.lit(0))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """weekday, weekend, hour, month, year and day of month of a zone-less time."""
    ts = _col(ts)
    return {
        "weekday": weekday(ts),
        "weekend": weekend_flag(ts),
        "hour": F.hour(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
    }
