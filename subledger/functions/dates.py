"""Strict parsing of exported dates, and month arithmetic.

All functions are independent of the session time zone and ANSI mode.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def parse_date(text: Column) -> Column:
    """Parse `text` strictly as a yyyy-MM-dd date, returning null if it is invalid.

    A plain cast would also accept '2024-1-5', '2024-01-5T', year 0 and surrounding whitespace. The
    format checks reject these without a slower regex, because this runs on every usage row.
    """
    is_valid_format = (
        (F.octet_length(text) == 10)
        & (F.locate("-", text) == 5)
        & (F.locate("-", text, 6) == 8)
        & text.substr(10, 1).between("0", "9")
        & (text >= "0001")
    )
    return F.when(is_valid_format, text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd with optional HH:mm:ss as TIMESTAMP_NTZ, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp_day(text: Column) -> Column:
    """Return the date part of `parse_timestamp(text)`."""
    return parse_timestamp(text).cast("date")


# Spark SQL versions of the parsers, for views read by other sessions. `{0}` is the input string.
_TIMESTAMP_SQL = (
    f"if({{0}} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({{0}} AS TIMESTAMP_NTZ), NULL)"
)
_DATE_FORMAT_CHECK_SQL = (
    "octet_length({0}) = 10 AND locate('-', {0}) = 5 AND locate('-', {0}, 6) = 8"
    " AND substr({0}, 10, 1) >= '0' AND substr({0}, 10, 1) <= '9' AND {0} >= '0001'"
)
SQL_TEMPLATES = {
    parse_date: f"if({_DATE_FORMAT_CHECK_SQL}, try_cast({{0}} AS DATE), NULL)",
    parse_timestamp: _TIMESTAMP_SQL,
    parse_timestamp_day: f"CAST({_TIMESTAMP_SQL} AS DATE)",
}


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; a plain `lit` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour; `date_trunc` would apply the session time zone."""
    date_parts = F.year(timestamp), F.month(timestamp), F.dayofmonth(timestamp)
    return F.make_timestamp_ntz(*date_parts, F.hour(timestamp), F.lit(0), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ values, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def midnight(day: Column) -> Column:
    """Return the start of `day` as a TIMESTAMP_NTZ."""
    return day.cast("timestamp_ntz")


def last_day_before(timestamp: Column) -> Column:
    """Return the last date of an interval ending at `timestamp`; midnight gives the prior day."""
    return (timestamp - timedelta(microseconds=1)).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate `day` to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Convert `day` to months since January 1970, for integer month arithmetic."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_number_of(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return (day.year - 1970) * 12 + day.month - 1


def month_date(number: Column | str) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return F.add_months(F.lit(date(1970, 1, 1)), number)


def month_date_of(number: int) -> date:
    """Return the `month_date` of a Python integer."""
    years, month = divmod(number, 12)
    return date(1970 + years, month + 1, 1)
