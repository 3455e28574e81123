"""The staging layer: parse exported date strings and leave all other columns unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.dates import parse_date, parse_timestamp, parse_timestamp_day

# Parsers for each table's date columns. The first column is the row's event date.
DATE_PARSERS = {
    "accounts": {"signup_date": parse_date},
    "subscriptions": {"start_date": parse_date, "end_date": parse_date},
    "churn_events": {"churn_date": parse_date},
    "feature_usage": {"usage_date": parse_date},
    "support_tickets": {
        "submitted_at": parse_timestamp_day,
        "closed_at": parse_timestamp,
    },
    "subscription_changes": {"start_date": parse_date, "end_date": parse_date},
}


def stage_table(table: str, raw_df: DataFrame) -> DataFrame:
    """Parse the date columns of a raw table or stream. Unparseable values become null."""
    parsers = DATE_PARSERS.get(table, {})
    return raw_df.withColumns(
        {name: parse(F.col(name)) for name, parse in parsers.items()}
    )


def is_unparseable_date(table: str, column: str) -> Column:
    """Return whether a raw date value is non-null but parses to null during staging."""
    raw_value = F.col(column)
    return raw_value.isNotNull() & DATE_PARSERS[table][column](raw_value).isNull()


def count_unparseable_dates(table: str, raw_df: DataFrame) -> dict[str, int]:
    """Count the unparseable values in each date column, scanning only those columns."""
    count_exprs = [
        F.count_if(is_unparseable_date(table, name)).alias(name)
        for name in DATE_PARSERS[table]
    ]
    return raw_df.agg(*count_exprs).first().asDict()
