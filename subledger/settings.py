"""Business dates shared by all jobs. Jobs that depend on one take it as a parameter."""

from datetime import date, datetime, timedelta

# The reporting date. History is complete through the previous day.
TODAY = date(2025, 1, 1)

# Start date of the daily usage audit. The audit ignores churn before this date.
AUDIT_START = date(2023, 1, 1)

# Sentinel end date used in the marts for open-ended subscriptions.
OPEN_END_DATE = date(2999, 1, 1)

# Status used in the marts for rows that match no rule. The data tests reject it.
FALLBACK_STATUS = "Others"

# Usage loaded before this timestamp is the initial load; incremental jobs apply the rest.
INITIAL_LOAD_END = datetime(2024, 12, 1)

# Last input date for forecasts and risk scores; the next quarter is held out for backtesting.
BACKTEST_CUTOFF = date(2024, 9, 30)


def day_before(day: date) -> date:
    """Return the previous day, which is the last complete day as of `day`."""
    return day - timedelta(days=1)
