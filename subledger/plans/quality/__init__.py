"""Data quality checks, violation details and consistency reports."""

from subledger.plans.quality.consistency import (
    billing_inconsistencies,
    mart_reconciliation,
    non_paying_accounts,
    unmatched_usage,
)
from subledger.plans.quality.feeds import change_feed_health
from subledger.plans.quality.suite import data_test_report
from subledger.plans.quality.timeliness import usage_load_delays
from subledger.plans.quality.violations import (
    accepted_value_counts,
    duplicate_daily_grain,
    duplicate_keys,
    duplicate_usage_grain,
    null_key_violations,
    orphan_churn_events,
    unreadable_dates,
)

__all__ = [
    "accepted_value_counts",
    "billing_inconsistencies",
    "change_feed_health",
    "data_test_report",
    "duplicate_daily_grain",
    "duplicate_keys",
    "duplicate_usage_grain",
    "mart_reconciliation",
    "non_paying_accounts",
    "null_key_violations",
    "orphan_churn_events",
    "unmatched_usage",
    "unreadable_dates",
    "usage_load_delays",
]
