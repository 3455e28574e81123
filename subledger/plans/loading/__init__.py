"""Load archives, change feeds and redelivered usage into stored tables."""

from subledger.plans.loading.archive_loads import load_raw_archives, load_usage_archives
from subledger.plans.loading.subscription_changes import (
    merge_subscription_changes,
    subscription_history,
)
from subledger.plans.loading.usage_records import upsert_usage

__all__ = [
    "load_raw_archives",
    "load_usage_archives",
    "merge_subscription_changes",
    "subscription_history",
    "upsert_usage",
]
