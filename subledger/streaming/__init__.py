"""Structured Streaming jobs that incrementally update stored tables as files arrive."""

from subledger.streaming.alerts import stream_leakage_alerts, stream_use_after_churn
from subledger.streaming.billing import stream_account_mrr, stream_credit_cost
from subledger.streaming.payments import stream_failed_payments
from subledger.streaming.usage import (
    stream_usage_by_month,
    stream_usage_checks,
    stream_usage_dedup,
    stream_usage_spells,
)

__all__ = [
    "stream_account_mrr",
    "stream_credit_cost",
    "stream_failed_payments",
    "stream_leakage_alerts",
    "stream_usage_by_month",
    "stream_usage_checks",
    "stream_usage_dedup",
    "stream_usage_spells",
    "stream_use_after_churn",
]
