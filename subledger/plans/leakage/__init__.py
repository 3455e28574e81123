"""Reports on service that is used but not paid for, or paid for but not used."""

from subledger.plans.leakage.audit_log import (
    audit_sample,
    usage_status_by_day,
    usage_status_periods,
)
from subledger.plans.leakage.entitlements import (
    overlapping_subscriptions,
    paid_but_unused,
    premium_use_after_downgrade,
    uncovered_usage_days,
)
from subledger.plans.leakage.improper_use import (
    leakage_by_feature,
    leakage_by_subscription,
    top_leaking_accounts,
)
from subledger.plans.leakage.refunds import excess_refunds
from subledger.plans.leakage.tiers import plan_fit

__all__ = [
    "audit_sample",
    "excess_refunds",
    "leakage_by_feature",
    "leakage_by_subscription",
    "overlapping_subscriptions",
    "paid_but_unused",
    "plan_fit",
    "premium_use_after_downgrade",
    "top_leaking_accounts",
    "uncovered_usage_days",
    "usage_status_by_day",
    "usage_status_periods",
]
