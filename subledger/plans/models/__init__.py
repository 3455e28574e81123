"""Views that implement the business rules for revenue and the usage audit."""

from subledger.plans.models.account_months import account_month_rollup
from subledger.plans.models.observation import observed_months
from subledger.plans.models.subscription_months import (
    actual_revenue,
    refund_by_account_month,
    subscription_month_fact,
    usage_by_month,
)

__all__ = [
    "account_month_rollup",
    "actual_revenue",
    "observed_months",
    "refund_by_account_month",
    "subscription_month_fact",
    "usage_by_month",
]
