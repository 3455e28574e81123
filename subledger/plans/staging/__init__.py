"""Typed staging views of the raw tables, and the date dimension."""

from subledger.plans.staging.days import calendar_dimension
from subledger.plans.staging.views import (
    stage_accounts,
    stage_churn_events,
    stage_feature_usage,
    stage_subscriptions,
    stage_support_tickets,
)

__all__ = [
    "calendar_dimension",
    "stage_accounts",
    "stage_churn_events",
    "stage_feature_usage",
    "stage_subscriptions",
    "stage_support_tickets",
]
