"""Reports on trials, renewals, support and churn."""

from subledger.plans.customers.churn import (
    activity_before_churn,
    churn_reasons,
    subscription_survival,
)
from subledger.plans.customers.plan_changes import plan_change_matrix, renewal_chains
from subledger.plans.customers.profile import account_profile
from subledger.plans.customers.support import support_service_levels, ticket_backlog
from subledger.plans.customers.trials import trial_conversion

__all__ = [
    "account_profile",
    "activity_before_churn",
    "churn_reasons",
    "plan_change_matrix",
    "renewal_chains",
    "subscription_survival",
    "support_service_levels",
    "ticket_backlog",
    "trial_conversion",
]
