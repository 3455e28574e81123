"""Reports on warehouse query costs."""

from subledger.plans.cost.credits import (
    costliest_query_patterns,
    credit_cost_by_user_and_type,
    daily_credit_cost,
)
from subledger.plans.cost.uptime import warehouse_uptime_cost

__all__ = [
    "costliest_query_patterns",
    "credit_cost_by_user_and_type",
    "daily_credit_cost",
    "warehouse_uptime_cost",
]
