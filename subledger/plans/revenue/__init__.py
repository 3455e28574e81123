"""Reports on recurring revenue."""

from subledger.plans.revenue.breakdowns import (
    refund_overcount,
    revenue_by_segment,
    revenue_concentration,
    revenue_gap_by_month,
    single_refund_revenue,
)
from subledger.plans.revenue.contracted import daily_mrr, mrr_bridge
from subledger.plans.revenue.movements import (
    mrr_movements,
    payment_status_transitions,
    starts_and_churns,
)
from subledger.plans.revenue.outlook import lifetime_value, payment_status_outlook
from subledger.plans.revenue.recognition import deferred_revenue, prorated_revenue
from subledger.plans.revenue.retention import cohort_retention, net_revenue_retention

__all__ = [
    "cohort_retention",
    "daily_mrr",
    "deferred_revenue",
    "lifetime_value",
    "mrr_bridge",
    "mrr_movements",
    "net_revenue_retention",
    "payment_status_outlook",
    "payment_status_transitions",
    "prorated_revenue",
    "refund_overcount",
    "revenue_by_segment",
    "revenue_concentration",
    "revenue_gap_by_month",
    "single_refund_revenue",
    "starts_and_churns",
]
