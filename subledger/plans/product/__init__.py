"""Product usage reports."""

from subledger.plans.product.attribution import revenue_by_feature
from subledger.plans.product.engagement import (
    feature_adoption,
    rolling_active_accounts,
    usage_spikes,
)
from subledger.plans.product.estimates import (
    approx_active_accounts,
    approx_duration_quantiles,
    approx_heavy_subscriptions,
)

__all__ = [
    "approx_active_accounts",
    "approx_duration_quantiles",
    "approx_heavy_subscriptions",
    "feature_adoption",
    "revenue_by_feature",
    "rolling_active_accounts",
    "usage_spikes",
]
