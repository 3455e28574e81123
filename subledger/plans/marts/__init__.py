"""Build, test, publish and refresh the two stored marts."""

from subledger.plans.marts.catalog_tables import publish_catalog
from subledger.plans.marts.dashboard import deliveries_to_dashboard
from subledger.plans.marts.publish import (
    account_monthly_mart,
    build_and_test_all,
    daily_usage_mart,
)
from subledger.plans.marts.refresh import monthly_mart_restatement, refresh_daily_mart

__all__ = [
    "account_monthly_mart",
    "build_and_test_all",
    "daily_usage_mart",
    "deliveries_to_dashboard",
    "monthly_mart_restatement",
    "publish_catalog",
    "refresh_daily_mart",
]
