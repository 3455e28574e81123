"""Model names and builders for the staging and intermediate views."""

from pyspark.sql import DataFrame

from subledger.plans.models.observation import Observation
from subledger.plans.models.subscription_months import (
    FACT_COLUMNS,
    REVENUE_COLUMNS,
    sum_usage_by_month,
    build_subscription_months,
)
from subledger.sources.schemas import EXPORTED_TABLES, exported_columns
from subledger.sources.tables import Tables

MONTHLY_MART = "account_monthly_mart"
DAILY_MART = "daily_usage_mart"
STAGED_MODELS = (*EXPORTED_TABLES, "calendar")


def build_staging_models(tables: Tables) -> dict[str, DataFrame]:
    """Build the staging models for the five exported tables and the calendar."""
    return {
        name: tables.staged(name).select(exported_columns(name))
        for name in STAGED_MODELS
    }


def build_intermediate_models(
    tables: Tables, observation: Observation
) -> dict[str, DataFrame]:
    """Build the monthly usage and subscription models."""
    months = build_subscription_months(tables, observation.observed)
    return {
        "usage_by_month": sum_usage_by_month(tables),
        "subscription_month_fact": months.select(FACT_COLUMNS),
        "actual_revenue": months.select(REVENUE_COLUMNS),
    }
