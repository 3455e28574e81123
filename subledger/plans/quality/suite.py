"""Data quality checks for the staging, intermediate and mart layers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators.checks import (
    Check,
    accepted_values,
    daily_grain,
    grain,
    not_null,
    relationship,
    run_checks,
    unique,
)
from subledger.plans.models.account_months import (
    PAYMENT_STATUSES,
    build_monthly_mart_rows,
)
from subledger.plans.models.observation import Observation
from subledger.plans.models.usage_audit import (
    USAGE_STATUSES,
    build_audited_months,
    build_weighted_mart_rows,
)
from subledger.plans.models.views import (
    DAILY_MART,
    MONTHLY_MART,
    build_intermediate_models,
    build_staging_models,
)
from subledger.settings import AUDIT_START, TODAY
from subledger.sources.tables import Tables

RECENT_DAYS = 3
RECENT_MONTHS = 3

UNIQUE_KEYS = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "churn_events": "churn_event_id",
    "support_tickets": "ticket_id",
}

REQUIRED_COLUMNS = {
    "accounts": ["account_id"],
    "subscriptions": ["subscription_id", "account_id"],
    "churn_events": ["churn_event_id"],
    "feature_usage": ["usage_id", "subscription_id"],
    "support_tickets": ["ticket_id"],
    "usage_by_month": ["subscription_id"],
    "subscription_month_fact": ["subscription_id", "month_trunc", "account_id"],
    MONTHLY_MART: ["account_id", "cal_month"],
}


def is_recent_day(column: str, today: date) -> Column:
    """Return whether `column` is on or after the lookback cutoff for checks on daily data."""
    return F.col(column) >= F.date_sub(F.lit(today), RECENT_DAYS)


def is_recent_month(column: str, today: date) -> Column:
    """Return whether `column` is on or after the lookback cutoff for checks on monthly data."""
    return F.col(column) >= F.add_months(F.lit(today), -RECENT_MONTHS)


def build_checks(today: date = TODAY) -> list[Check]:
    """Build all checks. Grain and relationship checks only cover recent rows as of `today`."""
    monthly_grains = {
        "usage_by_month": ("subscription_id", "usage_month"),
        "subscription_month_fact": ("subscription_id", "month_trunc"),
        MONTHLY_MART: ("account_id", "cal_month"),
    }
    return [
        *(
            not_null(model, column)
            for model, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ),
        *(unique(model, column) for model, column in UNIQUE_KEYS.items()),
        *(
            grain(model, key_col, month_col).where(is_recent_month(month_col, today))
            for model, (key_col, month_col) in monthly_grains.items()
        ),
        grain("feature_usage", "usage_id", "subscription_id").where(
            is_recent_day("usage_date", today)
        ),
        daily_grain(DAILY_MART, "subscription_id", "account_id", day="cl_date").where(
            is_recent_day("cl_date", today)
        ),
        relationship("churn_events", "account_id", "subscriptions", "account_id").where(
            is_recent_day("churn_date", today)
        ),
        accepted_values(MONTHLY_MART, "payment_status", PAYMENT_STATUSES),
        accepted_values(DAILY_MART, "usage_status", USAGE_STATUSES),
    ]


def check_models(models: dict[str, DataFrame], today: date = TODAY) -> DataFrame:
    """Run the checks defined for `models`. A failing check does not stop the others."""
    return run_checks(
        models, [check for check in build_checks(today) if check.model in models]
    )


def check_views(tables: Tables, today: date, audit_start: date) -> DataFrame:
    """Build the views and marts from `tables` and return the results of all checks."""
    observation = Observation(tables)
    views = build_staging_models(tables) | build_intermediate_models(
        tables, observation
    )
    audited_months = build_audited_months(tables, audit_start)
    marts = {
        MONTHLY_MART: build_monthly_mart_rows(tables, observation),
        DAILY_MART: build_weighted_mart_rows(
            audited_months, today - timedelta(RECENT_DAYS)
        ),
    }
    return check_models(views | marts, today)


def data_test_report(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    audit_start: date = AUDIT_START,
) -> DataFrame:
    """Run all checks on models built from the current raw tables, without writing any marts.

    Returns one row per check with its number of `violations`. Grain and relationship checks only
    cover recent rows as of `today`.
    """
    return check_views(Tables(spark, data_dir).summarized(), today, audit_start)
