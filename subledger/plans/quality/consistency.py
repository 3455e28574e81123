"""Reports on billing inconsistencies, records excluded from the marts, and mart mismatches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.dates import month_number
from subledger.functions.measures import is_true, sum_money, total, sum_columns
from subledger.functions.terms import is_priced, is_trial
from subledger.operators.rows import union_by_name, explode_rule_violations
from subledger.operators.skew import salted_join
from subledger.plans.models.account_months import (
    build_account_ledger,
    build_revenue_history,
)
from subledger.plans.models.observation import Observation
from subledger.plans.models.usage_audit import build_audited_months
from subledger.settings import AUDIT_START
from subledger.sources.calendar import Calendar
from subledger.sources.tables import Tables


def billing_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions whose dates, prices or flags conflict with each other or their account.

    Returns one row per subscription and violated `rule`. Comparisons with null are not violations.
    """
    tables = Tables(spark, data_dir)
    start = F.col("start_date")
    end = F.col("end_date")
    mrr = F.col("mrr_amount")
    rules = {
        "no_start": start.isNull(),
        "end_before_start": end < start,
        "negative_mrr": mrr < 0,
        "arr_mismatch": F.col("arr_amount") != mrr * 12,
        "paid_trial": is_trial() & is_priced(),
        "churned_but_open": F.col("churn_flag") & end.isNull(),
        "unknown_account": ~is_true("known"),
        "before_signup": start < F.col("signup_date"),
    }
    accounts = tables.accounts.select(
        "account_id", "signup_date", F.lit(True).alias("known")
    )
    joined = salted_join(
        tables.subscriptions, accounts, ["account_id"], "left", "subscription_id"
    )
    return explode_rule_violations(joined, rules).select(
        "subscription_id", "rule", "account_id", mrr
    )


def summarize_unaudited_usage(
    usage: DataFrame, subscriptions: DataFrame, calendar: Calendar, audit_start: date
) -> DataFrame:
    """Aggregate row and usage counts excluded from the audit, by subscription and reason.

    The lead-in period is the only date bound that depends on the subscription, and it starts on a
    month boundary. Usage can therefore be pre-aggregated by month and date flags before the join.
    """
    usage_date = F.col("usage_date")
    monthly_usage = usage.groupBy(
        "subscription_id",
        month_number(usage_date).alias("month"),
        (usage_date < F.lit(audit_start)).alias("is_early"),
        calendar.lists_day(usage_date).alias("is_listed"),
    ).agg(F.count("*").alias("usage_rows"), *sum_columns("usage_count"))
    start_dates = subscriptions.select(
        "subscription_id", "start_date", F.lit(True).alias("known")
    )
    reason = (
        F.when(F.isnull("subscription_id"), "no_subscription_id")
        .when(~is_true("known"), "unknown_subscription")
        .when(F.isnull("month"), "no_usage_date")
        .when(F.isnull("start_date"), "no_start_date")
        .when(F.col("is_early"), "before_log")
        .when(F.col("month") < month_number("start_date") - 1, "before_lead_in")
        .when(~F.col("is_listed"), "outside_calendar")
    )
    return (
        monthly_usage.join(start_dates, "subscription_id", "left")
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
        .groupBy("subscription_id", "reason")
        .agg(*sum_columns("usage_rows", "usage_count"))
    )


def unmatched_usage(
    spark: SparkSession, data_dir: str, audit_start: date = AUDIT_START
) -> DataFrame:
    """Report usage excluded from the daily audit, by subscription and first matching reason.

    Usage is excluded if it has no matching subscription, usage date or subscription start date,
    or if it falls outside the subscription's audited days.
    """
    tables = Tables(spark, data_dir)
    return summarize_unaudited_usage(
        tables.feature_usage, tables.subscriptions, tables.calendar, audit_start
    )


def non_paying_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts excluded from the revenue mart, with the reason for each.

    `reason` is the first match among: no subscription, no subscription in the observed months,
    non-positive total expected revenue, and non-positive total actual revenue.
    """
    tables = Tables(spark, data_dir).summarized()
    ledger = build_account_ledger(tables, Observation(tables).observed, with_usage=True)
    account_sources = [
        tables.accounts.select("account_id"),
        tables.subscriptions.select("account_id", F.lit(True).alias("subscribed")),
        ledger.where(F.col("subscriptions") > 0).withColumn("observed", F.lit(True)),
    ]
    reason = (
        F.when(~is_true("subscribed"), "no_subscription")
        .when(~is_true("observed"), "not_observed")
        .when(F.col("mrr_total") <= 0, "no_mrr")
        .when(F.col("act_total") <= 0, "no_actual_revenue")
    )
    return (
        union_by_name(account_sources)
        .groupBy("account_id")
        .agg(
            F.bool_or("subscribed").alias("subscribed"),
            F.bool_or("observed").alias("observed"),
            sum_money("mrr_amount").alias("mrr_total"),
            sum_money("act_month_usd").alias("act_total"),
            total("usage_count").alias("usage_total"),
        )
        .select(
            "account_id",
            reason.alias("reason"),
            "mrr_total",
            "act_total",
            "usage_total",
        )
        .dropna(subset=["account_id", "reason"])
    )


def reconcile_revenue_with_usage(
    revenue: DataFrame, audited_months: DataFrame
) -> DataFrame:
    """Return `revenue` rows with usage but no payment, or with payment but no service days."""
    used_days = day_sets.intersection(F.col("used_days"), F.col("listed_days"))
    day_counts = audited_months.groupBy("account_id", "cal_month").agg(
        F.sum(day_sets.size("served_days")).alias("correct_days"),
        F.sum(day_sets.size(used_days)).alias("used_days"),
    )
    is_paid = F.col("act_month_usd") > 0
    finding = F.when(~is_paid & (F.col("used_days") > 0), "served_not_paid").when(
        is_paid & (F.col("correct_days") == 0), "paid_not_served"
    )
    return (
        revenue.join(day_counts, ["account_id", "cal_month"], "left")
        .fillna(0, ["correct_days", "used_days"])
        .select(
            "account_id",
            "cal_month",
            finding.alias("finding"),
            "act_month_usd",
            "payment_status",
            "correct_days",
            "used_days",
        )
        .dropna(subset=["finding"])
    )


def mart_reconciliation(
    spark: SparkSession, data_dir: str, audit_start: date = AUDIT_START
) -> DataFrame:
    """Reconcile the revenue mart with the usage audit and return mismatched account-months.

    `finding` is 'served_not_paid' for usage in a month without positive revenue, and
    'paid_not_served' for revenue in a month with no valid service days.
    """
    tables = Tables(spark, data_dir).summarized()
    revenue = build_revenue_history(tables).where(
        F.col("cal_month") >= F.lit(audit_start)
    )
    return reconcile_revenue_with_usage(
        revenue, build_audited_months(tables, audit_start)
    )
