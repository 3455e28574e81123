"""Revenue leakage from usage before a subscription starts, after churn or after expiry.

Leakage only occurs on days with usage, so these reports start from usage and skip unused months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.measures import null_to_zero, sum_columns
from subledger.operators.rows import top_n_per_group
from subledger.plans.models.usage_audit import (
    UsageAudit,
    leak_days,
    usage_status,
    aggregate_used_days_by_month,
)
from subledger.settings import AUDIT_START
from subledger.sources.tables import Tables

# A common multiple of all month lengths, so that month fractions can be summed as integers.
_PARTS_PER_MONTH = 28 * 29 * 15 * 31


def get_leakage_months(audit: UsageAudit, usage: DataFrame) -> DataFrame:
    """Return audited subscription months with leakage; `leak_days` is the set of affected days."""
    audited_months = audit.classify(aggregate_used_days_by_month(usage)).withColumn(
        "leak_days", leak_days()
    )
    return audited_months.where(F.col("leak_days") != 0)


def calculate_leakage_value(leakage_months: DataFrame) -> DataFrame:
    """Aggregate `get_leakage_months` into day counts by type and leaked revenue per subscription.

    Each day is prorated as the subscription's monthly price divided by the days in that month.
    """
    leakage_days = F.col("leak_days")

    def count_leakage_days(phase_col: str) -> Column:
        return F.sum(
            day_sets.size(day_sets.intersection(leakage_days, F.col(phase_col)))
        ).cast("int")

    parts_per_day = (
        F.lit(_PARTS_PER_MONTH) / F.dayofmonth(F.last_day("cal_month"))
    ).cast("bigint")
    prorated_months = (
        F.sum(day_sets.size(leakage_days) * parts_per_day) / _PARTS_PER_MONTH
    )
    return leakage_months.groupBy("subscription_id", "account_id").agg(
        count_leakage_days("before_start_days").alias("days_before_start"),
        count_leakage_days("after_churn_days").alias("days_after_churn"),
        count_leakage_days("after_expiry_days").alias("days_after_expiration"),
        F.min(day_sets.earliest("cal_month", leakage_days)).alias("first_leak"),
        F.max(day_sets.latest("cal_month", leakage_days)).alias("last_leak"),
        (null_to_zero(F.max("mrr_amount")) * prorated_months).alias("leaked_usd"),
    )


def leakage_by_subscription(
    spark: SparkSession, data_dir: str, audit_start: date = AUDIT_START
) -> DataFrame:
    """Report leakage days by type and the resulting leaked revenue for each subscription.

    Only includes subscriptions with leakage. Each day is prorated as the subscription's monthly
    price divided by the number of days in that month.
    """
    tables = Tables(spark, data_dir)
    return calculate_leakage_value(
        get_leakage_months(UsageAudit.of(tables, audit_start), tables.feature_usage)
    )


def rank_accounts_by_leakage(
    leakage_months: DataFrame, accounts: DataFrame, top_n: int
) -> DataFrame:
    """Return each month's `top_n` accounts by leakage days, breaking ties by account ID."""
    by_account = (
        leakage_months.where(F.col("account_id").isNotNull())
        .groupBy("cal_month", "account_id")
        .agg(
            F.sum(day_sets.size("leak_days")).alias("leak_days"),
            F.count("*").alias("subscriptions"),
        )
    )
    order_by = [F.desc("leak_days"), "account_id"]
    return (
        top_n_per_group(by_account, ["cal_month"], order_by, top_n, "place")
        .join(accounts, "account_id", "left")
        .select(
            "cal_month",
            "place",
            "account_id",
            "account_name",
            "leak_days",
            "subscriptions",
        )
    )


def top_leaking_accounts(
    spark: SparkSession,
    data_dir: str,
    audit_start: date = AUDIT_START,
    places: int = 10,
) -> DataFrame:
    """Report the accounts with the most leakage days in each month, for follow-up.

    A day counts once per subscription with leakage on that day. The lower account ID wins ties.
    """
    tables = Tables(spark, data_dir)
    leakage_months = get_leakage_months(
        UsageAudit.of(tables, audit_start), tables.feature_usage
    )
    return rank_accounts_by_leakage(leakage_months, tables.accounts, places)


def sum_leakage_by_feature(audit: UsageAudit, usage: DataFrame) -> DataFrame:
    """Aggregate leakage row counts, subscription counts and usage volume by feature and status.

    There is about one row per feature, subscription and day, so pre-aggregating would only add a
    shuffle. Rows are joined directly to their subscription terms, and few pass the leakage filter.
    """
    volume_cols = ["usage_count", "usage_duration_secs"]
    status = usage_status(F.col("used_days"), is_used=F.lit(True))
    return (
        audit.classify_each(
            usage.select("subscription_id", "usage_date", "feature_name", *volume_cols)
        )
        .where(leak_days() != 0)
        .groupBy("feature_name", status.alias("usage_status"))
        .agg(
            F.count("*").alias("usage_rows"),
            F.count_distinct("subscription_id").alias("subscriptions"),
            *sum_columns(*volume_cols),
        )
    )


def leakage_by_feature(
    spark: SparkSession, data_dir: str, audit_start: date = AUDIT_START
) -> DataFrame:
    """Report usage volume per feature before subscription start, after churn or after expiry.

    Each usage row inherits the audit status of its subscription and date. Rows on valid service
    days or on days outside the audit are excluded.
    """
    tables = Tables(spark, data_dir)
    return sum_leakage_by_feature(
        UsageAudit.of(tables, audit_start), tables.feature_usage
    )
