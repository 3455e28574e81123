"""Daily usage aggregates by subscription and account.

Usage is aggregated before it is joined to subscriptions to avoid skew. Even a subscription with a
third of all usage rows contributes at most one row per day to the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.measures import sum_columns


def aggregate_usage_by_day(usage: DataFrame) -> DataFrame:
    """Compute `usage_rows` and `usage_count` per subscription and date, keeping null keys."""
    grouped = usage.groupBy("subscription_id", "usage_date")
    return grouped.agg(F.count("*").alias("usage_rows"), *sum_columns("usage_count"))


def with_account_id(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add `account_id` to aggregated usage, dropping rows without a known account."""
    account_lookup = subscriptions.select("subscription_id", "account_id")
    return usage.join(
        account_lookup.where(F.col("account_id").isNotNull()), "subscription_id"
    )


def aggregate_account_usage_by_day(
    usage: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Sum `usage_rows` and `usage_count` per known account and `day`, excluding undated usage."""
    return (
        with_account_id(aggregate_usage_by_day(usage), subscriptions)
        .where(F.col("usage_date").isNotNull())
        .groupBy("account_id", F.col("usage_date").alias("day"))
        .agg(*sum_columns("usage_rows", "usage_count"))
    )
