"""Checks whether each active subscription's plan tier matches its usage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import null_to_zero
from subledger.functions.terms import is_active_on, is_priced, is_trial
from subledger.operators.skew import lookup_join, scan_position
from subledger.settings import TODAY, day_before
from subledger.sources.tables import Tables


def get_active_paid_subscriptions(subscriptions: DataFrame, today: date) -> DataFrame:
    """Return paid, non-trial subscriptions that were active on the last complete day."""
    return subscriptions.where(
        is_active_on(F.lit(day_before(today))) & is_priced() & ~is_trial()
    )


def evaluate_tier_fit(
    subscriptions: DataFrame, usage: DataFrame, plan_features: DataFrame
) -> DataFrame:
    """For each subscription with a known tier, find the smallest tier that covers its `usage`.

    `fit` is 'too_small' if the current tier lacks a used feature, 'too_large' if a tier with fewer
    features is sufficient, 'unused' if nothing in `plan_features` was used, and otherwise 'right'.
    """
    current_tier = F.col("plan_tier")
    required_tier = F.array_min("covering")
    tier_sizes = plan_features.groupBy(current_tier).agg(F.count("*").alias("size"))
    tiers = F.collect_list(F.struct("size", current_tier)).alias("tiers")
    tiers_by_feature = (
        plan_features.join(tier_sizes, "plan_tier").groupBy("feature_name").agg(tiers)
    )
    usage_rows = usage.select("subscription_id", "feature_name")
    covering_tiers = (
        lookup_join(
            usage_rows, tiers_by_feature, ["feature_name"], "inner", scan_position()
        )
        .groupBy("subscription_id")
        .agg(F.count("*").alias("usage_rows"), F.collect_set("tiers").alias("tiers"))
        .withColumn(
            "covering", F.aggregate("tiers", F.col("tiers")[0], F.array_intersect)
        )
    )
    fit = (
        F.when(F.isnull("usage_rows"), "unused")
        .when(~F.array_contains("covering.plan_tier", current_tier), "too_small")
        .when(required_tier["size"] < F.col("size"), "too_large")
        .otherwise("right")
    )
    return (
        lookup_join(
            subscriptions, tier_sizes, ["plan_tier"], "inner", "subscription_id"
        )
        .join(covering_tiers, "subscription_id", "left")
        .select(
            "subscription_id",
            "account_id",
            "mrr_amount",
            current_tier,
            required_tier["plan_tier"].alias("needed_tier"),
            null_to_zero("usage_rows").alias("usage_rows"),
            fit.alias("fit"),
        )
    )


def plan_fit(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = 90
) -> DataFrame:
    """Identify upgrade and downgrade candidates based on recent usage.

    Returns one row per active paid subscription, using a lookback of `days` days. Undersized tiers
    are upsell opportunities, while oversized or unused tiers are revenue at risk.
    """
    tables = Tables(spark, data_dir)
    is_recent = F.col("usage_date").between(today - timedelta(days), day_before(today))
    subscriptions = get_active_paid_subscriptions(tables.subscriptions, today)
    return evaluate_tier_fit(
        subscriptions, tables.feature_usage.where(is_recent), tables.plan_features
    )
