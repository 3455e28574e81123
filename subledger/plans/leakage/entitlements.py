"""Mismatches between what accounts pay for and what they use. Churn events are not considered."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.dates import month_date
from subledger.functions.measures import is_true, to_money, null_to_zero, sum_columns
from subledger.functions.terms import is_active_on, is_priced
from subledger.operators.rows import union_by_name
from subledger.operators.skew import lookup_join, salted_join, scan_position
from subledger.operators.spines import expand_runs
from subledger.operators.timelines import (
    level_changes,
    accumulate_levels,
    merge_intervals,
    cumulative_window,
)
from subledger.plans.models.usage_audit import aggregate_used_days_by_month
from subledger.settings import TODAY, day_before
from subledger.sources.tables import Tables


def find_usage_outside_plan(
    subscriptions: DataFrame, usage: DataFrame, plan_features: DataFrame
) -> DataFrame:
    """Aggregate in-term usage of features exclusive to other tiers, by subscription and feature."""
    usage_date = F.col("usage_date")
    with_known_tier = subscriptions.join(
        plan_features.select("plan_tier").distinct(), "plan_tier", "left_semi"
    )
    with_known_tier = with_known_tier.select(
        "subscription_id", "account_id", "plan_tier", "start_date", "end_date"
    )
    usage_rows = usage.select(
        "subscription_id", "feature_name", usage_date, "usage_count"
    )
    group_keys = ["subscription_id", "feature_name", "account_id", "plan_tier"]
    usage_by_feature = (
        lookup_join(
            usage_rows, with_known_tier, ["subscription_id"], "inner", scan_position()
        )
        .where(is_active_on(usage_date))
        .groupBy(group_keys)
        .agg(
            F.min(usage_date).alias("first_used"),
            F.max(usage_date).alias("last_used"),
            F.count_distinct(usage_date).cast("int").alias("used_days"),
            *sum_columns("usage_count"),
        )
    )
    return (
        usage_by_feature.join(plan_features, ["plan_tier", "feature_name"], "left_anti")
        .join(plan_features, "feature_name", "left_semi")
        .select(usage_by_feature.columns)
    )


def premium_use_after_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report downgraded subscriptions that still use features not included in their plan.

    Returns one row per subscription and feature. Only counts usage within the subscription term,
    and only for features that `plan_features` lists under another tier.
    """
    tables = Tables(spark, data_dir)
    downgraded = tables.subscriptions.where(is_true("downgrade_flag"))
    return find_usage_outside_plan(
        downgraded, tables.feature_usage, tables.plan_features
    )


def _find_usage_outside_term(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Aggregate the small subset of usage outside its subscription's term, by account and `day`."""
    usage_date = F.col("usage_date")
    usage_rows = usage.select("subscription_id", usage_date, "usage_count")
    return (
        salted_join(
            usage_rows, subscriptions, ["subscription_id"], "inner", scan_position()
        )
        .where(
            F.isnotnull("account_id")
            & usage_date.isNotNull()
            & ~is_active_on(usage_date).eqNullSafe(True)
        )
        .groupBy("account_id", usage_date.alias("day"))
        .agg(F.count("*").alias("usage_rows"), *sum_columns("usage_count"))
    )


def find_uncovered_usage_days(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each account's usage days with no active subscription, and the last covered date."""
    changes = level_changes(
        subscriptions.where(F.col("account_id").isNotNull()),
        ["account_id"],
        F.col("start_date"),
        F.col("end_date"),
        {"change": F.lit(1)},
    )
    running_window = cumulative_window(
        ["account_id"], "day", F.asc_nulls_last("change")
    )
    # When no subscription is active, the latest change is the day after the last term ended.
    latest_change = F.max(F.when(F.col("change").isNotNull(), F.col("day"))).over(
        running_window
    )
    return (
        union_by_name([_find_usage_outside_term(subscriptions, usage), changes])
        .select(
            "account_id",
            F.col("day").alias("usage_date"),
            "usage_rows",
            "usage_count",
            F.date_sub(latest_change, 1).alias("last_covered"),
            null_to_zero(F.sum("change").over(running_window)).alias("in_force"),
        )
        .where(F.col("usage_rows").isNotNull() & (F.col("in_force") == 0))
        .drop("in_force")
    )


def uncovered_usage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which an account used the service without any active subscription.

    Unlike the audit, this covers all history and allows usage under an expired subscription if
    another one is active. `last_covered` is the latest prior date with an active subscription.
    """
    tables = Tables(spark, data_dir)
    return find_uncovered_usage_days(tables.subscriptions, tables.feature_usage)


def get_paid_subscriptions(subscriptions: DataFrame, today: date) -> DataFrame:
    """Return paid subscriptions active before `today`, with `last_day` capped at the day before."""
    return (
        subscriptions.where(is_priced())
        .withColumn("last_day", F.least("end_date", F.lit(day_before(today))))
        .where(F.col("start_date") <= F.col("last_day"))
    )


def find_idle_periods(
    paid_subscriptions: DataFrame, usage: DataFrame, min_days: int
) -> DataFrame:
    """Find maximal idle periods of at least `min_days` in the output of `get_paid_subscriptions`.

    Each month's first and last usage dates identify all gaps except those between two usage days
    in the same month. These intra-month gaps are only computed if they could reach `min_days`.
    """
    month = month_date("month")
    used_days = F.col("used_days")
    used_days_in_term = day_sets.intersection(
        used_days, day_sets.between(month, "start_date", "last_day")
    )
    subscription_window = Window.partitionBy("subscription_id").orderBy("month")
    prior_months_window = subscription_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly_usage = (
        paid_subscriptions.join(
            aggregate_used_days_by_month(usage), "subscription_id", "left"
        )
        .withColumn("used_days", used_days_in_term)
        .withColumn(
            "first_use", F.when(used_days != 0, day_sets.earliest(month, used_days))
        )
        .withColumn(
            "free_from",
            F.when(used_days != 0, F.date_add(day_sets.latest(month, used_days), 1)),
        )
        .withColumn(
            "idle_since",
            F.greatest("start_date", F.max("free_from").over(prior_months_window)),
        )
        .withColumn(
            "is_last", F.lead("subscription_id").over(subscription_window).isNull()
        )
    )
    gap_before_usage = F.struct(
        F.col("idle_since").alias("idle_from"),
        F.date_sub("first_use", 1).alias("idle_to"),
    )
    trailing_gap = F.struct(
        F.greatest("idle_since", "free_from").alias("idle_from"),
        F.when(F.col("is_last"), F.col("last_day")).alias("idle_to"),
    )
    gap_dfs = [
        monthly_usage.select("*", F.inline(F.array(gap_before_usage, trailing_gap)))
    ]
    if min_days <= day_sets.MAX_DAYS - 2:
        usage_span = day_sets.between(
            month, "first_use", day_sets.latest(month, used_days)
        )
        intra_month_gaps = monthly_usage.where(used_days != 0).withColumn(
            "idle", day_sets.difference(usage_span, used_days)
        )
        gap_bounds = {
            "idle_from": day_sets.earliest(month, F.col("idle")),
            "idle_to": day_sets.latest(month, F.col("idle")),
        }
        gap_dfs.append(
            expand_runs(intra_month_gaps, "idle", breaks=used_days).withColumns(
                gap_bounds
            )
        )
    return (
        union_by_name(gap_dfs)
        .withColumn("idle_days", F.datediff("idle_to", "idle_from") + 1)
        .where(F.col("idle_days") >= min_days)
        .select(
            "subscription_id",
            "idle_from",
            "idle_to",
            "idle_days",
            "account_id",
            "mrr_amount",
        )
    )


def paid_but_unused(
    spark: SparkSession, data_dir: str, today: date = TODAY, min_days: int = 60
) -> DataFrame:
    """Report long periods in which a paid subscription was active but had no usage.

    Returns one row per period of at least `min_days` consecutive idle days before `today`, whether
    at the start, middle or end of the subscription term.
    """
    tables = Tables(spark, data_dir)
    return find_idle_periods(
        get_paid_subscriptions(tables.subscriptions, today),
        tables.feature_usage,
        min_days,
    )


def find_overlapping_periods(paid_subscriptions: DataFrame) -> DataFrame:
    """Find each account's maximal overlap periods in the output of `get_paid_subscriptions`."""
    measures = {"subscriptions": F.lit(1), "mrr_amount": F.col("mrr_amount")}
    with_account = paid_subscriptions.where(F.col("account_id").isNotNull())
    changes = level_changes(
        with_account, ["account_id"], F.col("start_date"), F.col("last_day"), measures
    )
    overlaps = accumulate_levels(changes, ["account_id"], list(measures)).where(
        F.col("subscriptions") > 1
    )
    peak_aggs = [
        F.max("subscriptions").alias("peak_subscriptions"),
        to_money(F.max("mrr_amount")).alias("peak_mrr"),
    ]
    periods = merge_intervals(overlaps, ["account_id"], "day", "last_day", peak_aggs)
    return periods.withColumnsRenamed({"day": "from_date", "last_day": "to_date"})


def overlapping_subscriptions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report possible double billing: periods in which an account pays for multiple subscriptions.

    Returns one row per contiguous past period with at least two active paid subscriptions,
    including its peak subscription count and peak total MRR.
    """
    return find_overlapping_periods(
        get_paid_subscriptions(Tables(spark, data_dir).subscriptions, today)
    )
