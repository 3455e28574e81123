"""Revenue breakdowns by segment and account, and gaps between contracted and actual revenue."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import (
    to_money,
    sum_money,
    sum_money_columns,
    safe_divide,
    sum_columns,
)
from subledger.operators.ordered import (
    GroupSum,
    RunningSum,
    assign_ranges,
    with_ordered_columns,
)
from subledger.plans.models.account_months import (
    build_account_ledger,
    filter_paying_accounts,
    with_payment_status,
    deduplicate_refunds,
)
from subledger.plans.models.observation import Observation
from subledger.plans.models.stored_marts import load_revenue_history
from subledger.plans.models.subscription_months import build_subscription_months
from subledger.sources.tables import Tables

SEGMENTS = ("industry", "country", "referral_source")


def build_segment_cube(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate yearly paying accounts and revenue for every subset of `SEGMENTS`.

    `rolled_up` is a bitmask of the rolled-up segments, with the first segment as the highest bit.
    Accounts are pre-aggregated by all segments, so the grouping sets only expand aggregated rows.
    """
    revenue_aggs = sum_money_columns("mrr_amount", "act_month_usd")
    grouping_sets = [
        ["cal_year", *subset]
        for size in range(len(SEGMENTS) + 1)
        for subset in combinations(SEGMENTS, size)
    ]
    return (
        history.groupBy("account_id", F.year("cal_month").alias("cal_year"))
        .agg(F.bool_or(F.col("act_month_usd") > 0).alias("pays"), *revenue_aggs)
        .join(accounts.select("account_id", *SEGMENTS), "account_id", "left")
        .groupBy("cal_year", *SEGMENTS)
        .agg(F.count_if("pays").alias("paying_accounts"), *revenue_aggs)
        .groupingSets(grouping_sets, "cal_year", *SEGMENTS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_columns("paying_accounts"),
            *revenue_aggs
        )
        .select(
            "cal_year",
            "rolled_up",
            *SEGMENTS,
            "paying_accounts",
            "mrr_amount",
            "act_month_usd"
        )
    )


def revenue_by_segment(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report yearly revenue by industry, country and referral source, with all subtotals.

    Subtotal rows have nulls in their rolled-up columns. The `rolled_up` bitmask distinguishes
    these from missing values: 4 for industry, 2 for country and 1 for referral source.
    """
    return build_segment_cube(
        load_revenue_history(spark, data_dir, warehouse),
        Tables(spark, data_dir).accounts,
    )


def rank_by_revenue(history: DataFrame) -> DataFrame:
    """Rank accounts by descending lifetime revenue, then by ID, and add the cumulative share."""
    lifetime_revenue = F.col("act_total")
    account_totals = history.groupBy("account_id").agg(
        sum_money("act_month_usd").alias("act_total")
    )
    order_cols = ["largest_first", "account_id"]
    ranked = with_ordered_columns(
        assign_ranges(
            account_totals.withColumn("largest_first", -lifetime_revenue), *order_cols
        ),
        keys=[],
        order=order_cols,
        revenue_rank=RunningSum(F.lit(1)),
        running_usd=RunningSum(lifetime_revenue),
        all_usd=GroupSum(lifetime_revenue),
    )
    return ranked.select(
        "account_id",
        "act_total",
        "revenue_rank",
        to_money("running_usd").alias("running_usd"),
        safe_divide(F.col("running_usd"), F.col("all_usd")).alias("running_share"),
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank all paying accounts by lifetime revenue to show revenue concentration.

    `running_share` is the cumulative share of total revenue up to and including each account.
    """
    return rank_by_revenue(load_revenue_history(spark, data_dir, warehouse))


def revenue_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the gap between expected and actual revenue into churn and refunds, by month and tier.

    Covers all subscriptions, including those of accounts excluded from the mart. `realization` is
    the ratio of actual to expected revenue.
    """
    tables = Tables(spark, data_dir)
    return (
        build_subscription_months(tables, Observation(tables).observed)
        .groupBy("month_trunc", "plan_tier")
        .agg(
            sum_money("mrr_amount").alias("expected_usd"),
            sum_money("churn_loss_usd").alias("churn_loss_usd"),
            sum_money("refund_amount_usd").alias("refund_usd"),
            sum_money("act_month_usd").alias("actual_usd"),
        )
        .withColumn(
            "realization", safe_divide(F.col("actual_usd"), F.col("expected_usd"))
        )
    )


def refund_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue understated by deducting an account's full refund from each subscription.

    Returns one row per account and month with a refund. `corrected_usd` is the revenue with the
    refund deducted only once.
    """
    tables = Tables(spark, data_dir)
    refund = F.col("refund_usd")
    deducted = F.col("refund_amount_usd")
    ledger = build_account_ledger(tables, Observation(tables).observed)
    return ledger.where(deducted != 0).select(
        "account_id",
        F.col("cal_month").alias("month_trunc"),
        "subscriptions",
        refund,
        deducted.alias("deducted_usd"),
        "act_month_usd",
        to_money(F.col("act_month_usd") + deducted - refund).alias("corrected_usd"),
    )


def single_refund_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the revenue mart's accounts, amounts and statuses, deducting each refund once.

    `mart_usd` is the actual revenue under the mart's original logic, for comparison.
    """
    tables = Tables(spark, data_dir)
    ledger = build_account_ledger(tables, Observation(tables).reported)
    corrected = deduplicate_refunds(
        ledger.withColumn("mart_usd", F.col("act_month_usd"))
    )
    return filter_paying_accounts(with_payment_status(corrected)).select(
        "account_id",
        "cal_month",
        "mrr_amount",
        "act_month_usd",
        "mart_usd",
        "payment_status",
    )
