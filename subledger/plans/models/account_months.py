"""Monthly expected revenue, actual revenue and payment status per account.

The totals match those of `build_subscription_months`, but are computed without expanding
subscriptions into months. Each subscription changes its account's revenue at most three times: when
it starts, stops paying and ends. Cumulative sums of these changes give the monthly totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import month_date, month_number
from subledger.functions.measures import (
    flag,
    to_money,
    sum_money,
    sum_money_columns,
    total,
    sum_columns,
)
from subledger.operators.rows import union_by_name
from subledger.operators.spines import expand_months, repartition_for_expansion
from subledger.operators.timelines import cumulative_window
from subledger.plans.models.observation import Observation
from subledger.settings import FALLBACK_STATUS
from subledger.sources.calendar import Calendar
from subledger.sources.tables import Tables

# Payment statuses in the revenue mart, in rule evaluation order.
PAYMENT_STATUSES = (
    "Before Activate",
    "First Payment",
    "Retain",
    "Stop Paying",
    "Reactivate",
    "Expansion",
    "Contraction",
    "Suspended",
)

MONTHLY_MART_COLUMNS = [
    "account_id",
    "cal_month",
    "mrr_amount",
    "act_month_usd",
    "usage_count",
    "is_started",
    "is_churned",
    "payment_status",
]


def build_account_ledger(
    tables: Tables, calendar: Calendar, with_usage: bool = False
) -> DataFrame:
    """Build one row per account and `calendar` month, including the null `account_id`.

    `subscriptions` is the cumulative count of started subscriptions, including ended ones.
    `refund_amount_usd` is the month's `refund_usd` multiplied by that count. Usage is by far the
    largest input, so it is only read, and `usage_count` only returned, if `with_usage` is set.
    """
    running_window = cumulative_window(["account_id"], "since")
    next_change_month = F.lead("since").over(
        Window.partitionBy("account_id").orderBy("since")
    )
    events = repartition_for_expansion(
        _aggregate_account_events(tables, calendar, with_usage), "account_id"
    )
    intervals = _calculate_revenue_changes(events, calendar).withColumns(
        {
            "through": next_change_month - 1,
            "subscriptions": F.sum("starts").over(running_window),
            "mrr_amount": to_money(F.sum("billed_change").over(running_window)),
            "paid_usd": to_money(F.sum("paid_change").over(running_window)),
        }
    )

    def monthly_value(name: str) -> Column:
        return F.when(F.col("month") == F.col("since"), F.col(name)).otherwise(0)

    refund_amount = to_money(monthly_value("refund_usd") * F.col("subscriptions"))
    ledger = expand_months(
        intervals, calendar, F.col("since"), F.col("through")
    ).select(
        "account_id",
        "month",
        month_date("month").alias("cal_month"),
        "subscriptions",
        flag((monthly_value("notices") > 0) & (F.col("subscriptions") > 0)).alias(
            "is_churned"
        ),
        flag(monthly_value("starts") > 0).alias("is_started"),
        "mrr_amount",
        to_money(monthly_value("refund_usd")).alias("refund_usd"),
        refund_amount.alias("refund_amount_usd"),
        to_money(F.col("paid_usd") - refund_amount).alias("act_month_usd"),
        monthly_value("usage_count").alias("usage_count"),
    )
    return ledger if with_usage else ledger.drop("usage_count")


def _aggregate_account_events(
    tables: Tables, calendar: Calendar, with_usage: bool
) -> DataFrame:
    """Aggregate starts, churn and usage by account, `month` and first unbilled month.

    Months outside the calendar are clamped to one bucket on either side. Each account has at most
    one row per pair of months, regardless of its subscription count.
    """

    def clamp_month(month: Column) -> Column:
        capped_month = F.least(month, F.lit(calendar.last_month + 1))
        return F.greatest(capped_month, F.lit(calendar.first_month - 1))

    terms = tables.subscriptions.dropna(subset=["start_date"]).withColumn(
        "start_month", clamp_month(month_number("start_date"))
    )
    start_events = terms.select(
        "account_id",
        F.col("start_month").alias("month"),
        F.greatest("start_month", clamp_month(month_number("end_date") + 1)).alias(
            "billed_until"
        ),
        F.lit(1).alias("starts"),
        "mrr_amount",
        F.lit(0).alias("usage_count"),
    )
    churn_events = tables.churn_events.select(
        "account_id",
        month_number("churn_date").alias("month"),
        F.lit(1).alias("notices"),
        F.col("refund_amount_usd").alias("refund_usd"),
    ).where(F.col("account_id").isNotNull() & calendar.lists_month(F.col("month")))
    event_dfs = [start_events, churn_events]
    if with_usage:
        event_dfs.append(_usage_since_start(tables.usage_months, terms))
    return (
        union_by_name(event_dfs)
        .groupBy(
            "account_id",
            "month",
            F.coalesce("billed_until", "month").alias("billed_until"),
        )
        .agg(
            *sum_columns("starts", "notices", "usage_count"),
            *sum_money_columns("mrr_amount", "refund_usd"),
        )
    )


def _usage_since_start(usage_months: DataFrame, terms: DataFrame) -> DataFrame:
    """Map monthly usage to accounts. Undated usage and usage before the start month count as 0."""
    usage_month = F.col("month")
    start_month = F.col("start_month")
    return usage_months.join(terms, "subscription_id").select(
        "account_id",
        F.greatest(usage_month, start_month).alias("month"),
        F.when(usage_month >= start_month, F.col("usage_count")).alias("usage_count"),
    )


def _calculate_revenue_changes(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute deltas per account and month (`since`), always including the first calendar month."""
    lookahead_window = Window.partitionBy("account_id").orderBy(F.desc("month"))
    next_churn = F.min(F.when(F.col("notices") > 0, F.col("month"))).over(
        lookahead_window
    )
    change_months = F.array(
        "month", "paid_until", "billed_until", F.lit(calendar.first_month)
    )

    def value_at(month_col: str, value_col: str) -> Column:
        return F.when(F.col("since") == F.col(month_col), F.col(value_col)).otherwise(0)

    def sum_mrr_changes(end_col: str) -> Column:
        return sum_money(
            value_at("month", "mrr_amount") - value_at(end_col, "mrr_amount")
        )

    return (
        events.withColumn("paid_until", F.least("billed_until", next_churn + 1))
        .withColumn("since", F.explode(F.array_distinct(change_months)))
        .groupBy("account_id", "since")
        .agg(
            *(
                total(value_at("month", c)).alias(c)
                for c in ("starts", "notices", "usage_count")
            ),
            sum_money(value_at("month", "refund_usd")).alias("refund_usd"),
            sum_mrr_changes("billed_until").alias("billed_change"),
            sum_mrr_changes("paid_until").alias("paid_change"),
        )
    )


def deduplicate_refunds(ledger: DataFrame) -> DataFrame:
    """Deduct each refund once per account instead of once per subscription."""
    refund_amount = to_money(F.when(F.col("subscriptions") > 0, F.col("refund_usd")))
    net_revenue = F.col("act_month_usd") + F.col("refund_amount_usd") - refund_amount
    return ledger.withColumns(
        {"refund_amount_usd": refund_amount, "act_month_usd": to_money(net_revenue)}
    )


def filter_paying_accounts(ledger: DataFrame) -> DataFrame:
    """Keep all months for accounts whose total expected and actual revenue are both positive."""
    account_window = Window.partitionBy("account_id")
    is_paying = (F.sum("mrr_amount").over(account_window) > 0) & (
        F.sum("act_month_usd").over(account_window) > 0
    )
    return (
        ledger.dropna(subset=["account_id"])
        .withColumn("pays", is_paying)
        .where("pays")
        .drop("pays")
    )


def previous_revenue() -> Column:
    """Return the actual revenue from the account's previous row, defaulting to 0."""
    return to_money(
        F.lag("act_month_usd").over(Window.partitionBy("account_id").orderBy("month"))
    )


def with_payment_status(ledger: DataFrame) -> DataFrame:
    """Add `payment_status` and `previous_usd` (the previous row's actual revenue, or 0).

    The status depends only on actual revenue; starts and churn have their own flags.
    """
    current = F.col("act_month_usd")
    previous = F.col("previous_usd")
    running_window = cumulative_window(["account_id"], "month")
    lookback_cols = {
        "previous_usd": previous_revenue(),
        "_best": F.max(current).over(running_window),
        "_payments": F.count_if(current != 0).over(running_window),
    }
    status = (
        F.when(F.col("_best") == 0, "Before Activate")
        .when((current != 0) & (F.col("_payments") == 1), "First Payment")
        .when((current != 0) & (current == previous), "Retain")
        .when((current == 0) & (previous > 0), "Stop Paying")
        .when((current != 0) & (previous == 0), "Reactivate")
        .when(current > previous, "Expansion")
        .when(current < previous, "Contraction")
        .when((current == 0) & (previous == 0), "Suspended")
        .otherwise(FALLBACK_STATUS)
    )
    return (
        ledger.withColumns(lookback_cols)
        .withColumn("payment_status", status)
        .drop("_best", "_payments")
    )


def build_revenue_history(tables: Tables) -> DataFrame:
    """Build revenue mart rows for reports, adding `month` and `previous_usd` and omitting usage."""
    ledger = build_account_ledger(tables, Observation(tables).reported)
    return filter_paying_accounts(with_payment_status(ledger))


def build_monthly_mart_rows(tables: Tables, observation: Observation) -> DataFrame:
    """Build revenue mart rows in the stored table's schema."""
    ledger = build_account_ledger(tables, observation.reported, with_usage=True)
    return filter_paying_accounts(with_payment_status(ledger)).select(
        MONTHLY_MART_COLUMNS
    )


def account_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, refunds and usage per account, including those the mart excludes.

    Each account's rows begin with its first subscription; subscriptions with a null `account_id`
    form one group. `subscriptions` includes ended subscriptions, and the month's full refund is
    deducted once per subscription.
    """
    tables = Tables(spark, data_dir).summarized()
    ledger = build_account_ledger(tables, Observation(tables).observed, with_usage=True)
    return ledger.where(F.col("subscriptions") > 0).select(
        "account_id",
        F.col("cal_month").alias("month_trunc"),
        "subscriptions",
        "is_churned",
        "is_started",
        "mrr_amount",
        "refund_amount_usd",
        "act_month_usd",
        "usage_count",
    )
