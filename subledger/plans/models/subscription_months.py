"""Intermediate models of monthly billing, usage and revenue per subscription.

Churn and refunds are recorded per account and applied in full to each of its subscriptions. The
churn month is still paid, but later months are not, even if the account reactivates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_date, month_number, month_start
from subledger.functions.measures import MONEY, flag, to_money, null_to_zero
from subledger.operators.skew import salted_join
from subledger.operators.spines import (
    expand_months,
    collect_month_map,
    repartition_for_expansion,
)
from subledger.plans.models.observation import Observation
from subledger.settings import OPEN_END_DATE
from subledger.sources.calendar import Calendar
from subledger.sources.tables import Tables

_TERM_COLUMNS = [
    "subscription_id",
    "account_id",
    "month_trunc",
    "start_date",
    "end_date",
]
_AMOUNT_COLUMNS = ["mrr_amount", "refund_amount_usd", "usage_count"]
FACT_COLUMNS = [*_TERM_COLUMNS, "is_churned", "churn_flg", *_AMOUNT_COLUMNS]
REVENUE_COLUMNS = [
    *_TERM_COLUMNS,
    "churn_flg",
    *_AMOUNT_COLUMNS,
    "is_churned",
    "is_started",
    "act_month_usd",
]


def sum_usage_by_month(tables: Tables) -> DataFrame:
    """Return the usage count per subscription and month, keeping null keys."""
    usage_month = month_date("month").alias("usage_month")
    return tables.usage_months.select("subscription_id", usage_month, "usage_count")


def sum_refunds_by_month(churn_events: DataFrame) -> DataFrame:
    """Count churn notices and sum refunds per account and month, keeping null keys."""
    return churn_events.groupBy(
        "account_id", month_start("churn_date").alias("churn_month")
    ).agg(
        F.count("*").alias("churn_rows"),
        F.sum("refund_amount_usd").cast(MONEY).alias("refund_amount_usd"),
    )


def build_subscription_months(tables: Tables, calendar: Calendar) -> DataFrame:
    """Build one row per subscription and `calendar` month from its start, continuing past its end.

    Includes the columns of both intermediate models, the plan tier and revenue lost to churn.
    Refunds and usage are joined as maps before the monthly expansion, so the monthly rows are never
    shuffled, and the usage scan is pruned if the caller drops `usage_count`.
    """
    churn_months = (
        sum_refunds_by_month(tables.churn_events)
        .withColumn("month", month_number("churn_month"))
        .where(calendar.lists_month(F.col("month")))
    )
    refunds = collect_month_map(
        churn_months, "account_id", "refund_amount_usd", "refunds"
    )
    usage = collect_month_map(
        tables.usage_months, "subscription_id", "usage_count", "usage"
    )

    month = F.col("month")
    start_month = F.col("start_month")
    terms = tables.subscriptions.withColumns(
        {
            "start_month": month_number("start_date"),
            "end_date": F.coalesce("end_date", F.lit(OPEN_END_DATE)),
        }
    )
    terms = salted_join(
        terms, refunds, ["account_id"], "left", "subscription_id"
    ).withColumn(
        "first_churn",
        F.array_min(F.filter(F.map_keys("refunds"), lambda m: m >= start_month)),
    )
    terms = repartition_for_expansion(terms, "subscription_id").join(
        usage, "subscription_id", "left"
    )

    billed_mrr = F.when(month <= month_number("end_date"), F.col("mrr_amount"))
    net_revenue = (
        F.col("mrr_amount") - F.col("churn_loss_usd") - F.col("refund_amount_usd")
    )
    return (
        expand_months(terms, calendar, start_month)
        .withColumns(
            {
                "month_trunc": month_date(month),
                "is_started": flag(month == start_month),
                "is_churned": flag(F.map_contains_key("refunds", month)),
                "churn_flg": flag(month >= F.col("first_churn")),
                "mrr_amount": to_money(billed_mrr),
                "churn_loss_usd": to_money(
                    F.when(month > F.col("first_churn"), billed_mrr)
                ),
                "refund_amount_usd": to_money(F.try_element_at("refunds", month)),
                "usage_count": null_to_zero(F.try_element_at("usage", month)),
            }
        )
        .withColumn("act_month_usd", to_money(net_revenue))
        .select(*REVENUE_COLUMNS, "plan_tier", "churn_loss_usd")
    )


def usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly usage per subscription. No rows are dropped, so totals match the source."""
    return sum_usage_by_month(Tables(spark, data_dir))


def refund_by_account_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn notices and refunds per account and month, before the join to subscriptions."""
    return sum_refunds_by_month(Tables(spark, data_dir).churn_events)


def subscription_month_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gapless monthly series of MRR, churn, refunds and usage per subscription.

    The series continues past the subscription's end with an MRR of 0. `is_churned` flags months in
    which the account has a churn notice, and `churn_flg` stays 1 from the first such month onward.
    """
    tables = Tables(spark, data_dir).summarized()
    return build_subscription_months(tables, Observation(tables).observed).select(
        FACT_COLUMNS
    )


def actual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per subscription, net of churn and refunds.

    Has the same rows as `subscription_month_fact`. `act_month_usd` is the MRR (0 after the first
    churn month) minus the account's refunds for the month, and may be negative.
    """
    tables = Tables(spark, data_dir).summarized()
    return build_subscription_months(tables, Observation(tables).observed).select(
        REVENUE_COLUMNS
    )
