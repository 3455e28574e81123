"""Contracted MRR based only on subscription start and end dates. Churn notices are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.measures import flag, to_money, sum_money, sum_money_columns
from subledger.functions.terms import is_priced
from subledger.operators.rows import union_by_name
from subledger.operators.timelines import level_changes, levels_on, cumulative_window
from subledger.sources.tables import Tables


def sum_active_contracts_by_day(subscriptions: DataFrame, days: DataFrame) -> DataFrame:
    """Return active subscriptions, distinct accounts, seats and MRR for each `day` in `days`.

    Each subscription contributes a positive delta on its start date and a negative delta after
    its end date. An account is counted while it has at least one active subscription.
    """
    measures = {
        "subscriptions": F.lit(1),
        "seats": F.col("seats").cast("bigint"),
        "mrr_amount": F.col("mrr_amount"),
    }
    deltas = level_changes(
        subscriptions, ["account_id"], F.col("start_date"), F.col("end_date"), measures
    ).withColumn(
        "held", F.sum("subscriptions").over(cumulative_window(["account_id"], "day"))
    )
    active_count = F.col("held")
    previous_count = F.col("held") - F.col("subscriptions")
    account_delta = F.when(
        F.col("account_id").isNotNull(),
        flag(active_count > 0) - flag(previous_count > 0),
    )
    measure_cols = ["subscriptions", "accounts", "seats", "mrr_amount"]
    daily_totals = levels_on(
        days, deltas.withColumn("accounts", account_delta), [], measure_cols
    )
    return daily_totals.withColumn("mrr_amount", to_money("mrr_amount"))


def daily_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contracted MRR, subscriptions, seats and accounts for every calendar day.

    Counts subscriptions active by their contract dates, including trials, ignoring churn notices.
    """
    tables = Tables(spark, data_dir)
    days = tables.raw("calendar").select(F.col("cl_date").alias("day"))
    return sum_active_contracts_by_day(tables.subscriptions, days).withColumnRenamed(
        "day", "cl_date"
    )


def _calculate_month_end_mrr_changes(subscriptions: DataFrame) -> DataFrame:
    """Return each `change` in an account's month-end MRR and the resulting MRR (`after`)."""
    last_month_end = F.date_sub(month_start(F.date_add("end_date", 1)), 1)
    deltas = level_changes(
        subscriptions.where(is_priced() & F.isnotnull("account_id")),
        ["account_id"],
        month_start("start_date"),
        last_month_end,
        {"change": F.col("mrr_amount")},
    )
    running_window = cumulative_window(["account_id"], "day")
    return deltas.select(
        F.col("day").alias("cal_month"),
        "change",
        F.sum("change").over(running_window).alias("after"),
        (F.count("*").over(running_window) == 1).alias("is_first"),
    )


def build_mrr_bridge(subscriptions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calculate the signed movements from opening to closing MRR for each month in `calendar`."""
    change = F.col("change")
    mrr_after = F.col("after")
    is_first = F.col("is_first")
    movements = {
        "new_usd": is_first,
        "returned_usd": ~is_first & (mrr_after == change),
        "expansion_usd": (change > 0) & (mrr_after > change),
        "contraction_usd": (change < 0) & (mrr_after > 0),
        "lost_usd": mrr_after == 0,
    }
    calendar_months = calendar.select(
        month_start("cl_date").alias("cal_month"), F.lit(True).alias("listed")
    )
    closing_mrr = F.sum(change).over(cumulative_window([], "cal_month"))
    return (
        union_by_name(
            [_calculate_month_end_mrr_changes(subscriptions), calendar_months]
        )
        .groupBy("cal_month")
        .agg(
            F.bool_or("listed").alias("listed"),
            *sum_money_columns("change"),
            *(
                sum_money(F.when(condition, change)).alias(name)
                for name, condition in movements.items()
            ),
        )
        .withColumns(
            {
                "opening_usd": to_money(closing_mrr - change),
                "closing_usd": to_money(closing_mrr),
            }
        )
        .where("listed")
        .select("cal_month", "opening_usd", *movements, "closing_usd")
    )


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly MRR bridge: new, reactivation, expansion, contraction and churn.

    Compares each account's active priced subscriptions at consecutive month ends. Unlike in
    `mrr_movements`, same-price renewals and refunds therefore do not count as movements.
    """
    tables = Tables(spark, data_dir)
    return build_mrr_bridge(tables.subscriptions, tables.raw("calendar"))
