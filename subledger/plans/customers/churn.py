"""Churn reasons, subscription survival and pre-churn activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from subledger.functions.measures import (
    sum_money,
    sum_money_columns,
    null_to_zero,
    safe_divide,
    total,
    sum_columns,
)
from subledger.functions.terms import is_trial
from subledger.operators.rows import union_by_name
from subledger.operators.skew import salted_join
from subledger.operators.timelines import (
    day_range_window,
    join_nearest,
    level_changes,
    cumulative_window,
)
from subledger.plans.models.activity import aggregate_account_usage_by_day
from subledger.settings import TODAY, day_before
from subledger.sources.tables import Tables

WIN_BACK_DAYS = 180


def summarize_churn_reasons(
    churn_events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Aggregate churn events and win-backs within `WIN_BACK_DAYS` by quarter and reason."""
    start_dates = subscriptions.select("account_id", "start_date").distinct()
    daily_churn = (
        churn_events.where(F.col("churn_date").isNotNull())
        .groupBy("account_id", "churn_date", "reason_code")
        .agg(
            F.count("*").alias("notices"),
            sum_money("refund_amount_usd").alias("refund_usd"),
            F.count_if("preceding_upgrade_flag").alias("after_upgrade"),
            F.count_if("preceding_downgrade_flag").alias("after_downgrade"),
        )
    )
    is_won_back = F.datediff("start_date", "churn_date") <= WIN_BACK_DAYS
    quarter_total = F.sum("notices").over(Window.partitionBy("churn_quarter"))
    return (
        join_nearest(
            daily_churn,
            start_dates,
            "account_id",
            "churn_date",
            "start_date",
            later=True,
        )
        .groupBy(F.trunc("churn_date", "quarter").alias("churn_quarter"), "reason_code")
        .agg(
            *sum_columns("notices"),
            F.count_distinct("account_id").alias("accounts"),
            *sum_money_columns("refund_usd"),
            *sum_columns("after_upgrade", "after_downgrade"),
            total(F.when(is_won_back, F.col("notices"))).alias("won_back"),
        )
        .withColumn("share", safe_divide(F.col("notices"), quarter_total))
    )


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn events, refunds and win-backs per quarter and reason.

    Identical events are deduplicated. An event counts as `won_back` if the account starts another
    subscription within 180 days.
    """
    tables = Tables(spark, data_dir)
    return summarize_churn_reasons(
        tables.staged_once("churn_events"), tables.subscriptions
    )


def survival_curves(subscriptions: DataFrame, today: date) -> DataFrame:
    """Compute Kaplan-Meier survival by tier and age in days, censoring terms active on `today`."""
    censor_date = F.lit(day_before(today))
    age_days = F.datediff(F.least("end_date", censor_date), "start_date") + 1
    conditional_survival = 1 - safe_divide(F.col("ended"), F.col("at_risk"))
    return (
        subscriptions.withColumn("age_days", age_days)
        .where(F.col("age_days") > 0)
        .groupBy("plan_tier", "age_days")
        .agg(
            F.count("*").alias("terms"),
            F.count_if(F.col("end_date") <= censor_date).alias("ended"),
        )
        .withColumn(
            "at_risk",
            F.sum("terms").over(cumulative_window(["plan_tier"], F.desc("age_days"))),
        )
        .where(F.col("ended") > 0)
        .select("plan_tier", "age_days", "at_risk", "ended")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(
                cumulative_window(["plan_tier"], "age_days")
            ),
        )
    )


def subscription_survival(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report survival curves of non-trial subscriptions by tier, right-censoring active ones.

    Returns one row per tier and age in days at which a subscription ended, with the Kaplan-Meier
    estimate of the probability of surviving past that age.
    """
    return survival_curves(
        Tables(spark, data_dir).subscriptions.where(~is_trial()), today
    )


def _recent_ticket_changes(tickets: DataFrame, lookback_days: int) -> DataFrame:
    """Return deltas in each account's distinct tickets submitted 1 to `lookback_days` days ago."""
    submitted = F.col("submitted_at")
    next_submitted = F.lead(submitted).over(
        Window.partitionBy("account_id", "ticket_id").orderBy(submitted)
    )
    # Cap each interval at the next submission date of the same ticket id to avoid double counting.
    intervals = (
        tickets.select("account_id", "ticket_id", submitted)
        .dropna()
        .distinct()
        .withColumn(
            "counts_through",
            F.least(F.date_add(submitted, lookback_days), next_submitted),
        )
    )
    first_day = F.date_add(submitted, 1)
    last_day = F.col("counts_through")
    return level_changes(
        intervals, ["account_id"], first_day, last_day, {"tickets": F.lit(1)}
    )


def activity_before(
    account_dates: DataFrame, daily_usage: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute trailing usage and tickets per distinct `account_id` and `day` in `account_dates`.

    `daily_usage` is the output of `aggregate_account_usage_by_day`.
    """

    def account_window(start_offset: int, end_offset: int) -> WindowSpec:
        return day_range_window(["account_id"], "day", start_offset, end_offset)

    target_dates = account_dates.dropna().distinct().withColumn("wanted", F.lit(True))
    usage_date = F.when(F.col("usage_rows") > 0, F.col("day"))
    unbounded = Window.unboundedPreceding
    return (
        union_by_name([target_dates, daily_usage, _recent_ticket_changes(tickets, 90)])
        .select(
            "account_id",
            "day",
            "wanted",
            null_to_zero(F.sum("usage_count").over(account_window(-30, -1))).alias(
                "usage_last_30"
            ),
            null_to_zero(F.sum("usage_count").over(account_window(-60, -31))).alias(
                "usage_prior_30"
            ),
            F.max(usage_date).over(account_window(unbounded, -1)).alias("last_used"),
            null_to_zero(F.sum("tickets").over(account_window(unbounded, 0))).alias(
                "tickets_last_90"
            ),
        )
        .where("wanted")
        .drop("wanted")
    )


def activity_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's usage and support activity in the weeks before it churned.

    Returns one row per account and churn date, with usage 1-30 and 31-60 days earlier, the last
    usage date, and the distinct ticket count over the preceding 90 days.
    """
    tables = Tables(spark, data_dir)
    churn_dates = tables.churn_events.select(
        "account_id", F.col("churn_date").alias("day")
    )
    churned_accounts = churn_dates.select("account_id").distinct()
    subscriptions = salted_join(
        tables.subscriptions,
        churned_accounts,
        ["account_id"],
        "inner",
        "subscription_id",
    )
    daily_usage = aggregate_account_usage_by_day(tables.feature_usage, subscriptions)
    activity = activity_before(churn_dates, daily_usage, tables.support_tickets)
    return activity.withColumnRenamed("day", "churn_date")
