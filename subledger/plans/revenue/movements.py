"""Month-over-month changes in revenue and account status.

`history` is the output of `build_revenue_history`: one row per paying account and month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.measures import sum_money, sum_money_columns, safe_divide
from subledger.plans.models.stored_marts import load_revenue_history


def _change() -> Column:
    return F.col("act_month_usd") - F.col("previous_usd")


def sum_by_status(history: DataFrame) -> DataFrame:
    """Aggregate accounts, revenue and month-over-month change by month and payment status."""
    return history.groupBy("cal_month", "payment_status").agg(
        F.count("*").alias("accounts"),
        *sum_money_columns("mrr_amount", "act_month_usd"),
        sum_money(_change()).alias("act_change"),
    )


def mrr_movements(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report monthly revenue movements: new, expansion, contraction, churn and reactivation.

    Returns one row per month and payment status. A month's `act_change` values sum to the change
    in total actual revenue.
    """
    return sum_by_status(load_revenue_history(spark, data_dir, warehouse))


def count_starts_and_churns(history: DataFrame) -> DataFrame:
    """Count monthly started, churned and paying accounts. Churn rate uses prior-month payers."""
    is_churned = F.col("is_churned") == 1
    is_paying = F.col("act_month_usd") > 0
    was_paying = F.col("previous_usd") > 0
    return history.groupBy("cal_month").agg(
        F.sum("is_started").alias("started_accounts"),
        F.count_if(is_churned).alias("churned_accounts"),
        F.count_if(is_paying).alias("paying_accounts"),
        (F.count_if(is_paying) - F.count_if(was_paying)).alias("net_change"),
        safe_divide(F.count_if(was_paying & is_churned), F.count_if(was_paying)).alias(
            "churn_rate"
        ),
    )


def starts_and_churns(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report monthly account starts and churn alongside the number of paying accounts.

    `churn_rate` is the share of prior-month paying accounts with a churn notice in the month.
    """
    return count_starts_and_churns(load_revenue_history(spark, data_dir, warehouse))


def count_transitions(history: DataFrame) -> DataFrame:
    """Count accounts' month-to-month payment status transitions, including self-transitions."""
    account_window = Window.partitionBy("account_id").orderBy("month")
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        history.withColumn("from_status", F.lag("payment_status").over(account_window))
        .where(F.col("from_status").isNotNull())
        .groupBy("from_status", F.col("payment_status").alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("account_id").alias("accounts"),
            sum_money(_change()).alias("act_change"),
        )
        .withColumn("share", safe_divide(F.col("transitions"), outgoing_total))
    )


def payment_status_transitions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report the frequency and revenue impact of each payment status transition.

    Includes self-transitions. `share` is relative to all transitions with the same `from_status`.
    """
    return count_transitions(load_revenue_history(spark, data_dir, warehouse))
