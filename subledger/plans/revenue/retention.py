"""Revenue and account retention metrics. `history` is the output of `build_revenue_history`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import month_date
from subledger.functions.measures import sum_money, sum_money_columns, safe_divide
from subledger.plans.models.stored_marts import load_revenue_history


def calculate_revenue_retention(
    history: DataFrame, lookback_months: int = 12
) -> DataFrame:
    """Calculate monthly revenue retention for accounts that paid `lookback_months` earlier.

    Net retention uses their current revenue; gross retention excludes expansion and refunds.
    """
    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy("month")
        .rangeBetween(-lookback_months, -lookback_months)
    )
    current_revenue = F.col("act_month_usd")
    base_revenue = F.col("base_usd")
    return (
        history.withColumn("base_usd", F.max(current_revenue).over(lookback_window))
        .where(base_revenue > 0)
        .groupBy("cal_month")
        .agg(
            F.count("*").alias("base_accounts"),
            sum_money(base_revenue).alias("base_usd"),
            sum_money(current_revenue).alias("current_usd"),
            sum_money(
                F.least(F.greatest(current_revenue, F.lit(0)), base_revenue)
            ).alias("kept_usd"),
        )
        .withColumn("net_retention", safe_divide(F.col("current_usd"), base_revenue))
        .withColumn("gross_retention", safe_divide(F.col("kept_usd"), base_revenue))
    )


def net_revenue_retention(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report year-over-year net and gross revenue retention for each month.

    Tracks the accounts that paid twelve months earlier. Net retention uses their current revenue;
    gross retention clamps each account's current revenue between 0 and its prior-year amount.
    """
    return calculate_revenue_retention(load_revenue_history(spark, data_dir, warehouse))


def build_retention_triangle(history: DataFrame) -> DataFrame:
    """Aggregate paying accounts and revenue by first-payment month and cohort age in months."""
    is_paying = F.col("act_month_usd") > 0
    first_paid_month = F.min(F.when(is_paying, F.col("month"))).over(
        Window.partitionBy("account_id")
    )
    return (
        history.withColumn("cohort", first_paid_month)
        .withColumn("months_since", F.col("month") - F.col("cohort"))
        .where(F.col("months_since") >= 0)
        .groupBy(month_date("cohort").alias("cohort_month"), "months_since")
        .agg(
            F.count("*").alias("cohort_accounts"),
            F.count_if(is_paying).alias("paying_accounts"),
            *sum_money_columns("act_month_usd"),
        )
        .withColumn(
            "retention", safe_divide(F.col("paying_accounts"), F.col("cohort_accounts"))
        )
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the retention triangle: paying accounts and their revenue by cohort and age.

    Accounts are assigned to cohorts by their first month of positive revenue. An account that
    reactivates after a pause is counted again in every month in which it pays.
    """
    return build_retention_triangle(load_revenue_history(spark, data_dir, warehouse))
