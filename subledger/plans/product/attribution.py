"""Usage-based attribution of subscription revenue to features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.measures import safe_divide, sum_columns
from subledger.functions.terms import is_active_on, is_priced
from subledger.sources.tables import Tables


def attribute_revenue(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Allocate each subscription's MRR to features in proportion to their monthly usage rows."""
    monthly_total = F.sum("usage_rows").over(
        Window.partitionBy("subscription_id", "usage_month")
    )
    return (
        usage.withColumn("usage_month", month_start("usage_date"))
        .groupBy("subscription_id", "usage_month", "feature_name")
        .agg(F.count("*").alias("usage_rows"))
        .join(subscriptions.where(is_priced()), "subscription_id")
        .where(F.col("usage_month") >= month_start("start_date"))
        .where(is_active_on(F.greatest("usage_month", "start_date")))
        .withColumn(
            "worth",
            F.col("mrr_amount") * safe_divide(F.col("usage_rows"), monthly_total),
        )
        .groupBy("usage_month", "feature_name")
        .agg(
            F.count("*").alias("subscriptions"),
            *sum_columns("usage_rows"),
            F.sum("worth").alias("attributed_usd"),
        )
    )


def revenue_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contracted revenue attributed to each feature per month, for comparing features.

    Covers priced subscriptions that were active at any point in the month. MRR from subscriptions
    with no usage is left unattributed.
    """
    tables = Tables(spark, data_dir)
    return attribute_revenue(tables.subscriptions, tables.feature_usage)
