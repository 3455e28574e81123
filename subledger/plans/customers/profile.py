"""Customer profile report with one row per account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import to_money, null_to_zero, sum_columns
from subledger.functions.terms import is_active_on
from subledger.plans.models.activity import with_account_id
from subledger.settings import TODAY, day_before
from subledger.sources.tables import Tables


def usage_by_account(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each account's usage count, last usage date and feature with the most usage rows."""
    agg_exprs = [
        *sum_columns("usage_rows", "usage_count"),
        F.max("last_used").alias("last_used"),
    ]
    usage_records = usage.withColumns(
        {"usage_rows": F.lit(1), "last_used": F.col("usage_date")}
    )
    usage_by_feature = usage_records.groupBy("subscription_id", "feature_name").agg(
        *agg_exprs
    )
    feature_sort_key = F.when(
        F.col("feature_name").isNotNull(),
        F.struct(-F.col("usage_rows"), "feature_name"),
    )
    return (
        with_account_id(usage_by_feature, subscriptions)
        .groupBy("account_id", "feature_name")
        .agg(*agg_exprs)
        .groupBy("account_id")
        .agg(*agg_exprs, F.min(feature_sort_key)["feature_name"].alias("top_feature"))
    )


def account_profile(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report subscription, usage, support and churn metrics per customer, for account managers.

    `current_mrr` is the MRR of subscriptions active on the day before `today`; all other metrics
    cover the full history. `top_feature` is the feature with the most usage rows.
    """
    tables = Tables(spark, data_dir)
    active_mrr = F.when(is_active_on(F.lit(day_before(today))), F.col("mrr_amount"))
    subscription_stats = tables.subscriptions.groupBy("account_id").agg(
        F.count("*").alias("subscriptions"), F.sum(active_mrr).alias("current_mrr")
    )
    ticket_counts = tables.support_tickets.groupBy("account_id").agg(
        F.count_distinct("ticket_id").alias("tickets")
    )
    churn_stats = tables.churn_events.groupBy("account_id").agg(
        F.count_distinct("churn_event_id").alias("churn_notices"),
        F.max("churn_date").alias("last_churn"),
    )
    return (
        tables.accounts.join(subscription_stats, "account_id", "left")
        .join(
            usage_by_account(tables.feature_usage, tables.subscriptions),
            "account_id",
            "left",
        )
        .join(ticket_counts, "account_id", "left")
        .join(churn_stats, "account_id", "left")
        .select(
            "account_id",
            "account_name",
            null_to_zero("subscriptions").alias("subscriptions"),
            to_money("current_mrr").alias("current_mrr"),
            null_to_zero("usage_count").alias("usage_count"),
            "last_used",
            "top_feature",
            null_to_zero("tickets").alias("tickets"),
            null_to_zero("churn_notices").alias("churn_notices"),
            "last_churn",
        )
    )
