"""Streaming alerts for revenue leakage and post-churn usage."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import sum_columns
from subledger.operators.rows import union_by_name
from subledger.operators.spines import expand_days
from subledger.operators.timelines import day_range_window
from subledger.plans.leakage.improper_use import get_leakage_months
from subledger.plans.models.activity import aggregate_account_usage_by_day
from subledger.plans.models.usage_audit import UsageAudit, usage_status
from subledger.session import persisted
from subledger.settings import AUDIT_START
from subledger.sources.tables import Tables
from subledger.streaming.runner import (
    AVAILABLE_NOW,
    MonthPartitionedTable,
    TriggerConfig,
    StreamJob,
)

POST_CHURN_WINDOW_DAYS = 30


def build_leakage_alerts(audit: UsageAudit, usage: DataFrame) -> DataFrame:
    """Return one alert per subscription and day with improper `usage`."""
    return expand_days(
        get_leakage_months(audit, usage), "cal_month", F.col("leak_days")
    ).select(
        "subscription_id",
        F.col("cl_date").alias("usage_date"),
        "account_id",
        usage_status(F.col("day"), is_used=F.lit(True)).alias("usage_status"),
    )


def stream_leakage_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    audit_start: date = AUDIT_START,
) -> DataFrame:
    """Emit one alert per subscription and day with usage before its start or after churn or expiry.

    Usage is checked against a snapshot of subscriptions and churn taken at job start. The stored
    alerts are the only accumulated state; valid usage adds none. Each batch reads only the terms
    for its subscriptions and the alerts for its dates.
    """
    job = StreamJob(
        "stream_leakage_alerts", Tables(spark, data_dir), warehouse, trigger
    )
    audit = UsageAudit.of(job.tables, audit_start)
    terms = job.keyed_table("terms", "subscription_id")
    terms.replace(audit.terms.drop("repeats"))
    alerts_table = job.dated_table("alerts", "usage_date")

    def process_batch(usage: DataFrame, batch_id: int) -> None:
        alerts = build_leakage_alerts(replace(audit, terms=terms.near(usage)), usage)
        alerts_table.append_new(alerts, ["subscription_id", "usage_date"], batch_id)

    job.run(
        job.source("feature_usage").select("subscription_id", "usage_date"),
        process_batch,
    )
    return alerts_table.read()


def find_post_churn_usage(churns: DataFrame, daily_usage: DataFrame) -> DataFrame:
    """Aggregate usage in the `POST_CHURN_WINDOW_DAYS` after each churn, omitting churns with none.

    Both inputs have one or a few rows per `account_id` and `day`.
    """
    post_churn_window = day_range_window(
        ["account_id"], "day", 1, POST_CHURN_WINDOW_DAYS
    )
    is_usage = F.col("usage_rows").isNotNull()
    return (
        union_by_name([churns, daily_usage.join(churns, "account_id", "left_semi")])
        .select(
            "account_id",
            F.when(~is_usage, F.col("day")).alias("churn_date"),
            F.sum("usage_rows").over(post_churn_window).alias("usage_rows"),
            F.sum("usage_count").over(post_churn_window).alias("usage_count"),
            F.max(F.when(is_usage, F.col("day")))
            .over(post_churn_window)
            .alias("last_used"),
        )
        .dropna(subset=["churn_date", "last_used"])
    )


def _deduplicate_churn_notices(churns: DataFrame) -> DataFrame:
    return churns.groupBy("account_id", "day").agg(F.min("batch").alias("batch"))


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("account_id", "churn_date").agg(
        *sum_columns("usage_rows", "usage_count"), F.max("last_used").alias("last_used")
    )


def _get_prior_batch_usage(
    churns: DataFrame, daily_usage: MonthPartitionedTable, batch_id: int
) -> DataFrame:
    """Return usage from batches before `batch_id` for the post-churn windows of `churns`."""
    window_dates = F.explode(
        F.array(*(F.date_add("day", n) for n in range(1, POST_CHURN_WINDOW_DAYS + 1)))
    )
    return (
        daily_usage.on_days_of(
            churns.select("day").distinct().select(window_dates.alias("day"))
        )
        .where(F.col("batch") < batch_id)
        .join(churns, "account_id", "left_semi")
        .groupBy("account_id", "day")
        .agg(*sum_columns("usage_rows", "usage_count"))
    )


def stream_use_after_churn(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match the churn and usage streams to find accounts that use the service after churning.

    Either side may arrive first. A stream-stream join would keep every usage row in state
    indefinitely, so this job stores daily totals per account in a table instead. New usage is
    matched to its accounts' churns, and new churns to the stored usage in their post-churn windows.
    """
    job = StreamJob(
        "stream_use_after_churn", Tables(spark, data_dir), warehouse, trigger
    )
    account_lookup = job.keyed_table("owners", "subscription_id")
    account_lookup.replace(
        job.tables.subscriptions.select("subscription_id", "account_id")
    )
    churns = job.keyed_table("churns", "account_id")
    daily_usage = job.dated_table("usage_days", "day")
    result = job.table("use_after_churn", _aggregate_matches)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint")
        notices = batch_df.select(
            "account_id", F.col("churn_date").alias("day")
        ).dropna()
        with (
            persisted(notices.distinct()) as notices,
            persisted(
                aggregate_account_usage_by_day(batch_df, account_lookup.near(batch_df))
            ) as usage,
        ):
            churns.merge(
                notices.withColumn("batch", batch_id_col),
                _deduplicate_churn_notices,
                batch_id,
            )
            daily_usage.append(usage.withColumn("batch", batch_id_col), batch_id)
            matches = [find_post_churn_usage(churns.matching(usage), usage)]
            if batch_id > 0:
                new_churns = churns.near(notices).where(F.col("batch") == batch_id)
                matches.append(
                    find_post_churn_usage(
                        new_churns,
                        _get_prior_batch_usage(new_churns, daily_usage, batch_id),
                    )
                )
            result.merge(union_by_name(matches), batch_id)

    streams = [
        job.source("churn_events").select("account_id", "churn_date"),
        job.source("feature_usage").select(
            "subscription_id", "usage_date", "usage_count"
        ),
    ]
    job.run(union_by_name(streams), process_batch)
    return result.read()
