"""Streaming jobs that stage, validate and aggregate usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.measures import sum_columns
from subledger.operators.skew import materialized_lookup_join, scan_position
from subledger.operators.timelines import merge_intervals
from subledger.plans.quality.suite import RECENT_DAYS
from subledger.session import persisted
from subledger.sources.staging import stage_table
from subledger.sources.tables import Tables
from subledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

SESSION_GAP_DAYS = 14
REJECT_REASONS = ("null_key", "bad_date", "unknown")


def _aggregate_by_month(months: DataFrame) -> DataFrame:
    return months.groupBy("subscription_id", "usage_month").agg(
        F.sum("usage_count").alias("usage_count"),
        *sum_columns("usage_rows"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def stream_usage_by_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly usage per subscription. Each batch writes only its partial aggregates."""
    job = StreamJob(
        "stream_usage_by_month", Tables(spark, data_dir), warehouse, trigger
    )
    usage = job.source("feature_usage").select(
        "subscription_id",
        month_start("usage_date").alias("usage_month"),
        "usage_count",
        F.lit(1).alias("usage_rows"),
        F.col("loaded_at").alias("last_loaded_at"),
    )
    return job.run_into(
        usage, job.table("totals", _aggregate_by_month), _aggregate_by_month
    )


def stream_usage_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stage and deduplicate incoming usage, however often or late a row is redelivered.

    Duplicates match on every column except `loaded_at`, so a corrected row is kept alongside the
    original. Each batch is compared only with the stored rows for its usage dates.
    """
    job = StreamJob("stream_usage_dedup", Tables(spark, data_dir), warehouse, trigger)
    deduplicated_usage = job.dated_table("deliveries", "usage_date")

    def process_batch(usage: DataFrame, batch_id: int) -> None:
        deduplicated_usage.append_new(usage.distinct(), usage.columns, batch_id)

    job.run(job.source("feature_usage").drop("loaded_at"), process_batch)
    return deduplicated_usage.read()


def merge_sessions(spells: DataFrame) -> DataFrame:
    """Merge each subscription's sessions that are at most `SESSION_GAP_DAYS` apart."""
    aggregations = sum_columns("usage_rows", "usage_count")
    return merge_intervals(
        spells,
        ["subscription_id"],
        "first_date",
        "last_date",
        aggregations,
        SESSION_GAP_DAYS,
    )


def sessionize_usage(usage: DataFrame) -> DataFrame:
    """Group each subscription's usage into sessions of dates at most `SESSION_GAP_DAYS` apart.

    Usage is pre-aggregated into date buckets too short for a longer gap, so none spans two sessions.
    """
    date_bucket = F.floor(F.unix_date("usage_date") / (SESSION_GAP_DAYS + 1))
    partial_sessions = usage.groupBy("subscription_id", date_bucket.alias("slot")).agg(
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        F.count("*").alias("usage_rows"),
        *sum_columns("usage_count"),
    )
    return merge_sessions(
        partial_sessions.dropna(subset=["subscription_id", "first_date"])
    )


def stream_usage_spells(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize incoming usage. A late row may merge two stored sessions.

    The same gap rule applies within and across batches, so the job needs no streaming state.
    """
    job = StreamJob("stream_usage_spells", Tables(spark, data_dir), warehouse, trigger)
    usage = job.source("feature_usage").select(
        "subscription_id", "usage_date", "usage_count"
    )
    return job.run_into(usage, job.table("spells", merge_sessions), sessionize_usage)


def with_reject_reason(raw_usage: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    """Stage file-based usage, adding `raw_date` and the first `REJECT_REASONS` match as `reason`.

    Usage rows are not shuffled as long as `unknown_ids` is small.
    """
    usage = stage_table(
        "feature_usage", raw_usage.withColumn("raw_date", F.col("usage_date"))
    )
    unknown_lookup = unknown_ids.withColumn("unknown", F.lit(True))
    reason = (
        F.when(F.isnull("usage_id") | F.isnull("subscription_id"), "null_key")
        .when(F.isnull("usage_date"), "bad_date")
        .when(F.col("unknown"), "unknown")
    )
    joined = materialized_lookup_join(
        usage, unknown_lookup, ["subscription_id"], "left", scan_position()
    )
    return joined.select(*usage.columns, reason.alias("reason"))


def count_validation_results(validated: DataFrame) -> DataFrame:
    """Count total, rejected (by reason), passed and late rows per load date."""
    load_date = F.col("loaded_at").cast("date")
    is_valid = F.isnull("reason")
    return validated.groupBy(load_date.alias("load_date")).agg(
        F.count("*").alias("usage_rows"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"{reason}_rows")
            for reason in REJECT_REASONS
        ),
        F.count_if(is_valid).alias("passed_rows"),
        F.count_if(
            is_valid & (F.datediff(load_date, "usage_date") > RECENT_DAYS)
        ).alias("late_rows"),
    )


def _aggregate_by_load_date(counts: DataFrame) -> DataFrame:
    return counts.groupBy("load_date").agg(
        *sum_columns(*counts.drop("load_date").columns)
    )


def stream_usage_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate usage, store valid rows, quarantine invalid ones and count both per load date.

    Late rows pass validation, but are counted because batch checks on recent days would miss them.
    """
    job = StreamJob("stream_usage_checks", Tables(spark, data_dir), warehouse, trigger)
    known_ids = job.keyed_table("known_ids", "subscription_id")
    known_ids.replace(job.tables.subscriptions.select("subscription_id"))
    valid_usage = job.table("passed")
    quarantine = job.table("quarantine")
    counts = job.table("counts", _aggregate_by_load_date)

    def process_batch(usage: DataFrame, batch_id: int) -> None:
        with (
            persisted(usage.select("subscription_id").distinct()) as ids,
            persisted(
                ids.join(known_ids.matching(ids), "subscription_id", "left_anti")
            ) as unknown_ids,
            persisted(with_reject_reason(usage, unknown_ids)) as validated,
        ):
            valid_usage.append(
                validated.where(F.isnull("reason")).drop("raw_date", "reason"), batch_id
            )
            quarantine.append(validated.where(F.isnotnull("reason")), batch_id)
            counts.append(count_validation_results(validated), batch_id)

    job.run(job.raw_source("feature_usage"), process_batch)
    return counts.read()
