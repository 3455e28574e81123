"""Usage audit daily summary, status periods and sample. Each subscription-day counts once.

All three reports read the audit's monthly rows from `UsageAudit.all_months`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.measures import flag, total, sum_columns
from subledger.operators.rows import top_n_per_group
from subledger.operators.spines import expand_days, expand_runs
from subledger.operators.timelines import cumulative_window
from subledger.plans.models.stored_marts import load_audited_months
from subledger.plans.models.usage_audit import split_by_status
from subledger.settings import AUDIT_START


def count_statuses_by_day(audited_months: DataFrame) -> DataFrame:
    """Count subscriptions, subscriptions with usage and distinct accounts per day, tier and status.

    Subscriptions and accounts are pre-aggregated by day bitmask before expanding to daily rows.
    """
    group_keys = ["cal_month", "subscription_tier", "usage_status"]
    statuses = split_by_status(audited_months).withColumns(
        {
            "used_days": day_sets.intersection(F.col("used_days"), F.col("days")),
            "own_days": F.col("days"),
        }
    )
    is_account_level = F.grouping("account_id") == 0
    counts_by_mask = (
        statuses.groupingSets(
            [[*group_keys, "account_id"], [*group_keys, "own_days", "used_days"]],
            *group_keys,
            "account_id",
            "own_days",
            "used_days",
        )
        .agg(
            F.bit_or("days").alias("days"),
            F.when(~is_account_level, F.count("*")).alias("subscriptions"),
        )
        .groupBy(*group_keys, "days", "used_days")
        .agg(*sum_columns("subscriptions"), F.count("account_id").alias("accounts"))
    )
    usage_flag = flag(day_sets.overlaps(F.col("day"), F.col("used_days")))
    return (
        expand_days(counts_by_mask, "cal_month", F.col("days"))
        .groupBy("cl_date", "subscription_tier", "usage_status")
        .agg(
            *sum_columns("subscriptions"),
            total(F.col("subscriptions") * usage_flag).alias("used_subscriptions"),
            *sum_columns("accounts"),
        )
    )


def usage_status_by_day(
    spark: SparkSession,
    data_dir: str,
    audit_start: date = AUDIT_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Summarize the daily usage log as subscription and account counts per day, tier and status.

    An account is counted under every tier and status that any of its subscriptions has that day.
    """
    return count_statuses_by_day(
        load_audited_months(spark, data_dir, warehouse, audit_start)
    )


def status_periods(audited_months: DataFrame) -> DataFrame:
    """Merge each subscription's consecutive calendar-table dates with equal status into periods."""
    days = F.col("days")
    other_status_days = day_sets.difference(F.col("listed_days"), days)
    runs = expand_runs(
        split_by_status(audited_months), "days", breaks=other_status_days
    ).select(
        "subscription_id",
        "account_id",
        "usage_status",
        day_sets.earliest("cal_month", days).alias("from_date"),
        day_sets.latest("cal_month", days).alias("to_date"),
        day_sets.size(days).alias("days"),
        day_sets.size(day_sets.intersection(days, F.col("used_days"))).alias(
            "used_days"
        ),
    )
    previous_status = F.lag("usage_status").over(
        Window.partitionBy("subscription_id").orderBy("from_date")
    )
    return (
        runs.withColumn("is_new", F.col("usage_status") != previous_status)
        .withColumn(
            "period",
            F.count_if("is_new").over(
                cumulative_window(["subscription_id"], "from_date")
            ),
        )
        .groupBy("subscription_id", "period", "account_id", "usage_status")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.sum("days").cast("int").alias("days"),
            F.sum("used_days").cast("int").alias("used_days"),
        )
        .select(
            "subscription_id",
            "from_date",
            "to_date",
            "account_id",
            "usage_status",
            "days",
            "used_days",
        )
    )


def usage_status_periods(
    spark: SparkSession,
    data_dir: str,
    audit_start: date = AUDIT_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Collapse the usage audit into contiguous periods of the same status per subscription.

    Dates missing from the calendar table are not counted and do not end a period.
    """
    return status_periods(load_audited_months(spark, data_dir, warehouse, audit_start))


def sample_days(audited_months: DataFrame, draws: int, seed: int) -> DataFrame:
    """Sample `draws` subscription-days uniformly from each month and status.

    Uses bottom-k sampling: hash each day with the seed and keep the smallest hashes. These can only
    occur in the `draws` subscription-months with the smallest min hash, so only those are expanded.
    """
    stratum_keys = ["cal_month", "usage_status"]

    def hash_day(day: Column) -> Column:
        return F.when(
            day_sets.overlaps(day, F.col("days")), F.xxhash64("month_hash", day)
        )

    day_hashes = F.transform(day_sets.single_days(), hash_day)
    statuses = split_by_status(audited_months)
    hashed_months = statuses.withColumn(
        "month_hash", F.xxhash64(F.lit(seed), "subscription_id", "cal_month")
    ).withColumn("lowest_lot", F.array_min(day_hashes))
    candidate_months = top_n_per_group(
        hashed_months, stratum_keys, ["lowest_lot", "subscription_id"], draws, "place"
    )

    candidate_days = expand_days(
        candidate_months, "cal_month", F.col("days")
    ).withColumn("lot", hash_day(F.col("day")))
    stratum_sizes = statuses.groupBy(*stratum_keys).agg(
        F.sum(day_sets.size("days")).alias("stratum_days")
    )
    return (
        top_n_per_group(
            candidate_days,
            stratum_keys,
            ["lot", "subscription_id", "cl_date"],
            draws,
            "draw",
        )
        .join(stratum_sizes, stratum_keys)
        .select(*stratum_keys, "draw", "stratum_days", "subscription_id", "cl_date")
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    audit_start: date = AUDIT_START,
    draws: int = 20,
    seed: int = 0,
    warehouse: str | None = None,
) -> DataFrame:
    """Return a reproducible, stratified random sample of audited days for manual review.

    Each month and status contributes `draws` distinct subscription-days, or all of them if it has
    fewer. Change `seed` to get a different sample.
    """
    return sample_days(
        load_audited_months(spark, data_dir, warehouse, audit_start), draws, seed
    )
