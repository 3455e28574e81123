"""Credit cost of warehouse uptime.

Charging each query for its own runtime is useful for cost attribution. Uptime, however, counts
once regardless of concurrency, and includes the idle timeout after the last query.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import (
    last_day_before,
    midnight,
    seconds_between,
    timestamp_literal,
)
from subledger.operators.timelines import merge_intervals
from subledger.plans.cost.credits import as_credits, is_billed
from subledger.sources.tables import Tables

_WAREHOUSE = ["warehouse_name", "credits_per_hour"]


def compute_uptime_periods(query_history: DataFrame, idle_seconds: int) -> DataFrame:
    """Return each warehouse's continuous uptime periods from `up` to `down`, split at midnight.

    Queries that start in the same `idle_seconds` time bucket always share a period, so they are
    merged before the shuffle. The remaining row count scales with the time span, not query volume.
    """
    if idle_seconds < 1:
        raise ValueError("idle_seconds must be at least 1")
    start = F.col("up")
    end = F.col("down")
    day = F.col("cost_date")
    epoch_seconds = seconds_between(
        timestamp_literal(datetime(1970, 1, 1)), F.col("start_time")
    )
    daily_intervals = (
        query_history.where(is_billed())
        .groupBy(*_WAREHOUSE, F.floor(epoch_seconds / idle_seconds).alias("slot"))
        .agg(
            F.min("start_time").alias("up"),
            (F.max("end_time") + timedelta(seconds=idle_seconds)).alias("down"),
        )
        .withColumn(
            "cost_date", F.explode(F.sequence(start.cast("date"), last_day_before(end)))
        )
        .withColumn("up", F.greatest(start, midnight(day)))
        .withColumn("down", F.least(end, midnight(F.date_add(day, 1))))
    )
    return merge_intervals(
        daily_intervals, ["cost_date", *_WAREHOUSE], "up", "down", [], timedelta(0)
    )


def warehouse_uptime_cost(
    spark: SparkSession, data_dir: str, idle_seconds: int = 60
) -> DataFrame:
    """Report uptime and credits per day and warehouse, counting overlapping query time once.

    A warehouse auto-suspends after `idle_seconds` without a query. Compare several values to weigh
    the credits saved by a shorter timeout against the additional restarts.
    """
    uptime_seconds = F.sum(seconds_between(F.col("up"), F.col("down")))
    return (
        compute_uptime_periods(
            Tables(spark, data_dir).raw("query_history"), idle_seconds
        )
        .groupBy("cost_date", *_WAREHOUSE)
        .agg(
            F.count("*").alias("periods"),
            uptime_seconds.cast("double").alias("up_seconds"),
            as_credits(uptime_seconds * F.col("credits_per_hour")).alias("credits"),
        )
    )
