"""Support workload and service levels. Exact duplicate source rows count as one ticket."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.measures import safe_divide, sum_columns
from subledger.operators.ordered import (
    GroupSum,
    RunningSum,
    assign_ranges,
    with_ordered_columns,
)
from subledger.operators.rows import union_by_name
from subledger.operators.timelines import cumulative_window
from subledger.sources.tables import Tables


def service_levels(tickets: DataFrame) -> DataFrame:
    """Compute counts, resolution percentiles, mean response time and score by month and priority.

    Invalid values, such as negative hours or a score of 0, are excluded from the affected metric.
    Percentiles are exact and use a distributed cumulative count over distinct values.
    """
    group_keys = ["submitted_month", "priority"]
    hours = F.col("resolution_time_hours")
    minutes = F.col("first_response_time_minutes")
    valid_response_minutes = F.when(minutes >= 0, minutes)
    valid_score = F.when(
        F.col("satisfaction_score").between(1, 5), F.col("satisfaction_score")
    )
    histogram = (
        tickets.where(F.col("submitted_at").isNotNull())
        .withColumn("submitted_month", month_start("submitted_at"))
        .withColumn("hours", F.when((hours >= 0) & (hours < float("inf")), hours))
        .groupBy(*group_keys, "hours")
        .agg(
            F.count("*").alias("tickets"),
            F.count("hours").alias("resolved"),
            F.count_if("escalation_flag").alias("escalated"),
            F.sum(valid_response_minutes).alias("response_minutes"),
            F.count(valid_response_minutes).alias("responses"),
            F.sum(valid_score).alias("score_points"),
            F.count(valid_score).alias("scores"),
        )
    )
    cumulative_counts = with_ordered_columns(
        assign_ranges(histogram, *group_keys, "hours"),
        group_keys,
        ["hours"],
        resolved_so_far=RunningSum(F.col("resolved")),
        all_resolved=GroupSum(F.col("resolved")),
    )

    def percentile(percent: int) -> Column:
        meets_threshold = (
            F.col("resolved_so_far") * 100 >= F.col("all_resolved") * percent
        )
        return F.min(F.when(meets_threshold, F.col("hours")))

    return cumulative_counts.groupBy(*group_keys).agg(
        *sum_columns("tickets", "escalated"),
        percentile(50).alias("median_hours"),
        percentile(90).alias("p90_hours"),
        safe_divide(F.sum("response_minutes"), F.sum("responses")).alias(
            "mean_response_minutes"
        ),
        safe_divide(F.sum("score_points"), F.sum("scores")).alias("mean_satisfaction"),
    )


def support_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly support response, resolution, escalation and satisfaction by priority.

    The median and 90th percentile of resolution hours are exact. Invalid values, such as negative
    durations, are excluded from the affected metric.
    """
    return service_levels(Tables(spark, data_dir).staged_once("support_tickets"))


def _ticket_flow(tickets: DataFrame) -> DataFrame:
    """Count tickets opened and closed per `cl_date`, and find when that day's cohort is `cleared`.

    `cleared` is the cohort's latest close date in epoch days, or the max int if any ticket is open.
    """
    submitted = F.col("submitted_at")
    closed = F.col("closed_on")
    closed_epoch_day = F.coalesce(F.unix_date(closed), F.lit(2**31 - 1))
    is_open_event = F.col("edge") == 0
    return (
        tickets.withColumn("closed_on", F.col("closed_at").cast("date"))
        .where(submitted <= F.coalesce(closed, submitted))
        .select(
            "closed_on",
            F.posexplode(F.array(submitted, closed)).alias("edge", "cl_date"),
        )
        .where(F.col("cl_date").isNotNull())
        .groupBy("cl_date")
        .agg(
            F.count_if(is_open_event).alias("opened"),
            F.count_if(~is_open_event).alias("closed"),
            F.max(F.when(is_open_event, closed_epoch_day)).alias("cleared"),
        )
    )


def backlog_by_day(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return opened, closed and backlog counts and oldest open ticket age per `calendar` date.

    Tickets are pre-aggregated to one row per day, so the windows only process daily rows.
    """
    daily_flow = _ticket_flow(tickets)

    # A daily cohort is the oldest once all earlier cohorts are closed, until its own tickets close.
    prior_days_window = Window.orderBy("cl_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    oldest_since = F.greatest(
        F.unix_date("cl_date"), F.max("cleared").over(prior_days_window)
    )
    oldest_cohort_changes = (
        daily_flow.withColumn("turn", oldest_since)
        .where(F.col("turn") < F.col("cleared"))
        .select(
            F.date_from_unix_date("turn").alias("cl_date"),
            F.col("cl_date").alias("oldest"),
        )
    )

    running_window = cumulative_window([], "cl_date")
    age_days = F.datediff("cl_date", F.max("oldest").over(running_window))
    return (
        union_by_name(
            [
                calendar.select("cl_date", F.lit(True).alias("listed")),
                daily_flow,
                oldest_cohort_changes,
            ]
        )
        .groupBy("cl_date")
        .agg(
            *sum_columns("opened", "closed"),
            F.bool_or("listed").alias("listed"),
            F.max("oldest").alias("oldest"),
        )
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
        )
        .withColumn("oldest_days", F.when(F.col("backlog") > 0, age_days))
        .where("listed")
        .drop("listed", "oldest")
    )


def ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tickets opened, closed and still open per day, with the oldest open ticket's age.

    A ticket leaves the backlog on the day it is closed. Tickets with no submission date, or
    closed before that date, are excluded.
    """
    tables = Tables(spark, data_dir)
    return backlog_by_day(tables.staged_once("support_tickets"), tables.raw("calendar"))
