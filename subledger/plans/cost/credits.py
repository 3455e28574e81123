"""Credit cost of the company's internal warehouse queries.

A query's cost is its warehouse's hourly rate times its runtime. Costs are summed exactly as
decimal credit-seconds and converted to credits only for display, so ranks and ties are stable.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import last_day_before, midnight, seconds_between
from subledger.functions.measures import safe_divide, total, sum_columns
from subledger.functions.text import normalize_query
from subledger.operators.ordered import (
    GroupSum,
    RunningSum,
    assign_ranges,
    with_ordered_columns,
)
from subledger.sources.tables import Tables

BILLING_COLUMNS = ["query_id", "credits_per_hour", "start_time", "end_time"]

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def is_billed() -> Column:
    """Return whether a query has an hourly rate and a positive runtime, regardless of status."""
    return F.col("credits_per_hour").isNotNull() & (
        F.col("end_time") > F.col("start_time")
    )


def credit_seconds() -> Column:
    """Return a query's hourly rate times its runtime in seconds, or null if it is not billed."""
    runtime_seconds = seconds_between(F.col("start_time"), F.col("end_time"))
    return F.when(is_billed(), F.col("credits_per_hour") * runtime_seconds)


def as_credits(cost: Column) -> Column:
    """Convert credit-seconds to credits."""
    return cost.cast("double") / _SECONDS_PER_HOUR


def priced_queries(query_history: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate queries, keep `columns` and add `cost`. Assumes duplicates are exact copies."""
    queries = query_history.select(*BILLING_COLUMNS, *columns).distinct()
    return queries.withColumn("cost", credit_seconds())


def cost_by_day(query_history: DataFrame) -> DataFrame:
    """Aggregate queries and credits per day and warehouse, prorating runtime across days.

    Each query is charged in full for every day it overlaps, minus the time before its start and
    after its end. These amounts are additive, so days are exploded per date range, not per query.
    """
    hourly_rate = F.col("credits_per_hour")
    start = F.col("start_time")
    end = F.col("end_time")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    day = F.col("cost_date")
    seconds_before_start = seconds_between(midnight(first_day), start)
    seconds_after_end = seconds_between(end, midnight(F.date_add(last_day, 1)))
    date_ranges = (
        priced_queries(query_history.where(is_billed()), "warehouse_name")
        .withColumn("first_day", start.cast("date"))
        .withColumn("last_day", last_day_before(end))
        .groupBy("warehouse_name", "first_day", "last_day")
        .agg(
            F.count("*").alias("queries"),
            F.sum(hourly_rate.cast("decimal(10)") * _SECONDS_PER_DAY).alias(
                "whole_day"
            ),
            F.sum(hourly_rate * seconds_before_start).alias("before_start"),
            F.sum(hourly_rate * seconds_after_end).alias("after_end"),
        )
    )
    prorated_cost = (
        F.col("whole_day")
        - F.when(day == first_day, F.col("before_start")).otherwise(0)
        - F.when(day == last_day, F.col("after_end")).otherwise(0)
    )
    return (
        date_ranges.withColumn("cost_date", F.explode(F.sequence(first_day, last_day)))
        .groupBy("cost_date", "warehouse_name")
        .agg(*sum_columns("queries"), F.sum(prorated_cost).alias("cost"))
        .withColumn("credits", as_credits(F.col("cost")))
        .withColumn(
            "day_credits", as_credits(F.sum("cost").over(Window.partitionBy(day)))
        )
        .drop("cost")
    )


def daily_credit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credits used per day and warehouse, based on the query history.

    Each query is charged for its full runtime, even if other queries ran concurrently. A query
    that crosses midnight is split across days.
    """
    return cost_by_day(Tables(spark, data_dir).raw("query_history"))


def rank_spenders(query_history: DataFrame, *keys: str) -> DataFrame:
    """Compute query count, credits, credit share and cost rank by `keys`. Ties share a rank."""
    cost = F.col("cost")
    group_costs = (
        priced_queries(query_history, *keys, "execution_status")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("queries"),
            *sum_columns("cost"),
            total(F.when(F.col("execution_status") == "FAILED", cost)).alias(
                "failed_cost"
            ),
        )
        .withColumn("dearest_first", -cost)
    )
    ranges = assign_ranges(group_costs, "dearest_first", *keys)
    numbered = with_ordered_columns(
        ranges,
        [],
        ["dearest_first", *keys],
        place=RunningSum(F.lit(1)),
        all_cost=GroupSum(cost),
    )
    return with_ordered_columns(
        numbered, ["dearest_first"], keys, place_in_tie=RunningSum(F.lit(1))
    ).select(
        *keys,
        "queries",
        as_credits(cost).alias("credits"),
        as_credits(F.col("failed_cost")).alias("failed_credits"),
        safe_divide(cost, F.col("all_cost")).alias("credit_share"),
        (F.col("place") - F.col("place_in_tie") + 1).alias("cost_rank"),
    )


def credit_cost_by_user_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each combination of user and query type by credits used.

    Failed queries are charged in full and also reported separately. Equal costs share a rank.
    """
    return rank_spenders(
        Tables(spark, data_dir).raw("query_history"), "user_name", "query_type"
    )


def costliest_query_patterns(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Report the `top_n` query patterns by credits used, as candidates for tuning.

    Queries share a pattern if they differ only in numbers, whitespace and ASCII letter case.
    """
    query_history = Tables(spark, data_dir).raw("query_history")
    billed_queries = query_history.where(is_billed() & F.col("query_text").isNotNull())
    order_by = [F.desc("cost"), "pattern"]
    return (
        priced_queries(billed_queries, "user_name", "query_text")
        .groupBy(normalize_query("query_text").alias("pattern"))
        .agg(
            F.count("*").alias("queries"),
            F.count_distinct("user_name").alias("users"),
            *sum_columns("cost"),
        )
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
        .select(
            "place",
            "pattern",
            "queries",
            "users",
            as_credits(F.col("cost")).alias("credits"),
        )
    )
