"""Expand rows into month and day spines within their partition, without a join or a shuffle."""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.dates import month_number
from subledger.session import get_shuffle_partitions
from subledger.sources.calendar import Calendar


def collect_month_map(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Collapse one row per `key` and `month` into a month-to-value map per key, in `output_col`.

    Joining this map before expanding a row avoids a join on the many expanded rows.
    """
    entry = F.when(F.col("month").isNotNull(), F.struct("month", value_col))
    # Repartition first: partial aggregation into lists would not reduce the shuffle size.
    grouped = df.repartition(key).groupBy(key)
    return grouped.agg(F.map_from_entries(F.collect_list(entry)).alias(output_col))


def repartition_for_expansion(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` for the next join or window, using a fixed number of partitions.

    Adaptive execution would otherwise coalesce partitions that are only small before expansion.
    The data should not be skewed on `key`.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def expand_months(
    df: DataFrame,
    calendar: Calendar,
    first_month: Column,
    last_month: Column | None = None,
) -> DataFrame:
    """Emit a row for each `month` number in `calendar` from `first_month` through `last_month`.

    If `last_month` is omitted or null, the range extends to the end of the calendar.
    """
    lower = F.greatest(first_month, F.lit(calendar.first_month))
    upper = F.least(F.lit(last_month), F.lit(calendar.last_month))
    months = F.when(
        first_month.isNotNull() & (lower <= upper), F.sequence(lower, upper)
    )
    return df.withColumn("month", F.explode(months)).where(
        calendar.lists_month(F.col("month"))
    )


def expand_spans(
    df: DataFrame, calendar: Calendar, first_month: Column, max_months: int
) -> DataFrame:
    """Emit a row per span of months (`span_start` to `span_end`) ending in or after `first_month`.

    The calendar's months are split into roughly equal spans of at most `max_months` each.
    """
    months = sorted(calendar.days_by_month)
    num_spans = math.ceil(len(months) / max_months)
    boundaries = [
        *(i * len(months) // num_spans for i in range(num_spans)),
        len(months),
    ]
    spans = [[months[start], months[end - 1]] for start, end in pairwise(boundaries)]
    return (
        df.withColumn("_span", F.explode(F.lit(spans).cast("array<array<int>>")))
        .withColumns({"span_start": F.col("_span")[0], "span_end": F.col("_span")[1]})
        .where(F.col("span_end") >= first_month)
        .drop("_span")
    )


def months_through(start_col: str, end_col: str, max_month: int) -> Column:
    """Explode the month numbers from the start date through the end date, capped at `max_month`.

    A null end date extends the range to `max_month`, and a null start date yields no months.
    """
    first_month = month_number(start_col)
    last_month = F.least(month_number(end_col), F.lit(max_month))
    return F.explode(
        F.when(first_month <= last_month, F.sequence(first_month, last_month))
    )


def expand_days(df: DataFrame, month_col: str, days: Column) -> DataFrame:
    """Emit a row per day in the day set `days`, as a date in `cl_date` and a one-day set in `day`."""
    return (
        df.withColumn("_days", days)
        .where(F.col("_days") != 0)
        .withColumn("_offset", F.explode(day_sets.all_offsets()))
        .withColumn("day", day_sets.at_offset(F.col("_offset")))
        .where(day_sets.overlaps(F.col("_days"), F.col("day")))
        .withColumn("cl_date", F.date_add(month_col, F.col("_offset")))
        .drop("_days", "_offset")
    )


def expand_runs(df: DataFrame, days_col: str, breaks: Column) -> DataFrame:
    """Split the day set in `days_col` at each day in `breaks`, emitting a row per non-empty part."""
    non_break_days = day_sets.difference(F.lit(day_sets.ALL_DAYS), breaks)
    run_start = day_sets.at_offset(F.col("_offset"))
    return (
        df.withColumn("_unbroken", non_break_days)
        .withColumn("_starts", day_sets.run_starts(F.col("_unbroken")))
        .withColumn("_offset", F.explode(day_sets.all_offsets()))
        .where(day_sets.overlaps(F.col("_starts"), run_start))
        .withColumn(
            days_col,
            day_sets.intersection(
                F.col(days_col), day_sets.run_from(F.col("_unbroken"), run_start)
            ),
        )
        .where(F.col(days_col) != 0)
        .drop("_unbroken", "_starts", "_offset")
    )
