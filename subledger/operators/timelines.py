"""Operators for date intervals and time series that avoid range joins.

Each operator works on a timeline with at most a few rows per key and date. The size of a window
partition therefore depends on the length of the history and not on how many rows a key has.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from subledger.functions.measures import null_to_zero, total, sum_columns
from subledger.operators.rows import union_by_name


def cumulative_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return a window over the current row and all preceding rows of the same key."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def day_range_window(
    keys: Sequence[str], date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-key window from `start_offset` through `end_offset` days after the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def level_changes(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute the net change per `day` in the sum of each measure over the active intervals.

    An interval is active from `start` through `end`. It is open-ended if `end` is null, and ignored
    if `start` is null or later than `end`. Returns one row per key and day with a change.
    """
    boundaries = F.array(
        F.struct(start.alias("_day"), F.lit(1).alias("_sign")),
        F.struct(F.date_add(end, 1).alias("_day"), F.lit(-1).alias("_sign")),
    )
    is_start = F.col("_sign") > 0
    deltas = [
        total(F.when(is_start, value).otherwise(-value)).alias(name)
        for name, value in measures.items()
    ]
    return (
        intervals.where(start <= F.coalesce(end, start))
        .select("*", F.inline(boundaries))
        .where(F.col("_day").isNotNull())
        .groupBy(*keys, F.col("_day").alias("day"))
        .agg(*deltas)
    )


def accumulate_levels(
    changes: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Accumulate `level_changes` into running totals, each valid from `day` through `last_day`.

    The last row of each key is open-ended and has a null `last_day`.
    """
    next_change = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return changes.select(
        *keys,
        "day",
        F.date_sub(next_change, 1).alias("last_day"),
        *(
            F.sum(name).over(cumulative_window(keys, "day")).alias(name)
            for name in measures
        ),
    )


def levels_on(
    days: DataFrame, changes: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add to `days`, one row per key and `day`, the running totals of `changes` as of that day."""
    timeline = union_by_name(
        [
            days.withColumn("_wanted", F.lit(True)),
            changes.groupBy(*keys, "day").agg(*sum_columns(*measures)),
        ]
    )
    changes_first_window = cumulative_window(keys, "day", F.asc_nulls_first("_wanted"))
    running_totals = {
        name: null_to_zero(F.sum(name).over(changes_first_window)) for name in measures
    }
    return timeline.withColumns(running_totals).where("_wanted").drop("_wanted")


def join_nearest(
    df: DataFrame,
    events: DataFrame,
    key: str,
    date_col: str,
    event_date_col: str,
    later: bool,
) -> DataFrame:
    """As-of join each row to its key's nearest event strictly before it, or after it if `later`.

    `events` must have one row per key and `event_date_col`, and `df` should be reduced to a few per
    key and `date_col`. Event columns are null for unmatched rows; null keys and dates never match.
    """
    event_cols = [name for name in events.columns if name != key]
    dated_events = events.dropna(subset=[key, event_date_col]).select(
        key,
        F.col(event_date_col).alias(date_col),
        F.struct(*event_cols).alias("_event"),
    )
    date_order = F.desc_nulls_first(date_col) if later else F.asc_nulls_first(date_col)
    window = cumulative_window([key], date_order, F.col("_event").isNotNull())
    return (
        union_by_name([df, dated_events])
        .withColumn("_nearest", F.last("_event", ignorenulls=True).over(window))
        .where(F.col("_event").isNull())
        .select(*df.columns, "_nearest.*")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    aggregates: Sequence[Column],
    max_step: int | timedelta = 1,
) -> DataFrame:
    """Merge a key's intervals that overlap or start at most `max_step` after another ends.

    The bounds are either dates, with `max_step` in days, or timestamps, with a `timedelta`.
    Returns the keys, `start_col`, `end_col` and the `aggregates` over each merged interval's rows.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_apart", F.col(start_col) > prev_max_end + max_step)
        .withColumn("_united", F.count_if("_apart").over(window))
        .groupBy(*keys, "_united")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_united")
    )
