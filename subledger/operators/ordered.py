"""Running sums, lag and lead for groups that are too large for one task.

A window function sorts each group in a single task. This module instead range-partitions the rows
evenly, runs the window within each range, and uses one summary row per range to carry results
across range boundaries. The output is the same as that of a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from subledger.functions.measures import null_to_zero
from subledger.session import checkpoint

_RANGE_ID = "_range"


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningSum:
    """The sum of `value` over the current and all preceding rows of the group, with nulls as 0."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, across_ranges: WindowSpec) -> Column:
        return F.sum(summary).over(
            across_ranges.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, carried: Column, rows: WindowSpec) -> Column:
        local_sum = F.sum(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )
        return null_to_zero(local_sum) + null_to_zero(carried)


@dataclass(frozen=True)
class GroupSum:
    """The sum of `value` over the whole group, with nulls as 0."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return null_to_zero(F.sum(self.value))

    def carry(self, summary: Column, across_ranges: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(across_ranges))

    def finish(self, carried: Column, rows: WindowSpec) -> Column:
        return F.coalesce(
            carried, F.sum(self.value).over(_unbounded_frame(rows)), F.lit(0)
        )


@dataclass(frozen=True)
class Lag:
    """`value` from the previous row of the group, or null for the first row."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, across_ranges: WindowSpec) -> Column:
        return F.lag(summary).over(across_ranges)

    def finish(self, carried: Column, rows: WindowSpec) -> Column:
        is_range_start = F.lag(_RANGE_ID).over(rows).isNull()
        return F.when(is_range_start, carried).otherwise(F.lag(self.value).over(rows))


@dataclass(frozen=True)
class Lead:
    """`value` from the next row of the group, or null for the last row."""

    value: Column

    def summarize(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, across_ranges: WindowSpec) -> Column:
        return F.lead(summary).over(across_ranges)

    def finish(self, carried: Column, rows: WindowSpec) -> Column:
        is_range_end = F.lead(_RANGE_ID).over(rows).isNull()
        return F.when(is_range_end, carried).otherwise(F.lead(self.value).over(rows))


OrderedFunction = RunningSum | GroupSum | Lag | Lead


def assign_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition `rows` by ascending `columns` and add a range id for `with_ordered_columns`.

    Range boundaries come from a sample, so the ids are checkpointed: every downstream consumer and
    every retried task must see the same ranges.
    """
    return checkpoint(
        rows.repartitionByRange(*columns).withColumn(_RANGE_ID, F.spark_partition_id())
    )


def with_ordered_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: OrderedFunction,
) -> DataFrame:
    """Add a column for each of `functions`, partitioned by `keys` and sorted by ascending `order`.

    `rows` must come from `assign_ranges(..., *keys, *order)`, but may since have been filtered or
    extended. `order` must be unique within a group. Without `keys`, all rows form one group.
    """
    across_ranges = Window.partitionBy(*keys).orderBy(_RANGE_ID)
    within_range = Window.partitionBy(_RANGE_ID, *keys).orderBy(*order)
    join_key = F.struct(_RANGE_ID, *keys)

    summaries = rows.groupBy(_RANGE_ID, *keys).agg(
        *(
            f.summarize(F.struct(*order)).alias(f"_{name}")
            for name, f in functions.items()
        )
    )
    carries = summaries.select(
        join_key.alias("_piece"),
        F.count("*").over(_unbounded_frame(across_ranges)).alias("_pieces"),
        *(
            f.carry(F.col(f"_{name}"), across_ranges).alias(f"_{name}")
            for name, f in functions.items()
        ),
    )
    # Only a range's first and last groups can cross a boundary: at most two broadcast rows per range.
    boundary_carries = F.broadcast(carries.where(F.col("_pieces") > 1))
    return rows.join(boundary_carries, join_key == F.col("_piece"), "left").select(
        *rows.columns,
        *(
            f.finish(F.col(f"_{name}"), within_range).alias(name)
            for name, f in functions.items()
        ),
    )
