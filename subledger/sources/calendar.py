"""The shared calendar as an in-memory lookup that column expressions can use without a join."""

from collections.abc import Container
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.dates import month_number, month_number_of


@dataclass(frozen=True)
class Calendar:
    """Calendar dates stored as one day bitmask per month number. Days and months may be missing.

    Uses twelve integers per year, regardless of the size of the other tables.
    """

    days_by_month: dict[int, int]

    @classmethod
    def from_table(cls, calendar: DataFrame) -> "Calendar":
        """Build a calendar from the dates in the `cl_date` column."""
        month_masks = calendar.groupBy(month_number("cl_date")).agg(
            F.bit_or(day_sets.from_date("cl_date"))
        )
        return cls(dict(month_masks.collect()))

    @property
    def first_month(self) -> int:
        """The earliest month number, or 0 if the calendar is empty."""
        return min(self.days_by_month, default=0)

    @property
    def last_month(self) -> int:
        """The latest month number, or 0 if the calendar is empty."""
        return max(self.days_by_month, default=0)

    def between(self, start: date | None, end: date | None = date.max) -> "Calendar":
        """Filter to dates from `start` through `end`; empty if either bound is None."""
        if start is None or end is None:
            return Calendar({})
        month_masks = self.months_between(start, end).days_by_month
        if month_number_of(start) in month_masks:
            month_masks[month_number_of(start)] &= -1 << (start.day - 1)
        if month_number_of(end) in month_masks:
            month_masks[month_number_of(end)] &= (1 << end.day) - 1
        return Calendar({month: mask for month, mask in month_masks.items() if mask})

    def months_between(self, start: date | None, end: date | None) -> "Calendar":
        """Filter to the months from `start`'s through `end`'s; empty if either bound is None."""
        if start is None or end is None:
            return Calendar({})
        return self.only_months(range(month_number_of(start), month_number_of(end) + 1))

    def only_months(self, months: Container[int]) -> "Calendar":
        """Filter to the given month numbers."""
        return Calendar(
            {m: mask for m, mask in self.days_by_month.items() if m in months}
        )

    def days_of(self, month: Column) -> Column:
        """Return the day bitmask for a month number, or 0 if the month is not in the calendar."""
        months = range(self.first_month, self.last_month + 1)
        mask_literals = ", ".join(f"{self.days_by_month.get(m, 0)}L" for m in months)
        return F.coalesce(
            F.get(F.expr(f"array({mask_literals})"), month - self.first_month), F.lit(0)
        )

    def lists_month(self, month: Column) -> Column:
        """Return whether the calendar contains any date in the given month number."""
        return self.days_of(month) != 0

    def lists_day(self, day: Column | str) -> Column:
        """Return whether the calendar contains `day`."""
        return day_sets.overlaps(
            self.days_of(month_number(day)), day_sets.from_date(day)
        )
