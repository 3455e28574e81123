"""Sums, flags and ratios with consistent types and null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast a dollar `amount` to `MONEY`, treating null as 0."""
    return null_to_zero(amount).cast(MONEY)


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of `amount` as `MONEY`, or 0 for empty or all-null input."""
    return to_money(F.sum(amount))


def sum_columns(*names: str) -> list[Column]:
    """Aggregate each named column with `total`, preserving its name."""
    return [total(name).alias(name) for name in names]


def sum_money_columns(*names: str) -> list[Column]:
    """Aggregate each named column with `sum_money`, preserving its name."""
    return [sum_money(name).alias(name) for name in names]


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_true(name: str) -> Column:
    """Return whether a nullable boolean column is true, treating null as false."""
    return F.col(name).eqNullSafe(True)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null where the denominator is 0.

    Decimal division could reduce the result's scale to as few as six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
