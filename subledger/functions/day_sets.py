"""Sets of days within a month, encoded as integer bitmasks.

Bit 0 is the 1st of the month and bit 30 is the 31st. One row per subscription and month can then
replace one row per subscription and day, which makes joins and shuffles up to 31 times smaller.
`month` is always the first day of the month that the bitmask covers.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DAYS = 31
ALL_DAYS = (1 << MAX_DAYS) - 1


def at_offset(offset: Column) -> Column:
    """Return the bitmask for the single day `offset` days after the first of the month."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def all_offsets() -> Column:
    """Return an array of all possible day offsets from the first of the month."""
    return F.sequence(F.lit(0), F.lit(MAX_DAYS - 1))


def single_days() -> Column:
    """Return an array of all single-day bitmasks."""
    return F.expr(
        f"array({', '.join(f'{1 << offset}L' for offset in range(MAX_DAYS))})"
    )


def from_date(day: Column | str) -> Column:
    """Return the bitmask containing only `day`."""
    return at_offset(F.dayofmonth(day) - 1)


def before(month: Column | str, day: Column | str) -> Column:
    """Return the bitmask of days in `month` before `day`, or of all days if `day` is null."""
    num_days = F.greatest(F.least(F.datediff(day, month), F.lit(MAX_DAYS)), F.lit(0))
    return at_offset(num_days) - 1


def between(
    month: Column | str, start_date: Column | str, end_date: Column | str
) -> Column:
    """Return the bitmask of days in `month` from `start_date` to `end_date`, inclusive."""
    return difference(before(month, F.date_add(end_date, 1)), before(month, start_date))


def intersection(*masks: Column) -> Column:
    """Return the bitmask of days present in all `masks`."""
    return reduce(lambda left, right: left.bitwiseAND(right), masks)


def difference(mask: Column, *others: Column) -> Column:
    """Return the bitmask of days in `mask` that are in none of `others`."""
    return intersection(mask, *map(F.bitwise_not, others))


def overlaps(mask: Column, other: Column) -> Column:
    """Return whether the two bitmasks have a day in common."""
    return intersection(mask, other) != 0


def size(mask: Column | str) -> Column:
    """Count the days in the bitmask."""
    return F.bit_count(mask)


def earliest(month: Column | str, mask: Column) -> Column:
    """Return the earliest date in a non-empty bitmask."""
    return F.date_add(month, size(difference(mask - 1, mask)))


def latest(month: Column | str, mask: Column) -> Column:
    """Return the latest date in a non-empty bitmask."""
    return F.date_add(month, F.length(F.bin(mask)) - 1)


def run_starts(mask: Column) -> Column:
    """Return the bitmask of days that start a run of consecutive days in `mask`."""
    return difference(mask, F.shiftleft(mask, 1))


def run_from(mask: Column, start_bit: Column) -> Column:
    """Return the bitmask of the run of consecutive days in `mask` starting at `start_bit`."""
    # Adding a run's lowest bit carries through the run, clearing exactly that run's bits.
    return difference(mask, mask + start_bit)
