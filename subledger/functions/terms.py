"""Predicates on staged subscriptions, shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from subledger.functions.measures import is_true


def is_active_on(day: Column) -> Column:
    """Return whether `day` is between `start_date` and `end_date`, inclusive.

    A null `end_date` is open-ended. A subscription with a null `start_date` is never active.
    """
    return day.between(F.col("start_date"), F.coalesce("end_date", day))


def is_priced() -> Column:
    """Return whether the subscription has positive MRR."""
    return F.col("mrr_amount") > 0


def is_trial() -> Column:
    """Return whether the subscription is flagged as a trial, treating null as false."""
    return is_true("is_trial")
