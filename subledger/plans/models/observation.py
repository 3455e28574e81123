"""The date range covered by the monthly models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.operators.rows import union_by_name
from subledger.sources.calendar import Calendar
from subledger.sources.tables import Tables


def compute_observation_range(tables: Tables) -> DataFrame:
    """Return one row with the observation bounds and the earliest subscription start date.

    The range runs from the earliest start or usage date through the latest end or usage date.
    Null end dates and future start dates do not extend it.
    """
    dates = union_by_name(
        [tables.usage_dates, tables.subscriptions.select("start_date", "end_date")]
    )
    return dates.agg(
        F.min(F.least("start_date", "usage_date")).alias("min_date"),
        F.max(F.greatest("end_date", "usage_date")).alias("max_date"),
        F.min("start_date").alias("first_start"),
    )


class Observation:
    """The observation range, computed once, and the calendars derived from it."""

    def __init__(self, tables: Tables):
        self._calendar = tables.calendar
        self.min_date, self.max_date, self._first_start = compute_observation_range(
            tables
        ).first()

    @property
    def observed(self) -> Calendar:
        """The calendar days within the range, which define the subscription month spine."""
        return self._calendar.between(self.min_date, self.max_date)

    @property
    def reported(self) -> Calendar:
        """The months covered by the revenue mart, starting with the first subscription."""
        return self._calendar.months_between(self._first_start, self.max_date)


def observed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months covered by the monthly models and count their days in the observation range.

    The range runs from the earliest start or usage date through the latest end or usage date.
    """
    tables = Tables(spark, data_dir)
    date_range = (
        compute_observation_range(tables)
        .select(F.struct("min_date", "max_date"))
        .scalar()
    )
    return (
        tables.raw("calendar")
        .withColumn("span", date_range)
        .where(F.col("cl_date").between(F.col("span.min_date"), F.col("span.max_date")))
        .groupBy(month_start("cl_date").alias("month_trunc"), "span")
        .agg(F.count("*").cast("int").alias("days_in_range"))
        .select("month_trunc", "days_in_range", "span.*")
    )
