"""The date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import is_true
from subledger.sources.tables import Tables


def generate_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Generate one calendar row per day from the minimum through the maximum `date_col` in `df`."""
    date_bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return date_bounds.select(
        F.explode(F.sequence("first", "last")).alias("cl_date")
    ).select(
        F.year("cl_date").alias("cl_year"),
        F.month("cl_date").alias("cl_month"),
        F.dayofmonth("cl_date").alias("cl_day"),
        "cl_date",
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date in the shared calendar's range, flagging those with a matching source row.

    Both marts include only dates in the calendar, so a date missing from it is also missing from
    the audit.
    """
    calendar = Tables(spark, data_dir).raw("calendar")
    source_dates = calendar.withColumn("in_source", F.lit(True))
    date_spine = generate_calendar(calendar, "cl_date")
    return date_spine.join(source_dates, date_spine.columns, "left").withColumn(
        "in_source", is_true("in_source")
    )
