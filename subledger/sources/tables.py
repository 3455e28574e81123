"""Job inputs: raw tables, their staged views and derived lookups."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.dates import month_date, month_number
from subledger.session import materialize
from subledger.sources.calendar import Calendar
from subledger.sources.readers import read_table, stream_table
from subledger.sources.schemas import RAW_SCHEMAS
from subledger.sources.staging import stage_table


class Tables:
    """Raw and staged views of the tables in `data_dir`, loaded lazily.

    A DataFrame passed under a table's name overrides that table's files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **raw_tables: DataFrame):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._raw = {
            name: df.select(RAW_SCHEMAS[name].names) for name, df in raw_tables.items()
        }
        self._usage_summary: DataFrame | None = None

    def replacing(self, **raw_tables: DataFrame) -> "Tables":
        """Return a copy with the given raw tables overridden."""
        tables = Tables(self.spark, self.data_dir, **(self._raw | raw_tables))
        if "feature_usage" not in raw_tables:
            tables._usage_summary = self._usage_summary
        return tables

    def summarized(self) -> "Tables":
        """Return a copy with `usage_months` materialized, for jobs that build several models.

        Usage is by far the largest table, and the models need only this aggregate of it.
        """
        tables = self.replacing()
        tables._usage_summary = materialize(self.usage_months)
        return tables

    def raw(self, table: str) -> DataFrame:
        """Return the raw table with its declared schema."""
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.data_dir, table)
        return self._raw[table]

    def staged(self, table: str) -> DataFrame:
        """Return the table with its date columns parsed."""
        return stage_table(table, self.raw(table))

    def staged_once(self, table: str) -> DataFrame:
        """Return the staged table after removing exact duplicates from the raw rows."""
        return stage_table(table, self.raw(table).distinct())

    def raw_stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read the raw table as a file stream with its declared schema."""
        return stream_table(self.spark, self.data_dir, table, files_per_batch)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.staged("accounts")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.staged("subscriptions")

    @cached_property
    def churn_events(self) -> DataFrame:
        return self.staged("churn_events")

    @cached_property
    def feature_usage(self) -> DataFrame:
        return self.staged("feature_usage")

    @cached_property
    def support_tickets(self) -> DataFrame:
        return self.staged("support_tickets")

    @cached_property
    def usage_months(self) -> DataFrame:
        """Total `usage_count` and the `used_days` bitmask per subscription and `month` number.

        Null IDs and months form their own groups.
        """
        if self._usage_summary is not None:
            return self._usage_summary
        month = month_number("usage_date").alias("month")
        return self.feature_usage.groupBy("subscription_id", month).agg(
            F.sum("usage_count").alias("usage_count"),
            F.bit_or(day_sets.from_date("usage_date")).alias("used_days"),
        )

    @cached_property
    def usage_dates(self) -> DataFrame:
        """A subset of the usage dates that always includes the earliest and the latest."""
        if self._usage_summary is None:
            # Deduplicate first so that each date string is parsed only once.
            return stage_table(
                "feature_usage",
                self.raw("feature_usage").select("usage_date").distinct(),
            )
        month = month_date("month")
        day_mask = F.col("used_days")
        date_bounds = F.array(
            day_sets.earliest(month, day_mask), day_sets.latest(month, day_mask)
        )
        months = self.usage_months.groupBy("month").agg(
            F.bit_or(day_mask).alias("used_days")
        )
        return months.select(F.explode(date_bounds).alias("usage_date"))

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.from_table(self.raw("calendar"))

    @cached_property
    def plan_features(self) -> DataFrame:
        return self.raw("plan_features")
