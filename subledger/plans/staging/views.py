"""Typed staging views of the five exported tables.

Each view keeps every raw row, including duplicates, and converts only the date columns.
Unparseable dates become null, and their count is logged.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from subledger.sources.schemas import exported_columns
from subledger.sources.staging import count_unparseable_dates
from subledger.sources.tables import Tables

log = logging.getLogger(__name__)


def build_staging_view(tables: Tables, table: str) -> DataFrame:
    """Return the exported columns of the staged `table` and log its unparseable date counts."""
    for column, count in count_unparseable_dates(table, tables.raw(table)).items():
        level = logging.WARNING if count else logging.INFO
        log.log(
            level, "%s.%s: %d unreadable dates staged as null", table, column, count
        )
    return tables.staged(table).select(exported_columns(table))


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage accounts, parsing `signup_date` as a date."""
    return build_staging_view(Tables(spark, data_dir), "accounts")


def stage_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage subscriptions, parsing start and end dates. Open-ended terms keep a null `end_date`."""
    return build_staging_view(Tables(spark, data_dir), "subscriptions")


def stage_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage churn events, parsing `churn_date` as a date."""
    return build_staging_view(Tables(spark, data_dir), "churn_events")


def stage_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage feature usage, parsing `usage_date` as a date and dropping `loaded_at`."""
    return build_staging_view(Tables(spark, data_dir), "feature_usage")


def stage_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage support tickets, parsing `submitted_at` as a date and `closed_at` as TIMESTAMP_NTZ."""
    return build_staging_view(Tables(spark, data_dir), "support_tickets")
