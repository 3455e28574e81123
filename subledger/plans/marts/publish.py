"""Run a full refresh of both marts and test the stored output."""

import logging
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import flag, total
from subledger.operators.rows import union_by_name
from subledger.plans.models.account_months import build_monthly_mart_rows
from subledger.plans.models.observation import Observation
from subledger.plans.models.usage_audit import (
    BY_MONTH,
    BY_SUBSCRIPTION,
    UsageAudit,
    build_daily_mart_rows,
)
from subledger.plans.models.views import (
    DAILY_MART,
    MONTHLY_MART,
    build_intermediate_models,
    build_staging_models,
)
from subledger.plans.quality.suite import check_models
from subledger.session import resolve_warehouse_folder
from subledger.settings import AUDIT_START, TODAY
from subledger.sources.stored import StoredTable
from subledger.sources.tables import Tables

log = logging.getLogger(__name__)


class Marts:
    """Builds the marts and test report in `warehouse` from the raw tables.

    An interrupted build leaves the existing tables unchanged.
    """

    def __init__(
        self,
        tables: Tables,
        warehouse: str | None = None,
        audit_start: date = AUDIT_START,
    ):
        self.tables = tables
        self.audit_start = audit_start
        self.warehouse = resolve_warehouse_folder(tables.spark, warehouse)
        self.monthly = StoredTable(tables.spark, f"{self.warehouse}/{MONTHLY_MART}")
        self.daily = StoredTable(
            tables.spark, f"{self.warehouse}/{DAILY_MART}", "cal_month", keep_order=True
        )
        self.test_report = StoredTable(
            tables.spark, f"{self.warehouse}/data_test_report"
        )

    @cached_property
    def observation(self) -> Observation:
        return Observation(self.tables)

    @cached_property
    def audit(self) -> UsageAudit:
        return UsageAudit.of(self.tables, self.audit_start)

    @cached_property
    def views(self) -> dict[str, dict[str, DataFrame]]:
        """The non-materialized models, keyed by layer and name."""
        return {
            "staging": build_staging_models(self.tables),
            "intermediate": build_intermediate_models(self.tables, self.observation),
        }

    def build_monthly(self) -> None:
        """Rebuild and overwrite the revenue mart."""
        self.monthly.replace(build_monthly_mart_rows(self.tables, self.observation))

    def build_daily(self, by_month: bool = True) -> None:
        """Rebuild and overwrite the usage audit, sorted by subscription, account and day.

        With `by_month`, partition by month and sort within each partition, so that an incremental
        refresh can overwrite individual months.
        """
        layout = BY_MONTH if by_month else BY_SUBSCRIPTION
        months = self.audit.all_months(self.tables.usage_months, layout)
        table = (
            self.daily if by_month else StoredTable(self.tables.spark, self.daily.path)
        )
        table.replace(build_daily_mart_rows(months, layout))

    def read_daily(self) -> DataFrame:
        """Read the stored usage audit without its partition column."""
        return self.daily.read().drop("cal_month")

    def layers(self) -> dict[str, dict[str, DataFrame]]:
        """Return all models keyed by layer and name, reading the marts from storage."""
        stored_marts = {
            MONTHLY_MART: self.monthly.read(),
            DAILY_MART: self.read_daily(),
        }
        return self.views | {"mart": stored_marts}

    def models(self) -> dict[str, DataFrame]:
        """Return all models keyed by name, reading the marts from storage."""
        return {
            name: df for layer in self.layers().values() for name, df in layer.items()
        }

    def build(self) -> None:
        """Rebuild both marts and register every model as a temporary view."""
        self.build_monthly()
        self.build_daily()
        for name, df in self.models().items():
            df.createOrReplaceTempView(name)

    def test(self, today: date = TODAY) -> bool:
        """Run all data tests, write the report, and return whether all tests passed."""
        self.test_report.replace(check_models(self.models(), today))
        return log_failures(self.test_report.read()) == 0

    def summary(self) -> DataFrame:
        """Return each model's layer, row count, and stored test and failure counts."""
        row_counts = (
            df.agg(F.count("*").alias("row_count")).withColumns(
                {"model": F.lit(name), "layer": F.lit(layer)}
            )
            for layer, models in self.layers().items()
            for name, df in models.items()
        )
        return (
            union_by_name([*row_counts, self.test_report.read()])
            .groupBy("model")
            .agg(
                F.max("layer").alias("layer"),
                F.max("row_count").alias("row_count"),
                F.count("passed").cast("int").alias("tests"),
                total(flag(~F.col("passed"))).cast("int").alias("failed_tests"),
            )
        )


def log_failures(report: DataFrame) -> int:
    """Log each failed test in `report` and return the failure count."""
    failures = report.where(~F.col("passed")).drop("passed").collect()
    for model, test, column, violations in sorted(failures):
        log.warning(
            "test %s on %s.%s failed with %d violations",
            test,
            model,
            column,
            violations,
        )
    return len(failures)


def account_monthly_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Build the mart of expected revenue, actual revenue and status per paying account and month.

    Overwrites the stored mart, tests its keys, grain and statuses, and returns it.
    """
    marts = Marts(Tables(spark, data_dir).summarized(), warehouse)
    marts.build_monthly()
    mart_df = marts.monthly.read()
    log_failures(check_models({MONTHLY_MART: mart_df}, today))
    return mart_df


def daily_usage_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = TODAY,
    audit_start: date = AUDIT_START,
) -> DataFrame:
    """Build the daily audit of subscription usage before start, after churn or after expiry.

    Overwrites the stored mart, globally sorted by subscription, account and day, tests its grain
    and statuses, and returns it.
    """
    marts = Marts(Tables(spark, data_dir), warehouse, audit_start)
    marts.build_daily(by_month=False)
    mart_df = marts.read_daily()
    log_failures(check_models({DAILY_MART: mart_df}, today))
    return mart_df


def build_and_test_all(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = TODAY,
    audit_start: date = AUDIT_START,
) -> DataFrame:
    """Rebuild both marts, run all data tests, and return row and failure counts per model."""
    marts = Marts(Tables(spark, data_dir).summarized(), warehouse, audit_start)
    marts.build()
    marts.test(today)
    return marts.summary()
