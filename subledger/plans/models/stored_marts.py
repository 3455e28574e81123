"""Report inputs, read from the two warehouse marts or recomputed from the source tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.dates import month_number
from subledger.plans.models.account_months import (
    previous_revenue,
    build_revenue_history,
)
from subledger.plans.models.usage_audit import (
    IN_SERVICE_STATUS,
    OUT_OF_SERVICE_STATUSES,
    build_audited_months,
)
from subledger.plans.models.views import DAILY_MART, MONTHLY_MART
from subledger.sources.stored import StoredTable
from subledger.sources.tables import Tables


def load_revenue_history(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    """Load revenue history from the stored mart alone, or recompute it if `warehouse` is None."""
    if warehouse is None:
        return build_revenue_history(Tables(spark, data_dir))
    mart = StoredTable(spark, f"{warehouse}/{MONTHLY_MART}").read()
    mart_with_month = mart.withColumn("month", month_number("cal_month"))
    return mart_with_month.withColumn("previous_usd", previous_revenue())


def load_audited_months(
    spark: SparkSession, data_dir: str, warehouse: str | None, audit_start: date
) -> DataFrame:
    """Load audited months from the stored mart alone, or recompute them if `warehouse` is None."""
    if warehouse is None:
        return build_audited_months(Tables(spark, data_dir), audit_start)

    def aggregate_day_mask(condition: Column, name: str) -> Column:
        return F.bit_or(
            F.when(condition, day_sets.from_date("cl_date")).otherwise(0)
        ).alias(name)

    statuses_by_phase = {"served_days": [IN_SERVICE_STATUS], **OUT_OF_SERVICE_STATUSES}
    return (
        StoredTable(spark, f"{warehouse}/{DAILY_MART}")
        .read()
        .where(F.col("cl_date") >= F.lit(audit_start))
        .groupBy("subscription_id", "account_id", "subscription_tier", "cal_month")
        .agg(
            aggregate_day_mask(F.lit(True), "listed_days"),
            aggregate_day_mask(F.col("is_used") == 1, "used_days"),
            *(
                aggregate_day_mask(F.col("usage_status").isin(*statuses), phase)
                for phase, statuses in statuses_by_phase.items()
            ),
        )
    )
