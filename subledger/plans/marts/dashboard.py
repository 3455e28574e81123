"""Build the stored marts and dashboard panels from delivered archives and the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import sum_money_columns, total
from subledger.operators.rows import union_by_name
from subledger.operators.skew import salted_join, scan_position
from subledger.operators.spines import expand_days
from subledger.plans.loading.archive_loads import load_raw_tables
from subledger.plans.loading.subscription_changes import apply_changes
from subledger.plans.marts.publish import Marts
from subledger.plans.models.stored_marts import load_audited_months
from subledger.plans.models.usage_audit import split_by_status
from subledger.session import materialize, resolve_warehouse_folder
from subledger.settings import AUDIT_START
from subledger.sources.stored import StoredTable
from subledger.sources.tables import Tables


def validate_subscriptions(delivered: DataFrame, exported: DataFrame) -> DataFrame:
    """Add a rejection `reason` to the `delivered` subscriptions, or null for valid rows.

    The marts require unique IDs, and there is no way to tell which of two rows with the same ID
    is correct.
    """
    combined_df = union_by_name(
        [delivered, exported.withColumn("is_exported", F.lit(True))]
    )
    reason = F.when(F.count("is_exported") > 0, "already_exported")
    reason = reason.when(F.count("*") > 1, "repeated")
    reasons = combined_df.groupBy("subscription_id").agg(reason.alias("reason"))
    validated_df = salted_join(
        delivered, reasons, ["subscription_id"], "left", scan_position()
    )
    reason = F.when(F.isnull("subscription_id"), "null_id").otherwise(F.col("reason"))
    return validated_df.withColumn("reason", reason)


def refresh_raw_tables(exported: Tables, warehouse: str) -> Tables:
    """Refresh the marts' raw tables in `warehouse` from the archives and the change feed.

    The churn and usage exports are copied once; later runs append only new archives.
    """
    spark = exported.spark
    delivered = load_raw_tables(exported, warehouse).tables
    current_tables = {
        name: StoredTable(spark, f"{warehouse}/current/{name}")
        for name in ("subscriptions", "churn_events", "feature_usage")
    }
    for name in ("churn_events", "feature_usage"):
        table, records = current_tables[name], delivered[name].read()
        if table.exists():
            loaded_ids = table.read().select("archive_id").dropna().distinct()
            table.append(
                records.join(loaded_ids, "archive_id", "left_anti").to(table.schema())
            )
        else:
            table.replace(union_by_name([records, exported.raw(name)]))

    exported_df = exported.raw("subscriptions")
    validated_df = materialize(
        validate_subscriptions(delivered["subscriptions"].read(), exported_df)
    )
    quarantine = StoredTable(spark, f"{warehouse}/current/subscriptions_quarantine")
    quarantine.replace(validated_df.where(F.isnotnull("reason")))
    accepted_df = validated_df.where(F.isnull("reason")).select(exported_df.columns)
    changes = exported.raw("subscription_changes")
    current_tables["subscriptions"].replace(
        apply_changes(exported_df.union(accepted_df), changes)
    )
    return exported.replacing(
        **{name: table.read() for name, table in current_tables.items()}
    )


def build_revenue_panels(monthly_mart: DataFrame) -> DataFrame:
    """Aggregate monthly account counts and revenue by payment status and by start or churn."""
    labels = F.stack(
        F.lit(3),
        *(F.lit("revenue"), F.col("payment_status")),
        *(F.lit("lifecycle"), F.when(F.col("is_started") == 1, "started")),
        *(F.lit("lifecycle"), F.when(F.col("is_churned") == 1, "churned")),
    )
    return (
        monthly_mart.select("*", labels.alias("panel", "label"))
        .dropna(subset=["label"])
        .groupBy("panel", F.col("cal_month").alias("period"), "label")
        .agg(
            F.count("*").alias("members"),
            *sum_money_columns("mrr_amount", "act_month_usd"),
        )
    )


def build_usage_panel(audited_months: DataFrame) -> DataFrame:
    """Count subscriptions by day and audit status.

    Identical day sets are pre-aggregated before they are exploded into daily rows.
    """
    day_set_counts = (
        split_by_status(audited_months)
        .groupBy("cal_month", "usage_status", "days")
        .count()
    )
    return (
        expand_days(day_set_counts, "cal_month", F.col("days"))
        .groupBy(F.col("cl_date").alias("period"), F.col("usage_status").alias("label"))
        .agg(total("count").alias("members"))
        .withColumn("panel", F.lit("usage"))
    )


def deliveries_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    audit_start: date = AUDIT_START,
) -> DataFrame:
    """Load archives and the change feed, rebuild both marts, and return the dashboard panels.

    The panels are computed from the stored marts only. Rejected records and conflicting
    subscriptions are quarantined with a rejection reason, and duplicate deliveries have no effect.
    """
    warehouse = resolve_warehouse_folder(spark, warehouse)
    tables = refresh_raw_tables(Tables(spark, data_dir), warehouse)
    marts = Marts(tables.summarized(), warehouse, audit_start)
    marts.build_monthly()
    marts.build_daily()
    audited_months = load_audited_months(spark, data_dir, warehouse, audit_start)
    return union_by_name(
        [build_revenue_panels(marts.monthly.read()), build_usage_panel(audited_months)]
    )
