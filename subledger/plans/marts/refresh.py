"""Refresh the stored marts and report the resulting changes."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.functions.dates import month_date_of, timestamp_literal
from subledger.functions.measures import null_to_zero
from subledger.operators.spines import expand_days, repartition_for_expansion
from subledger.plans.loading.subscription_changes import apply_changes
from subledger.plans.marts.publish import Marts
from subledger.plans.models.account_months import build_monthly_mart_rows
from subledger.plans.models.observation import Observation
from subledger.plans.models.usage_audit import (
    BY_MONTH,
    UsageAudit,
    build_daily_mart_rows,
    usage_status,
    aggregate_used_days_by_month,
)
from subledger.session import checkpoint, persisted_on_disk, materialize
from subledger.settings import AUDIT_START, INITIAL_LOAD_END
from subledger.sources.stored import StoredTable
from subledger.sources.tables import Tables


def add_usage_to_mart(
    mart: StoredTable, change_log: StoredTable, audit: UsageAudit, usage: DataFrame
) -> None:
    """Merge newly loaded `usage` into the stored audit and append changed days to `change_log`.

    The change log is written first, since the changes cannot be derived from the updated mart.

    Historical usage is not rescanned, because the mart already records the used days. Only months
    with a changed day are rewritten, so the update is idempotent. `audit` must hold the terms that
    the mart was built from; changes to subscriptions or churn require a full rebuild.
    """
    incoming = checkpoint(aggregate_used_days_by_month(usage))
    existing = _read_stored_used_days(
        mart, _collect_months(incoming) & audit.calendar.days_by_month.keys()
    )
    existing_days = null_to_zero("known_days")
    incoming_days = null_to_zero("used_days")
    merged = checkpoint(
        incoming.join(
            existing.withColumnRenamed("used_days", "known_days"),
            ["subscription_id", "month"],
            "full",
        ).withColumns(
            {
                "known_days": existing_days,
                "used_days": existing_days.bitwiseOR(incoming_days),
            }
        )
    )

    new_days = day_sets.difference(
        day_sets.intersection(F.col("used_days"), F.col("listed_days")),
        F.col("known_days"),
    )
    changed = audit.classify(merged.where(F.col("used_days") != F.col("known_days")))
    changed = changed.where(new_days != 0)
    status_changes = expand_days(changed, "cal_month", new_days).select(
        "subscription_id",
        "cl_date",
        "account_id",
        usage_status(F.col("day"), is_used=F.lit(False)).alias("old_status"),
        usage_status(F.col("day"), is_used=F.lit(True)).alias("new_status"),
    )
    if change_log.exists():
        status_changes = status_changes.join(
            change_log.read(), ["subscription_id", "cl_date"], "left_anti"
        )
    change_log.append(status_changes)

    if months := _collect_months(changed):
        partial_audit = replace(audit, calendar=audit.calendar.only_months(months))
        rebuilt = partial_audit.all_months(merged, BY_MONTH)
        mart.replace_partitions(
            build_daily_mart_rows(rebuilt, BY_MONTH), set(map(month_date_of, months))
        )


def _collect_months(df: DataFrame) -> set[int]:
    return {row.month for row in df.select("month").distinct().collect()}


def _read_stored_used_days(mart: StoredTable, months: set[int]) -> DataFrame:
    """Read the used days from the stored mart, scanning only the partitions for `months`."""
    mart_df = mart.read(set(map(month_date_of, months)))
    return aggregate_used_days_by_month(mart_df.where(F.col("is_used") == 1), "cl_date")


def refresh_daily_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    loaded_since: datetime = INITIAL_LOAD_END,
    audit_start: date = AUDIT_START,
) -> DataFrame:
    """Merge new and late-arriving usage into the stored usage audit and return the changed days.

    If no month-partitioned audit exists yet, one is first built from previously loaded usage.
    The change log is stored per `loaded_since`, so a rerun returns the full log again.
    """
    tables = Tables(spark, data_dir)
    is_new = F.col("loaded_at") >= timestamp_literal(loaded_since)
    baseline_tables = tables.replacing(
        feature_usage=tables.raw("feature_usage").where(~is_new)
    )
    marts = Marts(baseline_tables, warehouse, audit_start)
    change_log = StoredTable(
        spark, f"{marts.daily.path}_changes/{loaded_since:%Y%m%dT%H%M%S%f}"
    )
    # Every step joins the terms on subscription_id, so persist them to compute and shuffle once.
    partitioned_terms = repartition_for_expansion(
        marts.audit.terms.drop("mrr_amount"), "subscription_id"
    )
    with persisted_on_disk(partitioned_terms) as terms:
        marts.audit = replace(marts.audit, terms=terms)
        if not (marts.daily.exists() and marts.daily.is_partitioned()):
            marts.build_daily()
        add_usage_to_mart(
            marts.daily, change_log, marts.audit, tables.feature_usage.where(is_new)
        )
    return change_log.read()


def compare_monthly_marts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return account months added, removed or changed in any column, with old and new values."""
    join_keys = ["account_id", "cal_month"]
    values = F.struct(*(name for name in old_df.columns if name not in join_keys))
    old_values = F.col("old")
    new_values = F.col("new")
    change_kind = (
        F.when(old_values.isNull(), "added")
        .when(new_values.isNull(), "removed")
        .otherwise("changed")
    )
    output_cols = {
        "mrr": "mrr_amount",
        "act": "act_month_usd",
        "status": "payment_status",
    }
    return (
        old_df.select(*join_keys, values.alias("old"))
        .join(new_df.select(*join_keys, values.alias("new")), join_keys, "full")
        .where(~old_values.eqNullSafe(new_values))
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            *(
                F.col(f"{side}.{column}").alias(f"{side}_{name}")
                for name, column in output_cols.items()
                for side in ("old", "new")
            ),
        )
    )


def monthly_mart_restatement(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Restate the stored revenue mart using the subscription change feed and return the diff.

    The mart is fully rebuilt, since one changed end date can add a month to every account. The
    baseline is the mart built from the exported subscriptions, so a rerun returns the same rows.
    The diff is written before the mart is overwritten.
    """
    exported = Tables(spark, data_dir).summarized()
    current_subscriptions = apply_changes(
        exported.raw("subscriptions"), exported.raw("subscription_changes")
    )
    marts = Marts(
        exported.replacing(subscriptions=materialize(current_subscriptions)), warehouse
    )
    old_df = build_monthly_mart_rows(exported, Observation(exported))
    new_df = materialize(build_monthly_mart_rows(marts.tables, marts.observation))

    change_log = StoredTable(spark, f"{marts.monthly.path}_changes")
    change_log.replace(compare_monthly_marts(old_df, new_df))
    marts.monthly.replace(new_df)
    return change_log.read()
