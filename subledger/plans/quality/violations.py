"""Row- and value-level reports for debugging data quality check failures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.measures import is_true
from subledger.operators.rows import from_values, union_by_name
from subledger.operators.skew import salted_join, scan_position
from subledger.plans.models.account_months import (
    PAYMENT_STATUSES,
    build_revenue_history,
)
from subledger.plans.models.usage_audit import (
    USAGE_STATUSES,
    build_audited_months,
    count_churn_notices_by_day,
    count_mart_statuses,
)
from subledger.plans.models.views import DAILY_MART, MONTHLY_MART
from subledger.plans.quality.suite import REQUIRED_COLUMNS, UNIQUE_KEYS, is_recent_day
from subledger.settings import AUDIT_START, TODAY
from subledger.sources.schemas import EXPORTED_TABLES, exported_columns
from subledger.sources.staging import DATE_PARSERS, is_unparseable_date
from subledger.sources.tables import Tables


def null_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows with a null required key, identified by their first column and raw date."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        tables.raw(table)
        .where(F.col(column).isNull())
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(exported_columns(table)[0]).alias("row_id"),
            F.col(next(iter(DATE_PARSERS[table]))).alias("raw_date"),
        )
        for table in EXPORTED_TABLES
        for column in REQUIRED_COLUMNS[table]
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated non-null `key` values with their total and distinct row counts."""
    return (
        df.dropna(subset=[key])
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .where(F.col("row_count") > 1)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations, distinguishing exact duplicates from conflicting versions.

    Returns one row per table and duplicate key. `versions` is the number of distinct rows, so 1
    means the same row was redelivered.
    """
    tables = Tables(spark, data_dir)
    return union_by_name(
        find_duplicate_keys(tables.raw(table), key).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, key in UNIQUE_KEYS.items()
    )


def duplicate_usage_grain(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find duplicate usage keys and flag those that fail the grain check on recent rows.

    The key is (`usage_id`, `subscription_id`). Null IDs are treated as equal.
    """
    return (
        Tables(spark, data_dir)
        .feature_usage.groupBy("usage_id", "subscription_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_recent_day("usage_date", today)).alias("recent_rows"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("fails_recent", F.col("recent_rows") > 1)
    )


def duplicate_daily_grain(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    audit_start: date = AUDIT_START,
) -> DataFrame:
    """Find subscription-days duplicated in the usage audit by multiple same-day churn notices.

    Computed directly from the churn notices, without building the audit.
    """
    tables = Tables(spark, data_dir)
    multi_notice_days = count_churn_notices_by_day(
        tables.churn_events, tables.calendar.between(audit_start)
    ).where(F.col("notices") > 1)
    return (
        salted_join(
            tables.subscriptions,
            multi_notice_days,
            ["account_id"],
            "inner",
            "subscription_id",
        )
        .where(F.col("churn_date") >= F.add_months(month_start("start_date"), -1))
        .select(
            "subscription_id",
            "account_id",
            F.col("churn_date").alias("cl_date"),
            F.col("notices").alias("row_count"),
            is_recent_day("churn_date", today).alias("is_recent"),
        )
    )


def orphan_churn_events(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find churn events whose account has no subscription, and flag whether the account exists."""
    tables = Tables(spark, data_dir)
    account_sources = [
        tables.accounts.select("account_id", F.lit(True).alias("in_accounts")),
        tables.subscriptions.select("account_id", F.lit(True).alias("subscribed")),
    ]
    account_flags = (
        union_by_name(account_sources)
        .groupBy("account_id")
        .agg(*(F.bool_or(name).alias(name) for name in ("in_accounts", "subscribed")))
    )
    churn_events = tables.churn_events.dropna(subset=["account_id"]).select(
        "churn_event_id", "account_id", "churn_date", "refund_amount_usd"
    )
    return (
        salted_join(
            churn_events, account_flags, ["account_id"], "left", scan_position()
        )
        .where(~is_true("subscribed"))
        .select(
            *churn_events.columns,
            is_true("in_accounts").alias("in_accounts"),
            is_recent_day("churn_date", today).eqNullSafe(True).alias("is_recent"),
        )
    )


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Return the `row_count` for each non-null value of `column`."""
    return (
        df.where(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def flag_accepted_values(
    counts: DataFrame, model: str, accepted_values: DataFrame
) -> DataFrame:
    """Add the model name, column name and an `accepted` flag to the output of `count_values`."""
    column = counts.columns[0]
    lookup = accepted_values.select(column, F.lit(True).alias("accepted")).distinct()
    return counts.join(lookup, column, "left").select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.col(column).alias("checked_value"),
        "row_count",
        is_true("accepted").alias("accepted"),
    )


def _create_labels_df(
    spark: SparkSession, column: str, labels: Sequence[str]
) -> DataFrame:
    return from_values(spark, [(label,) for label in labels], f"{column} string")


def accepted_value_counts(
    spark: SparkSession, data_dir: str, audit_start: date = AUDIT_START
) -> DataFrame:
    """Count occurrences of each status, tier and feature name, and flag the accepted values.

    Statuses are validated against the marts' status lists, and tiers and features against
    `plan_features`. Nulls pass validation and are omitted.
    """
    tables = Tables(spark, data_dir).summarized()
    payment_status_counts = count_values(
        build_revenue_history(tables), "payment_status"
    )
    usage_status_counts = count_mart_statuses(build_audited_months(tables, audit_start))
    tier_counts = count_values(tables.subscriptions, "plan_tier")
    feature_counts = count_values(tables.feature_usage, "feature_name")
    return union_by_name(
        [
            flag_accepted_values(
                payment_status_counts,
                MONTHLY_MART,
                _create_labels_df(spark, "payment_status", PAYMENT_STATUSES),
            ),
            flag_accepted_values(
                usage_status_counts,
                DAILY_MART,
                _create_labels_df(spark, "usage_status", USAGE_STATUSES),
            ),
            flag_accepted_values(tier_counts, "subscriptions", tables.plan_features),
            flag_accepted_values(feature_counts, "feature_usage", tables.plan_features),
        ]
    )


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each unparseable raw date string that becomes null in staging."""
    tables = Tables(spark, data_dir)
    invalid_dates = union_by_name(
        tables.raw(table)
        .where(is_unparseable_date(table, column))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_value"),
        )
        for table in EXPORTED_TABLES
        for column in DATE_PARSERS[table]
    )
    return invalid_dates.groupBy(invalid_dates.columns).agg(
        F.count("*").alias("row_count")
    )
