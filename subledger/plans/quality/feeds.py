"""Change feed completeness checks that validate each change against the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators.ordered import Lag, assign_ranges, with_ordered_columns
from subledger.operators.rows import union_by_name
from subledger.plans.loading.subscription_changes import is_not_deleted
from subledger.sources.tables import Tables

OPERATIONS = {"inserts": "I", "updates": "U", "deletes": "D"}


def summarize_change_feed(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return daily counts of distinct changes by operation and anomaly type, plus duplicates."""
    key_cols = ["subscription_id"]
    order_cols = ["change_id"]
    deduplicated = changes.groupBy(*key_cols, *order_cols, "op", "changed_at").agg(
        F.count("*").alias("copies")
    )
    with_previous_state = with_ordered_columns(
        assign_ranges(
            union_by_name([deduplicated, subscriptions.select(key_cols)]),
            *key_cols,
            *order_cols,
        ),
        key_cols,
        order_cols,
        existed=Lag(is_not_deleted()),
        changed_before=Lag(F.col("changed_at")),
    )
    op = F.col("op")
    existed = F.col("existed").eqNullSafe(True)
    changed_at = F.col("changed_at")
    return (
        with_previous_state.where(F.isnotnull("change_id"))
        .groupBy(changed_at.cast("date").alias("change_date"))
        .agg(
            F.count("*").alias("changes"),
            *(F.count_if(op == code).alias(name) for name, code in OPERATIONS.items()),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.count_if((op == "I") & existed).alias("already_present"),
            F.count_if((op != "I") & ~existed).alias("not_present"),
            F.count_if(changed_at < F.col("changed_before")).alias("back_in_time"),
        )
    )


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily subscription change feed volume and anomalies that suggest missing changes.

    Anomalies are inserts of existing subscriptions, updates or deletes of nonexistent ones, and
    out-of-order timestamps. The merge accepts all of these, so they only surface in this report.
    """
    tables = Tables(spark, data_dir)
    return summarize_change_feed(
        tables.raw("subscriptions"), tables.raw("subscription_changes")
    )
