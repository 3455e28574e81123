"""Apply the billing system's change data capture (CDC) feed to the exported subscriptions.

A subscription's states are its exported row, which has no `change_id`, followed by its changes in
`change_id` order. Arrival order and `changed_at` do not affect the ordering.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import flag
from subledger.operators.ordered import (
    Lead,
    Lag,
    RunningSum,
    assign_ranges,
    with_ordered_columns,
)
from subledger.operators.rows import greatest_per_key, union_by_name
from subledger.session import resolve_warehouse_folder
from subledger.sources.schemas import exported_columns
from subledger.sources.stored import BucketedTable, StoredTable
from subledger.sources.tables import Tables

TRACKED_COLUMNS = ["plan_tier", "seats", "mrr_amount", "end_date"]


def is_not_deleted() -> Column:
    """Return a predicate that is true for every state except deletes."""
    return ~F.col("op").eqNullSafe("D")


def to_initial_states(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Convert exported `subscriptions` to initial states with the schema of `changes`."""
    return subscriptions.to(changes.schema)


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each subscription.

    Deletes are kept as tombstones so that an older change cannot restore a deleted row.
    """
    return greatest_per_key(states, ["subscription_id"], ["change_id"])


def get_current_subscriptions(latest_states: DataFrame) -> DataFrame:
    """Return the non-deleted subscriptions in `latest_states` with their last change ID."""
    return latest_states.where(is_not_deleted()).select(
        *exported_columns("subscriptions"), F.col("change_id").alias("last_change_id")
    )


def apply_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all `changes` to `subscriptions`. The inputs must be both raw or both staged."""
    return get_current_subscriptions(
        get_latest_states(union_by_name([changes, subscriptions]))
    )


def merge_subscription_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored subscriptions and return the non-deleted rows.

    The table is initialized from the export. Changes may be duplicated, late or out of order.
    """
    tables = Tables(spark, data_dir)
    changes = tables.staged("subscription_changes")
    path = f"{resolve_warehouse_folder(spark, warehouse)}/current_subscriptions"
    target = BucketedTable(spark, path, ["subscription_id"])
    if not target.exists():
        target.replace(to_initial_states(tables.subscriptions, changes))
    target.merge(changes, get_latest_states)
    return get_current_subscriptions(target.read())


def build_version_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Collapse consecutive states with equal `TRACKED_COLUMNS` into subscription versions.

    A delete closes the current version. The feed may be skewed toward a single subscription, so
    its states are range-partitioned across tasks.
    """
    key_cols = ["subscription_id"]
    order_cols = ["change_id"]
    tracked = F.col("tracked")
    distinct_changes = changes.select(
        *key_cols, *order_cols, "op", "changed_at", *TRACKED_COLUMNS
    ).distinct()
    states = union_by_name([distinct_changes, subscriptions]).select(
        *key_cols,
        *order_cols,
        "changed_at",
        F.when(is_not_deleted(), F.struct(TRACKED_COLUMNS)).alias("tracked"),
    )
    with_previous = with_ordered_columns(
        assign_ranges(states, *key_cols, *order_cols),
        key_cols,
        order_cols,
        earlier=Lag(tracked),
    )
    transitions = with_ordered_columns(
        with_previous.where(~tracked.eqNullSafe(F.col("earlier"))),
        key_cols,
        order_cols,
        version=RunningSum(flag(tracked.isNotNull())),
        valid_to=Lead(F.col("changed_at")),
    )
    return transitions.where(tracked.isNotNull()).select(
        *key_cols,
        F.col("version").cast("int"),
        "tracked.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def subscription_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each subscription's tier, seats, price and end date.

    A version is valid from the change that set its values until the next change to any of them,
    or a delete. `valid_from` is null for the exported version and `valid_to` for the current one.
    """
    tables = Tables(spark, data_dir)
    history = StoredTable(
        spark, f"{resolve_warehouse_folder(spark, warehouse)}/subscription_history"
    )
    history.replace(
        build_version_history(
            tables.subscriptions, tables.staged("subscription_changes")
        )
    )
    return history.read()
