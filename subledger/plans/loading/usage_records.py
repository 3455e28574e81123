"""Upsert redelivered and corrected usage, keeping one current row per usage record."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import timestamp_literal
from subledger.operators.rows import greatest_per_key
from subledger.session import persisted_on_disk, resolve_warehouse_folder
from subledger.settings import INITIAL_LOAD_END
from subledger.sources.stored import BucketedTable, IncrementalTable
from subledger.sources.tables import Tables

RECORD_KEY = ["usage_id", "subscription_id"]


def get_latest_records(usage: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each record key.

    Ties are broken by taking the greatest row, so the result does not depend on input order.
    """
    return greatest_per_key(usage, RECORD_KEY, ["loaded_at"])


def _keep_max_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.drop("copies").columns).agg(
        F.max("copies").alias("copies")
    )


class UsageRecordStore:
    """Stores current usage records and quarantines rows with a null key column.

    An upsert rewrites only the affected buckets. Loads are idempotent and may arrive in any order.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.current = BucketedTable(spark, f"{warehouse}/usage_records", RECORD_KEY)
        self.quarantine = IncrementalTable(
            spark, f"{warehouse}/usage_records_quarantine", _keep_max_copies
        )

    def upsert(self, usage: DataFrame, is_new: Column | None = None) -> None:
        """Upsert the staged `usage` rows that match `is_new` (all rows by default).

        If the table does not exist yet, the remaining rows are backfilled first. The backfill is
        read directly into the table, while one scan finds the new rows and all rows to quarantine.
        """
        reason = F.coalesce(
            *(F.when(F.isnull(name), f"null_{name}") for name in RECORD_KEY)
        )
        needs_backfill = is_new is not None and not self.current.exists()
        batch_filter = F.lit(True) if is_new is None else is_new
        if needs_backfill:
            batch_filter |= ~is_new & reason.isNotNull()
        with persisted_on_disk(usage.where(batch_filter)) as batch_df:
            # Write the quarantine first, since a restart skips the backfill once it is committed.
            invalid_df = batch_df.where(reason.isNotNull()).withColumn("reason", reason)
            invalid_counts = invalid_df.groupBy(invalid_df.columns).agg(
                F.count("*").alias("copies")
            )
            self.quarantine.append(invalid_counts)
            if needs_backfill:
                self.current.merge(
                    usage.where(~is_new).dropna(subset=RECORD_KEY), get_latest_records
                )
            self.current.merge(batch_df.dropna(subset=RECORD_KEY), get_latest_records)


def upsert_usage(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    loaded_since: datetime = INITIAL_LOAD_END,
) -> DataFrame:
    """Upsert newly loaded usage and return all current records.

    If the table does not exist yet, usage loaded before `loaded_since` is backfilled first.
    """
    usage = Tables(spark, data_dir).feature_usage
    store = UsageRecordStore(spark, resolve_warehouse_folder(spark, warehouse))
    is_new = F.col("loaded_at") >= timestamp_literal(loaded_since)
    store.upsert(usage, is_new)
    return store.current.read()
