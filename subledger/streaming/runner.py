"""Write streams to stored tables with exactly-once semantics.

Spark replays an incomplete batch from its checkpoint with the same batch ID, and stored tables
skip IDs that are already committed. Late rows must never be dropped, so jobs use no watermarks.
They also avoid streaming state, which could never be evicted without a watermark.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_number
from subledger.session import persisted, resolve_warehouse_folder
from subledger.sources.staging import stage_table
from subledger.sources.stored import (
    BucketedTable,
    IncrementalTable,
    Transform,
    identity,
)
from subledger.sources.tables import Tables


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Without an `interval`, such as '1 minute', the query processes the available files and stops.
    With one, it polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class MonthPartitionedTable:
    """An append-only table, partitioned by the month of its `day` column and sorted by date."""

    def __init__(self, spark: SparkSession, path: str, day: str):
        self._stored = IncrementalTable(spark, path, partition_by="month")
        self._day = day

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._stored.read().drop("month")

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Read the rows for the dates in `df`, including null. Other month partitions are pruned."""
        days = df.select(
            month_number(self._day), F.col(self._day).cast("string")
        ).distinct()
        days = days.collect()
        date_filter = F.col(self._day).isin(
            [F.lit(day).cast("date") for _, day in days if day]
        )
        stored = self._stored.read({month for month, _ in days})
        return stored.where(date_filter | F.isnull(self._day)).drop("month")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch to the table."""
        partitioned = df.withColumn("month", month_number(self._day)).hint(
            "rebalance", "month"
        )
        self._stored.append(
            partitioned.sortWithinPartitions("month", self._day), batch_id
        )

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose `key` is not stored yet, using null-safe equality.

        `key` must include the date column. `df` is read three times, so it should be persisted.
        """
        if not self._stored.exists():
            return df
        keyed = df.withColumn("_key", F.struct(*key))
        stored_keys = self.on_days_of(df).select(F.struct(*key).alias("_key"))
        # This join order lets Spark broadcast a small batch and avoid shuffling the stored rows.
        matched_keys = stored_keys.join(keyed, "_key", "left_semi")
        return keyed.join(matched_keys, "_key", "left_anti").drop("_key")

    def append_new(self, df: DataFrame, key: Sequence[str], batch_id: int) -> None:
        """Append only the rows whose `key` is not stored yet."""
        if not self._stored.exists():
            self.append(df, batch_id)
            return
        with persisted(df):
            self.append(self.unseen(df, key), batch_id)


class StreamJob:
    """A streaming job's sources and its dedicated folder for tables and the checkpoint."""

    def __init__(
        self, name: str, tables: Tables, warehouse: str | None, trigger: TriggerConfig
    ):
        self.tables = tables
        self.pace = trigger
        self.folder = f"{resolve_warehouse_folder(tables.spark, warehouse)}/{name}"

    def raw_source(self, table: str) -> DataFrame:
        """Read a raw table as a file stream."""
        return self.tables.raw_stream(table, self.pace.files_per_batch)

    def source(self, table: str) -> DataFrame:
        """Read a raw table as a file stream and stage it."""
        return stage_table(table, self.raw_source(table))

    def table(self, name: str, combine: Transform = identity) -> IncrementalTable:
        """Return one of the job's incremental tables. Without `combine`, it keeps all rows."""
        return IncrementalTable(self.tables.spark, f"{self.folder}/{name}", combine)

    def dated_table(self, name: str, day: str) -> MonthPartitionedTable:
        """Return a month-partitioned table for lookups by date."""
        return MonthPartitionedTable(self.tables.spark, f"{self.folder}/{name}", day)

    def keyed_table(self, name: str, *key: str) -> BucketedTable:
        """Return a bucketed table for lookups by key."""
        return BucketedTable(self.tables.spark, f"{self.folder}/{name}", key)

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the stream, calling `process_batch` with each micro-batch and its ID."""
        interval = self.pace.interval
        trigger_options = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(
            **trigger_options
        )
        query = writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_into(
        self,
        stream: DataFrame,
        table: IncrementalTable,
        transform: Transform = identity,
    ) -> DataFrame:
        """Apply `transform` to each batch, append it to `table` and return the table's rows."""
        self.run(
            stream,
            lambda batch_df, batch_id: table.append(transform(batch_df), batch_id),
        )
        return table.read()
