"""Load delivered zip archives into stored tables, processing each archive exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from subledger.operators.rows import union_by_name
from subledger.operators.skew import lookup_join
from subledger.session import override_settings, resolve_warehouse_folder
from subledger.sources.archives import unpack_archives
from subledger.sources.schemas import EXPORTED_TABLES, exported_columns, exported_fields
from subledger.sources.staging import stage_table
from subledger.sources.stored import StoredTable
from subledger.sources.tables import Tables

# Ledger column that holds the loaded row count for each table.
_COUNT_COLUMNS = {
    "accounts": "account_rows",
    "subscriptions": "subscription_rows",
    "churn_events": "churn_rows",
    "feature_usage": "usage_rows",
    "support_tickets": "ticket_rows",
}

# Valid formats per type. A cast alone would also accept whitespace, exponents, 'yes' and 'NaN'.
_TYPE_PATTERNS = {
    IntegralType: r"[+-]?[0-9]+",
    FractionalType: r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    BooleanType: r"(?i)(true|false)",
}

# Whole-stage codegen for all the field checks would emit a method too large for the JVM to compile.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _get_field(index: int) -> Column:
    return F.nullif(F.get("fields", index), F.lit(""))


def _matches_type(text: Column, data_type: DataType) -> Column:
    pattern = next(
        pattern
        for base_type, pattern in _TYPE_PATTERNS.items()
        if isinstance(data_type, base_type)
    )
    return text.isNull() | (
        text.rlike(rf"\A{pattern}\z") & text.try_cast(data_type).isNotNull()
    )


def _first_type_error(table: str) -> Column:
    """Return 'bad_<column>' for the first field of a `table` record that fails type validation."""
    type_errors = [
        F.when(~_matches_type(_get_field(index), field.dataType), f"bad_{field.name}")
        for index, field in enumerate(exported_fields(table))
        if field.dataType != StringType()
    ]
    return F.when(F.col("table_name") == table, F.coalesce(*type_errors))


class ArchiveLoader:
    """Loads archives into one stored table for each of `table_names` under `folder`.

    A load first persists all its records in a single write under a new batch ID. It then appends
    them to the target tables and the quarantine, and finally records its archives in the ledger.
    Each append is idempotent per batch, so the next load completes an interrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_names: Sequence[str],
        staged: bool = False,
    ):
        self.staged = staged
        self.tables = {
            name: StoredTable(spark, f"{folder}/{name}") for name in table_names
        }
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.ledger = StoredTable(spark, f"{folder}/ledger")
        self._latest_load = StoredTable(spark, f"{folder}/latest_load", "destination")

    def load(self, archives: DataFrame) -> None:
        """Load the `archives` that are not yet recorded in the ledger."""
        if self._latest_load.last_batch() > self.ledger.last_batch():
            self._distribute()
        with override_settings(archives.sparkSession, _CODEGEN_SETTINGS):
            self._latest_load.replace(
                self._unpack(archives), self.ledger.last_batch() + 1
            )
        self._distribute()

    def _unpack(self, archives: DataFrame) -> DataFrame:
        """Unpack new archives into records and ledger rows, each tagged with its `destination`."""
        archives = self._from_first_new(archives)
        digests = archives.select("archive_id", F.sha2("content", 256).alias("digest"))
        unprocessed = self._not_in_ledger(digests, "archive_id")
        deduplicated = unprocessed.groupBy("digest").agg(
            F.min("archive_id").alias("archive_id")
        )
        new_digests = self._not_in_ledger(deduplicated, "digest")
        contents = lookup_join(
            archives, new_digests, ["archive_id"], "inner", "archive_id"
        ).select(
            "archive_id", "digest", F.col("landed_at").alias("loaded_at"), "content"
        )
        records = unpack_archives(
            contents, {name: exported_columns(name) for name in self.tables}
        )
        is_record = F.col("table_name").isNotNull()
        destination = (
            F.when(~is_record, "ledger")
            .when(F.col("problem").isNotNull(), "quarantine")
            .otherwise(F.col("table_name"))
        )
        return (
            union_by_name([records, unprocessed.select("archive_id")])
            .withColumn("digest", F.when(~is_record, F.col("digest")))
            .withColumn(
                "problem", F.coalesce("problem", *map(_first_type_error, self.tables))
            )
            .withColumn("destination", destination)
        )

    def _from_first_new(self, archives: DataFrame) -> DataFrame:
        """Filter out IDs below the lowest new ID to avoid reading files of loaded archives."""
        if not self.ledger.exists():
            return archives
        (min_new_id,) = (
            self._not_in_ledger(archives, "archive_id").agg(F.min("archive_id")).first()
        )
        return archives.where(F.col("archive_id") >= F.lit(min_new_id))

    def _not_in_ledger(self, archives: DataFrame, join_key: str) -> DataFrame:
        if not self.ledger.exists():
            return archives
        return archives.join(self.ledger.read(), join_key, "left_anti")

    def _distribute(self) -> None:
        records = self._latest_load.read()
        batch_id = self._latest_load.last_batch()
        destination = F.col("destination")
        for name, table in self.tables.items():
            fields = enumerate(exported_fields(name))
            typed_df = records.where(destination == name).select(
                *(
                    _get_field(index).try_cast(f.dataType).alias(f.name)
                    for index, f in fields
                ),
                "archive_id",
                "loaded_at",
            )
            table.append(
                stage_table(name, typed_df) if self.staged else typed_df, batch_id
            )

        rejected_df = records.where(destination == "quarantine").select(
            "archive_id", "member", "line", F.col("problem").alias("reason"), "fields"
        )
        self.quarantine.append(rejected_df, batch_id)

        load_status = F.when(
            F.col("digest").isNotNull(), F.coalesce("problem", F.lit("loaded"))
        )
        ledger_entries = records.groupBy("archive_id").agg(
            F.coalesce(F.max(load_status), F.lit("duplicate")).alias("status"),
            *(
                F.count_if(destination == name).alias(_COUNT_COLUMNS[name])
                for name in self.tables
            ),
            F.count_if(destination == "quarantine").alias("rejected_rows"),
            F.max("digest").alias("digest"),
        )
        self.ledger.append(ledger_entries, batch_id)


def load_raw_tables(tables: Tables, warehouse: str | None) -> ArchiveLoader:
    """Load the new archives of `tables` into the five raw tables in `warehouse`."""
    folder = f"{resolve_warehouse_folder(tables.spark, warehouse)}/raw"
    loader = ArchiveLoader(tables.spark, folder, EXPORTED_TABLES)
    loader.load(tables.raw("landing_archives"))
    return loader


def with_archives(tables: Tables, warehouse: str | None) -> Tables:
    """Load new archives into `warehouse` and union all records loaded so far with `tables`.

    Records are not deduplicated, so a redelivered ID fails its uniqueness test.
    """
    loaded = load_raw_tables(tables, warehouse).tables
    return tables.replacing(
        **{
            name: union_by_name([tables.raw(name), table.read()])
            for name, table in loaded.items()
        }
    )


def load_raw_archives(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load zipped CSV exports into the five raw tables and return the load ledger.

    The ledger holds each archive's row counts and status: 'loaded', 'unreadable', or 'duplicate'
    if it is byte-identical to an earlier archive. Within a batch the lowest ID is the original,
    but a previously loaded archive is never reclassified. Records with the wrong field count or
    a type mismatch are quarantined with a rejection reason.
    """
    return (
        load_raw_tables(Tables(spark, data_dir), warehouse).ledger.read().drop("digest")
    )


def load_usage_archives(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load zipped usage exports into a typed staging table and return its rows."""
    folder = f"{resolve_warehouse_folder(spark, warehouse)}/delivered_usage"
    loader = ArchiveLoader(spark, folder, ["feature_usage"], staged=True)
    loader.load(Tables(spark, data_dir).raw("landing_archives"))
    return loader.tables["feature_usage"].read()
