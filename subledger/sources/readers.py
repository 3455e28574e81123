"""Read raw tables with their declared schemas from Parquet, CSV or the Spark catalog.

A location is either a folder with one file or subfolder per table, named `<table>.parquet` or
`<table>.csv`, or `catalog:<schema>` for the tables of that schema in the Spark catalog.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from subledger.sources.folders import Folder
from subledger.sources.schemas import RAW_SCHEMAS, exported_columns

_CATALOG_PREFIX = "catalog:"

# RFC 4180. Fail on type mismatches or inconsistent headers across files instead of reading nulls.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing columns required by its declared schema."""


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read `table` from `location`."""
    if location.startswith(_CATALOG_PREFIX):
        return _read_catalog_table(
            spark, f"{location.removeprefix(_CATALOG_PREFIX)}.{table}", table
        )
    folder = Folder(spark, location)
    if not folder.exists(f"{table}.parquet") and folder.exists(f"{table}.csv"):
        return _read_csv(spark, f"{location}/{table}.csv", table)
    return _read_parquet(spark, f"{location}/{table}.parquet", table)


def get_sql_identifier(spark: SparkSession, location: str, table: str) -> str | None:
    """Return a SQL identifier for `table` usable in a permanent view, or None for CSV sources."""
    if location.startswith(_CATALOG_PREFIX):
        return f"{location.removeprefix(_CATALOG_PREFIX)}.{table}"
    folder = Folder(spark, location)
    filename = f"{table}.parquet"
    escaped_uri = folder.address_of(filename).replace("`", "``")
    return f"parquet.`{escaped_uri}`" if folder.exists(filename) else None


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files of `table` as a streaming DataFrame."""
    schema = _read_parquet(spark, f"{folder}/{table}.parquet", table).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob so the source can also be a single file; a plain path must be a folder.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    # With an explicit schema, Spark would silently read a missing column as all nulls.
    _require_columns(path, spark.read.parquet(path).columns, RAW_SCHEMAS[table].names)
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def _read_catalog_table(
    spark: SparkSession, qualified_name: str, table: str
) -> DataFrame:
    df = spark.table(qualified_name)
    schema = RAW_SCHEMAS[table]
    _require_columns(qualified_name, df.columns, schema.names)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV columns in any order. If `loaded_at` is absent, use the file modification time."""
    declared_fields = {field.name: field for field in RAW_SCHEMAS[table]}
    header = [name.lower() for name in spark.read.csv(path, **_CSV_OPTIONS).columns]
    _require_columns(path, header, exported_columns(table))
    fields = [
        declared_fields.get(name, StructField(name, StringType())) for name in header
    ]
    df = spark.read.csv(path, StructType(fields), **_CSV_OPTIONS)
    if "loaded_at" not in header:
        modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
        df = df.withColumn(
            "loaded_at", F.convert_timezone(None, F.lit("UTC"), modified_at)
        )
    return df.select(*declared_fields)


def _require_columns(
    source: str, actual_columns: Sequence[str], needed: Sequence[str]
) -> None:
    present = {name.lower() for name in actual_columns}
    if missing := [name for name in needed if name not in present]:
        raise MissingColumnsError(f"{source} lacks {', '.join(missing)}")
