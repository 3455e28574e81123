"""Publish all models to the Spark catalog so any session can query them without this library.

The marts are external Parquet tables. A build writes new files and then updates the table location,
so readers switch atomically from the old mart to the new one. The other models are views over the
raw tables; the Spark SQL for the intermediate models is in the `views` folder.
"""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import SQL_TEMPLATES
from subledger.operators.rows import union_by_name
from subledger.plans.marts.publish import Marts, log_failures
from subledger.plans.models.views import DAILY_MART, MONTHLY_MART, STAGED_MODELS
from subledger.plans.quality.suite import check_models
from subledger.settings import AUDIT_START, OPEN_END_DATE, TODAY
from subledger.sources.folders import Folder
from subledger.sources.readers import get_sql_identifier
from subledger.sources.schemas import exported_fields
from subledger.sources.staging import DATE_PARSERS
from subledger.sources.stored import StoredTable
from subledger.sources.tables import Tables

# Listed in dependency order.
_INTERMEDIATE_MODELS = ("usage_by_month", "actual_revenue", "subscription_month_fact")

MODELS = (*STAGED_MODELS, *_INTERMEDIATE_MODELS, MONTHLY_MART, DAILY_MART)

# Large models where column pruning avoids reading or computing unselected columns.
_COLUMNAR_MODELS = ("feature_usage", MONTHLY_MART, DAILY_MART)


def publish(marts: Marts, schema: str) -> None:
    """Rebuild both marts, and create or replace all `MODELS` in `schema`."""
    spark = marts.tables.spark
    marts.build_monthly()
    marts.build_daily(by_month=False)
    # Dropping a schema deletes its directory, so the stored tables must be kept outside it.
    schema_location = _path_literal(spark, f"{marts.warehouse}/catalog/{schema}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {schema_location}")
    _register_external_table(
        marts.monthly, f"{schema}.{MONTHLY_MART}", marts.monthly.read()
    )
    _register_external_table(marts.daily, f"{schema}.{DAILY_MART}", marts.read_daily())

    for name in STAGED_MODELS:
        source = get_sql_identifier(
            spark, marts.tables.data_dir, name
        ) or _exported_table_name(marts, schema, name)
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{name} AS {_build_staging_sql(name, source)}"
        )
    for name in _INTERMEDIATE_MODELS:
        template = (Path(__file__).parent / "views" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        query = template.format(schema=schema, open_end=OPEN_END_DATE)
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS\n{query}")


def describe_model(spark: SparkSession, schema: str, model: str) -> DataFrame:
    """Profile each column of a catalog model: data type, null count and exact distinct count.

    To compute several distinct counts in one scan, Spark expands each row into one full-width copy
    per column. Models in `_COLUMNAR_MODELS` use a separate single-column scan for each instead.
    """
    df = spark.table(f"{schema}.{model}")
    table_type = (
        "view"
        if spark.catalog.getTable(f"{schema}.{model}").tableType == "VIEW"
        else "table"
    )
    scans = map(df.select, df.columns) if model in _COLUMNAR_MODELS else [df]
    return union_by_name(_describe_columns(scan, model, table_type) for scan in scans)


def _describe_columns(df: DataFrame, model: str, table_type: str) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(name).alias("column_name"),
            F.lit(table_type).alias("kind"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    schema: str = "subledger",
    today: date = TODAY,
    audit_start: date = AUDIT_START,
) -> DataFrame:
    """Publish the marts as catalog tables and other models as views, and return column profiles.

    The published marts are tested, and failures are logged. Republishing replaces all models.
    """
    if str(data_dir).lower() == f"catalog:{schema}".lower():
        raise ValueError(
            "the staged views would take the names of the raw tables in this schema"
        )
    publish(Marts(Tables(spark, data_dir).summarized(), warehouse, audit_start), schema)
    marts = {
        name: spark.table(f"{schema}.{name}") for name in (MONTHLY_MART, DAILY_MART)
    }
    log_failures(check_models(marts, today))
    return union_by_name(describe_model(spark, schema, model) for model in MODELS)


def _path_literal(spark: SparkSession, path: str) -> str:
    escaped = (
        Folder(spark, path).address_of(".").replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"'{escaped}'"


def _register_external_table(
    stored_table: StoredTable, table_name: str, df: DataFrame
) -> None:
    """Register the current files of `stored_table` as `table_name`, using the schema of `df`."""
    spark, (folder,) = stored_table.spark, stored_table.locations()
    location = f"LOCATION {_path_literal(spark, folder)}"
    columns_ddl = df.schema.toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet {location}"
    )
    spark.sql(f"ALTER TABLE {table_name} SET {location}")


def _exported_table_name(marts: Marts, schema: str, name: str) -> str:
    snapshot = StoredTable(marts.tables.spark, f"{marts.warehouse}/exported/{name}")
    snapshot.replace(marts.tables.raw(name))
    _register_external_table(snapshot, f"{schema}.exported_{name}", snapshot.read())
    return f"{schema}.exported_{name}"


def _build_staging_sql(table_name: str, source: str) -> str:
    parsers = DATE_PARSERS.get(table_name, {})
    columns = []
    for field in exported_fields(table_name):
        template = (
            SQL_TEMPLATES[parsers[field.name]] if field.name in parsers else "{0}"
        )
        cast_expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        columns.append(f"{template.format(cast_expr)} AS {field.name}")
    return f"SELECT {', '.join(columns)} FROM {source}"
