"""Helpers for measuring query plan metrics, rows read and partition skew."""

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.session import checkpoint, override_settings
from subledger.sources.readers import read_table


def largest_task_share(df: DataFrame) -> float:
    partition_ids_df = checkpoint(df).select(F.spark_partition_id().alias("task"))
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def collect_plan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute `df` and return the value of `metric` for each physical plan node that reports it."""
    with override_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
    return values


def count_rows_read(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, table: str
) -> Accumulator:
    """Return an accumulator that counts the rows subsequently read from the raw `table`."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    def read_and_count(spark: SparkSession, location: str, name: str) -> DataFrame:
        df = read_table(spark, location, name)
        return df.rdd.map(count_row).toDF(df.schema) if name == table else df

    monkeypatch.setattr("subledger.sources.tables.read_table", read_and_count)
    return rows_read
