"""Helpers to union, deduplicate, rank and replicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FIRST_COPY = "first_copy"
_PARTS_PER_STEP = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def from_values(
    spark: SparkSession, values: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Using Arrow avoids starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.table(
        {name: [row[i] for row in values] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by `order`, breaking ties on the remaining columns.

    Nulls sort lowest. Partial aggregation reduces each key within every task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order, *other_cols)).alias("_row"))
    return max_rows.select(*keys, "_row.*").select(df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, numbered from 1 in `rank_col`.

    Spark applies the window group limit within every task before the shuffle, so a group of any
    size contributes at most `n` rows per task. This only works up to a configured threshold.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(
            f"raise {conf_key} to {n}, or whole groups would go to single tasks"
        )
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def explode_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per rule whose condition is true, with the rule's name in `rule`."""
    violations = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return df.withColumn("rule", F.explode(violations)).dropna(subset=["rule"])


def split_copies(df: DataFrame, copies_col: str, max_copies: int) -> DataFrame:
    """Split each row's count in `copies_col` into chunks of at most `max_copies`, one row each.

    The added `FIRST_COPY` column holds each chunk's offset; partitioning by it distributes the
    chunks across tasks. Splitting in two passes keeps the arrays small even for very large counts.
    """
    count = F.col(copies_col)
    offset = F.col("_skipped")
    df = df.withColumn(FIRST_COPY, F.lit(0))
    for chunk_size in (max_copies * _PARTS_PER_STEP, max_copies):
        chunk_offsets = F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk_size)))
        df = df.withColumn("_skipped", chunk_offsets).withColumns(
            {
                FIRST_COPY: F.col(FIRST_COPY) + offset,
                copies_col: F.least(count - offset, F.lit(chunk_size)),
            }
        )
    return df.drop("_skipped")


def repeat_rows(df: DataFrame, copies_col: str) -> DataFrame:
    """Replicate each row by its count in `copies_col`. Apply `split_copies` to large counts first."""
    copy_index = F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    return df.withColumn(copies_col, copy_index).drop(copies_col)
