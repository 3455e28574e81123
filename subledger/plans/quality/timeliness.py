"""Usage ingestion latency, which determines the lookback window for checks and refreshes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.measures import total, sum_columns
from subledger.operators.timelines import cumulative_window
from subledger.plans.quality.suite import RECENT_DAYS
from subledger.sources.tables import Tables


def summarize_delays(usage: DataFrame) -> DataFrame:
    """Return total and late row counts and the p99, p99.9 and maximum delay per usage month.

    Rows are pre-aggregated by delay in days, so the exact percentiles only sort the aggregates.
    """
    delay = F.col("delay")
    row_count = F.col("usage_rows")
    delay_counts = (
        usage.groupBy(
            month_start("usage_date").alias("usage_month"),
            F.datediff(F.col("loaded_at").cast("date"), "usage_date").alias("delay"),
        )
        .agg(F.count("*").alias("usage_rows"))
        .where(delay.isNotNull())
        .withColumn(
            "arrived", F.sum(row_count).over(cumulative_window(["usage_month"], delay))
        )
        .withColumn(
            "expected", F.sum(row_count).over(Window.partitionBy("usage_month"))
        )
    )

    def delay_quantile(per_mille: int) -> Column:
        return F.min(
            F.when(F.col("arrived") * 1000 >= F.col("expected") * per_mille, delay)
        )

    return delay_counts.groupBy("usage_month").agg(
        *sum_columns("usage_rows"),
        total(F.when(delay > RECENT_DAYS, row_count)).alias("late_rows"),
        delay_quantile(990).alias("p99_days"),
        delay_quantile(999).alias("p999_days"),
        F.max(delay).alias("max_days"),
    )


def usage_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load delays per usage month, showing how long its metrics remain provisional.

    The delay is the number of days from usage date to load date. A row is late if it arrived
    after the lookback window for checks on daily data had passed.
    """
    return summarize_delays(Tables(spark, data_dir).feature_usage)
