"""A forecast of month-end recurring revenue per plan tier."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.measures import to_money
from subledger.operators.timelines import level_changes, levels_on
from subledger.settings import BACKTEST_CUTOFF
from subledger.sources.tables import Tables

# Candidate lookback windows for estimating the trend, in months.
TREND_MONTHS = (3, 6, 12, 18)

# Number of backtests used to evaluate each lookback window.
NUM_BACKTESTS = 12


def calculate_month_end_mrr(
    tables: Tables, cutoff: date, history_months: int, horizon: int
) -> DataFrame:
    """Return active `mrr_amount` per known tier and month end; `step` is months from `cutoff`."""
    month_ends = (
        tables.raw("plan_features")
        .select("plan_tier")
        .distinct()
        .withColumn(
            "step", F.explode(F.sequence(F.lit(-history_months), F.lit(horizon)))
        )
        .withColumn("day", F.last_day(F.add_months(F.lit(cutoff), "step")))
    )
    changes = level_changes(
        tables.subscriptions,
        ["plan_tier"],
        F.col("start_date"),
        F.col("end_date"),
        {"mrr_amount": F.col("mrr_amount")},
    )
    return levels_on(month_ends, changes, ["plan_tier"], ["mrr_amount"])


def fit_trends(
    history: DataFrame, horizon: int, trend_months: Sequence[int], backtests: int
) -> DataFrame:
    """Return each tier's latest `level` and monthly `trend`, using the lowest-MAE lookback."""
    tier_window = Window.partitionBy("plan_tier").orderBy("step")
    level = F.col("mrr_amount").cast("double")
    slopes = {n: (level - F.lag(level, n).over(tier_window)) / n for n in trend_months}
    trends = [
        F.struct(F.lit(n).alias("months"), slope.alias("trend"))
        for n, slope in slopes.items()
    ]
    abs_error = F.abs(F.col("outcome") - level - horizon * F.col("trend"))
    latest = F.max_by(F.struct(level.alias("level"), "trend"), "step")
    return (
        history.withColumn("outcome", F.lead(level, horizon).over(tier_window))
        .withColumn("trends", F.array(*trends))
        .where(F.col("step") > -(horizon + backtests))
        .select("*", F.inline("trends"))
        .groupBy("plan_tier", "months")
        .agg(F.round(F.avg(abs_error), 2).alias("miss"), latest.alias("latest"))
        .groupBy("plan_tier")
        .agg(F.min_by("latest", F.struct("miss", "months")).alias("best"))
        .select("plan_tier", "best.*")
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    months: int = 3,
    trend_months: Sequence[int] = TREND_MONTHS,
    backtests: int = NUM_BACKTESTS,
) -> DataFrame:
    """Forecast month-end MRR per tier as of `cutoff`, alongside the actual values.

    Only uses month ends up to the cutoff, so later subscription starts and ends cannot leak in.
    Extrapolates using the `trend_months` lookback with the lowest error in the last `backtests`.
    """
    history_months = max(trend_months) + backtests + months
    series = calculate_month_end_mrr(
        Tables(spark, data_dir), cutoff, history_months, months
    )
    step = F.col("step")
    return (
        series.where(step > 0)
        .join(
            fit_trends(series.where(step <= 0), months, trend_months, backtests),
            "plan_tier",
        )
        .select(
            "plan_tier",
            F.col("day").alias("month_end"),
            to_money("mrr_amount").alias("actual_mrr"),
            (F.col("level") + step * F.col("trend")).alias("forecast_mrr"),
        )
    )
