"""Approximate dashboard metrics computed with fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.measures import sum_columns
from subledger.operators.skew import heavy_hitters, salted_join, scan_position
from subledger.sources.tables import Tables

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per feature and month. Null grouping columns mark subtotals.

    Subtotals are computed by merging the per-group sketches, which avoids rescanning the input.
    """
    tables = Tables(spark, data_dir)
    group_cols = ["usage_month", "feature_name"]
    usage = tables.feature_usage.withColumn("usage_month", month_start("usage_date"))
    usage = usage.select("subscription_id", *group_cols).dropna()
    account_lookup = tables.subscriptions.select(
        "subscription_id", "account_id"
    ).dropna()
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("account_id"), _HLL_BITS)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        salted_join(
            usage, account_lookup, ["subscription_id"], "inner", scan_position()
        )
        .groupBy(*group_cols)
        .agg(F.count("*").alias("usage_rows"), sketch.alias("sketch"))
        .cube(*group_cols)
        .agg(*sum_columns("usage_rows"), estimate.alias("accounts"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate usage duration quantiles per feature and plan tier, with exact count and maximum.

    Each quantile is an observed duration from its group, with a rank error of about 0.1%. The
    sketch is randomised, so results for large groups can vary by that much between runs. Negative
    durations are excluded, and usage with no matching subscription has a null tier.
    """
    tables = Tables(spark, data_dir)
    seconds = F.col("usage_duration_secs")
    usage = tables.raw("feature_usage").select(
        "subscription_id", "feature_name", seconds
    )
    tiers = tables.subscriptions.select("subscription_id", "plan_tier")
    probabilities = {"p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}
    # Unlike `percentile_approx`, this sketch does not lose precision by casting to double.
    sketch = F.kll_sketch_agg_bigint(seconds, _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(probabilities.values()))
    )
    return (
        salted_join(
            usage.where(seconds >= 0),
            tiers,
            ["subscription_id"],
            "left",
            scan_position(),
        )
        .groupBy("feature_name", "plan_tier")
        .agg(
            F.count("*").alias("usage_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
            F.max(seconds).alias("max_secs"),
        )
    )


def approx_heavy_subscriptions(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: subscriptions that account for a large share of all usage rows.

    Includes every subscription with at least `share` of the rows and none below `share / 2`.
    """
    usage = Tables(spark, data_dir).raw("feature_usage")
    return heavy_hitters(usage, "subscription_id", 0.75 * share)
