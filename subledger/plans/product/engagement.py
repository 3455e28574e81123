"""Exact product engagement metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import month_date, month_start
from subledger.functions.measures import safe_divide, sum_columns
from subledger.operators.rows import union_by_name
from subledger.operators.spines import expand_days
from subledger.operators.timelines import day_range_window, level_changes, levels_on
from subledger.plans.models.activity import aggregate_usage_by_day, with_account_id
from subledger.plans.models.usage_audit import aggregate_used_days_by_month
from subledger.sources.tables import Tables


def _count_feature_subscriptions(usage: DataFrame) -> DataFrame:
    """Count total and first-time subscriptions per month and feature.

    `first_of_month` counts each subscription under only one feature, so it sums to the month's
    distinct active subscriptions. Usage months are shuffled as one bitmask per subscription,
    feature and year.
    """
    year = F.trunc("usage_date", "year").alias("year")
    month_bit = F.call_function("shiftleft", F.lit(1), F.month("usage_date") - 1)
    first_month = F.min("usage_month").over(
        Window.partitionBy("subscription_id", "feature_name")
    )
    month_window = Window.partitionBy("subscription_id", "usage_month").orderBy(
        "feature_name"
    )
    return (
        usage.groupBy("subscription_id", "feature_name", year)
        .agg(F.bit_or(month_bit).alias("months"))
        .repartition("subscription_id")
        .withColumn("offset", F.explode(F.lit(list(range(12)))))
        .where(F.bit_get("months", "offset") == 1)
        .withColumn("usage_month", F.add_months("year", F.col("offset")))
        .withColumn("is_new", F.col("usage_month") == first_month)
        .withColumn("first_of_month", F.row_number().over(month_window) == 1)
        .groupBy("usage_month", "feature_name")
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if("is_new").alias("new_subscriptions"),
            F.count_if("first_of_month").alias("first_of_month"),
        )
    )


def calculate_monthly_adoption(usage: DataFrame) -> DataFrame:
    """Calculate total and first-time subscriptions, reach and usage volume per month and feature.

    Volumes are aggregated in a separate scan to avoid shuffling them by subscription.
    """
    usage = usage.dropna(subset=["subscription_id", "usage_date"])
    volumes = usage.select(
        month_start("usage_date").alias("usage_month"),
        "feature_name",
        "usage_count",
        "usage_duration_secs",
        "error_count",
        F.col("is_beta_feature").cast("int").alias("beta_rows"),
    )
    metrics = union_by_name([_count_feature_subscriptions(usage), volumes])
    group_keys = ["usage_month", "feature_name"]
    active_subscriptions = F.sum("first_of_month").over(
        Window.partitionBy("usage_month")
    )
    return (
        metrics.groupBy(group_keys)
        .agg(*sum_columns(*metrics.drop(*group_keys).columns))
        .withColumn(
            "first_of_month", safe_divide(F.col("subscriptions"), active_subscriptions)
        )
        .withColumnRenamed("first_of_month", "reach")
    )


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reach, first-time users, usage volume and errors per feature and month.

    Each subscription counts as one user. `reach` is the number of subscriptions that used the
    feature divided by the number with any usage that month.
    """
    return calculate_monthly_adoption(Tables(spark, data_dir).feature_usage)


def get_active_days(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return distinct usage dates (`cl_date`) per account, shuffled as bitmasks, then expanded."""
    months = (
        with_account_id(aggregate_used_days_by_month(usage), subscriptions)
        .groupBy("account_id", month_date("month").alias("cal_month"))
        .agg(F.bit_or("used_days").alias("used_days"))
        .repartition("account_id")
    )
    return expand_days(months, "cal_month", F.col("used_days")).select(
        "account_id", "cl_date"
    )


def count_rolling_active_accounts(
    active_days: DataFrame, date_spine: DataFrame, window_sizes: tuple[int, ...]
) -> DataFrame:
    """Count distinct active accounts in each trailing window for every `day` in `date_spine`.

    Each usage date starts an activity interval that lasts for the window size or until the
    account's next usage date, whichever comes first. An account's intervals never overlap, so
    counting them gives the distinct account count.
    """
    next_usage_date = F.lead("cl_date").over(
        Window.partitionBy("account_id").orderBy("cl_date")
    )
    window_size = F.col("length")
    intervals = (
        active_days.withColumn(
            "pause",
            F.least(F.datediff(next_usage_date, "cl_date"), F.lit(max(window_sizes))),
        )
        .groupBy("cl_date", "pause")
        .agg(F.count("*").alias("accounts"))
        .withColumn("length", F.explode(F.lit(list(window_sizes))))
    )
    last_day = F.date_add("cl_date", F.least("pause", window_size) - 1)
    measures = {
        f"active_{n}d": F.when(window_size == n, F.col("accounts"))
        for n in window_sizes
    }
    changes = level_changes(intervals, [], F.col("cl_date"), last_day, measures)
    return levels_on(date_spine, changes, [], list(measures))


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact 1-day, 7-day and 28-day active account counts for every calendar day.

    An account is active if any of its subscriptions has usage. `stickiness` is the ratio of the
    1-day count to the 28-day count.
    """
    tables = Tables(spark, data_dir)
    date_spine = tables.raw("calendar").select(F.col("cl_date").alias("day"))
    return (
        count_rolling_active_accounts(
            get_active_days(tables.feature_usage, tables.subscriptions),
            date_spine,
            (1, 7, 28),
        )
        .withColumnRenamed("day", "cl_date")
        .withColumn("stickiness", safe_divide(F.col("active_1d"), F.col("active_28d")))
    )


def find_spikes(
    usage: DataFrame, factor: int = 5, window_days: int = 28, min_baseline_days: int = 5
) -> DataFrame:
    """Find days with usage above `factor` times the subscription's trailing mean per active day."""
    baseline_window = day_range_window(
        ["subscription_id"], "usage_date", -window_days, -1
    )
    baseline_days = F.col("baseline_days")
    baseline_count = F.col("baseline_count")
    # Cross-multiply as decimals to avoid rounding errors and overflow.
    is_spike = (
        F.col("day_count").cast("decimal(19)") * baseline_days
        > baseline_count.cast("decimal(19)") * factor
    )
    return (
        aggregate_usage_by_day(usage.dropna(subset=["subscription_id", "usage_date"]))
        .select(
            "subscription_id",
            "usage_date",
            F.col("usage_count").alias("day_count"),
            F.count("*").over(baseline_window).cast("int").alias("baseline_days"),
            F.sum("usage_count").over(baseline_window).alias("baseline_count"),
        )
        .where((baseline_days >= min_baseline_days) & (baseline_count > 0) & is_spike)
        .withColumn("baseline_mean", safe_divide(baseline_count, baseline_days))
        .drop("baseline_count")
    )


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a subscription's usage spikes above its trailing baseline.

    A spike is more than five times the mean usage per active day over the previous 28 days. The
    baseline requires at least five active days.
    """
    return find_spikes(Tables(spark, data_dir).feature_usage)
