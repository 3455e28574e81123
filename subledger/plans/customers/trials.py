"""Trial-to-paid conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import month_start
from subledger.functions.measures import safe_divide
from subledger.functions.terms import is_priced, is_trial
from subledger.sources.tables import Tables

CONVERSION_DAYS = 30


def first_trials(subscriptions: DataFrame) -> DataFrame:
    """Return the `trial_date` and `days_to_pay` of each account's first trial.

    `days_to_pay` is the number of days until a paid, non-trial subscription starts, or null if
    none starts within `CONVERSION_DAYS`.
    """
    start = F.col("start_date")
    days_since_trial = F.datediff(start, "trial_date")
    is_conversion = F.col("paid") & days_since_trial.between(0, CONVERSION_DAYS)
    first_trial_date = F.min(F.when(F.col("trial"), start)).over(
        Window.partitionBy("account_id")
    )
    return (
        subscriptions.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "start_date")
        .agg(
            F.bool_or(is_trial()).alias("trial"),
            F.bool_or(~is_trial() & is_priced()).alias("paid"),
        )
        .withColumn("trial_date", first_trial_date)
        .where(F.col("trial_date").isNotNull())
        .groupBy("account_id", "trial_date")
        .agg(F.min(F.when(is_conversion, days_since_trial)).alias("days_to_pay"))
    )


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trial conversion rate and mean days to convert, by month and referral source.

    Only an account's first trial counts. It converts if a paid, non-trial subscription starts
    within 30 days of the trial's start.
    """
    tables = Tables(spark, data_dir)
    trial_count = F.count("*")
    conversion_count = F.count("days_to_pay")
    return (
        first_trials(tables.subscriptions)
        .join(tables.accounts, "account_id", "left")
        .groupBy(month_start("trial_date").alias("trial_month"), "referral_source")
        .agg(
            trial_count.alias("trials"),
            conversion_count.alias("conversions"),
            safe_divide(conversion_count, trial_count).alias("conversion_rate"),
            F.avg("days_to_pay").alias("mean_days"),
        )
    )
