"""Predict trial-to-paid conversion from the first two weeks of each trial."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import flag, total, sum_columns
from subledger.functions.terms import is_trial
from subledger.operators.rows import union_by_name
from subledger.operators.skew import lookup_join, scan_position
from subledger.plans.customers.trials import CONVERSION_DAYS, first_trials
from subledger.plans.learning.training import (
    feature_array,
    log_scale,
    predict_probability,
    smoothed_mean,
)
from subledger.session import checkpoint
from subledger.settings import TODAY, day_before
from subledger.sources.tables import Tables

OBSERVATION_DAYS = 14
SCORING_START = date(2024, 1, 1)

_TRIAL_KEY = ["account_id", "trial_date"]


def _aggregate_trial_usage(tables: Tables) -> DataFrame:
    """Aggregate seats and early usage of trial subscriptions by account and start date."""
    trials = tables.subscriptions.where(is_trial()).withColumnRenamed(
        "start_date", "trial_date"
    )
    usage = tables.feature_usage.select("subscription_id", "usage_date", "error_count")
    trial_keys = trials.select("subscription_id", *_TRIAL_KEY)
    trial_day = F.datediff("usage_date", "trial_date")
    trial_usage = lookup_join(
        usage, trial_keys, ["subscription_id"], "inner", scan_position()
    )
    return (
        union_by_name(
            [
                trial_usage.where(trial_day < OBSERVATION_DAYS),
                trials.select(*_TRIAL_KEY, "seats"),
            ]
        )
        .groupBy(_TRIAL_KEY)
        .agg(
            *sum_columns("seats"),
            F.count("usage_date").alias("uses"),
            F.count_if(F.col("error_count") > 0).alias("failed_uses"),
            F.count_distinct("usage_date").alias("used_days"),
            F.count_if(trial_day >= OBSERVATION_DAYS / 2).alias("late_uses"),
        )
    )


def build_trial_examples(tables: Tables) -> DataFrame:
    """Build the `features` array and `converted` label for each account's first trial."""
    daily_tickets = tables.support_tickets.groupBy("account_id", "submitted_at").count()
    in_trial = F.datediff("submitted_at", "trial_date").between(0, OBSERVATION_DAYS - 1)
    features = {
        "seats": log_scale("seats"),
        "use": log_scale("uses"),
        "used_days": log_scale("used_days"),
        "second_week_use": log_scale("late_uses"),
        "error_rate": smoothed_mean("failed_uses", "uses", prior=0.1, weight=10),
        "tickets": log_scale("tickets"),
    }
    return (
        first_trials(tables.subscriptions)
        .join(daily_tickets, "account_id", "left")
        .groupBy(*_TRIAL_KEY, flag(F.col("days_to_pay").isNotNull()).alias("converted"))
        .agg(total(F.when(in_trial, F.col("count"))).alias("tickets"))
        .join(_aggregate_trial_usage(tables), _TRIAL_KEY, "left")
        .select(*_TRIAL_KEY, "converted", feature_array(features))
    )


def trial_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    scored_from: date = SCORING_START,
) -> DataFrame:
    """Predict the conversion probability of trials started on or after `scored_from`.

    Only trials whose conversion window has closed are scored. The model is trained on trials
    whose window closed before `scored_from`.
    """
    examples = checkpoint(build_trial_examples(Tables(spark, data_dir)))
    trial_date = F.col("trial_date")
    conversion_window = timedelta(days=CONVERSION_DAYS)
    training_df = examples.where(
        trial_date < day_before(scored_from) - conversion_window
    )
    scoring_df = examples.where(
        (trial_date >= scored_from)
        & (trial_date < day_before(today) - conversion_window)
    )
    scores = predict_probability(training_df, scoring_df, "converted", "chance")
    return scores.select(*_TRIAL_KEY, "converted", "chance")
