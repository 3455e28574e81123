"""Next-quarter churn prediction for paying accounts.

Each example is a paying account at quarter end, with point-in-time features as of that date.
`quarter` is the offset from the cutoff: 0 is the scoring quarter and -1 is the previous quarter.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_date, month_number, month_number_of
from subledger.functions.measures import flag, null_to_zero, total, sum_columns
from subledger.functions.terms import is_active_on, is_priced
from subledger.plans.learning.training import (
    feature_array,
    log_scale,
    predict_probability,
    smoothed_mean,
)
from subledger.plans.models.activity import with_account_id
from subledger.session import checkpoint
from subledger.settings import BACKTEST_CUTOFF
from subledger.sources.tables import Tables

_EXAMPLE_KEY = ["account_id", "quarter"]


def _quarter_index(date_col: Column | str, cutoff: date) -> Column:
    """Return the quarter offset of `date_col` relative to `cutoff`."""
    return F.ceil((month_number(date_col) - month_number_of(cutoff)) / 3).cast("int")


def _quarter_end(cutoff: date) -> Column:
    return F.last_day(month_date(F.col("quarter") * 3 + month_number_of(cutoff)))


def _quarters_from(start_quarter: Column) -> Column:
    """Explode to one row per quarter from `start_quarter` through the scoring quarter."""
    return F.explode(F.when(start_quarter <= 0, F.sequence(start_quarter, F.lit(0))))


def _current_and_next_quarter(quarter: Column) -> Column:
    """Explode to `quarter` and the next one, since activity contributes to the features of both."""
    return F.explode(F.array(quarter, quarter + 1))


def _build_subscription_features(subscriptions: DataFrame, cutoff: date) -> DataFrame:
    as_of_date = _quarter_end(cutoff)
    is_paying = is_active_on(as_of_date) & is_priced()
    return (
        subscriptions.withColumn(
            "quarter", _quarters_from(_quarter_index("start_date", cutoff))
        )
        .where(F.col("account_id").isNotNull())
        .groupBy(_EXAMPLE_KEY)
        .agg(
            F.sum(F.when(is_paying, F.col("mrr_amount"))).alias("mrr_amount"),
            F.count_if(is_paying & F.col("downgrade_flag")).alias("downgrades"),
            F.max(F.datediff(as_of_date, "start_date")).alias("tenure_days"),
        )
        .where(F.col("mrr_amount").isNotNull())
    )


def _usage(tables: Tables, cutoff: date) -> DataFrame:
    """Build usage features over the trailing two quarters, from rows loaded by quarter end."""
    usage_quarter = F.col("used_in")
    quarter = F.col("quarter")
    quarterly_usage = tables.feature_usage.groupBy(
        "subscription_id",
        _quarter_index("usage_date", cutoff).alias("used_in"),
        _quarter_index("loaded_at", cutoff).alias("loaded_in"),
    ).agg(
        F.count("*").alias("uses"),
        F.count_if(F.col("error_count") > 0).alias("failed_uses"),
        F.max("usage_date").alias("last_used"),
    )
    return (
        with_account_id(quarterly_usage, tables.subscriptions)
        .withColumn("quarter", _current_and_next_quarter(usage_quarter))
        .where(F.col("loaded_in") <= quarter)
        .groupBy(_EXAMPLE_KEY)
        .agg(
            *sum_columns("uses", "failed_uses"),
            total(F.when(usage_quarter == quarter, F.col("uses"))).alias("recent_uses"),
            F.min(F.datediff(_quarter_end(cutoff), "last_used")).alias("idle_days"),
        )
    )


def _build_support_features(tickets: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate tickets over the trailing two quarters. Scores are unknown until tickets close."""
    score = F.col("satisfaction_score")
    known_score = F.when(
        (_quarter_index("closed_at", cutoff) <= F.col("quarter")) & score.between(1, 5),
        score,
    )
    return (
        tickets.withColumn(
            "quarter", _current_and_next_quarter(_quarter_index("submitted_at", cutoff))
        )
        .groupBy(_EXAMPLE_KEY)
        .agg(
            F.count("*").alias("tickets"),
            F.sum(known_score.cast("decimal(3,2)")).alias("score_points"),
            F.count(known_score).alias("scores"),
        )
    )


def _build_churn_features_and_label(churn_events: DataFrame, cutoff: date) -> DataFrame:
    """Build the prior-churn feature and the next-quarter churn label."""
    quarters_to_churn = _quarter_index("churn_date", cutoff) - F.col("quarter")
    return (
        churn_events.withColumn(
            "quarter", _quarters_from(_quarter_index("churn_date", cutoff) - 1)
        )
        .groupBy(_EXAMPLE_KEY)
        .agg(
            F.max(flag(quarters_to_churn <= 0)).alias("left_before"),
            F.max(flag(quarters_to_churn == 1)).alias("churned"),
        )
    )


def build_churn_examples(tables: Tables, cutoff: date) -> DataFrame:
    """Build `features` and the next-quarter `churned` label per paying account and quarter."""
    features = {
        "price": log_scale("mrr_amount"),
        "downgrades": log_scale("downgrades"),
        "tenure": log_scale("tenure_days"),
        "use": log_scale("uses"),
        "recent_use": log_scale("recent_uses"),
        "error_rate": smoothed_mean("failed_uses", "uses", prior=0.1, weight=10),
        "idleness": log_scale(F.coalesce("idle_days", F.lit(184))),
        "tickets": log_scale("tickets"),
        "satisfaction": smoothed_mean("score_points", "scores", prior=3.5, weight=2),
        "left_before": null_to_zero("left_before"),
    }
    return (
        _build_subscription_features(tables.subscriptions, cutoff)
        .join(_usage(tables, cutoff), _EXAMPLE_KEY, "left")
        .join(
            _build_support_features(tables.support_tickets, cutoff),
            _EXAMPLE_KEY,
            "left",
        )
        .join(
            _build_churn_features_and_label(tables.churn_events, cutoff),
            _EXAMPLE_KEY,
            "left",
        )
        .select(
            *_EXAMPLE_KEY,
            feature_array(features),
            null_to_zero("churned").alias("churned"),
        )
    )


def churn_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict next-quarter churn risk for each account paying at the end of the `cutoff` month.

    The model is trained on all quarters completed by then. `churned` holds the actual outcome.
    """
    examples = checkpoint(build_churn_examples(Tables(spark, data_dir), cutoff))
    train_df = examples.where(F.col("quarter") < 0)
    scoring_df = examples.where(F.col("quarter") == 0)
    return predict_probability(train_df, scoring_df, "churned", "risk").select(
        "account_id", "churned", "risk"
    )
