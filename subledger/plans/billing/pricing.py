"""Subscriptions that were sold below the list price."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_number, month_number_of
from subledger.functions.measures import to_money, safe_divide
from subledger.functions.terms import is_trial
from subledger.operators.skew import lookup_join
from subledger.settings import TODAY, day_before
from subledger.sources.tables import Tables

_PRODUCT = ["plan_tier", "billing_frequency"]


def with_seat_price(subscriptions: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Add the list price as of the start date as `seat_price`, dropping subscriptions without one.

    If prices overlap, the latest `valid_from` applies, with ties broken by the higher id. Each
    product's prices are joined as a single array, so the join does not duplicate subscriptions.
    """
    period = F.struct("valid_from", "price_id", "valid_to", "seat_price")
    prices = list_prices.groupBy(_PRODUCT).agg(F.collect_list(period).alias("prices"))
    start = F.col("start_date")
    valid_prices = F.filter(
        "prices", lambda p: start.between(p.valid_from, F.coalesce(p.valid_to, start))
    )
    return (
        lookup_join(subscriptions, prices, _PRODUCT, "inner", "subscription_id")
        .select(
            *subscriptions.columns,
            F.array_max(valid_prices)["seat_price"].alias("seat_price")
        )
        .dropna(subset=["seat_price"])
    )


def filter_below_list_price(
    priced_subscriptions: DataFrame, last_month: int
) -> DataFrame:
    """Return non-trial subscriptions with seats whose MRR is below `seats * seat_price`."""
    list_mrr = F.col("list_mrr")
    shortfall = F.col("list_mrr") - F.col("mrr_amount")
    active_months = (
        F.least(month_number("end_date"), F.lit(last_month))
        - month_number("start_date")
        + 1
    )
    return (
        priced_subscriptions.where(~is_trial() & (F.col("seats") > 0))
        .withColumn("list_mrr", to_money(F.col("seats") * F.col("seat_price")))
        .where(shortfall > 0)
        .select(
            "subscription_id",
            "account_id",
            "plan_tier",
            "mrr_amount",
            list_mrr,
            to_money(shortfall).alias("shortfall_usd"),
            safe_divide(shortfall, list_mrr).alias("discount"),
            to_money(shortfall * F.greatest(active_months, F.lit(0))).alias(
                "forgone_usd"
            ),
        )
    )


def underpriced_subscriptions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report subscriptions sold below their start date's list price, and revenue forgone to date.

    Trials are excluded, and later list price changes are ignored.
    """
    tables = Tables(spark, data_dir)
    priced_subscriptions = with_seat_price(
        tables.subscriptions, tables.raw("list_prices")
    )
    return filter_below_list_price(
        priced_subscriptions, month_number_of(day_before(today))
    )
