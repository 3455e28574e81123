"""Refunds that exceed an account's payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import to_money
from subledger.operators.timelines import cumulative_window
from subledger.plans.models.account_months import build_account_ledger
from subledger.plans.models.observation import Observation
from subledger.sources.tables import Tables


def find_excess_refunds(ledger: DataFrame) -> DataFrame:
    """Find account ledger months with a refund where cumulative refunds exceed payments to date."""
    running_window = cumulative_window(["account_id"], "month")
    gross_payments = F.col("act_month_usd") + F.col("refund_amount_usd")
    return (
        ledger.select(
            "account_id",
            "cal_month",
            "refund_usd",
            to_money(F.sum("refund_usd").over(running_window)).alias("refunded_so_far"),
            to_money(F.sum(gross_payments).over(running_window)).alias("paid_so_far"),
        )
        .withColumn(
            "excess_usd", to_money(F.col("refunded_so_far") - F.col("paid_so_far"))
        )
        .where((F.col("refund_usd") > 0) & (F.col("excess_usd") > 0))
    )


def excess_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refunds after which an account's cumulative refunds exceed its cumulative payments.

    Returns one row per account and month. Refunds are not duplicated per subscription, and accounts
    without subscriptions are included. Payments before the observed months are not counted.
    """
    tables = Tables(spark, data_dir)
    return find_excess_refunds(
        build_account_ledger(tables, Observation(tables).observed)
    )
