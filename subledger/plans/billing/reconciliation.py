"""Reconcile contracted revenue with invoices and payments. Duplicate rows are counted once."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_date, month_number, month_number_of
from subledger.functions.measures import to_money, sum_money, sum_money_columns
from subledger.operators.rows import union_by_name
from subledger.operators.spines import months_through
from subledger.session import resolve_warehouse_folder
from subledger.settings import TODAY, day_before
from subledger.sources.stored import StoredTable
from subledger.sources.tables import Tables

log = logging.getLogger(__name__)


def get_successful_payments(payments: DataFrame) -> DataFrame:
    """Return the successful payments, deduplicated."""
    successful = payments.where(F.col("status") == "succeeded")
    return successful.select(
        "payment_id", "invoice_id", "attempted_at", "amount"
    ).distinct()


def _exclusion_reason() -> Column:
    """Return the reason an invoice cannot be allocated to subscription months, or null if it can."""
    return (
        F.when(F.isnull("subscription_id"), "no_subscription")
        .when(F.isnull("period_start") | F.isnull("period_end"), "no_period")
        .when(F.col("period_end") < F.col("period_start"), "reversed_period")
    )


def _monthly_share(amount_col: str) -> Column:
    """Split `amount_col` evenly by month, truncated to cents. The last month gets the remainder."""
    first_month = month_number("period_start")
    last_month = month_number("period_end")
    total_cents = (to_money(amount_col) * 100).cast("bigint")
    monthly_cents = F.call_function("div", total_cents, last_month - first_month + 1)
    share = F.when(
        F.col("month") == last_month,
        total_cents - monthly_cents * (last_month - first_month),
    ).otherwise(monthly_cents)
    return to_money(share.cast("decimal(18,0)") / 100)


def reconcile_billing(
    subscriptions: DataFrame, invoices: DataFrame, payments: DataFrame, last_month: int
) -> DataFrame:
    """Compare contracted, invoiced and paid amounts per subscription and month."""
    paid = (
        get_successful_payments(payments)
        .groupBy("invoice_id")
        .agg(sum_money("amount").alias("paid"))
    )
    monthly_billed = (
        invoices.where(_exclusion_reason().isNull())
        .dropDuplicates(["invoice_id"])
        .join(paid, "invoice_id", "left")
        .withColumn("month", months_through("period_start", "period_end", last_month))
        .select(
            "subscription_id",
            "month",
            _monthly_share("amount").alias("invoiced_usd"),
            _monthly_share("paid").alias("paid_usd"),
        )
    )
    monthly_contracted = subscriptions.select(
        "subscription_id",
        months_through("start_date", "end_date", last_month).alias("month"),
        F.col("mrr_amount").alias("contracted_usd"),
    )
    contracted, invoiced, paid = map(
        F.col, ("contracted_usd", "invoiced_usd", "paid_usd")
    )
    billing_status = (
        F.when(invoiced == contracted, "billed")
        .when(invoiced > contracted, "overbilled")
        .when(invoiced == 0, "unbilled")
        .otherwise("underbilled")
    )
    collection_status = F.when(paid == invoiced, "settled").when(
        paid > invoiced, "overpaid"
    )
    return (
        union_by_name([monthly_contracted, monthly_billed])
        .groupBy("subscription_id", month_date("month").alias("cal_month"))
        .agg(*sum_money_columns("contracted_usd", "invoiced_usd", "paid_usd"))
        .withColumns(
            {
                "billing": billing_status,
                "collection": collection_status.otherwise("unpaid"),
            }
        )
    )


def get_excluded_billing(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the invoices and successful payments `reconcile_billing` excludes, per `invoice_id`."""
    payments_by_invoice = get_successful_payments(payments).groupBy("invoice_id")
    payments_by_invoice = payments_by_invoice.agg(
        F.count("*").alias("payments"), F.sum("amount").alias("paid_usd")
    )
    classified_invoices = invoices.select(
        "invoice_id", "issued_on", "amount", _exclusion_reason().alias("flaw")
    )
    reason = F.when(F.isnull("issued_on"), "no_invoice").otherwise(F.col("flaw"))
    return (
        classified_invoices.dropDuplicates(["invoice_id"])
        .join(payments_by_invoice, "invoice_id", "full")
        .where(reason.isNotNull())
        .select(
            "invoice_id",
            reason.alias("reason"),
            to_money("amount").alias("invoiced_usd"),
            F.coalesce("payments", F.lit(0)).alias("payments"),
            to_money("paid_usd").alias("paid_usd"),
        )
    )


def unmatched_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices that match no subscription month, and payments that match no valid invoice.

    Returns one row per invoice id, including null, with the exclusion reason and the amounts.
    """
    tables = Tables(spark, data_dir)
    return get_excluded_billing(tables.raw("invoices"), tables.raw("payments"))


def invoice_reconciliation(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Reconcile contracted revenue with invoices and payments to find unbilled and unpaid months.

    Each invoice and all its payments are allocated evenly across the months it covers, through the
    month of the last complete day. Excluded records are written to `unmatched_billing`.
    """
    tables = Tables(spark, data_dir)
    invoices = tables.raw("invoices")
    payments = tables.raw("payments")
    unmatched = StoredTable(
        spark, f"{resolve_warehouse_folder(spark, warehouse)}/unmatched_billing"
    )
    unmatched.replace(get_excluded_billing(invoices, payments))
    log.info(
        "%d invoice ids were set aside in %s", unmatched.read().count(), unmatched.path
    )
    last_month = month_number_of(day_before(today))
    return reconcile_billing(tables.subscriptions, invoices, payments, last_month)
