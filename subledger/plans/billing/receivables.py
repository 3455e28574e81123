"""Accounts receivable aging at each month end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.dates import month_date, month_number_of, month_start
from subledger.functions.measures import sum_money, sum_money_columns
from subledger.operators.rows import union_by_name
from subledger.operators.skew import salted_join
from subledger.operators.spines import months_through
from subledger.plans.billing.reconciliation import get_successful_payments
from subledger.session import materialize
from subledger.settings import TODAY
from subledger.sources.tables import Tables


def open_balances(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each invoice's non-zero month-end `balance` per period, from `since` through `until`.

    Payments are pre-aggregated by month, so the window stays small for an invoice in a retry loop.
    Most invoices are paid in the month they are issued and produce no rows.
    """
    terms = F.struct("subscription_id", F.coalesce("due_on", "issued_on").alias("due"))
    invoice_entries = invoices.distinct().select(
        "invoice_id",
        month_start("issued_on").alias("since"),
        "amount",
        terms.alias("terms"),
    )
    payment_entries = get_successful_payments(payments).select(
        "invoice_id",
        month_start(F.col("attempted_at").cast("date")).alias("since"),
        (-F.col("amount")).alias("amount"),
    )
    # The range frame includes all rows of the month. If there are two, the first covers no month end.
    invoice_window = Window.partitionBy("invoice_id").orderBy("since")
    return (
        union_by_name(
            [
                invoice_entries,
                payment_entries.groupBy("invoice_id", "since").agg(
                    *sum_money_columns("amount")
                ),
            ]
        )
        .select(
            "invoice_id",
            "since",
            F.date_sub(F.lead("since").over(invoice_window), 1).alias("until"),
            F.sum("amount").over(invoice_window).alias("balance"),
            F.max("terms").over(invoice_window).alias("terms"),
        )
        .where(F.col("terms").isNotNull() & (F.col("balance") != 0))
        .select(
            "invoice_id",
            "since",
            "until",
            "balance",
            "terms.subscription_id",
            "terms.due",
        )
    )


def age_balances(
    balances: DataFrame, subscriptions: DataFrame, last_month: int
) -> DataFrame:
    """Aggregate `open_balances` into aging buckets per account and month end."""
    account_lookup = subscriptions.select("subscription_id", "account_id")
    balance = F.col("balance")
    days_overdue = F.datediff("month_end", "due")
    aging_buckets = {
        "not_due_usd": days_overdue <= 0,
        "days_1_30_usd": days_overdue.between(1, 30),
        "days_31_60_usd": days_overdue.between(31, 60),
        "days_61_90_usd": days_overdue.between(61, 90),
        "over_90_usd": days_overdue > 90,
    }
    conditions = {
        name: in_bucket & (balance > 0) for name, in_bucket in aging_buckets.items()
    }
    conditions["credit_usd"] = balance < 0
    return (
        salted_join(balances, account_lookup, ["subscription_id"], "left", "invoice_id")
        .withColumn("month", months_through("since", "until", last_month))
        .withColumn("month_end", F.last_day(month_date("month")))
        .groupBy("account_id", "month_end")
        .agg(
            F.count("*").alias("open_invoices"),
            *(
                sum_money(F.when(condition, balance)).alias(name)
                for name, condition in conditions.items()
            ),
            sum_money(balance).alias("balance_usd"),
        )
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report each account's outstanding balance by aging bucket at every month end before `today`.

    An invoice is open while its amount differs from the total paid, so a chargeback can reopen it
    and an overpayment shows as credit. Invoices without a known account are grouped together.
    """
    tables = Tables(spark, data_dir)
    balances = materialize(
        open_balances(tables.raw("invoices"), tables.raw("payments"))
    )
    return age_balances(balances, tables.subscriptions, month_number_of(today) - 1)
