"""Accrual-basis revenue recognition at daily precision. Churn events are not considered.

Subscriptions with the same term are aggregated before being expanded into months, so the expanded
row count depends on the length of the history and not on the number of subscriptions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.dates import month_date, month_number
from subledger.functions.measures import sum_money, safe_divide, total, sum_columns
from subledger.functions.terms import is_active_on
from subledger.operators.spines import expand_months
from subledger.sources.calendar import Calendar
from subledger.sources.tables import Tables

# Divisible by both 365 and 366, so year fractions can be summed exactly as integers.
_PARTS_PER_YEAR = 365 * 366


def _expand_terms_to_months(
    subscriptions: DataFrame, calendar: Calendar, price_col: str, *group_cols: str
) -> DataFrame:
    """Aggregate subscription count and price by term, then expand to one row per calendar month."""
    terms = (
        subscriptions.where(is_active_on(F.col("start_date")))
        .groupBy(*group_cols, "start_date", "end_date")
        .agg(F.count("*").alias("subscriptions"), sum_money(price_col).alias("price"))
    )
    term_months = expand_months(
        terms, calendar, month_number("start_date"), month_number("end_date")
    )
    return term_months.withColumn("cal_month", month_date("month"))


def prorate_revenue(subscriptions: DataFrame, calendar: Calendar) -> DataFrame:
    """Calculate full-month revenue and revenue prorated by active days, per month and plan tier."""
    month_end = F.last_day("cal_month")
    price = F.col("price")
    days_in_month = F.dayofmonth(month_end)
    active_days = (
        F.datediff(
            F.least("end_date", month_end), F.greatest("start_date", "cal_month")
        )
        + 1
    )
    return (
        _expand_terms_to_months(subscriptions, calendar, "mrr_amount", "plan_tier")
        .groupBy("cal_month", "plan_tier")
        .agg(
            *sum_columns("subscriptions"),
            total(F.when(active_days < days_in_month, F.col("subscriptions"))).alias(
                "part_month"
            ),
            sum_money(price).alias("whole_month_usd"),
            safe_divide(F.sum(price * active_days), days_in_month).alias(
                "prorated_usd"
            ),
            safe_divide(
                F.sum(price * (days_in_month - active_days)), days_in_month
            ).alias("overstated_usd"),
        )
    )


def prorated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much expected revenue is overstated by counting first and last months in full.

    The revenue mart does not prorate, so it double-counts any month with a renewal.
    """
    tables = Tables(spark, data_dir)
    return prorate_revenue(tables.subscriptions, tables.calendar)


def _billing_year_bounds(month: Column) -> tuple[Column, Column]:
    """Return the latest start-date anniversary as of the end of `month`, and the next one."""
    elapsed_years = F.floor((month - month_number("start_date")) / 12).cast("int")
    return F.add_months("start_date", 12 * elapsed_years), F.add_months(
        "start_date", 12 * elapsed_years + 12
    )


def _remaining_year_parts(month: Column) -> Column:
    """Return the billing year fraction left after `month`, times `_PARTS_PER_YEAR`.

    The result is 0 once the term has ended.
    """
    period_start, renewal_date = _billing_year_bounds(month)
    next_month_start = month_date(month + 1)
    parts_per_day = (
        F.lit(_PARTS_PER_YEAR) / F.datediff(renewal_date, period_start)
    ).cast("int")
    is_still_active = (F.col("start_date") < next_month_start) & is_active_on(
        next_month_start
    )
    return F.when(
        is_still_active, F.datediff(renewal_date, next_month_start) * parts_per_day
    ).otherwise(0)


def calculate_deferred_revenue(prepaid: DataFrame, calendar: Calendar) -> DataFrame:
    """Calculate annual fees invoiced, revenue recognized and closing deferred balance per month.

    A subscription is invoiced on its start date and on each anniversary within its term. Each
    invoice is recognized straight-line over the days of its billing year; any remaining balance is
    recognized when the term ends.
    """
    month, price = F.col("month"), F.col("price")
    anniversary, _ = _billing_year_bounds(month)
    is_due = (month_number(anniversary) == month) & is_active_on(anniversary)
    invoiced_parts = F.when(is_due, _PARTS_PER_YEAR).otherwise(0)

    def sum_prorated_amount(year_parts: Column) -> Column:
        return safe_divide(F.sum(price * year_parts), F.lit(_PARTS_PER_YEAR))

    opening_parts = _remaining_year_parts(month - 1)
    closing_parts = _remaining_year_parts(month)
    return (
        _expand_terms_to_months(prepaid, calendar, "arr_amount")
        .groupBy("cal_month")
        .agg(
            total(F.when(is_due, F.col("subscriptions"))).alias("invoices"),
            sum_money(F.when(is_due, price)).alias("invoiced_usd"),
            sum_prorated_amount(opening_parts + invoiced_parts - closing_parts).alias(
                "earned_usd"
            ),
            sum_prorated_amount(closing_parts).alias("deferred_usd"),
        )
    )


def deferred_revenue(
    spark: SparkSession, data_dir: str, frequency: str = "annual"
) -> DataFrame:
    """Build the monthly deferred revenue roll-forward for subscriptions billed a year in advance.

    `frequency` is the `billing_frequency` that identifies these subscriptions (case-insensitive).
    """
    tables = Tables(spark, data_dir)
    prepaid = tables.subscriptions.where(
        F.lower("billing_frequency") == frequency.lower()
    )
    return calculate_deferred_revenue(prepaid, tables.calendar)
