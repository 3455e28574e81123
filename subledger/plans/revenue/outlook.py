"""Forecasts that model payment status as a Markov chain.

Spark aggregates the transition counts across all accounts. The resulting transition matrix is at
most 8x8, so the forecast is computed on the driver with NumPy.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.functions.measures import safe_divide, sum_columns
from subledger.operators.rows import from_values
from subledger.plans.models.stored_marts import load_revenue_history
from subledger.session import checkpoint

MONTHLY_DISCOUNT = 0.99


def aggregate_account_transitions(history: DataFrame) -> DataFrame:
    """Aggregate month count, payment count and amount paid per account and status transition.

    `next_status` is null for an account's latest month.
    """
    next_status = F.lead("payment_status").over(
        Window.partitionBy("account_id").orderBy("month")
    )
    payment = F.when(F.col("act_month_usd") > 0, F.col("act_month_usd"))
    return (
        history.withColumn("next_status", next_status)
        .groupBy("account_id", "payment_status", "next_status")
        .agg(
            F.count("*").alias("months"),
            F.count(payment).alias("payments"),
            F.sum(payment).alias("paid_usd"),
        )
    )


@dataclass(frozen=True)
class StatusChain:
    """Transition probabilities, current account counts and share of paid months per status."""

    statuses: list[str]
    chances: np.ndarray
    accounts_now: np.ndarray
    pay_rates: np.ndarray

    @classmethod
    def fit(cls, account_transitions: DataFrame) -> "StatusChain":
        """Fit on `aggregate_account_transitions` output. Statuses with no exits are absorbing."""
        grouped = account_transitions.groupBy("payment_status", "next_status")
        counts = grouped.agg(*sum_columns("months", "payments")).collect()
        statuses = sorted({row.payment_status for row in counts})
        transition_counts = np.zeros((len(statuses), len(statuses)))
        current_accounts, paid_months = np.zeros((2, len(statuses)))
        for status, next_status, months, payments in counts:
            from_index = statuses.index(status)
            paid_months[from_index] += payments
            if next_status is None:
                current_accounts[from_index] = months
            else:
                transition_counts[from_index, statuses.index(next_status)] = months

        outgoing_totals = transition_counts.sum(axis=1)
        transition_counts += np.diag(outgoing_totals == 0)
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        return cls(
            statuses,
            transition_matrix,
            current_accounts,
            paid_months / (outgoing_totals + current_accounts),
        )

    def accounts_after(self, months: int) -> dict[str, float]:
        """Return the expected number of current accounts per status after `months` transitions."""
        expected_counts = self.accounts_now @ np.linalg.matrix_power(
            self.chances, months
        )
        return dict(zip(self.statuses, expected_counts.tolist()))

    def paying_months(self, discount: float) -> dict[str, float]:
        """Return expected discounted future paid months per status over an infinite horizon."""
        if not 0 <= discount < 1:
            raise ValueError(
                "the monthly discount factor must be at least 0 and below 1"
            )
        # With discounted transition matrix D, the series v = Dr + D^2 r + ... solves v = Dr + Dv.
        discounted_matrix = discount * self.chances
        expected_months = np.linalg.solve(
            np.eye(len(discounted_matrix)) - discounted_matrix,
            discounted_matrix @ self.pay_rates,
        )
        return dict(zip(self.statuses, expected_months.tolist()))


def payment_status_outlook(
    spark: SparkSession, data_dir: str, months: int = 12, warehouse: str | None = None
) -> DataFrame:
    """Forecast the monthly distribution of current accounts across payment statuses.

    Starts from the mart's latest month and applies historical transition probabilities. Assumes
    no new accounts.
    """
    chain = StatusChain.fit(
        aggregate_account_transitions(load_revenue_history(spark, data_dir, warehouse))
    )
    forecast_rows = [
        (months_ahead, status, accounts)
        for months_ahead in range(1, months + 1)
        for status, accounts in chain.accounts_after(months_ahead).items()
    ]
    return from_values(
        spark,
        forecast_rows,
        "months_ahead int, payment_status string, expected_accounts double",
    )


def estimate_account_values(history: DataFrame, discount: float) -> DataFrame:
    """Multiply each account's mean payment by the expected paid months for its latest status."""
    transitions = checkpoint(aggregate_account_transitions(history))
    paying_months = from_values(
        history.sparkSession,
        list(StatusChain.fit(transitions).paying_months(discount).items()),
        "payment_status string, paying_months double",
    )
    return (
        transitions.groupBy("account_id")
        .agg(
            F.max_by("payment_status", F.isnull("next_status")).alias("payment_status"),
            safe_divide(F.sum("paid_usd"), F.sum("payments")).alias("mean_payment"),
        )
        .join(F.broadcast(paying_months), "payment_status")
        .select("account_id", "payment_status", "paying_months", "mean_payment")
        .withColumn("lifetime_value", F.col("mean_payment") * F.col("paying_months"))
    )


def lifetime_value(
    spark: SparkSession,
    data_dir: str,
    discount: float = MONTHLY_DISCOUNT,
    warehouse: str | None = None,
) -> DataFrame:
    """Estimate each account's discounted future revenue from its payment status.

    The estimate is the account's mean payment times the expected discounted paid months for its
    latest status, based on historical status transitions across all accounts.
    """
    return estimate_account_values(
        load_revenue_history(spark, data_dir, warehouse), discount
    )
