"""Tests for models and reports against hand-calculated results, including date boundaries."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from subledger.plans import cost, leakage, loading, models, product, quality, revenue
from tests.compare import format_rows
from tests.tables import (
    calendar,
    make_churn_event,
    make_subscription,
    make_usage,
    write_tables,
)


@pytest.fixture(scope="module")
def spring(tmp_path_factory) -> str:
    """Write January-April 2023 data. Account a churns in February, b before it subscribes."""
    return write_tables(
        tmp_path_factory.mktemp("spring"),
        calendar=calendar("2023-01-01", "2023-04-30"),
        subscriptions=[
            make_subscription("s", "a", "2023-01-31", "2023-03-01", price=93),
            make_subscription("t", "b", "2023-03-31", price=20),
            make_subscription("undated", "b", "n/a"),
        ],
        churn_events=[
            *[make_churn_event("a", "2023-02-28", refund=5)] * 2,
            make_churn_event("a", "2023-04-01", refund=200),
            make_churn_event("b", "2023-01-31", refund=1),
        ],
        feature_usage=[
            make_usage("s", "2023-01-30", 2, feature_name="view"),
            *[make_usage("s", "2023-01-31", 3, feature_name="edit")] * 2,
            *(
                make_usage("s", day, feature_name="view")
                for day in ("2023-03-01", "2023-03-02")
            ),
            make_usage("t", "2023-04-01", None, feature_name="view"),
        ],
    )


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    def make_change(change_id: int, op: str, day: int, price=10) -> dict:
        cdc_fields = {
            "change_id": change_id,
            "op": op,
            "changed_at": datetime(2025, 1, day),
        }
        return make_subscription("s", "a", None, price=price) | cdc_fields

    changes = [
        make_change(5, "U", 2, 20),
        make_change(1, "I", 1),
        make_change(2, "U", 2, 20),
        make_change(4, "D", 3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("feed"),
        subscriptions=[make_subscription("s", "a", None)],
        subscription_changes=[*changes, changes[2]],
    )


@pytest.fixture(scope="module")
def queries(tmp_path_factory) -> str:
    def make_query(
        query_id: str,
        user: str,
        start: str,
        end: str | None,
        sql: str,
        status="SUCCESS",
    ):
        times = {"start_time": start, "end_time": end}
        return {
            **{
                "query_id": query_id,
                "user_name": user,
                "query_text": sql,
                "execution_status": status,
            },
            **{
                "query_type": "SELECT",
                "warehouse_name": "small",
                "credits_per_hour": 2,
            },
            **{
                key: ts and datetime.fromisoformat(f"2024-10-{ts}")
                for key, ts in times.items()
            },
        }

    rows = [
        *[make_query("over midnight", "u", "01 23:30", "02 01:00", "SELECT  1")] * 2,
        make_query(
            "until midnight", "v", "01 23:00", "02 00:00", "select 22\n", "FAILED"
        ),
        make_query("short", "v", "02 09:00", "02 09:30", "show x"),
        make_query("running", "w", "02 09:00", None, "select 3"),
    ]
    return write_tables(tmp_path_factory.mktemp("queries"), query_history=rows)


def test_month_fact_extends_past_end_date_and_carries_churn_forward(spark, spring):
    assert format_rows(models.subscription_month_fact(spark, spring)) == [
        "s a 2023-01-01 2023-01-31 2023-03-01 0 0 93.00 0.00 8",
        "s a 2023-02-01 2023-01-31 2023-03-01 1 1 93.00 10.00 0",
        "s a 2023-03-01 2023-01-31 2023-03-01 0 1 93.00 0.00 2",
        "s a 2023-04-01 2023-01-31 2023-03-01 1 1 0.00 200.00 0",
        "t b 2023-03-01 2023-03-31 2999-01-01 0 0 20.00 0.00 0",
        "t b 2023-04-01 2023-03-31 2999-01-01 0 0 20.00 0.00 0",
    ]


def test_actual_revenue_stops_charges_after_churn_month(spark, spring):
    df = models.actual_revenue(spark, spring)
    assert format_rows(
        df, "subscription_id", "month_trunc", "is_started", "act_month_usd"
    ) == [
        "s 2023-01-01 1 93.00",
        "s 2023-02-01 0 83.00",
        "s 2023-03-01 0 0.00",
        "s 2023-04-01 0 -200.00",
        "t 2023-03-01 1 20.00",
        "t 2023-04-01 0 20.00",
    ]


def test_leakage_prorates_monthly_price_by_day(spark, spring):
    assert leakage.leakage_by_subscription(spark, spring).collect() == [
        ("s", "a", 1, 1, 1, date(2023, 1, 30), date(2023, 3, 2), pytest.approx(9))
    ]


def test_reports_refunds_exceeding_cumulative_payments(spark, spring):
    assert format_rows(leakage.excess_refunds(spark, spring)) == [
        "a 2023-04-01 200.00 210.00 186.00 24.00",
        "b 2023-01-01 1.00 1.00 0.00 1.00",
    ]


def test_allocates_revenue_to_features_by_usage_row_count(spark, spring):
    assert format_rows(product.revenue_by_feature(spark, spring)) == [
        "2023-01-01 edit 1 2 62.0",
        "2023-01-01 view 1 1 31.0",
        "2023-03-01 view 1 2 93.0",
        "2023-04-01 view 1 1 20.0",
    ]


def test_lifetime_value_of_retained_account_is_full_discounted_series(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        calendar=calendar("2023-01-01", "2023-03-31"),
        subscriptions=[
            make_subscription("s", "stays", "2023-01-01", "2023-03-31", price=10),
            make_subscription("t", "leaves", "2023-01-01", "2023-01-31", price=30),
        ],
    )
    assert sorted(revenue.lifetime_value(spark, data_dir).collect()) == [
        ("leaves", "Suspended", 0, 30, 0),
        ("stays", "Retain", pytest.approx(99), 10, pytest.approx(990)),
    ]


def test_scd2_version_closes_on_value_change_or_delete(spark, feed):
    history_df = loading.subscription_history(spark, feed)
    versions_df = history_df.select(
        "version", "mrr_amount", "valid_from", "valid_to", "is_current"
    )
    assert sorted(versions_df.collect()) == [
        (1, Decimal(10), None, datetime(2025, 1, 2), False),
        (2, Decimal(20), datetime(2025, 1, 2), datetime(2025, 1, 3), False),
        (3, Decimal(20), datetime(2025, 1, 2), None, True),
    ]


def test_counts_cdc_events_inconsistent_with_previous_event(spark, feed):
    assert format_rows(quality.change_feed_health(spark, feed)) == [
        "2025-01-01 1 1 0 0 0 1 0 0",
        "2025-01-02 2 0 2 0 1 0 1 1",
        "2025-01-03 1 0 0 1 0 0 0 0",
    ]


def test_daily_cost_splits_query_runtime_at_midnight(spark, queries):
    assert format_rows(cost.daily_credit_cost(spark, queries)) == [
        "2024-10-01 small 2 3.0 3.0",
        "2024-10-02 small 2 3.0 3.0",
    ]


def test_users_with_equal_cost_share_a_rank(spark, queries):
    assert format_rows(cost.credit_cost_by_user_and_type(spark, queries)) == [
        "u SELECT 1 3.0 0.0 0.5 1",
        "v SELECT 2 3.0 2.0 0.5 1",
        "w SELECT 1 0.0 0.0 0.0 3",
    ]


def test_query_patterns_normalize_case_whitespace_and_numbers(spark, queries):
    patterns_df = cost.costliest_query_patterns(spark, queries)
    assert format_rows(patterns_df) == ["1 select ? 2 2 5.0", "2 show x 1 1 1.0"]


def test_detects_14_day_usage_gap_within_a_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscriptions=[make_subscription("s", "a", "2024-01-01", "2024-02-13")],
        feature_usage=[make_usage("s", f"2024-01-{day}") for day in ("01", "16", "30")],
    )
    assert format_rows(leakage.paid_but_unused(spark, data_dir, min_days=14)) == [
        "s 2024-01-02 2024-01-15 14 a 10.00",
        "s 2024-01-31 2024-02-13 14 a 10.00",
    ]


def test_quantiles_return_observed_durations_beyond_double_precision(spark, tmp_path):
    rows = [
        make_usage("s", None, usage_duration_secs=seconds)
        for seconds in [*[2**53 + 1] * 9, 2**60]
    ]
    data_dir = write_tables(tmp_path, feature_usage=rows)
    (row,) = product.approx_duration_quantiles(spark, data_dir).collect()
    assert row[2:] == (10, 2**53 + 1, 2**53 + 1, 2**60, 2**60)
