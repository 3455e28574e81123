"""Tests comparing reports with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from subledger.plans import cost, leakage, quality, revenue
from tests.tables import (
    calendar,
    make_churn_event,
    make_subscription,
    make_usage,
    write_tables,
)


def test_renewal_month_is_double_counted_unless_prorated(spark, tmp_path):
    subscriptions = [
        make_subscription("old", "a", "2024-03-01", "2024-04-10", price=30),
        make_subscription("new", "a", "2024-04-11", price=30),
        make_subscription("backwards", "a", "2024-04-20", "2024-04-19"),
    ]
    calendar_rows = calendar("2024-03-01", "2024-04-30")
    data_dir = write_tables(
        tmp_path, subscriptions=subscriptions, calendar=calendar_rows
    )
    prorated_df = revenue.prorated_revenue(spark, data_dir)
    assert sorted(prorated_df.drop("plan_tier").collect()) == [
        (date(2024, 3, 1), 1, 0, 30, 30, 0),
        (date(2024, 4, 1), 2, 2, 60, 30, 30),
    ]


def test_mrr_bridge_ignores_renewals_and_separates_new_from_reactivated_accounts(
    spark, tmp_path
):
    subscriptions = [
        make_subscription("first", "a", "2024-01-05", "2024-02-10"),
        make_subscription("renewal", "a", "2024-02-11", "2024-05-30"),
        make_subscription("add-on", "a", "2024-03-31", "2024-03-31", price=3),
        make_subscription("comeback", "a", "2024-06-01", price=20),
    ]
    calendar_rows = calendar("2024-01-01", "2024-06-30")
    bridge_df = revenue.mrr_bridge(
        spark,
        write_tables(tmp_path, subscriptions=subscriptions, calendar=calendar_rows),
    )
    assert [row[1:] for row in sorted(bridge_df.collect())] == [
        (0, 10, 0, 0, 0, 0, 10),
        (10, 0, 0, 0, 0, 0, 10),
        (10, 0, 0, 3, 0, 0, 13),
        (13, 0, 0, 0, -3, 0, 10),
        (10, 0, 0, 0, 0, -10, 0),
        (0, 0, 20, 0, 0, 0, 20),
    ]


def test_annual_invoice_is_recognized_daily_and_in_full_at_subscription_end(
    spark, tmp_path
):
    annual_billing = {"billing_frequency": "Annual", "arr_amount": Decimal(365)}
    subscriptions = [
        make_subscription("s", "a", "2022-01-22", "2023-02-05", **annual_billing)
    ]
    calendar_rows = calendar("2022-01-01", "2023-12-31")
    data_dir = write_tables(
        tmp_path, subscriptions=subscriptions, calendar=calendar_rows
    )
    monthly_rows = sorted(revenue.deferred_revenue(spark, data_dir).collect())
    assert monthly_rows[:2] + monthly_rows[-2:] == [
        (date(2022, 1, 1), 1, 365, 10, 355),
        (date(2022, 2, 1), 0, 0, 28, 327),
        (date(2023, 1, 1), 1, 365, 31, 355),
        (date(2023, 2, 1), 0, 0, 355, 0),
    ]
    assert sum(row.earned_usd for row in monthly_rows) == 2 * 365


def test_applying_refund_once_includes_otherwise_excluded_account(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        calendar=calendar("2024-01-01", "2024-01-31"),
        subscriptions=[
            make_subscription(name, "a", "2024-01-01", "2024-01-31") for name in "st"
        ],
        churn_events=[make_churn_event("a", "2024-01-20", refund=15)],
    )
    assert revenue.single_refund_revenue(spark, data_dir).collect() == [
        ("a", date(2024, 1, 1), 20, 5, -10, "First Payment")
    ]


def test_plan_fit_selects_smallest_tier_covering_recent_usage(spark, tmp_path):
    tier_features = {"Team": ["view"], "Business": ["view", "audit"]}
    current_tiers = {
        "grown": "Team",
        "content": "Team",
        "modest": "Business",
        "idle": "Business",
    }
    data_dir = write_tables(
        tmp_path,
        plan_features=[
            {"plan_tier": t, "feature_name": f}
            for t in tier_features
            for f in tier_features[t]
        ],
        subscriptions=[
            make_subscription(n, "a", "2024-01-01", plan_tier=t)
            for n, t in current_tiers.items()
        ],
        feature_usage=[
            make_usage("grown", "2024-10-03", feature_name="audit"),
            make_usage("content", "2024-10-02", feature_name="audit"),
            make_usage("content", "2024-12-31", feature_name="view"),
            make_usage("modest", "2024-12-31", feature_name="view"),
            make_usage("idle", "2024-12-31", feature_name="unlisted"),
        ],
    )
    rows = leakage.plan_fit(spark, data_dir).collect()
    assert {row.subscription_id: (row.needed_tier, row.fit) for row in rows} == {
        "grown": ("Business", "too_small"),
        "content": ("Team", "right"),
        "modest": ("Team", "too_large"),
        "idle": (None, "unused"),
    }


@pytest.mark.parametrize(
    ("idle_seconds", "periods", "up_seconds"), [(60, 2, 780), (600, 1, 1860)]
)
def test_warehouse_uptime_merges_queries_within_idle_timeout(
    spark, tmp_path, idle_seconds, periods, up_seconds
):
    intervals = [
        ("01 23:50", "02 00:10"),
        ("02 00:01", "02 00:02"),
        ("02 00:20", "02 00:21"),
    ]
    query_history = [
        {
            "query_id": start,
            "credits_per_hour": 6,
            "start_time": datetime.fromisoformat(f"2024-10-{start}"),
            "end_time": datetime.fromisoformat(f"2024-10-{end}"),
        }
        for start, end in intervals
    ]
    data_dir = write_tables(tmp_path, query_history=query_history)
    cost_df = cost.warehouse_uptime_cost(spark, data_dir, idle_seconds)
    assert sorted(
        cost_df.select("cost_date", "periods", "up_seconds", "credits").collect()
    ) == [
        (date(2024, 10, 1), 1, 600, 1),
        (date(2024, 10, 2), periods, up_seconds, up_seconds / 600),
    ]


def test_load_delay_outlier_affects_only_upper_percentile(spark, tmp_path):
    usage_rows = [make_usage("s", "2023-12-31")] * 99 + [
        make_usage("s", "2023-12-01"),
        make_usage("s", "n/a"),
    ]
    delays_df = quality.usage_load_delays(
        spark, write_tables(tmp_path, feature_usage=usage_rows)
    )
    assert delays_df.collect() == [(date(2023, 12, 1), 100, 1, 1, 31, 31)]
