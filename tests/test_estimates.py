"""Tests for sketch-based estimates and sampling, checked against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from subledger.definitions import get_definition
from subledger.plans import leakage, product
from tests.compare import connect
from tests.tables import calendar, make_subscription, write_tables


@pytest.fixture(params=["odd_tables", "large_sample"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def run_duckdb_query(data: str, query: str) -> list[tuple]:
    with connect(data) as connection:
        return connection.sql(query).fetchall()


def test_active_account_estimates_are_within_five_percent(spark, data):
    exact_counts = run_duckdb_query(
        data,
        f"""SELECT date_trunc('month', usage_date)::DATE AS usage_month, feature_name,
            count(*), count(DISTINCT account_id)
        FROM ({get_definition("account_usage")})
        WHERE usage_date IS NOT NULL AND feature_name IS NOT NULL
        GROUP BY CUBE (usage_month, feature_name)""",
    )
    rows = product.approx_active_accounts(spark, data).collect()
    assert Counter(row[:3] for row in rows) == Counter(row[:3] for row in exact_counts)
    expected_accounts = {row[:2]: row[3] for row in exact_counts}
    assert {row[:2]: row.accounts for row in rows} == pytest.approx(
        expected_accounts, rel=0.05
    )


def test_duration_quantile_rank_error_is_within_one_percent(spark, as_if_large, data):
    groups = run_duckdb_query(
        data,
        """SELECT feature_name, plan_tier, list(usage_duration_secs ORDER BY usage_duration_secs)
        FROM feature_usage LEFT JOIN subscriptions USING (subscription_id)
        WHERE usage_duration_secs >= 0 GROUP BY ALL""",
    )
    durations = {row[:2]: row[2] for row in groups}
    rows = product.approx_duration_quantiles(spark, data).collect()
    assert len(rows) == len(durations)
    for row in rows:
        values = durations[row[:2]]
        assert (row.usage_rows, row.max_secs) == (len(values), values[-1])
        assert row.p50_secs <= row.p90_secs <= row.p99_secs
        for quantile, value in {
            0.5: row.p50_secs,
            0.9: row.p90_secs,
            0.99: row.p99_secs,
        }.items():
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


def test_reports_all_heavy_hitters_and_no_infrequent_subscriptions(spark, data):
    query = (
        "SELECT subscription_id, count(subscription_id) FROM feature_usage GROUP BY 1"
    )
    exact_counts = dict(run_duckdb_query(data, query))
    total = sum(exact_counts.values())
    rows = product.approx_heavy_subscriptions(spark, data).collect()
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.subscription_id for row in rows}
    for subscription_id, estimate, total_rows in rows:
        assert total_rows == total and exact_counts[subscription_id] >= 0.0025 * total
        assert abs(estimate - exact_counts[subscription_id]) <= 0.0025 * total


def test_audit_sample_is_uniform_across_subscriptions_and_days(spark, tmp_path):
    subscriptions = [make_subscription(f"s{i}", "a", "2022-01-01") for i in range(50)]
    days = calendar("2023-01-01", "2024-12-31")
    data = write_tables(tmp_path, subscriptions=subscriptions, calendar=days)
    rows = leakage.audit_sample(spark, data, draws=100).collect()
    by_subscription = Counter(row.subscription_id for row in rows)
    by_day = Counter(row.cl_date.day for row in rows if row.cl_date.day <= 28)
    for counts, num_bins in ((by_subscription, 50), (by_day, 28)):
        mean = counts.total() / num_bins
        chi_square = sum((count - mean) ** 2 / mean for count in counts.values())
        assert len(counts) == num_bins and chi_square < 2 * num_bins
