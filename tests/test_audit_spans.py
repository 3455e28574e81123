"""Tests that the usage audit sorts multi-month spans before expanding them into rows."""

from datetime import datetime

import pytest
from subledger.plans.models.usage_audit import (
    BY_MONTH,
    BY_SUBSCRIPTION,
    UsageAudit,
    build_audited_months,
    build_daily_mart_rows,
)
from subledger.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.tables import (
    calendar,
    make_churn_event,
    append_file,
    make_subscription,
    make_usage,
    write_tables,
)
from tests.tasks import collect_plan_metrics


def build_mart_rows_by_span(tables: Tables, layout: tuple[str, str]):
    return build_daily_mart_rows(
        UsageAudit.of(tables).all_months(tables.usage_months, layout), layout
    )


def write_edge_cases(data_dir) -> str:
    """Write a calendar gap, null keys, and duplicate churn events within and on span boundaries."""
    event_dates = ("2023-01-20", "2023-03-31", "2023-05-05", "2023-09-01", "2024-04-10")
    late_arrival = {"loaded_at": datetime(2024, 12, 1)}
    return write_tables(
        data_dir,
        calendar=calendar("2023-01-20", "2023-03-31")
        + calendar("2023-07-01", "2024-04-10"),
        subscriptions=[
            make_subscription("early", "a", "2022-05-01", "2023-11-15"),
            make_subscription("in_gap", "a", "2023-06-10"),
            make_subscription("last", "b", "2024-05-01"),
            make_subscription("beyond", "b", "2024-06-01"),
            make_subscription("no_start", "b", None),
            make_subscription("no_account", None, "2023-10-31"),
        ],
        churn_events=[
            make_churn_event(account, day)
            for account in ("a", None)
            for day in event_dates
        ]
        * 2,
        feature_usage=[
            *(make_usage("early", day) for day in (*event_dates, "2023-12-01", None)),
            *(
                make_usage(name, "2023-02-28", **late_arrival)
                for name in ("early", "in_gap", None)
            ),
            *(
                make_usage(name, "2024-04-10", **late_arrival)
                for name in ("early", "in_gap", "no_account")
            ),
        ],
    )


@pytest.mark.parametrize("layout", [BY_MONTH, BY_SUBSCRIPTION])
def test_shuffles_one_row_per_subscription_and_six_month_span(spark, tmp_path, layout):
    data = write_tables(
        tmp_path,
        calendar=calendar("2023-01-01", "2024-12-31"),
        subscriptions=[
            make_subscription(f"s{i}", "a", "2023-01-01") for i in range(10)
        ],
    )
    mart_df = build_mart_rows_by_span(Tables(spark, data), layout)
    assert max(collect_plan_metrics(mart_df, "shuffleRecordsWritten")) == 10 * 24 // 6


def test_span_output_matches_monthly_output_with_null_and_duplicate_ids(
    spark, tmp_path
):
    data = write_edge_cases(tmp_path)
    invalid_id_rows = [
        make_subscription(name, "a", "2023-02-01") for name in ("early", "early", None)
    ]
    append_file(data, "subscriptions", invalid_id_rows)
    tables = Tables(spark, data)
    expected_df = build_daily_mart_rows(build_audited_months(tables), BY_SUBSCRIPTION)
    assert_same_rows(build_mart_rows_by_span(tables, BY_SUBSCRIPTION), expected_df)


def test_empty_calendar_produces_no_spans(spark, tmp_path):
    data = write_tables(
        tmp_path, subscriptions=[make_subscription("s", "a", "2023-01-01")]
    )
    assert build_mart_rows_by_span(Tables(spark, data), BY_MONTH).isEmpty()
