"""Tests for the monthly and daily marts: hand-computed cases, storage layout and refreshes."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from subledger.operators.checks import WEIGHT
from subledger.plans import marts
from subledger.plans.marts.publish import Marts
from subledger.plans.models.usage_audit import (
    BY_MONTH,
    build_audited_months,
    build_daily_mart_rows,
    build_weighted_mart_rows,
)
from subledger.plans.quality.suite import check_models
from subledger.sources.tables import Tables
from tests.compare import format_rows, connect
from tests.tables import (
    calendar,
    make_churn_event,
    make_subscription,
    make_usage,
    write_tables,
)
from tests.tasks import count_rows_read


@pytest.fixture(scope="module")
def revenue(spark, tmp_path_factory):
    """Return January-May revenue mart rows, grouped by account and sorted by month."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("revenue"),
        calendar=calendar("2022-01-01", "2023-12-31"),
        subscriptions=[
            make_subscription("s1", "refunded", "2023-01-10", price=100),
            make_subscription("s2", "refunded", "2023-02-01", price=50),
            make_subscription("s3", "in the red", "2023-01-05", price=10),
            make_subscription("s4", "refunded first", "2023-01-05", price=0),
            make_subscription("s5", "refunded first", "2023-03-02", price=20),
            make_subscription("s6", "returns", "2023-01-05", "2023-01-31", price=40),
            make_subscription("s7", "returns", "2023-04-01", price=40),
            make_subscription("s8", "starts later", "2023-06-01"),
            make_subscription("s9", None, "2023-01-01"),
        ],
        churn_events=[
            make_churn_event("refunded", "2023-03-15", refund=30),
            make_churn_event("in the red", "2023-01-20", refund=30),
            make_churn_event("refunded first", "2023-02-10", refund=5),
        ],
        feature_usage=[
            make_usage("s1", "2023-05-10", 7),
            make_usage("s2", "2022-11-10", 3),
        ],
    )
    rows_by_account = {}
    for row in (
        marts.account_monthly_mart(spark, data_dir).orderBy("cal_month").collect()
    ):
        rows_by_account.setdefault(row.account_id, []).append(row)
    return rows_by_account


def test_full_refund_applies_per_subscription_and_churn_month_is_billed(revenue):
    assert [tuple(row)[1:] for row in revenue["refunded"]] == [
        (date(2023, 1, 1), 100, 100, 0, 1, 0, "First Payment"),
        (date(2023, 2, 1), 150, 150, 0, 1, 0, "Expansion"),
        (date(2023, 3, 1), 150, 90, 0, 0, 1, "Contraction"),
        (date(2023, 4, 1), 150, 0, 0, 0, 0, "Stop Paying"),
        (date(2023, 5, 1), 150, 0, 7, 0, 0, "Suspended"),
    ]


def test_includes_only_accounts_with_revenue_in_observed_months(revenue):
    assert set(revenue) == {"refunded", "refunded first", "returns"}


def test_refund_before_any_payment_suppresses_first_payment_status(revenue):
    assert [
        (row.act_month_usd, row.payment_status) for row in revenue["refunded first"]
    ] == [
        (0, "Before Activate"),
        (-5, "Before Activate"),
        (20, "Expansion"),
        (20, "Retain"),
        (20, "Retain"),
    ]


def test_account_is_reactivated_after_payment_gap(revenue):
    payment_statuses = [row.payment_status for row in revenue["returns"]]
    assert payment_statuses == [
        "First Payment",
        "Stop Paying",
        "Suspended",
        "Reactivate",
        "Retain",
    ]


def write_audit_cases(output_dir: Path) -> str:
    return write_tables(
        output_dir,
        calendar=calendar("2022-01-01", "2023-06-30"),
        subscriptions=[
            make_subscription("short", "a1", "2023-02-10", "2023-02-20"),
            make_subscription("old", "a2", "2022-06-01"),
            make_subscription("twice", "a3", "2023-02-10"),
            make_subscription("april", "a4", "2023-04-10"),
            make_subscription("may", "a4", "2023-05-02"),
        ],
        churn_events=[
            make_churn_event("a2", "2022-12-31"),
            *[make_churn_event("a3", "2023-03-01")] * 2,
            make_churn_event("a4", "2023-03-15"),
        ],
        feature_usage=[
            *(
                make_usage("short", f"2023-02-{day}", 0)
                for day in ("09", "10", "20", "21")
            ),
            *(
                make_usage("twice", day)
                for day in ("2023-02-28", "2023-03-01", "2023-03-01")
            ),
        ],
    )


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    return marts.daily_usage_mart(
        spark, write_audit_cases(tmp_path_factory.mktemp("a"))
    ).collect()


def statuses(audit_rows, subscription_id: str, *days: str) -> list[str]:
    rows = [row for row in audit_rows if row.subscription_id == subscription_id]
    return [
        r.usage_status for day in days for r in rows if str(r.cl_date) == f"2023-{day}"
    ]


def test_subscription_start_and_end_dates_are_inclusive(audit):
    assert statuses(audit, "short", "02-09", "02-10", "02-20", "02-21") == [
        "Incorrect Used Before Start",
        "Correct",
        "Correct",
        "Incorrect Used After Expiration",
    ]


@pytest.mark.parametrize(("name", "days"), [("old", 181), ("may", 91)])
def test_ignores_churn_before_audit_window(audit, name, days):
    assert [row.is_churned for row in audit if row.subscription_id == name] == [
        0
    ] * days


def test_two_churn_events_on_same_day_produce_two_rows(audit):
    assert statuses(audit, "twice", "02-28", "03-01", "03-02") == [
        "Correct",
        "Incorrect Used After Churn",
        "Incorrect Used After Churn",
        "Correct Not Used After Churn",
    ]


def test_includes_churn_in_month_before_subscription_start(audit):
    assert statuses(audit, "april", "02-28", "04-09", "04-10") == [
        "Correct Not Used Before Start",
        "Correct Not Used After Churn",
    ]


def files_by_month(mart_store: Marts) -> dict[str, list[str]]:
    files = {}
    for uri in sorted(mart_store.daily.read().inputFiles()):
        files.setdefault(uri.split("cal_month=")[1][:7], []).append(urlparse(uri).path)
    return files


def test_each_month_partition_is_sorted(spark, as_if_large, odd_tables, warehouse):
    mart_store = Marts(
        Tables(spark, odd_tables), warehouse, audit_start=date(2024, 9, 17)
    )
    mart_store.build_daily()
    partitions = files_by_month(mart_store)
    assert list(partitions) == ["2024-09", "2024-10", "2024-11", "2024-12", "2025-01"]
    for files in partitions.values():
        rows = [
            row for path in files for row in pq.ParquetFile(path).read().to_pylist()
        ]
        keys = [(row["subscription_id"], row["cl_date"]) for row in rows]
        assert keys == sorted(keys)
        assert min(day for _, day in keys) >= date(2024, 9, 17)


def test_full_mart_files_are_globally_sorted(spark, as_if_large, odd_tables):
    files = sorted(marts.daily_usage_mart(spark, odd_tables).inputFiles())
    rows = [
        row
        for uri in files
        for row in pq.ParquetFile(urlparse(uri).path).read().to_pylist()
    ]
    keys = [(row["subscription_id"], row["cl_date"]) for row in rows]
    assert len(files) > 1 and keys == sorted(keys)


def test_quality_checks_do_not_expand_duplicate_days_or_old_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        calendar=calendar("2024-01-01", "2024-12-31"),
        subscriptions=[make_subscription("s", "a", "2024-01-01")],
        churn_events=[make_churn_event("a", "2024-12-30")] * 50_000,
    )
    weighted_df = build_weighted_mart_rows(
        build_audited_months(Tables(spark, data_dir)), date(2024, 12, 29)
    )
    assert weighted_df.agg(F.count("*"), F.sum(WEIGHT)).first() == (
        11 + 31,
        365 + 50_000,
    )
    report_df = check_models({"daily_usage_mart": weighted_df}).select(
        "test", "violations"
    )
    assert dict(report_df.collect()) == {"grain": 1, "accepted_values": 0}


def test_unclassified_day_is_labeled_others_and_fails_accepted_values(spark, tmp_path):
    months_df = build_audited_months(Tables(spark, write_audit_cases(tmp_path)))
    invalid_df = months_df.withColumn("served_days", F.lit(0).cast("bigint"))
    for mart_df in (
        build_daily_mart_rows(invalid_df, BY_MONTH),
        build_weighted_mart_rows(invalid_df, date(2025, 1, 1)),
    ):
        assert set(format_rows(mart_df, "usage_status")) == {
            "Others",
            "Correct Not Used Before Start",
            "Correct Not Used After Churn",
            "Correct Not Used After Expiration",
            "Incorrect Used Before Start",
            "Incorrect Used After Churn",
            "Incorrect Used After Expiration",
        }
        report_df = check_models({"daily_usage_mart": mart_df}).select(
            "test", "violations"
        )
        assert dict(report_df.collect())["accepted_values"] == 1


def test_skewed_churn_date_produces_balanced_sorted_files(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        calendar=calendar("2023-01-01", "2023-01-31"),
        subscriptions=[make_subscription("s", "a", "2023-01-01")],
        churn_events=[make_churn_event("a", "2023-01-15")] * 5000,
    )
    mart_store = Marts(Tables(spark, data_dir), warehouse)
    mart_store.build_daily()
    dates_per_file = [
        pq.ParquetFile(path).read()["cl_date"]
        for path in files_by_month(mart_store)["2023-01"]
    ]
    days = [day.day for column in dates_per_file for day in column.to_pylist()]
    assert days == [*range(1, 15), *[15] * 5000, *range(16, 32)]
    assert max(map(len, dates_per_file)) < 0.4 * len(days)


def test_refresh_computes_subscription_terms_once(
    spark, as_if_large, tmp_path, monkeypatch
):
    late_arrival = {"loaded_at": datetime(2024, 12, 1)}
    events = [
        make_churn_event("a", "2023-01-10"),
        make_churn_event("a", "2023-01-10"),
        make_churn_event(None, "2023-01-10"),
    ]
    data_dir = write_tables(
        tmp_path,
        calendar=calendar("2023-01-01", "2023-01-31"),
        subscriptions=[
            make_subscription("s", "a", "2023-01-01"),
            make_subscription("t", None, "2023-01-01"),
        ],
        churn_events=events,
        feature_usage=[
            make_usage(name, "2023-01-10", **late_arrival)
            for name in ("s", "s", "t", None)
        ],
    )
    rows_read = count_rows_read(spark, monkeypatch, "churn_events")
    changes = format_rows(
        marts.refresh_daily_mart(spark, data_dir), "subscription_id", "new_status"
    )
    assert changes == ["s Incorrect Used After Churn", "t Correct"]
    assert rows_read.value == len(events)
