"""Tests for publishing the marts to downstream tools and reports. Archives are synthetic."""

from datetime import datetime

import pytest
from subledger.plans import marts
from subledger.plans.marts.catalog_tables import MODELS, describe_model
from subledger.plans.marts.publish import Marts
from subledger.sources.stored import StoredTable
from subledger.sources.tables import Tables
from tests.compare import format_rows, connect, run_reference_query
from tests.odd_rows import make_zip
from tests.stops import inject_write_failure
from tests.tables import (
    calendar,
    append_file,
    make_subscription,
    make_usage,
    write_tables,
)
from tests.tasks import collect_plan_metrics

MART_REPORTS = [
    *(
        "mrr_movements",
        "starts_and_churns",
        "payment_status_transitions",
        "cohort_retention",
    ),
    *(
        "net_revenue_retention",
        "revenue_concentration",
        "payment_status_outlook",
        "lifetime_value",
    ),
    *("usage_status_by_day", "usage_status_periods"),
]


@pytest.fixture(scope="module")
def built(spark, odd_tables, tmp_path_factory) -> str:
    mart_store = Marts(Tables(spark, odd_tables), str(tmp_path_factory.mktemp("built")))
    mart_store.build()
    return mart_store.warehouse


def get_expected_model(model: str, data_dir: str):
    if model == "calendar":
        with connect(data_dir) as connection:
            return connection.table(model).to_arrow_table()
    return run_reference_query(
        f"stage_{model}" if model in MODELS[:5] else model, data_dir
    )


def test_describe_model_avoids_row_explosion(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        calendar=calendar("2023-01-01", "2023-01-31"),
        subscriptions=[
            make_subscription("s", "a", "2023-01-01"),
            make_subscription("t", None, "2023-01-01"),
        ],
    )
    marts.publish_catalog(spark, data_dir, warehouse, schema="narrow")
    profile_df = describe_model(spark, "narrow", "daily_usage_mart")
    counts = format_rows(
        profile_df, "column_name", "row_count", "null_count", "distinct_count"
    )
    assert counts[:3] == ["account_id 62 31 1", "cl_date 62 0 31", "end_date 62 0 1"]
    assert max(collect_plan_metrics(profile_df, "numOutputRows")) == 62


def test_republishing_exposes_only_last_successful_build(spark, tmp_path, warehouse):
    def publish():
        return marts.publish_catalog(spark, data_dir, warehouse, schema="again")

    data_dir = write_tables(tmp_path)
    assert format_rows(
        publish().select("row_count", "null_count", "distinct_count").distinct()
    ) == ["0 0 0"]
    append_file(data_dir, "calendar", calendar("2023-01-01", "2023-01-31"))
    append_file(
        data_dir,
        "subscriptions",
        [make_subscription("s1", "a", "2023-01-01", "2023-01-31")],
    )
    publish()

    append_file(data_dir, "subscriptions", [make_subscription("s2", "a", "2023-01-01")])
    with inject_write_failure("daily_usage_mart", committed=False):
        publish()
    assert format_rows(spark.table("again.account_monthly_mart"), "mrr_amount") == [
        "10.00"
    ]
    assert spark.table("again.subscriptions").count() == 2

    publish()
    assert format_rows(spark.table("again.account_monthly_mart"), "mrr_amount") == [
        "20.00"
    ]
    assert spark.table("again.daily_usage_mart").count() == 62


def test_dashboard_pipeline_applies_archives_and_changes_exactly_once(
    spark, tmp_path, warehouse
):
    def make_archive_row(archive_id: int, **members: str) -> dict:
        content = make_zip({f"{name}.csv": text for name, text in members.items()})
        landed_at = datetime(2025, 1, archive_id)
        return {
            "archive_id": archive_id,
            "archive_name": "a",
            "landed_at": landed_at,
            "content": content,
        }

    subscriptions_csv = "subscription_id,account_id,start_date,mrr_amount\n" + "".join(
        f"{name},b,2023-02-01,5\n" for name in ("new", "old", "twice", "twice", "")
    )
    late_members = {
        "feature_usage": "subscription_id,usage_date\nnew,2023-01-31\n",
        "churn_events": "account_id,churn_date,refund_amount_usd\na,2023-02-01,3\n",
    }
    data_dir = write_tables(
        tmp_path,
        calendar=calendar("2023-01-31", "2023-02-01"),
        subscriptions=[make_subscription("old", "a", "2023-01-01")],
        subscription_changes=[
            make_subscription("new", "b", "2023-02-01", price=7, change_id=1, op="U")
        ],
        feature_usage=[make_usage("old", "2023-02-01")],
        landing_archives=[make_archive_row(1, subscriptions=subscriptions_csv)],
    )
    with inject_write_failure("daily_usage_mart", committed=False):
        marts.deliveries_to_dashboard(spark, data_dir, warehouse)
    append_file(
        data_dir,
        "landing_archives",
        [
            make_archive_row(2, subscriptions=subscriptions_csv),
            make_archive_row(3, **late_members),
        ],
    )
    for _ in range(2):
        assert format_rows(
            marts.deliveries_to_dashboard(spark, data_dir, warehouse)
        ) == [
            "lifecycle 2023-01-01 started 1 10.00 10.00",
            "lifecycle 2023-02-01 churned 1 10.00 7.00",
            "lifecycle 2023-02-01 started 1 7.00 7.00",
            "revenue 2023-01-01 Before Activate 1 0.00 0.00",
            "revenue 2023-01-01 First Payment 1 10.00 10.00",
            "revenue 2023-02-01 Contraction 1 10.00 7.00",
            "revenue 2023-02-01 First Payment 1 7.00 7.00",
            "usage 2023-01-31 Correct 1 None None",
            "usage 2023-01-31 Incorrect Used Before Start 1 None None",
            "usage 2023-02-01 Correct 1 None None",
            "usage 2023-02-01 Incorrect Used After Churn 1 None None",
        ]
    quarantine_df = StoredTable(
        spark, f"{warehouse}/current/subscriptions_quarantine"
    ).read()
    assert format_rows(quarantine_df, "subscription_id", "reason") == [
        "None null_id",
        "old already_exported",
        *["twice repeated"] * 2,
    ]
