"""Tests for usage upserts: input scan counts, deduplication and quarantine."""

from datetime import datetime

import pytest

from subledger.plans import loading
from subledger.plans.loading.usage_records import UsageRecordStore
from subledger.sources.stored import BucketedTable
from tests.compare import format_rows
from tests.stops import inject_write_failure
from tests.tables import make_usage, write_tables
from tests.tasks import count_rows_read

LATE_ARRIVAL = {"loaded_at": datetime(2024, 12, 1)}
ROWS = [
    *[make_usage("kept", "2024-01-01", 1)] * 2,
    make_usage("corrected", "2024-01-01", 9),
    make_usage("corrected", "2024-01-01", 2, **LATE_ARRIVAL),
    *(
        make_usage("tied", "2024-12-01", count, **LATE_ARRIVAL)
        for count in (None, 4, 3)
    ),
    *[make_usage(None, "2024-01-01", 5)] * 2,
    *[make_usage("unnamed", "2024-12-01", 6, usage_id=None, **LATE_ARRIVAL)] * 3,
    *(
        make_usage(sub_id, "2024-01-01", 7, loaded_at=None)
        for sub_id in ("in_no_load", None)
    ),
]


def test_usage_is_scanned_once_per_load(spark, tmp_path, warehouse, monkeypatch):
    data_dir = write_tables(tmp_path, feature_usage=ROWS)
    rows_read = count_rows_read(spark, monkeypatch, "feature_usage")
    loading.upsert_usage(spark, data_dir, warehouse)
    assert rows_read.value == 2 * len(ROWS)
    loading.upsert_usage(spark, data_dir, warehouse)
    assert rows_read.value == 3 * len(ROWS)


def test_initial_merge_calls_combine_once(spark, warehouse):
    combine_calls = []

    def combine(df):
        combine_calls.append(df)
        return df.distinct()

    table = BucketedTable(spark, warehouse, ["id"])
    table.merge(spark.range(100).union(spark.range(100)), combine)
    assert (
        len(combine_calls),
        table.read().count(),
        len(table.read().inputFiles()),
    ) == (1, 100, 4)


@pytest.mark.parametrize("table", ["usage_records_quarantine", "usage_records"])
def test_upsert_recovers_records_and_quarantine_on_restart(
    spark, tmp_path, warehouse, table
):
    data_dir = write_tables(tmp_path, feature_usage=ROWS)
    with inject_write_failure(table, committed=True):
        loading.upsert_usage(spark, data_dir, warehouse)
    records_df = loading.upsert_usage(spark, data_dir, warehouse)
    counts = format_rows(records_df, "subscription_id", "usage_count")
    assert counts == ["corrected 2", "kept 1", "tied 4"]
    quarantine_df = UsageRecordStore(spark, warehouse).quarantine.read()
    assert format_rows(quarantine_df, "reason", "copies") == [
        "null_subscription_id 2",
        "null_usage_id 3",
    ]


def test_empty_usage_produces_no_records(spark, empty_tables):
    assert loading.upsert_usage(spark, empty_tables).isEmpty()
