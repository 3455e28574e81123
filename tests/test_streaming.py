"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from subledger.catalog import JOBS
from subledger.session import get_shared_folder
from subledger.sources.stored import StoredTable
from subledger.streaming import stream_usage_checks
from subledger.streaming.runner import TriggerConfig
from tests.stops import inject_write_failure
from tests.tables import append_file, make_usage, write_tables

# (job name, streaming source tables, stored table whose write triggers the injected failure)
FAILURE_POINTS = [
    ("stream_usage_by_month", ["feature_usage"], "totals"),
    ("stream_usage_dedup", ["feature_usage"], "deliveries"),
    ("stream_usage_spells", ["feature_usage"], "spells"),
    ("stream_usage_checks", ["feature_usage"], "counts"),
    ("stream_leakage_alerts", ["feature_usage"], "alerts"),
    ("stream_use_after_churn", ["feature_usage", "churn_events"], "usage_days"),
    ("stream_account_mrr", ["subscription_changes"], "totals"),
    ("stream_credit_cost", ["query_history"], "totals"),
    ("stream_credit_cost", ["query_history"], "counted"),
    ("stream_failed_payments", ["payments"], "cases"),
]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_usage_dedup", "deliveries"),
        ("stream_leakage_alerts", "terms"),
        ("stream_usage_checks", "known_ids"),
        ("stream_use_after_churn", "owners"),
        ("stream_credit_cost", "counted"),
    ],
)
def test_small_late_batch_reads_one_partition_and_leaves_no_state_store_or_temp_files(
    spark, odd_rows, tmp_path, warehouse, monkeypatch, name, table
):
    data_dir = write_tables(tmp_path, **odd_rows)
    scanned_partitions = []
    read = StoredTable.read
    shared_paths_before = set(Path(get_shared_folder(spark)).rglob("*"))
    JOBS[name](spark, data_dir, warehouse)

    def spy_on_read(self, partitions=None):
        df = read(self, partitions)
        if partitions is not None and self.path.endswith(table):
            scanned_partitions.extend(
                Path(file).parent.name for file in df.inputFiles()
            )
        return df

    monkeypatch.setattr(StoredTable, "read", spy_on_read)
    append_file(data_dir, "feature_usage", [make_usage("s1", "2023-02-14")])
    append_file(data_dir, "query_history", odd_rows["query_history"][:1])
    JOBS[name](spark, data_dir, warehouse)
    assert len(set(scanned_partitions)) == 1
    assert not Path(warehouse, name, "checkpoint", "state").exists()
    assert set(Path(get_shared_folder(spark)).rglob("*")) == shared_paths_before


def test_checked_rows_are_either_passed_or_quarantined(spark, odd_tables, warehouse):
    with inject_write_failure("passed", committed=True):
        stream_usage_checks(spark, odd_tables, warehouse)
    counts = stream_usage_checks(spark, odd_tables, warehouse).groupBy().sum().first()

    job_dir = f"{warehouse}/stream_usage_checks"
    reason_counts_df = (
        StoredTable(spark, f"{job_dir}/quarantine").read().groupBy("reason").count()
    )
    assert (
        StoredTable(spark, f"{job_dir}/passed").read().count()
        == counts["sum(passed_rows)"]
    )
    assert dict(reason_counts_df.collect()) == {
        reason: counts[f"sum({reason}_rows)"]
        for reason in ("null_key", "bad_date", "unknown")
    }


def test_stream_leaves_session_config_unchanged(spark, empty_tables):
    conf_before = spark.conf.getAll
    JOBS["stream_usage_by_month"](spark, empty_tables)
    assert spark.conf.getAll == conf_before
