"""Tests for the CLI and its exit codes."""

import pytest

from subledger.catalog import JOBS
from subledger.cli import EXIT_TESTS_FAILED, main
from subledger.sources.stored import StoredTable
from tests.odd_rows import make_zip
from tests.tables import (
    calendar,
    make_churn_event,
    append_file,
    make_subscription,
    make_usage,
    write_tables,
)


@pytest.fixture
def data(spark, tmp_path) -> str:
    """Write tables that are valid except for an unknown account's churn event on 2023-02-10."""
    return write_tables(
        tmp_path,
        calendar=calendar("2023-01-01", "2023-02-28"),
        subscriptions=[make_subscription("s", "a", "2023-01-10")],
        feature_usage=[make_usage("s", "2023-02-01")],
        churn_events=[make_churn_event("unknown", "2023-02-10")],
    )


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    output_words = capsys.readouterr().out.split()
    assert not [name for name in JOBS if name not in output_words]


def test_violation_fails_data_tests_only_within_lookback_window(spark, data, warehouse):
    path_options = ["--data", data, "--warehouse", warehouse]
    assert main(["build", *path_options]) == 0
    assert main(["test", *path_options, "--today", "2023-02-14"]) == 0
    assert (
        main(["build-and-test", *path_options, "--today", "2023-02-13"])
        == EXIT_TESTS_FAILED
    )

    report = StoredTable(spark, f"{warehouse}/data_test_report").read().collect()
    assert len(report) == 25
    assert [row.test for row in report if not row.passed] == ["relationships"]


@pytest.mark.parametrize("command", [["test"], ["run", "data_test_report"]])
def test_failed_data_tests_set_exit_code_without_warehouse(data, command):
    assert (
        main([*command, "--data", data, "--today", "2023-02-11"]) == EXIT_TESTS_FAILED
    )


def test_archives_are_loaded_into_marts_exactly_once(spark, data, warehouse):
    usage_csv = "usage_id,subscription_id,usage_date,usage_count\nu,s,2023-01-09,5\n"
    archive = {"archive_id": 1, "content": make_zip({"feature_usage.csv": usage_csv})}
    append_file(data, "landing_archives", [archive])
    for _ in range(2):
        assert (
            main(["build", "--data", data, "--warehouse", warehouse, "--with-archives"])
            == 0
        )
    monthly_rows = spark.table("account_monthly_mart").orderBy("cal_month").collect()
    assert [row.usage_count for row in monthly_rows] == [5, 1]
    assert (
        spark.table("daily_usage_mart").where("usage_status LIKE 'Incorrect%'").count()
        == 1
    )


def test_writes_report_as_csv(data, tmp_path):
    options = ["--output", str(tmp_path / "report"), "--format", "csv"]
    assert main(["run", "usage_by_month", "--data", data, *options]) == 0
    (csv_file,) = (tmp_path / "report").glob("*.csv")
    assert (
        csv_file.read_text()
        == "subscription_id,usage_month,usage_count\ns,2023-02-01,1\n"
    )


def test_job_accepts_parameters_as_options(spark, data, tmp_path):
    output = str(tmp_path / "idle")
    options = ["--today", "2023-03-10", "--min-days", "30", "--output", output]
    assert main(["run", "paid_but_unused", "--data", data, *options]) == 0
    assert [row.idle_days for row in spark.read.parquet(output).collect()] == [36]


def test_streaming_job_accepts_files_per_batch_option(data, capsys):
    assert (
        main(["run", "stream_usage_spells", "--data", data, "--files-per-batch", "1"])
        == 0
    )
    assert "2023-02-01" in capsys.readouterr().out
