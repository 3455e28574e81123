"""Tests for raw table reads and stored table guarantees."""

import logging
import os
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subledger.plans import models, revenue, staging
from subledger.session import (
    get_shared_folder,
    override_settings,
    resolve_warehouse_folder,
)
from subledger.sources.folders import Folder
from subledger.sources.readers import MissingColumnsError
from subledger.sources.stored import BucketedTable, IncrementalTable, StoredTable
from subledger.sources.tables import Tables
from tests.odd_rows import UNPARSEABLE_DATES
from tests.tables import make_usage, write_tables


def ids(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_missing_column_raises_error(spark, tmp_path):
    pq.write_table(pa.table({"account_id": ["a"]}), tmp_path / "accounts.parquet")
    with pytest.raises(MissingColumnsError, match="signup_date"):
        staging.stage_accounts(spark, str(tmp_path))


def test_csv_read_matches_columns_by_header_and_adds_file_mtime(spark, tmp_path):
    csv_path = tmp_path / "feature_usage.csv"
    csv_path.write_text(
        "note,USAGE_ID,subscription_id,usage_date,is_beta_feature,feature_name,usage_count,"
        "usage_duration_secs,error_count\n"
        'x,u1, s1 ,2024-02-29,True,"a,""b""\nc",-3,4294967296,\n'
    )
    os.utime(csv_path, (86_400, 86_400))
    assert Tables(spark, tmp_path).feature_usage.collect() == [
        (
            "u1",
            " s1 ",
            date(2024, 2, 29),
            'a,"b"\nc',
            -3,
            2**32,
            None,
            True,
            datetime(1970, 1, 2),
        )
    ]

    (tmp_path / "accounts.csv").write_text("account_id\na\n")
    with pytest.raises(MissingColumnsError, match="signup_date"):
        Tables(spark, tmp_path).raw("accounts")


def test_summarized_tables_do_not_rescan_usage(spark, small_sample):
    tables = Tables(spark, small_sample).summarized()
    replaced_tables = tables.replacing(subscriptions=tables.raw("subscriptions"))
    for df in (tables.usage_dates, tables.usage_months, replaced_tables.usage_months):
        assert not [path for path in df.inputFiles() if "feature_usage" in path]
    no_usage_tables = tables.replacing(
        feature_usage=tables.raw("feature_usage").where("false")
    )
    assert no_usage_tables.usage_months.isEmpty()


def test_unparseable_dates_become_null_and_are_logged(spark, tmp_path, caplog):
    rows = [make_usage("s", day) for day in (*UNPARSEABLE_DATES, None, "2024-02-29")]
    with caplog.at_level(logging.INFO, "subledger"):
        staged_df = staging.stage_feature_usage(
            spark, write_tables(tmp_path, feature_usage=rows)
        )
    assert staged_df.agg(F.count("*"), F.count("usage_date")).first() == (len(rows), 1)
    assert f"usage_date: {len(UNPARSEABLE_DATES)} unreadable" in caplog.text


def test_jobs_scan_only_required_columns_and_tables(spark, small_sample, capsys):
    models.usage_by_month(spark, small_sample).explain("formatted")
    read_schema = "ReadSchema: struct<subscription_id:string,usage_date:string,usage_count:bigint>"
    assert read_schema in capsys.readouterr().out

    for job in (revenue.revenue_gap_by_month, revenue.mrr_movements):
        job(spark, small_sample).explain("formatted")
        assert "feature_usage" not in capsys.readouterr().out


def test_default_warehouse_is_unique_path_under_shared_folder(spark):
    assert resolve_warehouse_folder(spark, None).startswith(get_shared_folder(spark))
    assert resolve_warehouse_folder(spark, None) != resolve_warehouse_folder(
        spark, None
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = StoredTable(spark, warehouse)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 8))
    assert (snapshot_df.count(), ids(table), len(table.unused_folders())) == (
        2,
        [5, 6, 7],
        1,
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = StoredTable(spark, warehouse)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).where("if(id = 8, raise_error('broken row'), true)")
        )
    assert ids(table) == [0, 1]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = StoredTable(spark, warehouse)
    for batch_id in (0, 1, 1, 0, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table) == [0, 1, 2]


def test_two_runs_cannot_commit_the_same_version(spark, warehouse):
    folder = Folder(spark, warehouse)
    folder.create_text("versions/1", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("versions/1", "second")
    assert (folder.names_in("versions"), folder.read_text("versions/1")) == (
        ["1"],
        "first",
    )


def sum_by_id(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


def test_compacts_small_batches_without_rewriting_base_files(spark, warehouse):
    table = IncrementalTable(spark, warehouse, sum_by_id, max_folders=3)
    table.merge(spark.range(50_000).withColumn("amount", F.lit(1)))
    base_files = set(table.read().inputFiles())
    for batch_id in range(6):
        table.merge(spark.range(2).withColumn("amount", F.lit(10)), batch_id)

    files = set(table.read().inputFiles())
    assert base_files <= files and len({path.rpartition("/")[0] for path in files}) <= 3
    assert sorted(table.read().groupBy("amount").count().collect()) == [
        (1, 49_998),
        (61, 2),
    ]
    assert table.last_batch() == 5


def test_compacts_only_partitions_over_folder_limit(spark, warehouse):
    table = IncrementalTable(spark, warehouse, partition_by="part", max_folders=2)
    table.append(spark.range(1).withColumn("part", F.lit(None).cast("int")))
    null_partition_files = table.read([None]).inputFiles()
    for batch_id in range(1, 6):
        table.append(
            spark.range(batch_id, batch_id + 1).withColumn("part", F.lit(7)), batch_id
        )
    assert ids(table) == list(range(6)) and len(table.locations()) <= 3
    assert (
        table.read([None]).inputFiles() == null_partition_files
        and table.read([8]).isEmpty()
    )


def test_merge_rewrites_only_affected_buckets_and_read_needs_no_shuffle(
    spark, warehouse, capsys
):
    table = BucketedTable(spark, warehouse, ["id"])
    table.merge(spark.range(1000).withColumn("amount", F.lit(1)), sum_by_id)
    files_before = set(table.read().inputFiles())

    update_df = spark.range(1).withColumn("amount", F.lit(10))
    with override_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        BucketedTable(spark, warehouse, ["id"]).merge(update_df, sum_by_id)
    assert (
        len(files_before) == 4
        and len(files_before & set(table.read().inputFiles())) == 3
    )
    assert (
        table.matching(update_df).collect() == [(0, 11)]
        and table.read().count() == 1000
    )
    assert len(table.matching(update_df).inputFiles()) == 1
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out
