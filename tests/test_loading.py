"""Tests for archive loads, CDC merges and usage upserts. Corrupt files and records are synthetic."""

import csv
import io
import re
import zipfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subledger.plans import loading
from subledger.plans.loading.archive_loads import ArchiveLoader
from subledger.plans.loading.usage_records import UsageRecordStore
from subledger.sources.schemas import EXPORTED_TABLES, exported_columns, exported_fields
from subledger.sources.tables import Tables
from tests.compare import assert_same_rows, run_reference_query
from tests.odd_rows import make_zip
from tests.stops import inject_write_failure
from tests.tables import append_file, make_subscription, write_tables

LANDED_AT = datetime(2025, 1, 2, 3, 4)
USAGE_HEADER = ",".join(exported_columns("feature_usage"))

# Map each Spark type to a regex for valid CSV values and a Python parser.
REFERENCE_PARSERS = {
    "string": (r"(?s).*", str),
    "int": (r"-?\d+", int),
    "bigint": (r"-?\d+", int),
    "double": (r"-?\d+(\.\d+)?", float),
    "decimal(18,2)": (r"-?\d+(\.\d+)?", Decimal),
    "boolean": (r"(?i)true|false", lambda text: text.lower() == "true"),
}


def make_archive_rows(contents: dict[int, bytes]) -> list[dict]:
    return [
        {
            "archive_id": archive_id,
            "archive_name": "export.zip",
            "landed_at": LANDED_AT,
            "content": content,
        }
        for archive_id, content in contents.items()
    ]


def make_usage_archive(*records: str) -> bytes:
    return make_zip({"feature_usage.csv": "\n".join([USAGE_HEADER, *records])})


def reference_read_archive(content: bytes):
    """Parse an archive in plain Python, yielding (table, typed values) or ('rejected', ()) per record."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.namelist():
            table = member.split("/")[-1].removesuffix(".csv")
            if table not in EXPORTED_TABLES:
                continue
            text = io.StringIO(archive.read(member).decode("utf-8-sig"), newline="")
            fields = exported_fields(table)
            parsers = {
                field.name: REFERENCE_PARSERS[field.dataType.simpleString()]
                for field in fields
            }
            for row in csv.DictReader(text):
                field_count_matches = None not in row and None not in row.values()
                if field_count_matches and all(
                    re.fullmatch(parsers[n][0], v) for n, v in row.items() if v
                ):
                    yield table, tuple(
                        parsers[n][1](row[n]) if row[n] else None for n in parsers
                    )
                else:
                    yield "rejected", ()


def test_sample_archive_load_matches_sequential_reference(
    spark, large_sample, warehouse
):
    seen = set()
    expected_ledger = []
    expected_records = Counter()
    archives = pq.read_table(f"{large_sample}/landing_archives.parquet").sort_by(
        "archive_id"
    )
    for row in archives.to_pylist():
        status, parsed = "duplicate", []
        if row["content"] not in seen:
            try:
                status, parsed = "loaded", list(reference_read_archive(row["content"]))
            except zipfile.BadZipFile:
                status = "unreadable"
        seen.add(row["content"])
        counts = Counter(table for table, _ in parsed)
        ledger_counts = (counts[table] for table in (*EXPORTED_TABLES, "rejected"))
        expected_ledger.append((row["archive_id"], status, *ledger_counts))
        expected_records.update(record for record in parsed if record[0] != "rejected")

    assert (
        sorted(loading.load_raw_archives(spark, large_sample, warehouse).collect())
        == expected_ledger
    )
    raw_tables = ArchiveLoader(spark, f"{warehouse}/raw", EXPORTED_TABLES).tables
    assert expected_records == Counter(
        (name, tuple(row))
        for name, table in raw_tables.items()
        for row in table.read().select(exported_columns(name)).collect()
    )


def test_enforces_field_types_and_quarantines_invalid_records(
    spark, tmp_path, warehouse
):
    header = ",".join(reversed(exported_columns("feature_usage")))
    lines = [
        f"﻿{header}",
        'TRUE,0,4294967296,-3,"a,""b""\r\nc",2024-02-29, s1 ,u1',
        "",
        ',"",,,"",2024-02-30,,u2',
        "true,0,0,1",
        "true,0,0,1,f,2024-01-01,s,u,extra",
        "yes,0,0,1,f,2024-01-01,s,u",
        "true,0,0, 1,f,2024-01-01,s,u",
        "true,0,1.0,1,f,2024-01-01,s,u",
        "true,9223372036854775808,0,1,f,2024-01-01,s,u",
        header,
    ]
    members = {
        "a/b/feature_usage.csv": "\r\n".join(lines).encode()
        + b"\ntrue,0,0,1,\xff,,s,u",
        "c/feature_usage.csv": "",
        "old_feature_usage.csv": f"{USAGE_HEADER}\nu,s,,,,,,",
        "accounts.csv": "account_id\na,b",
    }
    data_dir = write_tables(
        tmp_path, landing_archives=make_archive_rows({7: make_zip(members)})
    )
    assert sorted(
        loading.load_usage_archives(spark, data_dir, warehouse).collect()
    ) == [
        (
            "u1",
            " s1 ",
            date(2024, 2, 29),
            'a,"b"\r\nc',
            -3,
            2**32,
            0,
            True,
            7,
            LANDED_AT,
        ),
        ("u2", None, None, None, None, None, None, None, 7, LANDED_AT),
    ]
    quarantine_df = ArchiveLoader(
        spark, f"{warehouse}/delivered_usage", []
    ).quarantine.read()
    assert quarantine_df.select("archive_id", "member").distinct().collect() == [
        (7, "a/b/feature_usage.csv")
    ]
    assert [row.reason for row in quarantine_df.orderBy("line").collect()] == [
        "field_count",
        "field_count",
        "bad_is_beta_feature",
        "bad_usage_count",
        "bad_usage_duration_secs",
        "bad_error_count",
        "bad_usage_count",
        "not_utf8",
    ]


def test_loads_archive_member_too_large_to_buffer(spark, tmp_path):
    record = f"u,s,,{'f' * (1 << 20)},,,,\n"
    members = {
        f"{n}/feature_usage.csv": f"{USAGE_HEADER}\n{record * n}" for n in (1, 33, 2)
    }
    data_dir = write_tables(
        tmp_path, landing_archives=make_archive_rows({1: make_zip(members)})
    )
    lengths = (
        loading.load_usage_archives(spark, data_dir)
        .select(F.length("feature_name"))
        .collect()
    )
    assert lengths == [(1 << 20,)] * 36


def test_skips_corrupt_and_duplicate_archives(spark, tmp_path):
    valid = make_usage_archive("u,s,,,,,,")
    two_members = make_zip(
        {"feature_usage.csv": f"{USAGE_HEADER}\nu,s,,,,,,", "note": "hello"}
    )
    offset = two_members.index(b"note") + len(b"note") + 2
    corrupt = (
        two_members[:offset]
        + bytes([two_members[offset] ^ 1])
        + two_members[offset + 1 :]
    )
    contents = {
        5: valid,
        -2: valid,
        1: valid[:-30],
        2: valid[:-30],
        3: corrupt,
        4: b"",
        6: make_zip({}),
    }
    data_dir = write_tables(tmp_path, landing_archives=make_archive_rows(contents))
    ledger = loading.load_raw_archives(spark, data_dir).collect()
    assert {row.archive_id: (row.status, row.usage_rows) for row in ledger} == {
        -2: ("loaded", 1),
        1: ("unreadable", 0),
        2: ("duplicate", 0),
        3: ("unreadable", 0),
        4: ("unreadable", 0),
        5: ("duplicate", 0),
        6: ("loaded", 0),
    }


@pytest.mark.parametrize("table", ["latest_load", "feature_usage", "ledger"])
def test_interrupted_load_resumes_without_duplicates(spark, tmp_path, warehouse, table):
    first = make_usage_archive("u1,s,,,,,,", "broken")
    second = make_usage_archive("u2,s,,,,,,")
    data_dir = write_tables(tmp_path, landing_archives=make_archive_rows({1: first}))
    with inject_write_failure(table, committed=False):
        loading.load_usage_archives(spark, data_dir, warehouse)

    append_file(data_dir, "landing_archives", make_archive_rows({2: second, 3: first}))
    for _ in range(2):
        usage_df = loading.load_usage_archives(spark, data_dir, warehouse)
        assert sorted(usage_df.select("usage_id", "archive_id").collect()) == [
            ("u1", 1),
            ("u2", 2),
        ]
    loader = ArchiveLoader(spark, f"{warehouse}/delivered_usage", [])
    assert (loader.quarantine.read().count(), loader.ledger.read().count()) == (1, 3)


def test_loads_late_arriving_archive_with_lower_id(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path)
    for archive_id in (5, 2):
        append_file(
            data_dir,
            "landing_archives",
            make_archive_rows(
                {archive_id: make_usage_archive(f"u{archive_id},s,,,,,,")}
            ),
        )
        usage_df = loading.load_usage_archives(spark, data_dir, warehouse)
    assert sorted(usage_df.select("usage_id", "archive_id").collect()) == [
        ("u2", 2),
        ("u5", 5),
    ]


def test_duplicate_with_lower_id_does_not_replace_loaded_archive(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path)
    for archive_id in (5, 2):
        append_file(
            data_dir,
            "landing_archives",
            make_archive_rows({archive_id: make_usage_archive("u,s,,,,,,")}),
        )
        ledger_df = loading.load_raw_archives(spark, data_dir, warehouse)
    statuses = ledger_df.select("archive_id", "status", "usage_rows").collect()
    assert sorted(statuses) == [(2, "duplicate", 0), (5, "loaded", 1)]


def test_stale_changes_do_not_overwrite_or_restore_rows(spark, tmp_path, warehouse):
    def merge_changes(subdir: str, *changes: tuple[int, str, str]) -> list[tuple]:
        change_feed = [
            make_subscription(
                name,
                "a",
                None,
                price=change_id,
                change_id=change_id,
                op=op,
                changed_at=LANDED_AT,
            )
            for change_id, op, name in changes
        ]
        snapshot = [
            make_subscription(name, "a", None, price=1)
            for name in ("kept", "gone", "same")
        ]
        data_dir = write_tables(
            tmp_path / subdir, subscriptions=snapshot, subscription_changes=change_feed
        )
        merged_df = loading.merge_subscription_changes(spark, data_dir, warehouse)
        return sorted(
            merged_df.select(
                "subscription_id", "mrr_amount", "last_change_id"
            ).collect()
        )

    expected = [("kept", 20, 20), ("same", 1, None)]
    assert merge_changes("first", (20, "U", "kept"), (21, "D", "gone")) == expected
    assert merge_changes("late", (10, "D", "kept"), (11, "U", "gone")) == expected


def test_upserts_are_order_independent_and_idempotent(spark, odd_tables, warehouse):
    usage_df = Tables(spark, odd_tables).feature_usage
    store = UsageRecordStore(spark, warehouse)
    for batch_id in (2, 0, 2, 1):
        store.upsert(
            usage_df.where(F.pmod(F.hash(*usage_df.columns), F.lit(3)) == batch_id)
        )
    assert_same_rows(
        store.current.read(), run_reference_query("upsert_usage", odd_tables)
    )
    null_key_count = usage_df.where(
        "usage_id IS NULL OR subscription_id IS NULL"
    ).count()
    assert store.quarantine.read().agg(F.sum("copies")).first()[0] == null_key_count
