"""Tests for the daily grain check, which aggregates each month's days under one grouping key."""

import random
from collections import Counter
from datetime import date, timedelta

from subledger.operators import checks
from subledger.operators.rows import from_values
from subledger.plans.quality.suite import check_models
from tests.compare import format_rows
from tests.tasks import collect_plan_metrics


def test_usage_audit_grain_check_groups_by_subscription_and_month(spark):
    rows = [
        (f"s{n}", "a", date(2025, 1, d), "Correct")
        for n in range(100)
        for d in range(1, 32)
    ]
    out_of_window_row = ("s0", "a", date(2024, 12, 28), "Correct")
    df = from_values(
        spark,
        [*rows, rows[0], rows[30], rows[30], out_of_window_row, out_of_window_row],
        "subscription_id string, account_id string, cl_date date, usage_status string",
    )
    report = check_models({"daily_usage_mart": df})
    assert format_rows(report, "test", "violations") == ["accepted_values 0", "grain 2"]
    assert max(collect_plan_metrics(report, "shuffleRecordsWritten")) < len(rows) / 20


def test_counts_duplicate_days_with_nulls_and_weights(spark):
    rng, counts = random.Random(0), Counter()
    days = [None, *(date(2023, 12, 25) + timedelta(offset) for offset in range(70))]
    rows = [
        (rng.choice([None, "", "a"]), rng.choice(days), rng.choice([1, 1, 1, 2]))
        for _ in range(200)
    ]
    rows += [("b", None, 1), ("b", None, 1), ("c", None, 1), ("c", date(2024, 1, 1), 1)]
    for owner, day, weight in rows:
        counts[owner, day] += weight
    df = from_values(spark, rows, f"owner string, day date, {checks.WEIGHT} bigint")
    report = checks.run_checks(
        {"rows": df}, [checks.daily_grain("rows", "owner", day="day")]
    )
    assert report.first().violations == sum(count > 1 for count in counts.values())
