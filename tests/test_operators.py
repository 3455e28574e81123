"""Tests comparing the generic operators with plain window, join and Python equivalents."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from subledger.functions import day_sets
from subledger.operators import checks
from subledger.operators.ordered import (
    GroupSum,
    Lead,
    Lag,
    RunningSum,
    assign_ranges,
    with_ordered_columns,
)
from subledger.operators.rows import (
    FIRST_COPY,
    top_n_per_group,
    from_values,
    repeat_rows,
    split_copies,
)
from subledger.operators.skew import (
    BROADCAST_LIMIT_KEY,
    heavy_hitters,
    lookup_join,
    salted_join,
)
from subledger.operators.spines import expand_days, expand_runs
from subledger.operators.timelines import (
    join_nearest,
    level_changes,
    accumulate_levels,
    merge_intervals,
)
from subledger.plans.customers.plan_changes import trace_renewals
from subledger.session import materialize, override_settings
from tests.compare import assert_same_rows
from tests.tasks import largest_task_share

pytestmark = pytest.mark.usefixtures("as_if_large")


def march_date(day: int) -> date:
    return date(2024, 3, 1) + timedelta(day - 1)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 701) END AS key"
    return spark.range(8000).selectExpr(
        "id", key_expr, "nullif(hash(id) % 5, 0) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    values = [("hot", 1), ("hot", 2), ("5", 3), (None, 4), ("unused", 5)]
    lookup_df = from_values(spark, values, "key string, found int")
    salted_df = salted_join(skewed, lookup_df, ["key"], how, "id")
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(skewed):
    lookup_df = skewed.groupBy("key").agg(F.count("*").alias("rows"))
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) >= 0.5
    assert (
        largest_task_share(salted_join(skewed, lookup_df, ["key"], "left", "id")) < 0.4
    )


def test_salted_join_supports_composite_keys_with_matching_types(skewed):
    join_keys = ["key", "value"]
    lookup_df = skewed.groupBy(join_keys).agg(F.count("*").alias("rows"))
    salted_df = salted_join(skewed, lookup_df, join_keys, "left", "id")
    assert_same_rows(salted_df, skewed.join(lookup_df, join_keys, "left"))
    with pytest.raises(TypeError, match="same type"):
        salted_join(
            skewed,
            lookup_df.withColumn("value", F.col("rows")),
            join_keys,
            "left",
            "id",
        )


def test_salted_join_supports_nested_keys_made_nullable_by_materialization(skewed):
    df = skewed.select(
        "id", F.struct("key", F.array(F.hash("key")).alias("hashes")).alias("key")
    )
    lookup_df = materialize(df.groupBy("key").count())
    salted_df = salted_join(df, lookup_df, ["key"], "left", "id")
    assert_same_rows(
        salted_df.drop("key"), df.join(lookup_df, "key", "left").drop("key")
    )


def test_lookup_join_uses_session_broadcast_threshold(spark, skewed, capsys):
    lookup_df = from_values(spark, [("hot", 1)], "key string, found int")
    for threshold, is_broadcast in (("1000", True), ("-1", False)):
        with override_settings(spark, {BROADCAST_LIMIT_KEY: threshold}):
            lookup_join(skewed, lookup_df, ["key"], "left", "id").explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_empty_input_has_no_heavy_hitters(skewed):
    for predicate in ("false", "id < 0"):
        assert heavy_hitters(skewed.where(predicate), "key", 0.1).collect() == []


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="copies"):
        salted_join(skewed, skewed, ["key"], "full", "id")


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(1000, True), (10, False)])
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, capsys, max_bytes, is_broadcast
):
    lookup_df = from_values(
        spark, [("hot", 1), ("5", 3), (None, 4)], "key string, found int"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], "left", "id", max_bytes)
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.4


@pytest.mark.parametrize("tasks", [4, 300])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    key_expr = "CASE WHEN id % 8 = 0 THEN '' WHEN id % 20 = 1 THEN 'warm' ELSE string(id) END AS key"
    df = spark.range(0, 80_000, numPartitions=tasks).selectExpr(key_expr)
    (heavy_hitter,) = heavy_hitters(df, "key", 0.1).collect()
    assert (heavy_hitter.key, heavy_hitter.total_rows) == ("", 80_000)
    assert heavy_hitter.estimated_rows == pytest.approx(10_000, abs=0.1 / 5 * 80_000)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("kept", ["true", "id < 50 OR id > 7900"])
def test_ordered_functions_match_window_functions(skewed, keys, kept):
    value = F.col("value")
    ranges_df = assign_ranges(skewed, *keys, "id")
    assert largest_task_share(ranges_df) < 0.4
    functions = {
        "running": RunningSum(value),
        "whole": GroupSum(value),
        "previous": Lag(value),
        "next": Lead(value),
    }
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = skewed.where(kept).select(
        "id",
        F.coalesce(F.sum(value).over(window), F.lit(0)).alias("running"),
        F.coalesce(F.sum(value).over(Window.partitionBy(*keys)), F.lit(0)).alias(
            "whole"
        ),
        F.lag(value).over(window).alias("previous"),
        F.lead(value).over(window).alias("next"),
    )
    result_df = with_ordered_columns(ranges_df.where(kept), keys, ["id"], **functions)
    assert_same_rows(result_df.select("id", *functions), expected_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], ["id"], 2, "place")
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert top_df.where("key = 'hot'").select("id", "place").collect() == [
        (0, 1),
        (2, 2),
    ]
    with pytest.raises(ValueError, match="single tasks"):
        top_n_per_group(skewed, ["key"], ["id"], 100_000, "place")


@pytest.mark.parametrize("most", [1, 31, 10_000])
def test_split_copies_limits_chunk_size(spark, most):
    counts = [1, 10_000, 10_001, 25_000]
    df = from_values(
        spark, [(count, count) for count in counts], "wanted int, copies bigint"
    )
    repeated_df = repeat_rows(split_copies(df, "copies", most), "copies")
    assert sorted(repeated_df.groupBy("wanted", FIRST_COPY).count().collect()) == [
        (count, offset, min(most, count - offset))
        for count in counts
        for offset in range(0, count, most)
    ]


def test_day_sets_match_python_sets(spark):
    rng = random.Random(1)
    cases = [
        [1],
        [31],
        list(range(1, 32)),
        *(rng.sample(range(1, 32), n) for n in range(2, 30)),
    ]
    values = [
        (case_id, march_date(1), march_date(day))
        for case_id, days in enumerate(cases)
        for day in days
    ]
    df = from_values(spark, values, "number int, month date, cl_date date")
    bitmasks_df = df.groupBy("number", "month").agg(
        F.bit_or(day_sets.from_date("cl_date")).alias("days")
    )
    day_mask = F.col("days")
    assert_same_rows(expand_days(bitmasks_df, "month", day_mask).select(df.columns), df)

    runs_df = expand_runs(bitmasks_df, "days", breaks=F.bitwise_not(day_mask)).select(
        "number",
        day_sets.earliest("month", day_mask),
        day_sets.latest("month", day_mask),
    )
    assert sorted(runs_df.collect()) == [
        (case_id, march_date(start), march_date(end))
        for case_id, days in enumerate(cases)
        for start, end in zip(
            sorted(day for day in days if day - 1 not in days),
            sorted(day for day in days if day + 1 not in days),
        )
    ]


def test_levels_ignore_inverted_and_null_start_intervals(spark):
    intervals = [
        (march_date(1), march_date(3)),
        (march_date(3), None),
        (march_date(9), march_date(2)),
        (None, march_date(5)),
    ]
    intervals_df = from_values(spark, intervals, "first date, last date")
    changes_df = level_changes(
        intervals_df, [], F.col("first"), F.col("last"), {"open": F.lit(1)}
    )
    assert sorted(accumulate_levels(changes_df, [], ["open"]).collect()) == [
        (march_date(1), march_date(2), 1),
        (march_date(3), march_date(3), 2),
        (march_date(4), None, 1),
    ]


def test_merge_intervals_handles_nested_intervals(spark):
    intervals = [
        (march_date(start), march_date(end))
        for start, end in [(1, 20), (2, 3), (22, 22), (25, 26)]
    ]
    intervals_df = from_values(spark, intervals, "first date, last date")
    merged_df = merge_intervals(
        intervals_df, [], "first", "last", [F.count("*")], max_step=2
    )
    assert sorted(merged_df.collect()) == [
        (march_date(1), march_date(22), 3),
        (march_date(25), march_date(26), 1),
    ]


@pytest.mark.parametrize(
    ("later", "nearest"), [(True, march_date(7)), (False, march_date(4))]
)
def test_join_nearest_excludes_same_day_events_and_null_keys(spark, later, nearest):
    probes = [
        ("a", march_date(5)),
        ("a", None),
        (None, march_date(5)),
        ("b", march_date(5)),
    ]
    events = [(key, march_date(day)) for key in ("a", None) for day in (1, 4, 5, 7, 9)]
    joined_df = join_nearest(
        from_values(spark, probes, "key string, day date"),
        from_values(spark, [*events, ("a", None)], "key string, happened date"),
        "key",
        "day",
        "happened",
        later,
    )
    expected = [(*probes[0], nearest), *((*probe, None) for probe in probes[1:])]
    assert Counter(joined_df.collect()) == Counter(expected)


def test_trace_renewals_resolves_root_of_long_chain(spark):
    subscriptions = [(f"s{i}", "a", march_date(i), march_date(i)) for i in range(1025)]
    schema = "subscription_id string, account_id string, start_date date, end_date date"
    chains = trace_renewals(from_values(spark, subscriptions, schema)).collect()
    assert {row.subscription_id: (row.root_id, row.renewals) for row in chains} == {
        f"s{i}": ("s0", i) for i in range(1025)
    }


def test_counts_violations_for_each_check_type(spark):
    values = [
        ("a", "x", "good"),
        ("a", "x", "bad"),
        ("a", "y", "bad"),
        (None, None, None),
        (None, None, "worse"),
        ("null", "null", "good"),
    ]
    models = {
        "rows": from_values(spark, values, "id string, parent string, label string"),
        "parents": from_values(spark, [("y",), ("y",), (None,)], "id string"),
    }
    quality_checks = [
        checks.not_null("rows", "id"),
        checks.unique("rows", "id"),
        checks.grain("rows", "id", "parent"),
        checks.accepted_values("rows", "label", ["good"]),
        checks.relationship("rows", "parent", "parents", "id"),
        checks.unique("rows", "parent").where(F.col("label") == "bad"),
    ]
    report = checks.run_checks(models, quality_checks).collect()
    assert {
        (row.test, row.column_name): (row.violations, row.passed) for row in report
    } == {
        ("not_null", "id"): (2, False),
        ("unique", "id"): (1, False),
        ("grain", "*"): (2, False),
        ("accepted_values", "label"): (2, False),
        ("relationships", "parent"): (3, False),
        ("unique", "parent"): (0, True),
    }
