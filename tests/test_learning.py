"""Tests for the ML models: holdout accuracy, absence of data leakage, and determinism."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from subledger.catalog import JOBS
from subledger.definitions import get_definition
from subledger.plans import learning
from subledger.plans.learning.churn_risk import build_churn_examples
from subledger.sources.tables import Tables
from tests.compare import assert_same_rows, connect
from tests.tables import make_churn_event, make_subscription, make_usage, write_tables


@pytest.fixture(params=["odd_tables", "large_sample"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run `query` in DuckDB with a subset of the SQL definitions registered as views."""
    with connect(data_dir) as connection:
        for name in (
            "stage_subscriptions",
            "stage_churn_events",
            "first_trials",
            "account_usage",
        ):
            connection.sql(f"CREATE VIEW {name} AS {get_definition(name)}")
        return connection.sql(query).fetchall()


def area_under_roc(df: pd.DataFrame, label_col: str, score_col: str) -> float:
    ranks = df[score_col].rank()[df[label_col] == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(df) - len(ranks))


def count_row_tuples(df: pd.DataFrame, *columns: str) -> Counter:
    return Counter(df[list(columns)].itertuples(index=False, name=None))


def test_identical_usage_profiles_share_a_segment(spark, tmp_path):
    names = ["a", "b", "c"]
    data_dir = write_tables(
        tmp_path,
        subscriptions=[make_subscription(name, name, None) for name in names],
        plan_features=[
            {"plan_tier": "Team", "feature_name": name} for name in ("view", "edit")
        ],
        feature_usage=[
            make_usage(name, None, feature_name="view") for name in names * 20 + ["a"]
        ],
    )
    rows = (
        learning.account_usage_segments(spark, data_dir)
        .select("segment", "distance")
        .collect()
    )
    assert rows == [(0, 0.0)] * 3


def test_predicts_churn_reason_regardless_of_case_script_or_position(spark, tmp_path):
    labeled = {"price": "Too expensive", "speed": "とても遅い"}
    unlabeled = {
        "upper": "TOO EXPENSIVE",
        "long": "x " * 20_000 + "too expensive",
        "short": "遅い",
    }
    events = [
        make_churn_event("a", "2024-01-01", reason_code=r, feedback_text=t)
        for r, t in labeled.items()
    ]
    events += [
        {"churn_event_id": name, "feedback_text": text}
        for name, text in unlabeled.items()
    ]
    result_df = learning.churn_reason_from_feedback(
        spark, write_tables(tmp_path, churn_events=events)
    )
    predicted = dict(result_df.drop("reason_code").collect())
    assert predicted == {"upper": "price", "long": "price", "short": "speed"}


def test_themes_group_similar_phrases_and_deduplicate_churn(spark, tmp_path):
    def make_feedback(account_id, text, reason="missing_feature", **overrides):
        return make_churn_event(
            account_id,
            "2024-05-10",
            5,
            feedback_text=text,
            reason_code=reason,
            **overrides,
        )

    data_dir = write_tables(
        tmp_path,
        subscriptions=[
            make_subscription("s1", "a", "2024-01-01", "2024-05-10", price=100),
            make_subscription("s2", "a", "2023-01-01", "2023-12-31", price=999),
            make_subscription("s3", "b", "2024-01-01", price=20),
        ],
        churn_events=[
            *[make_feedback("a", "No custom reports. Goodbye")] * 2,
            make_feedback("a", "NO CUSTOM REPORTS!", churn_event_id="again"),
            make_feedback("b", "We needed custom reports", "switched"),
            make_feedback(None, "no custom reports", None),
            make_feedback("c", "It is not for us"),
        ],
    )
    (theme,) = learning.churn_feedback_themes(spark, data_dir).collect()
    assert theme[:-1] == ("no custom reports", 4, 2, 120, 15, "missing_feature", 2 / 3)
    assert "we needed custom reports" in theme.wordings


def test_themes_group_complaints_without_shared_words_and_exclude_sign_offs(
    spark, tmp_path
):
    complaints = {
        "price": ("Quote was steep", "Zu teuer"),
        "speed": ("Pages time out", "とても遅い"),
    }
    events = [
        make_churn_event(
            f"{reason}{i}", "2024-05-10", feedback_text=text, reason_code=reason
        )
        for reason, (first, second) in complaints.items()
        for i, text in enumerate(
            [f"{first}. Kind regards", f"{first}, {second}", first, second] * 3
        )
    ]
    themes_df = learning.churn_feedback_themes(
        spark, write_tables(tmp_path, churn_events=events)
    )
    assert sorted(themes_df.select("theme", "wordings", "notices").collect()) == [
        ("pages time out", "pages time out; とても遅い", 12),
        ("quote was steep", "quote was steep; zu teuer", 12),
    ]


def test_churn_examples_cover_every_quarter_since_first_subscription(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscriptions=[make_subscription("s", "a", "2021-09-30")],
        churn_events=[make_churn_event("a", "2021-12-31")],
    )
    examples_df = build_churn_examples(
        Tables(spark, data_dir), date(2024, 9, 30)
    ).select("quarter", "churned")
    assert sorted(examples_df.collect()) == [
        (-12, 1),
        *((quarter, 0) for quarter in range(-11, 1)),
    ]


def with_extra_rows(
    rows: dict[str, list[dict]], **extra_rows: list[dict]
) -> dict[str, list[dict]]:
    return rows | {table: rows[table] + added for table, added in extra_rows.items()}


@pytest.mark.parametrize(
    ("name", "outcome"),
    [("churn_risk_scores", "churned"), ("revenue_forecast", "actual_mrr")],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, odd_rows, odd_tables, tmp_path, name, outcome
):
    churned_subscriptions = [
        row | {"end_date": row["end_date"] or "2024-10-01", "churn_flag": True}
        for row in odd_rows["subscriptions"]
    ]
    modified_rows = with_extra_rows(
        odd_rows | {"subscriptions": churned_subscriptions},
        subscriptions=[
            make_subscription("later", "a0", "2024-10-01", plan_tier="Team")
        ],
        churn_events=[make_churn_event(f"a{i}", "2024-10-01") for i in range(10)],
        support_tickets=[
            {"ticket_id": "later", "account_id": "a0", "submitted_at": "2024-10-01"}
        ],
        feature_usage=[
            make_usage(f"s{i}", day, loaded_at=datetime(2024, 10, 1))
            for i in range(50)
            for day in ("2024-06-30", "2024-09-30", "2024-10-01")
        ],
    )
    result_df = JOBS[name](spark, write_tables(tmp_path, **modified_rows))
    assert_same_rows(
        result_df.drop(outcome), JOBS[name](spark, odd_tables).drop(outcome)
    )


def test_trial_score_uses_only_first_two_weeks(spark, odd_rows, tmp_path):
    trials = [
        make_subscription(n, n, "2024-03-01", is_trial=True)
        for n in ("quiet", "late", "early")
    ]
    modified_rows = with_extra_rows(
        odd_rows,
        subscriptions=[*trials, make_subscription("paid", "late", "2024-03-05")],
        support_tickets=[{"account_id": "late", "submitted_at": "2024-03-15"}],
        feature_usage=[
            make_usage("late", "2024-03-15"),
            make_usage("paid", "2024-03-06"),
            make_usage("early", "2024-03-14"),
        ],
    )
    scores_df = learning.trial_conversion_scores(
        spark, write_tables(tmp_path, **modified_rows)
    )
    probabilities = dict(scores_df.select("account_id", "chance").collect())
    assert probabilities["late"] == probabilities["quiet"] != probabilities["early"]


@pytest.mark.parametrize("name", learning.__all__)
def test_models_do_not_depend_on_row_order_or_partitioning(
    spark, odd_rows, odd_tables, tmp_path, request, name
):
    expected = JOBS[name](spark, odd_tables).toArrow()
    request.getfixturevalue("as_if_large")
    reversed_dir = write_tables(
        tmp_path, **{table: rows[::-1] for table, rows in odd_rows.items()}
    )
    assert_same_rows(JOBS[name](spark, reversed_dir), expected)
