"""Tests for column expressions, checked against plain Python equivalents."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from subledger.functions.dates import (
    SQL_TEMPLATES,
    month_date,
    month_number,
    parse_date,
)
from subledger.functions.text import restore_script_spacing, extract_words
from subledger.operators.rows import from_values


def reference_parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def test_parse_date_accepts_only_valid_dates_in_strict_iso_format(spark):
    rng = random.Random(0)

    # Fuzz the date string by replacing, deleting or inserting up to three characters.
    def mutate(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", "", *"0129--+ T:\t\n\x00\x7f\x85\xa0٣"])
            text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
        return text

    seed_dates = [
        "2024-02-29",
        "0001-01-01",
        "9999-12-31",
        "2024-1-5",
        "2024-01-5",
        "0000-01-01",
    ]
    texts = {mutate(seed_date) for seed_date in seed_dates * 20_000}
    df = from_values(spark, [(text,) for text in texts], "text string")
    parsed = dict(df.select("text", parse_date(F.col("text"))).collect())
    assert [text for text in texts if parsed[text] != reference_parse_date(text)] == []
    sql_parsed = dict(
        df.selectExpr("text", SQL_TEMPLATES[parse_date].format("text")).collect()
    )
    assert [
        text for text in texts if sql_parsed[text] != reference_parse_date(text)
    ] == []


@pytest.mark.parametrize(
    "day", [date.min, date(1582, 10, 10), date(1969, 12, 31), date.max]
)
def test_month_number_round_trips_across_full_date_range(spark, day):
    literal = F.lit(day.isoformat()).cast("date")
    (month,) = spark.range(1).select(month_date(month_number(literal))).first()
    assert month == day.replace(day=1)


def test_restores_script_specific_word_spacing(spark):
    phrase = F.array_join(extract_words(F.lit("No  承認フロー, Büro!")), " ")
    assert spark.range(1).select(restore_script_spacing(phrase)).first() == (
        "no 承認フロー büro",
    )
