"""Test language identification against string-based reference profiles and on held-out data."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from subledger.llm import jobs
from subledger.llm.language import identify_language, train_profiles
from subledger.operators.rows import from_values
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    make_documents_with_ids,
)

PROFILE_SIZE = 30
LABELLED_TEXTS = [
    *(("en", generate_text(seed, 50)) for seed in range(5)),
    *(("de", generate_text(seed, 50, "Ü sch en ung ß ei ge")) for seed in range(2)),
    ("twin b", "遅い xyz"),
    ("twin a", "遅い xyz"),
    (None, "qqq"),
    ("none", None),
    ("digits", "123"),
]


def reference_profile(texts: list[str]) -> dict[str, int]:
    counts = Counter()
    for word in "".join(
        c.lower()[0] if c.isalpha() else " " for c in " ".join(texts)
    ).split():
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]
    return {ngram: rank for rank, ngram in enumerate(ranked)}


def reference_prediction(text: str | None) -> tuple[str, float]:
    if not (doc_profile := reference_profile([text or ""])):
        return "und", 0.0
    distances = []
    for language in ("de", "en", "twin a", "twin b"):
        ranks = reference_profile(
            [text for lang, text in LABELLED_TEXTS if lang == language]
        )
        rank_diffs = [
            abs(ranks[ngram] - rank) if ngram in ranks else PROFILE_SIZE
            for ngram, rank in doc_profile.items()
        ]
        distances.append((sum(rank_diffs), language))
    distance, language = min(distances)
    return language, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


def test_predictions_minimize_out_of_place_distance(spark):
    profiles = train_profiles(
        from_values(spark, LABELLED_TEXTS, "lang string, text string"), PROFILE_SIZE
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "42 ...",
        "xyz",
        "qqq",
        generate_text(9, 30),
        "1 " * 200_000 + "geschung",
    ]
    rows = collect_by_id(identify_language(make_documents(spark, texts), profiles))
    assert [rows[doc_id][1:] for doc_id in range(len(texts))] == [
        reference_prediction(text) for text in texts
    ]


def test_empty_training_set_predicts_undetermined(spark):
    profiles = train_profiles(from_values(spark, [], "lang string, text string"))
    predictions_df = identify_language(
        make_documents_with_ids(spark, [(None, "text")] * 2), profiles
    )
    assert predictions_df.collect() == [(None, "und", 0.0)] * 2
    assert identify_language(make_documents(spark, []), profiles).collect() == []


def test_held_out_accuracy_meets_threshold(spark, small_sample):
    predictions_df = jobs.languages(spark, small_sample)
    predictions_df = predictions_df.join(
        jobs.read(spark, small_sample, "documents"), "doc_id"
    ).where("held_out")
    correct_by_id = dict(
        predictions_df.select("doc_id", F.col("lang") == F.col("lang_pred")).collect()
    )
    assert {zlib.crc32(str(doc_id).encode()) % 3 for doc_id in correct_by_id} == {1}
    assert sum(correct_by_id.values()) >= 0.97 * len(correct_by_id)
