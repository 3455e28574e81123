"""Test text statistics, lasso optimality conditions and the quality model's held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from subledger.llm import jobs
from subledger.llm.quality import (
    STATISTICS,
    filter_by_quality,
    train_quality_model,
    score_quality,
    text_statistics,
)
from subledger.llm.rule_ensemble import fit_rules, fit_lasso_logistic
from subledger.llm.sampling import bounded_sample
from subledger.operators.rows import from_values
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    make_documents_with_ids,
)


def make_labels(spark, rows):
    return from_values(spark, rows, "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_documents(spark, ["go", "Go go go, now!\ngo go #1234 é", None])
    rows = collect_by_id(docs.select("doc_id", text_statistics("text")))
    assert rows[1][1].asDict() == pytest.approx(
        {
            **dict.fromkeys(["upper_case", "stops_and_commas", "exclamations"], 1 / 29),
            **{
                "symbols": 1 / 29,
                "line_breaks": 1 / 29,
                "digits": 4 / 29,
                "beyond_ascii": 2 / 29,
            },
            **{
                "words": 8,
                "word_length": 22 / 8,
                "short_words": 6 / 8,
                "distinct_words": 5 / 8,
            },
            **{"top_word": 4 / 8, "doubled_words": 2 / 8, "repeated_word_pairs": 1 / 8},
        }
    )
    assert rows[2][1] == (0,) * len(STATISTICS)


def test_lasso_converges_and_drops_uninformative_rules():
    rng = np.random.default_rng(0)
    activations = rng.random((2000, 12)) < 0.4
    labels = (rng.random(2000) < 0.1 + 0.7 * activations[:, 0]).astype(int)
    intercept, weights = fit_lasso_logistic(activations, labels, penalty=0.02)
    residuals = 1 / (1 + np.exp(-intercept - activations @ weights)) - labels
    gradients = residuals @ activations / len(labels)
    assert (
        np.flatnonzero(weights).tolist() == [0] and np.abs(gradients[1:]).max() < 0.02
    )
    assert (residuals.mean(), gradients[0]) == pytest.approx((0, -0.02), abs=1e-6)


def test_compiled_rules_capture_a_conjunction(spark):
    rng = np.random.default_rng(0)
    x_train, x_test = rng.random((2, 4, 1500))
    model = fit_rules(
        dict(zip("abcd", x_train)),
        ((x_train[0] > 0.5) & (x_train[1] < 0.6)).astype(int),
    )
    test_df = from_values(
        spark, x_test.T.tolist(), "a double, b double, c double, d double"
    )
    is_correct = (model.probability(F.struct(*"abcd")) >= 0.5) == F.expr(
        "a > 0.5 AND b < 0.6"
    )
    assert test_df.where(is_correct).count() >= 0.99 * 1500
    assert len(model.weights) <= 20 and " and " in str(model).splitlines()[1]


def test_drops_low_quality_text_with_clean_prefix_and_scores_edge_cases(spark):
    clean_texts = [generate_text(seed, 60 + 9 * seed) for seed in range(30)]
    low_quality_texts = [text.replace(" ", "### ") for text in clean_texts[:15]]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(45)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    model = train_quality_model(
        make_documents(spark, clean_texts + low_quality_texts),
        make_labels(spark, labels),
    )

    mixed_text = clean_texts[0] + " " + generate_text(50, 50_000).replace(" ", "### ")
    docs = make_documents_with_ids(
        spark,
        [(1, generate_text(60, 90)), (None, generate_text(61, 99)), (2, mixed_text)]
        * 2,
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        None,
        1,
        1,
    ]
    scores = score_quality(make_documents(spark, EDGE_CASE_TEXTS), model).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 0)], 0.25)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, score
):
    docs = make_documents(spark, ["text"])
    model = train_quality_model(docs, make_labels(spark, known))
    assert score_quality(docs, model).first().score == pytest.approx(score)
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 9000, 1, n), 50, "id").collect() for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50


def test_held_out_recall_meets_threshold_for_each_class(spark, large_sample):
    predictions_df = jobs.quality_scores(spark, large_sample).where("held_out")
    predictions_df = predictions_df.join(
        jobs.read(spark, large_sample, "labels"), "doc_id"
    )
    recalls = (
        predictions_df.groupBy("quality")
        .agg(F.avg(F.expr("int(quality = predicted)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)
