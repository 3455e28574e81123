"""Test PII regexes, tagger numerics and tagger-only detections. All PII here is synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subledger.llm import jobs
from subledger.llm.pii import (
    find_personal_data,
    reconcile_spans,
    redact,
    tag_texts,
    train_tagger,
)
from subledger.llm.pii_examples import build_weakly_labelled_examples
from subledger.llm.pii_patterns import Span, is_plausible, find_pattern_spans
from subledger.llm.tagger import Tagger
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    make_documents_with_ids,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@.._+ -(é0", "b.c", "255.", "256.", "1.2.", "4111", "1111" * 3]
EXTRA_PII_CASES = [
    ("phone", "(415) 555-0132"),
    ("phone", "415-555-0199"),
    ("card", "4111 1111 1111 1112"),
    ("email", "maria [at] example [dot] org"),
    ("ip", "192[.]168[.]20[.]7"),
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        build_weakly_labelled_examples(
            make_documents(spark, [generate_text(seed, 60) for seed in range(300)])
        )
    )


def reference_is_valid(kind: str, value: str) -> bool:
    digits = re.findall("[0-9]", value)[::-1]
    luhn_sum = sum(
        int(d) for i, digit in enumerate(digits) for d in str(int(digit) * (1 + i % 2))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    valid_by_kind = {
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }
    return valid_by_kind.get(kind, True)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if reference_is_valid(kind, match[0])
    ]


def test_patterns_avoid_quadratic_backtracking():
    text = "a" * 500_000 + " @ " + "7" * 500_000 + " " + "0" * 5000 + "1.2.3.4"
    assert find_pattern_spans(text) == [("ip", 1_000_004, len(text))]


def test_rejects_card_number_inside_alphanumeric_token():
    span = Span("card", 1, 17)
    digits = "1234567812345678"
    assert is_plausible(span, f" {digits}.") and not is_plausible(span, f"a{digits}f")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(np.eye(5), tags=3, hidden=2, inputs=2)
    batch = rng.integers(5, size=(6, 3)), rng.integers(3, size=(6, 3))
    loss, gradients = model.loss_and_gradients(*batch)
    for weights, gradient in zip(model.weights, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (model.loss_and_gradients(*batch)[0] - loss) / 1e-6
            weights[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_decode_returns_highest_scoring_tag_sequence():
    rng = np.random.default_rng(1)
    model = Tagger(np.eye(5), tags=3, hidden=4, inputs=3)
    symbols = rng.integers(5, size=(5, 40))
    model.weights.emission[:] *= 30
    model.weights.transition[:] = rng.normal(size=(3, 3))
    emissions = model.emissions(symbols)
    paths = np.array(list(product(range(3), repeat=5)))
    transition_scores = model.weights.transition[paths[:, :-1], paths[:, 1:]].sum(
        axis=1
    )
    scores = emissions[np.arange(5), paths].sum(axis=1) + transition_scores[:, None]
    np.testing.assert_array_equal(model.decode(symbols), paths[scores.argmax(axis=0)].T)


def test_reconcile_merges_partial_spans_and_maximizes_support():
    candidates = [
        (Span("ip", 0, 6), 3),
        (Span("ip", 4, 10), 3),
        (Span("card", 8, 22), 9),
    ]
    assert reconcile_spans(candidates) == [("card", 8, 22)]
    assert reconcile_spans([*candidates, (Span("phone", 20, 30), 4)]) == [
        ("ip", 0, 10),
        ("phone", 20, 30),
    ]


@pytest.mark.parametrize(("kind", "value"), EXTRA_PII_CASES)
def test_detects_unseen_values_across_window_boundaries(tagger, kind, value):
    prefix = generate_text(1000, 200)
    starts = range(1, 600, 3)
    texts = [
        f"{prefix[: start - 1]} {value} {generate_text(start, 20)}" for start in starts
    ]
    predictions = zip(starts, tag_texts(texts, tagger))
    exact_matches = [
        spans == [(kind, start, start + len(value))] for start, spans in predictions
    ]
    assert not find_pattern_spans(texts[0]) and np.mean(exact_matches) >= 0.9


def test_redaction_preserves_text_without_pii(spark, tagger):
    non_pii_text = "Version 3.10.2 of 2024-05-17 costs $1,200.50 at 12:30, says @someone (see page 7)."
    texts = [
        *EDGE_CASE_TEXTS,
        non_pii_text,
        generate_text(2000, 40_000),
        generate_text(1, 99, "Ü sch xy mp q").upper(),
    ]
    rows = collect_by_id(redact(make_documents(spark, texts), tagger))
    assert [rows[doc_id].text for doc_id in range(len(texts))] == texts


def test_redacts_both_pattern_and_tagger_spans(spark, tagger):
    text = "\U0001f600 é a.b@example.org and then (415) 555-0132 on the +1 4111111111111111 end"
    docs = make_documents_with_ids(spark, [(None, generate_text(0, 5000) + text)] * 2)
    redacted_df = redact(docs, tagger)
    assert redacted_df.columns == docs.columns
    suffixes = [row.text.partition("\U0001f600")[2] for row in redacted_df.collect()]
    assert len(suffixes) == 2 and suffixes[0].startswith(
        " é <EMAIL> and then <PHONE> on the "
    )


def test_counts_and_digest_match_known_values(spark, tmp_path):
    text = (
        "+49 30 1234 5678 é x@example.org, 4111-1111-1111-1111; 10.0.0.1 not 10.0.0.256"
    )
    make_documents(spark, [text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_by_id(jobs.personal_data(spark, str(tmp_path)))
    expected_spans = "email:19:32,ip:55:63,card:34:53,phone:0:16"
    assert rows[0][1:6] == (
        1,
        1,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
    )
    assert set(rows[0].spans.split(",")) >= set(expected_spans.split(","))
    assert rows[1][1:] == (0, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_falls_back_to_patterns_without_training_examples(spark):
    empty_df = make_documents(spark, [])
    assert train_tagger(build_weakly_labelled_examples(empty_df)) is None
    assert find_personal_data(empty_df, None).collect() == []
    assert (
        redact(make_documents(spark, ["to a@b.c"]), None).first().text == "to <EMAIL>"
    )
