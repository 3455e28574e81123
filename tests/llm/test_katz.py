"""Test the Katz backoff language model against a recursive, dict-based reference implementation."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from subledger.llm import jobs
from subledger.llm.katz import KatzModel
from subledger.llm.lexicon import good_turing_discounts
from subledger.llm.packets import pack, unpack
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_documents_with_ids,
)

END_TOKEN = b""


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceKatz:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.grams(text):
                for offset in range(order):
                    self.followers[tuple(context[offset:])][word] += 1
        self.discounts = []
        for context_size in range(order):
            counters = (
                counter
                for context, counter in self.followers.items()
                if len(context) == context_size
            )
            counts_of_counts = Counter(
                count for counter in counters for count in counter.values()
            )
            self.discounts.append(
                good_turing_discounts([counts_of_counts[r] for r in range(1, 7)])
            )

    def grams(self, text: str | None):
        padded = [END_TOKEN] * (self.order - 1) + tokens(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, context: tuple, word: bytes) -> float:
        counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return self.probability(context[1:], word)
        word_discounts = {
            w: discounts[min(count, len(discounts) - 1)] for w, count in counts.items()
        }
        total = counts.total() + (not any(word_discounts.values()))
        if word in counts:
            return (counts[word] - word_discounts[word]) / total
        backoff_mass = (sum(word_discounts.values()) or 1) / total
        if not context:
            return backoff_mass
        seen_mass = sum(
            self.probability(context[1:], seen_word) for seen_word in counts
        )
        return backoff_mass / (1 - seen_mass) * self.probability(context[1:], word)

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


def generate_zipf_text(seed: int, words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(words))


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(generate_zipf_text, range(30)),
    "hot pair " * 400,
    *["same line"] * 9,
]
HELD_OUT_TEXTS = [
    *map(generate_zipf_text, range(100, 103)),
    "hot line new same",
    "pair pair",
]


def test_total_discount_equals_singleton_count():
    counts_of_counts = [1000, 400, 220, 140, 100, 75]
    discounts = good_turing_discounts(counts_of_counts)
    assert np.dot(discounts[1:], counts_of_counts) == pytest.approx(1000)
    assert discounts[1] == pytest.approx(1 - (0.8 - 0.45) / (1 - 0.45))


def test_conditional_probabilities_sum_to_one():
    model = ReferenceKatz(TRAINING_TEXTS[:20] + TRAINING_TEXTS[-10:], 3)
    words = [*model.followers[()], b"unknown"]
    for context in [
        (END_TOKEN, END_TOKEN),
        (b"w1", b"w1"),
        (b"pair", b"hot"),
        (b"new", b"same"),
        (b"x", b"y"),
    ]:
        total = sum(model.probability(context, word) for word in words)
        assert total == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    ("order", "frequent", "fan_out"), [(1, 5, 3), (2, 0, 5), (3, 20, 99)]
)
def test_saved_model_scores_match_reference(spark, warehouse, order, frequent, fan_out):
    train_options = {
        "shard_tokens": 150,
        "frequent_words": frequent,
        "fan_out": fan_out,
    }
    KatzModel.train(
        make_documents(spark, TRAINING_TEXTS), order, warehouse, **train_options
    )
    texts = TRAINING_TEXTS[:12] + TRAINING_TEXTS[-10:] + HELD_OUT_TEXTS
    reference = ReferenceKatz(TRAINING_TEXTS, order)
    scores = dict(
        KatzModel(spark, warehouse).score(make_documents(spark, texts)).collect()
    )
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in enumerate(texts)}
    )


def test_replicates_hot_ngram_shard_without_changing_scores(spark, warehouse):
    texts = [*["ha " * 500] * 8, *TRAINING_TEXTS[:20]]
    model = KatzModel.train(
        make_documents(spark, texts), 2, warehouse, shard_tokens=2000
    )
    assert json.loads(Path(warehouse, "model.json").read_text())["levels"][1][
        "replicas"
    ]
    scores = dict(model.score(make_documents(spark, texts)).collect())
    reference = ReferenceKatz(texts, 2)
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in enumerate(texts)}
    )


def test_scores_rows_independently_and_excludes_held_out_from_training(spark, tmp_path):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    docs = [
        *enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS, start=-5),
        (None, None),
        (None, "w1 w2"),
        (42, "same"),
    ]
    docs += [(2**62, "hot pair")] * 3
    make_documents_with_ids(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    reference = ReferenceKatz(
        [text for doc_id, text in docs if not is_held_out(doc_id)], 2
    )
    unigram_counts = reference.followers[()]
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)

    rows = jobs.likelihoods(spark, str(tmp_path)).collect()
    rows.sort(key=lambda row: (str(row.doc_id), row.n_tokens))
    docs.sort(key=lambda doc: (str(doc[0]), len(tokens(doc[1]))))
    for row, (doc_id, text) in zip(rows, docs, strict=True):
        token_counts = [unigram_counts[token] for token in tokens(text)]
        assert row[:5] == (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            np.count_nonzero(token_counts),
            unigram_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert row.score == pytest.approx(reference.score(text))


def test_handles_empty_training_set_and_duplicate_ids(spark):
    model = KatzModel.train(make_documents(spark, []))
    docs = make_documents_with_ids(
        spark, [(None, "a b"), (None, None), (2**62, "c"), (2**62, "c")]
    )
    assert dict(model.score(docs).collect()) == {None: 0, 2**62: 0}
    assert collect_by_id(model.word_scores(docs)) == {
        None: (None, 4, 0, 0),
        2**62: (2**62, 4, 0, 0),
    }
    assert model.score(make_documents(spark, [])).collect() == []


def test_pack_unpack_round_trip():
    boundary_values = np.array(
        [[0, -1, 2**31 - 1, 2**31], [-(2**63), 2**63 - 1, 255, 256]]
    )
    for columns in (boundary_values, boundary_values.T, boundary_values[:, :0]):
        np.testing.assert_array_equal(unpack(pack(columns)), columns)
