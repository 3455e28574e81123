"""Test near-duplicate embedding groups against a brute-force pairwise comparison."""

import duckdb
import numpy as np
import pytest

from subledger.definitions import get_definition
from subledger.llm.embeddings import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from subledger.operators.rows import from_values
from tests.compare import assert_same_rows
from tests.tasks import largest_task_share

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [0.0] * 8,
    [1.0, None] * 4,
    [np.nan] * 8,
    [np.inf, 1.0] * 4,
]
SCHEMA = "vec_id long, embedding array<float>, node string"


def test_links_and_groups_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    clustered = np.repeat(rng.normal(size=(12, 8)), 10, axis=0) + rng.normal(
        0, 0.3, (120, 8)
    )
    base_vectors = clustered.tolist()
    vectors = [
        *base_vectors,
        *EDGE_CASE_VECTORS,
        *[base_vectors[0]] * 60,
        [1e30 * x for x in base_vectors[1]],
        [1.0, 2.0],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    df = from_values(
        spark,
        [(vec_id, vector, "extra") for vec_id, vector in zip(ids, vectors)],
        SCHEMA,
    )

    with duckdb.connect() as connection:
        connection.register("embeddings", df.toArrow())
        expected = connection.sql(get_definition("embedding_groups")).to_arrow_table()
    assert_same_rows(find_near_duplicate_vectors(df, block_values=200), expected)


@pytest.mark.parametrize("dimensions", [2, 64, 1100])
def test_candidates_include_pairs_at_threshold_and_exclude_dissimilar_pairs(dimensions):
    rng = np.random.default_rng(1)
    left, orthogonal = rng.standard_t(2, (2, 300, dimensions))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
    right = 0.9 * left + np.sqrt(0.19) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )

    is_candidate = np.zeros((300, 300), bool)
    cosines = left @ right.T
    for pairs in find_candidate_pairs(quantise(left), quantise(right), 0.9):
        is_candidate[pairs] = True
    assert is_candidate[cosines >= 0.9 - 1e-12].all() and is_candidate.diagonal().all()
    assert not is_candidate[cosines < 0.6].any()


def test_links_duplicate_rows_but_not_null_ids(spark):
    rows = [
        (2, [1.0, 0.0], ""),
        (2, [1.0, 0.0], ""),
        (2, [0.0, 1.0], ""),
        (None, [1.0, 0.0], ""),
    ]
    result_df = find_near_duplicate_vectors(from_values(spark, rows, SCHEMA)).orderBy(
        "vec_id", "n_links"
    )
    assert result_df.collect() == [
        (None, 0, None, False),
        (2, 0, 2, True),
        *[(2, 1, 2, True)] * 2,
    ]


def test_groups_duplicates_with_signed_zeros_without_skew(spark, as_if_large):
    duplicates = [[1.0, zero] * 16 for zero in (0.0, -0.0)] * 300
    vectors = [*duplicates, *np.random.default_rng(2).normal(size=(600, 32)).tolist()]
    df = spark.createDataFrame(
        enumerate(vectors), "vec_id long, embedding array<float>"
    )
    result_df = find_near_duplicate_vectors(df)
    assert result_df.where("component_id = 0 AND n_links = 599").count() == len(
        duplicates
    )
    assert largest_task_share(result_df) < 0.4


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(from_values(spark, [], SCHEMA)).collect() == []
