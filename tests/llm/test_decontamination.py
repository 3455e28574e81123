"""Test the FM-index against brute-force search and decontamination against its SQL definition."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subledger.definitions import get_definition
from subledger.llm import jobs
from subledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from subledger.llm.fm_index import FmIndex
from subledger.operators.rows import from_values
from tests.compare import assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    make_documents_with_ids,
)

LONG_ITEM = "a b c d e f g h i j k l"
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, "C d, e f g h i j k l m"),
    (9, "ärger Σίσυφος"),
    (3, "x x"),
    (4, "x-x"),
    (None, "two"),
    (5, None),
    (6, "..."),
    (7, generate_text(5, 40)),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"é {LONG_ITEM.upper()} m n",
    "a b c d e f g h i",
    "j k l x",
    "x y x x x y x_x",
    "x " * 20_000,
    *[generate_text(6, 30) + " " + generate_text(5, 25)] * 20,
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return from_values(spark, items, "item_id long, text string")


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 5, 300]), max_size=200),
    st.lists(st.sampled_from([0, 1, 1, 2, 3, 5, 999]), min_size=1, max_size=5),
    st.sampled_from([1, 3, 16]),
)
def test_fm_index_matches_brute_force_search(sequence, pattern, sample_interval):
    index = FmIndex(np.array(sequence, int), sample_interval)
    lengths = np.array([len(pattern)])
    (first,), (count,) = index.search(np.array(pattern), lengths, lengths)
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("tables", ["made up", "sample"])
def test_benchmark_overlap_matches_sql_definition(
    spark, small_sample, tmp_path, tables
):
    data_dir = small_sample if tables == "sample" else str(tmp_path)
    make_documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, jobs.read(spark, data_dir, table).toArrow())
        expected = connection.sql(get_definition("benchmark_overlap")).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_overlap(spark, data_dir), expected)


def test_results_are_independent_of_shard_and_benchmark_chunk_sizes(spark):
    docs = make_documents_with_ids(
        spark, [*enumerate(TEXTS), (8, TEXTS[8]), (None, "x x"), (None, "y")]
    )
    chunked_df = find_contamination(
        docs, make_benchmark(spark), shard_bytes=300, benchmark_bytes=100
    )
    baseline_df = find_contamination(docs, make_benchmark(spark))
    assert sorted(chunked_df.collect(), key=str) == sorted(
        baseline_df.collect(), key=str
    )


def test_removes_merged_spans_by_code_point_offset(spark):
    docs = make_documents(
        spark, [f"é\U0001f600 {LONG_ITEM} m, n (x x) end", None, "clean"]
    )
    overlap_df = docs.drop("spans").join(
        find_contamination(docs, make_benchmark(spark)), "doc_id"
    )
    rows = collect_by_id(
        overlap_df.select(
            "doc_id", "spans", remove_spans(F.col("text"), F.col("spans"))
        )
    )
    assert rows[0].spans == [(1, 14, 3, 28), (15, 17, 33, 36)]
    assert [rows[doc_id][2] for doc_id in range(3)] == [
        "é\U0001f600 , n () end",
        None,
        "clean",
    ]


def test_drop_contaminated_filters_by_text_not_id(spark):
    input_rows = [
        (1, "x x"),
        (1, "clean"),
        (None, "x x"),
        (None, None),
        (2, "y"),
        (2, "y"),
    ]
    docs = make_documents_with_ids(spark, input_rows)
    clean_df = drop_contaminated(docs, make_benchmark(spark))
    assert clean_df.columns == docs.columns
    rows = clean_df.select("doc_id", "text").orderBy("doc_id").collect()
    assert rows == [(None, None), (1, "clean"), (2, "y"), (2, "y")]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "benchmark_bytes": 100}])
def test_drops_only_contaminated_rows_without_shuffle(spark, capsys, sizes):
    docs = make_documents(spark, TEXTS)
    clean_df = drop_contaminated(docs, make_benchmark(spark), **sizes)
    clean_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    expected_df = find_contamination(docs, make_benchmark(spark)).where("n_hit = 0")
    assert collect_by_id(clean_df).keys() == collect_by_id(expected_df).keys()


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    (row,) = find_contamination(
        make_documents(spark, ["x x"]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (2, 0, [], [])
