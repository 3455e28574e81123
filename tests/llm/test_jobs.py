"""Test every job on tables with nulls in each column, duplicate rows and column name conflicts."""

import pickle
import subprocess
import sys
from collections import Counter

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from subledger.llm import jobs
from subledger.operators.rows import from_values
from tests.llm.rows import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text

IDS = [*range(12), 3, 3, 2**62, None, None]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 20_000),
    "x" * 100_000,
    "mail some.one@example.org",
    generate_text(1, 40),
]

# Each table's schema, followed by the values to cycle through for each non-ID column.
TABLES = {
    "documents": ("doc_id long, text string, lang string", TEXTS, ["en", "de", None]),
    "labels": ("doc_id long, quality int", [1, 0, None]),
    "benchmark": ("item_id long, text string", [None, "", generate_text(1, 40)]),
    "embeddings": (
        "vec_id long, embedding array<double>",
        [[1.0, 0.0], [1.0, None], [], None],
    ),
    "pages": (
        "page_id long, url string",
        ["http://a.com/de/", "http://b.net/", "", None],
    ),
}

# Filters that select one row per document for jobs that return several.
FIRST_ROW_FILTERS = {"line_tokens": "section IS NULL", "packing_plan": "piece = 0"}

ISOLATED_UNPICKLE_SCRIPT = """
import pickle, sys
sys.modules["subledger"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


def write_corpus(spark, data_dir, ids: list) -> str:
    extra_columns = {
        name: F.lit("extra")
        for name in (*CONFLICTING_COLUMNS, "count", "held_out", "verdict")
    }
    for table, (schema, *column_values) in TABLES.items():
        rows = [
            (row_id, *(values[(row_id or 0) % len(values)] for values in column_values))
            for row_id in ids
        ]
        rows = from_values(spark, rows, schema).withColumns(extra_columns)
        rows.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("odd_corpus"), IDS)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.mark.parametrize("name", jobs.__all__)
def test_returns_one_result_per_input_row(spark, as_if_large, odd_corpus, name):
    rows = (
        getattr(jobs, name)(spark, odd_corpus)
        .where(FIRST_ROW_FILTERS.get(name, "true"))
        .collect()
    )
    assert Counter(row[0] for row in rows) == Counter(IDS)


@pytest.mark.parametrize("name", jobs.__all__)
def test_tasks_unpickle_without_package_installed(
    spark, empty_corpus, monkeypatch, name
):
    pickled_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_and_dump(self, task):
        # Large tasks are pickled twice: directly, then as a Broadcast that only a worker can load.
        if not isinstance(task, Broadcast):
            pickled_tasks.append(original_dumps(self, task))
        return original_dumps(self, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_and_dump)
    assert getattr(jobs, name)(spark, empty_corpus).collect() == []
    command = [sys.executable, "-c", ISOLATED_UNPICKLE_SCRIPT]
    subprocess.run(command, input=pickle.dumps(pickled_tasks), check=True, timeout=120)
