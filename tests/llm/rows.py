"""Helpers for building small test corpora. All text and PII in these tests is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators.rows import from_values

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE two",
    "İstanbul ÄRGER ärger Σίσυφος 遅い \U0001f600",
    "no break and\x1fcontrol\x00bytes",
    "é ́x <|endoftext|> It's 12,5%...",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "row_key",
    "root",
    "score",
    "spans",
    "statistics",
    "owner",
    "fingerprint",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "th er on an re he in ed nd ha"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([*[""] * 12, ",", ".", ".\n"]) for word in words)


def make_documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Build a documents DataFrame from a list of texts (IDs from 0) or a dict keyed by ID.

    The result includes extra columns whose names conflict with the operators' internal columns.
    """
    return make_documents_with_ids(
        spark, list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    )


def make_documents_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    docs = from_values(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
