"""Tests for token attribution, checked against a brute-force reference implementation."""

import base64
import random
from collections import Counter
from itertools import accumulate

import pytest
import tiktoken

from subledger.llm.token_counts import RULES, count_tokens, join_fields
from subledger.llm.tokenizing import SPLIT_PATTERN, ByteEncoder, read_vocabulary
from subledger.operators.rows import from_values
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
)

SECTIONED_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def rank_lines() -> str:
    return read_vocabulary(None, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(rank_lines) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_lines.splitlines())
    }
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(
    encoding, text: str, sections: list[dict], rule: str
) -> Counter:
    section_by_pos = {}
    for section in sorted(sections, key=lambda section: max(section["start"], 0)):
        for pos in range(section["start"], section["end"]):
            section_by_pos.setdefault(pos, section["name"])
    byte_to_char_pos = [pos for pos, char in enumerate(text) for _ in char.encode()]
    token_ends = list(
        accumulate(
            map(len, encoding.decode_tokens_bytes(encoding.encode_ordinary(text)))
        )
    )
    counts = Counter()
    for start, end in zip([0, *token_ends], token_ends):
        positions = sorted(set(byte_to_char_pos[start:end]) & section_by_pos.keys())
        overlaps = Counter(section_by_pos[pos] for pos in positions) or Counter([None])
        if rule == "proportional":
            counts.update(
                {name: size / overlaps.total() for name, size in overlaps.items()}
            )
        else:
            counts[
                (
                    max(overlaps, key=overlaps.get)
                    if rule == "majority"
                    else next(iter(overlaps))
                )
            ] += 1
    return counts


@pytest.mark.parametrize("rule", RULES)
def test_section_counts_match_reference_and_sum_to_total(spark, encoding, rule):
    rng, rows, expected = random.Random(0), [], {}
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS * 3, *(generate_text(seed, 12) for seed in range(30))]
    ):
        starts = [
            rng.randint(-2, len(text or "") + 2) for _ in range(rng.randint(0, 12))
        ]
        sections = [
            {"name": f"part {i}", "start": start, "end": start + rng.randint(-1, 9)}
            for i, start in enumerate(starts)
        ]
        counts = reference_token_counts(encoding, text or "", sections, rule)
        expected |= {
            (doc_id, name): counts[name]
            for name in [None, *(s["name"] for s in sections)]
        }
        with_malformed = [*sections, None, {"name": "open", "start": 0}]
        rows.append((doc_id, text, with_malformed if sections else None))

    actual = count_tokens(
        from_values(spark, rows, SECTIONED_SCHEMA), "parts", rule
    ).collect()
    assert {(row.doc_id, row.name): row.n_tokens for row in actual} == pytest.approx(
        expected
    )
    total = sum(row.doc_tokens for row in actual if row.section is None)
    assert sum(row.n_tokens for row in actual) == pytest.approx(total)
    assert any(row.n_crossing for row in actual)


def test_sections_default_to_lines(spark):
    docs = make_documents_with_ids(
        spark, [(1, "Hello world\n\nbye"), (2, "word " * 100_000), *[(None, None)] * 2]
    )
    assert count_tokens(docs).orderBy("doc_id", "section").collect() == [
        *[(None, None, None, None, None, 0, 0, 0)] * 2,
        (1, None, None, None, None, 2, 0, 5),
        (1, 0, "line", 0, 11, 2, 0, 5),
        (1, 1, "line", 13, 16, 1, 0, 5),
        (2, None, None, None, None, 0, 0, 100_001),
        (2, 0, "line", 0, 500_000, 100_001, 0, 100_001),
    ]
    assert count_tokens(make_documents(spark, [])).collect() == []


def test_token_spanning_fields_is_attributed_to_largest_overlap(spark):
    schema = "doc_id long, a string, b string, c string"
    df = from_values(spark, [(1, "in", None, "formation")], schema)
    counts = count_tokens(join_fields(df, ["a", "b", "c"], ""), "sections").orderBy(
        "section"
    )
    assert counts.select("name", "n_tokens", "n_crossing").collect() == [
        (None, 0, 0),
        ("a", 0, 1),
        ("b", 0, 0),
        ("c", 1, 1),
    ]


def test_long_whitespace_run_is_fully_encoded(rank_lines):
    assert (
        ByteEncoder(rank_lines).token_sizes(" " * 1_100_000 + "end").sum() == 1_100_003
    )
