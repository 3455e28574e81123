"""Test sequence packing with an exact round trip back to the tokenizer's token IDs."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subledger.llm import jobs
from subledger.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_sequences,
)
from subledger.llm.tokenizing import IdEncoder
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
)


def load_test_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    tokenizer = load_test_tokenizer(name)
    encoder = IdEncoder(tokenizer.to_str())
    edge_case_chars = "ΣJa'sİÍßµª.,#1 \n\x0b\x1c\x85\xa0\u030c\u0301"
    edge_cases = st.sampled_from([*edge_case_chars, "<|endoftext|>"])

    @settings(deadline=None, database=None, max_examples=150)
    @given(st.lists(st.text() | st.lists(edge_cases).map("".join), min_size=1))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24)))
def test_plan_packs_each_piece_once_within_capacity(lengths):
    plan = plan_sequences(np.array(lengths, int), 24)
    assert sorted(length for sequence in plan for length in sequence) == sorted(lengths)
    assert all(0 < sum(sequence) <= 24 for sequence in plan)
    assert sum(sum(sequence) <= 12 for sequence in plan) <= 1


@pytest.mark.parametrize(
    ("capacity", "plan"),
    [
        (10, [[5, 3, 2], [4, 3, 3]]),
        (100, [[44, 24, 17, 15], [40, 30, 30]]),
        (10, [[10], [6, 2], [3]]),
    ],
)
def test_plan_finds_exact_fits_when_available(capacity, plan):
    actual = plan_sequences(np.concatenate(plan), capacity)
    assert len(actual) == len(plan)
    assert [s for s in actual if sum(s) == capacity] == [
        s for s in plan if sum(s) == capacity
    ]


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 9000),
        *[generate_text(1, 9)] * 40,
    ]
    texts += [generate_text(seed, seed) for seed in range(50)]
    pieces_df = tokenize_into_pieces(make_documents(spark, texts), 64).withColumn(
        "offset", F.lit("extra")
    )
    packed_df = pack_pieces(pieces_df, 64, pool_size=150)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64

    restored = defaultdict(list)
    tokenizer = load_test_tokenizer()
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert restored == dict(enumerate(expected))
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, expected))


def test_sample_packing_is_near_optimal(spark, small_sample):
    rows = jobs.packing_plan(spark, small_sample).collect()
    assert (
        len({row.sequence_id for row in rows})
        <= 1.02 * sum(row.length for row in rows) / 2048
    )
    docs = jobs.read(spark, small_sample, "documents")
    tokenizer = load_test_tokenizer()
    texts = dict(docs.select("doc_id", "text").collect())
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.start : row.start + 2048], "<u4")
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_with_ids(spark, [(None, "a"), (None, "a")]))
    )
    placements = packed_df.select("offset", "length", "doc_id").collect()
    assert sorted(placements) == [(0, 2, None), (2, 2, None)]
    assert pack_pieces(tokenize_into_pieces(make_documents(spark, []))).collect() == []
