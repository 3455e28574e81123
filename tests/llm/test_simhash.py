"""Test SimHash groups against reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from subledger.llm import jobs
from subledger.llm.components import connected_components
from subledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)
from subledger.operators.rows import from_values
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    reference_connected_components,
    make_documents_with_ids,
)
from tests.tasks import largest_task_share


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force(spark, tmp_path):
    base_words = generate_text(0, 600).split(" ")
    variants = [
        " ".join([*base_words[: 9 * n], "other", *base_words[9 * n + n % 7 :]])
        for n in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *[generate_text(1, 50)] * 30,
        generate_text(1, 50).upper(),
        generate_text(2, 30_000),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if reference_hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = reference_connected_components(ids, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert collect_by_id(jobs.simhash_groups(spark, str(tmp_path))) == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in ids
    }


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 512), (4, 8), (1, 8), (7, 64)]
)
def test_links_fingerprints_regardless_of_which_bits_differ(
    spark, as_if_large, max_distance, block_size
):
    rng, fingerprints = random.Random(0), {0, -1}
    for num_flips in (max_distance, max_distance + 1):
        for positions in combinations(range(8), num_flips):
            bits = rng.getrandbits(64)
            flipped = bits ^ sum(
                1 << 8 * position + rng.randrange(8) for position in positions
            )
            fingerprints |= {bits - 2**63, flipped - 2**63}
    fingerprints |= {rng.getrandbits(16) << 20 for _ in range(120)}

    df = from_values(spark, [(bits,) for bits in fingerprints], "fingerprint long")
    edges = link_fingerprints(df, max_distance, block_size).distinct().collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if reference_hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_finds_all_pairs_when_input_size_requires_three_byte_shard_keys(spark):
    rng, pairs = random.Random(1), set()
    for positions in [*combinations(range(8), 4)] * 5:
        bits = rng.getrandbits(64)
        flipped = bits ^ sum(
            1 << 8 * position + rng.randrange(8) for position in positions
        )
        pairs.add(tuple(sorted([bits - 2**63, flipped - 2**63], reverse=True)))
    near_duplicates_df = spark.createDataFrame(
        [(bits,) for pair in pairs for bits in pair], ["fingerprint"]
    )
    df = near_duplicates_df.union(spark.range(33_000).selectExpr("xxhash64(id)"))
    assert set(link_fingerprints(df, 4, block_size=1).collect()) == pairs


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots_df = connected_components(
        from_values(spark, edges * 2, "node long, other long")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, as_if_large):
    a, b, c, d = (generate_text(seed, 40) for seed in range(4))
    rows = [
        (5, a),
        (3, a),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (3, d),
        (9, None),
        (8, ""),
    ]
    docs = make_documents_with_ids(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        deduplicated_df.select("doc_id", "text").collect(), key=str
    ) == sorted([(3, a), (3, d), (7, b), (8, ""), (None, c)], key=str)


def test_large_duplicate_group_does_not_cause_skew(spark, as_if_large):
    docs = spark.range(4000).selectExpr("id AS doc_id", "string(id % 2 * id) AS text")
    assert largest_task_share(near_duplicates(docs)) < 0.4


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []
