"""Near-duplicate detection with SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their 8 bytes. The index maps
each (position, byte) to a posting list of fingerprints. A pair's match count is the number of lists
containing both, and Hamming distance is computed only for pairs that reach the guaranteed minimum.

Each posting list holds 1/256 of the corpus, so the index is sharded by the first few positional
bytes that a pair can share. These count as matches for every pair in the shard, and the task
indexes the later positions. Fingerprints are deduplicated, oversized shards are split into tiles,
and each task emits a spanning forest instead of all pairs. All of these preserve connectivity.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from subledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_weight,
    concat_ranges,
    find_runs,
)
from subledger.llm.components import connected_components, union_components, join_labels
from subledger.operators.skew import lookup_join, materialized_lookup_join
from subledger.session import materialize

_FINGERPRINT_BYTES = 8
_SEED = 42

# Tiles are processed in chunks sized for this many potential pairs.
_MAX_BATCH_PAIRS = 1 << 19


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle. Null, empty or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Fingerprints within Hamming distance `max_distance` are connected, so all texts without words
    share a component. `component_id` is the smallest `doc_id` in the component, or null if all its
    ids are null. Duplicate rows are preserved and rows with null ids are clustered normally. Other
    columns are ignored, and empty input produces empty output.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    clustered = _with_roots(fingerprints, max_distance)
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_labels(clustered, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id in each `near_duplicates` component.

    Null ids sort last, and only one copy of a duplicated row is kept. Rows are selected by key
    alone, so texts are only shuffled together when they belong to such duplicated rows.
    """
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")
    fingerprints = docs.select(
        row_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    clustered = _with_roots(fingerprints, max_distance)
    canonical_key = F.min_by(
        "row_key", F.struct(F.isnull("row_key.doc_id"), "row_key")
    ).alias("winner")
    duplicate_clusters = (
        clustered.groupBy("root")
        .agg(canonical_key, F.count("*").alias("rows"))
        .where("rows > 1")
    )
    duplicate_keys = materialize(
        join_labels(clustered, duplicate_clusters, "root")
        .groupBy("row_key", (F.col("row_key") == F.col("winner")).alias("wins"))
        .count()
        .where("NOT wins OR count > 1")
    )

    keyed_docs = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated = materialized_lookup_join(
        keyed_docs,
        duplicate_keys.select("row_key"),
        ["row_key"],
        "left_anti",
        "row_key",
    )
    repeated_canonical_keys = duplicate_keys.where("wins").select("row_key")
    if not repeated_canonical_keys.isEmpty():
        canonical_copies = materialized_lookup_join(
            keyed_docs, repeated_canonical_keys, ["row_key"], "left_semi", "row_key"
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates(["row_key"]))
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Return edges (`node`, `other`) between fingerprints within Hamming distance `max_distance`.

    The edges yield the same connected components as the full set of matching pairs. A shard with
    more than `block_size` fingerprints is split into blocks of about that size, and each pair of
    blocks forms a tile that can be processed independently.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"bytes guarantee a match only for distances from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    target_shard_bytes = math.ceil(
        math.log(2 * max(distinct.count(), 1) / block_size, 256)
    )
    shard_bytes = min(max(2, target_shard_bytes), min_shared_bytes - 1)

    shards = _assign_shards(F.col("fingerprint"), shard_bytes, max_distance)
    sharded = distinct.select(F.explode(shards).alias("shard"), "fingerprint")
    block_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    sharded = lookup_join(
        sharded, block_counts.where("blocks > 1"), ["shard"], "left", "fingerprint"
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), "blocks")
    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block_id),
        lambda other_id: F.least(block_id, other_id) * F.col("blocks")
        + F.greatest(block_id, other_id),
    )
    return (
        sharded.select("shard", F.explode_outer(tiles).alias("tile"), "fingerprint")
        .fillna(0, "tile")
        .repartition("shard", "tile")
        .sortWithinPartitions("shard", "tile", "fingerprint")
        .mapInArrow(
            partial(
                _link_tiles,
                min_tally=min_shared_bytes - shard_bytes,
                max_distance=max_distance,
            ),
            "node long, other long",
        )
    )


def _with_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's component, and materialize the result."""
    fingerprints = materialize(fingerprints)
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    joined = join_labels(
        fingerprints, roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return materialize(joined.withColumn("root", F.coalesce("root", "fingerprint")))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _assign_shards(
    fingerprint_col: Column, shard_bytes: int, max_distance: int
) -> Column:
    """Build a shard id for each set of positions that could be a pair's first matching bytes.

    The lowest byte of the id is a bitmask of the positions. The higher bytes hold their values.
    """
    shards = []
    for positions in combinations(range(shard_bytes + max_distance), shard_bytes):
        shard = F.lit(sum(1 << position for position in positions)).cast("long")
        for slot, position in enumerate(positions, start=1):
            shard += F.shiftleft(
                F.shiftright(fingerprint_col, 8 * position).bitwiseAND(255), 8 * slot
            )
        shards.append(shard)
    return F.array(*shards)


def _link_tiles(
    batches: Iterable[pa.RecordBatch], min_tally: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for shards, tiles, fingerprints in _rebatch_by_tile(batches):
        _, sizes = find_runs(shards, tiles)
        offsets = lengths_to_offsets(sizes)
        for chunk in chunk_by_weight(sizes * sizes // 2, _MAX_BATCH_PAIRS):
            rows = slice(offsets[chunk.start], offsets[chunk.stop])
            nodes = fingerprints[rows]
            left, right = _find_candidate_pairs(
                nodes, shards[rows], lengths_to_segment_ids(sizes[chunk]), min_tally
            )
            is_match = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            roots = np.arange(len(nodes))
            union_components(roots, left[is_match], right[is_match])
            is_non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
            )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by shard and tile into column arrays that never split a tile."""
    pending = np.zeros((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_tile_start = find_runs(columns[0], columns[1])[0].max(initial=0)
        yield columns[:, :last_tile_start]
        pending = columns[:, last_tile_start:]
    yield pending


def _find_candidate_pairs(
    fingerprints: np.ndarray, shards: np.ndarray, tiles: np.ndarray, min_tally: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that co-occur in at least `min_tally` posting lists of their tile."""
    encoded_pairs = []
    for position in range(_FINGERPRINT_BYTES):
        rows = np.flatnonzero(shards & 255 < 1 << position)
        posting_keys = tiles[rows] << 8 | fingerprints[rows] >> 8 * position & 255
        order = np.argsort(posting_keys, kind="stable")
        rows, (starts, sizes) = rows[order], find_runs(posting_keys[order])
        next_indices = np.arange(1, len(rows) + 1)
        pair_counts = np.repeat(starts + sizes, sizes) - next_indices
        encoded_pairs.append(
            np.repeat(rows, pair_counts) * len(fingerprints)
            + rows[concat_ranges(next_indices, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    return np.divmod(pairs[match_counts >= min_tally], len(fingerprints))
