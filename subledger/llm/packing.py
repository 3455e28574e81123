"""Bin-pack documents into training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into pools of bounded size, and each task packs one pool at a time. Each
sequence starts with the longest remaining piece. Subset-sum indexes over one, two and three
available lengths show whether the remaining capacity can be filled exactly. Pieces with no exact
complement fall back to best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from subledger.llm.texts import bounded_batches
from subledger.llm.tokenizing import TOKEN_ID_DTYPE, IdEncoder, read_vocabulary
from subledger.operators.skew import lookup_join
from subledger.session import materialize, override_settings

_MAX_BATCH_BYTES = 2 << 20
_PLACEMENT_SCHEMA = "number long, sequence_id long, offset long"

# Cap the Arrow batch size: a worker already holds a tokenizer and its words in memory, and should
# not also buffer an entire input split.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * _MAX_BATCH_BYTES)
}


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text yields only `end_id`. Duplicate rows and rows
    with null ids are each tokenized, other columns are ignored, and empty input gives empty output.
    """
    definition = read_vocabulary(tokenizer_file, "word_bpe_49k.json")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(
            _tokenize_batches, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, pool_size: int = 20_000
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset`, overwriting existing values.

    Each `length` must be between 1 and `capacity`. A pool holds about `pool_size` pieces, drawn
    uniformly from the whole table regardless of their ids. Only row numbers and lengths are
    shuffled to the pools.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("number")
    with override_settings(pieces_df.sparkSession, _ARROW_BATCH_CONF):
        numbered_df = materialize(
            pieces_df.select(row_id, "length", F.struct("*").alias("row"))
        )
    num_pools = max(1, math.ceil(numbered_df.count() / pool_size))
    placements_df = (
        numbered_df.select("number", "length")
        .withColumn("pool", F.pmod(F.xxhash64("number"), F.lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, capacity), _PLACEMENT_SCHEMA)
    )
    packed_df = lookup_join(numbered_df, placements_df, ["number"], "inner", "number")
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", concatenated_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def plan_sequences(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bin-pack `lengths` into lists that each sum to at most `capacity`."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every length must be from 1 to {capacity}")
    inventory = _LengthInventory(lengths, capacity)
    full_sequences = []
    unmatched = []
    for length in np.unique(lengths)[::-1].tolist():
        while inventory.counts[length]:
            inventory.take(length)
            complement = inventory.complement(capacity - length)
            if complement is None:
                unmatched.append(length)
                continue
            for other in complement:
                inventory.take(other)
            full_sequences.append([length, *complement])
    return full_sequences + _best_fit(unmatched, capacity)


class _LengthInventory:
    """Remaining piece counts by length, with indexes of the sums of two and three lengths.

    `_pairs[s]` and `_triples[s]` count the ordered tuples of available lengths that sum to `s`. A
    tuple may repeat a length more often than it is available, so it is checked against `counts`.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self._singles = np.minimum(self.counts, 1)
        self._pairs = np.convolve(self._singles, self._singles)
        self._triples = np.convolve(self._pairs, self._singles)

    def take(self, length: int) -> None:
        """Remove one piece, and update the sum indexes if it was the last of its length."""
        self.counts[length] -= 1
        if self.counts[length]:
            return
        singles = self._singles
        pairs = self._pairs
        triples = self._triples
        singles[length] = 0
        pairs[length : length + len(singles)] -= 2 * singles
        pairs[2 * length] -= 1
        triples[length : length + len(pairs)] -= 3 * pairs
        triples[2 * length : 2 * length + len(singles)] -= 3 * singles
        triples[3 * length] -= 1

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available lengths (up to three) that sum to exactly `gap`, or None.

        Even splits are preferred, which saves short pieces for the gaps that need them.
        """
        if gap == 0:
            return []
        return [gap] if self.counts[gap] else self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> list[int] | None:
        if not self._pairs[gap]:
            return None
        candidates = np.arange(gap // 2, 0, -1)
        candidates = candidates[
            (self.counts[candidates] > (2 * candidates == gap))
            & (self.counts[gap - candidates] > 0)
        ]
        return (
            [gap - int(candidates[0]), int(candidates[0])] if len(candidates) else None
        )

    def _triple(self, gap: int) -> list[int] | None:
        if not self._triples[gap]:
            return None
        candidates = np.arange(gap // 3, 0, -1)
        for length in candidates[
            self._singles[candidates] * self._pairs[gap - candidates] > 0
        ].tolist():
            self.counts[length] -= 1
            pair = self._pair(gap - length)
            self.counts[length] += 1
            if pair:
                return sorted([*pair, length], reverse=True)
        return None


def _best_fit(descending_lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each length to the sequence with the least free space that still fits it."""
    sequences: list[list[int]] = []
    free_space: list[tuple[int, int]] = []
    for length in descending_lengths:
        best_idx = bisect_left(free_space, (length, 0))
        if best_idx == len(free_space):
            free_space.append((capacity, len(sequences)))
            sequences.append([])
        remaining, sequence_idx = free_space.pop(best_idx)
        sequences[sequence_idx].append(length)
        insort(free_space, (remaining - length, sequence_idx))
    return sequences


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Python workers are reused, so release the buffers Arrow retains from earlier tasks.
    pa.default_memory_pool().release_unused()
    encoder = IdEncoder(definition)
    for batch in bounded_batches(batches, _MAX_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = lengths_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": pieces.cast(pa.binary()),
            }
        )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("length", "ascending"), ("number", "ascending")])
    sequences = plan_sequences(pool["length"].to_numpy(), capacity)
    piece_counts = np.array([len(seq) for seq in sequences])
    lengths = np.concatenate(sequences)
    sequence_idx = lengths_to_segment_ids(piece_counts)
    starts = lengths_to_offsets(lengths)
    offsets = starts[:-1] - starts[lengths_to_offsets(piece_counts)[sequence_idx]]
    order = np.argsort(lengths, kind="stable")
    sequence_ids = pool["pool"].to_numpy() << 32 | sequence_idx[order]
    return pa.table(
        {
            "number": pool["number"],
            "sequence_id": sequence_ids,
            "offset": offsets[order],
        }
    )
