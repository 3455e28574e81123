"""Executor-side text and shard processing for the Katz model.

Each record is a matrix column whose leading rows hold the words of an n-gram. A lookup's `owner`
is the key its result is aggregated under: a document, or a context that is being normalised.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from subledger.llm.arrays import find_sorted_keys, concat_ranges, find_runs, sum_by_key
from subledger.llm.lexicon import MAX_DISCOUNTED, TOKENIZE_BATCH_BYTES, Lexicon
from subledger.llm.packets import ShardRecords, Routing, scatter, unpack
from subledger.llm.texts import bounded_batches

# Packet kinds, in the order a shard must process them.
CONTEXTS = 0  # key, total, backoff weight
NGRAMS = 1  # words, count
LOOKUPS = 2  # words, owner, occurrence count
SUMS = 3  # owner, metric values

Batches = Iterable[pa.RecordBatch]


class Metric(NamedTuple):
    """Named values to sum, computed from counts for unigrams and from probabilities otherwise."""

    names: list[str]
    of_count: Callable[[np.ndarray], np.ndarray]
    of_probability: Callable[[np.ndarray], np.ndarray] = np.asarray


class Sharding(NamedTuple):
    """Assigns n-grams to shards."""

    lexicon: Lexicon
    routing: Routing

    def packets(
        self, kind: int, ngrams: np.ndarray, *extra_fields: np.ndarray
    ) -> pa.RecordBatch:
        """Build packets that route each column of `ngrams` and its `extra_fields` to its shard."""
        shards = self._shard(ngrams[0], _hash_ngrams(ngrams) % self._spread(ngrams[0]))
        return self.routing.send(shards, kind, np.vstack([ngrams, *extra_fields]))

    def contexts(self, first_words: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Replicate each context to every shard holding n-grams with the same first word."""
        num_salts = self._spread(first_words)
        shards = self._shard(
            np.repeat(first_words, num_salts),
            concat_ranges(np.zeros_like(num_salts), num_salts),
        )
        return self.routing.send(
            shards, CONTEXTS, np.repeat(records, num_salts, axis=1)
        )

    def sums(self, owners: np.ndarray, metric_values: np.ndarray) -> pa.RecordBatch:
        """Sum metric values by owner and route each partial sum to the owner's shard."""
        indices, sums = sum_by_key(owners, metric_values)
        records = np.vstack([owners[indices], sums.view(np.int64)])
        return self.routing.send(
            _hash_ngrams(records[:1]) % self.routing.shards, SUMS, records
        )

    def _spread(self, first_words: np.ndarray) -> np.ndarray:
        tokens_per_salt = max(1, self.lexicon.tokens // (16 * self.routing.shards))
        num_salts = np.minimum(
            self.lexicon.counts // tokens_per_salt + 1, self.routing.shards
        )
        return np.append(num_salts, 1)[np.maximum(first_words, -1)]

    def _shard(self, first_words: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (
            _hash_ngrams([first_words]) % self.routing.shards + salts
        ) % self.routing.shards


def route_rare_words(batches: Batches, sharding: Sharding) -> Batches:
    """Route the counts of words that are not in the lexicon to their shards."""
    for batch in batches:
        words = sharding.lexicon.codes(batch["word"].to_numpy())
        counts = batch["count"].to_numpy()
        yield sharding.packets(NGRAMS, words[None, words < 0], counts[words < 0])


def count_ngrams(batches: Batches, sharding: Sharding, order: int) -> Batches:
    """Count the n-grams in each batch of texts and route the counts to their shards."""
    for batch in bounded_batches(batches, TOKENIZE_BATCH_BYTES):
        tokens, lengths = sharding.lexicon.encode(batch["text"])
        ngram_counts = _sum_ngram_counts(
            _grams(tokens, lengths, order), np.ones_like(tokens)
        )
        yield sharding.packets(NGRAMS, ngram_counts[:-1], ngram_counts[-1])


def merge_counts(shard: int, deliveries: ShardRecords) -> Batches:
    """Merge a shard's n-gram counts into a page with total `tokens` and `rare` counts of counts."""
    page = None
    for _, records in deliveries:
        page = records if page is None else np.hstack([page, records])
        page = _sum_ngram_counts(page[:-1], page[-1])
    counts = page[-1]
    counts_of_counts = [
        np.count_nonzero(counts == count) for count in range(1, MAX_DISCOUNTED + 2)
    ]
    packet = scatter(np.full(len(counts), shard), NGRAMS, page)
    yield packet.append_column("tokens", [counts.sum()]).append_column(
        "rare", [counts_of_counts]
    )


def sum_contexts(batches: Batches, discounts: list[float]) -> Batches:
    """Yield the first word, total count and total discount of each context in each page."""
    for page in _unpack_pages(batches):
        context_keys = _hash_ngrams(page[:-2])
        counts = page[-1]
        values = np.stack([counts, np.take(discounts, counts, mode="clip")])
        indices, (totals, discount_sums) = sum_by_key(context_keys, values)
        columns = [
            context_keys[indices],
            page[0, indices],
            totals.astype(np.int64),
            discount_sums,
        ]
        yield pa.record_batch(columns, ["owner", "first", "total", "spared"])


def route_contexts(batches: Batches, sharding: Sharding) -> Batches:
    """Route (first word, key, total, weight) rows to the shards that need them."""
    for batch in batches:
        first_words, *records = (
            column.to_numpy().view(np.int64) for column in batch.columns
        )
        yield sharding.contexts(first_words, np.stack(records))


def join_contexts(shard: int, deliveries: ShardRecords) -> Batches:
    """Concatenate a shard's contexts into one page, sorted by key."""
    page = np.hstack([records for _, records in deliveries])
    yield scatter(
        np.full(page.shape[1], shard), CONTEXTS, page.take(np.argsort(page[0]), axis=1)
    )


def request_text_ngrams(
    sharding: Sharding, order: int, measure: Metric, batches: Batches
) -> Batches:
    """Emit a lookup for the n-gram ending at each token, with its document as the owner."""
    for batch in bounded_batches(batches, TOKENIZE_BATCH_BYTES):
        tokens, lengths = sharding.lexicon.encode(batch["text"])
        owners = np.repeat(batch["owner"].to_numpy(), lengths)
        lookups = np.vstack(
            [_grams(tokens, lengths, order), owners, np.ones_like(owners)]
        )
        yield from _route_lookups(sharding, measure, lookups)


def request_suffix_ngrams(
    batches: Batches, sharding: Sharding, measure: Metric
) -> Batches:
    """Emit a lookup for each stored n-gram minus its first word, with its context as the owner."""
    for page in _unpack_pages(batches):
        lookups = np.vstack(
            [page[1:-1], _hash_ngrams(page[:-2]), np.ones_like(page[0])]
        )
        yield from _route_lookups(sharding, measure, lookups)


def serve_lookups(
    sharding: Sharding,
    discounts: list[float],
    measure: Metric,
    _: int,
    deliveries: ShardRecords,
) -> Batches:
    """Resolve a shard's lookups, routing results by owner and misses to the next lower order."""
    page = _Page(discounts, measure)
    for kind, records in deliveries:
        if kind == CONTEXTS:
            page.contexts = records
        elif kind == NGRAMS:
            page.load(records)
        elif kind == LOOKUPS:
            metric_values, backoff_indices = page.look_up(records[:-2])
            yield sharding.sums(records[-2], metric_values * records[-1])
            yield from _route_lookups(
                sharding, measure, records[1:].take(backoff_indices, axis=1)
            )
        else:
            yield sharding.sums(records[0], records[1:].view(float))


def merge_sums(_: int, deliveries: ShardRecords, measure: Metric) -> Batches:
    """Merge a shard's partial sums into final metric totals per owner."""
    owners = np.zeros(0, np.int64)
    sums = np.zeros((len(measure.names), 0))
    for _, records in deliveries:
        owners = np.append(owners, records[0])
        indices, sums = sum_by_key(owners, np.hstack([sums, records[1:].view(float)]))
        owners = owners[indices]
    yield pa.record_batch([owners, *sums], ["owner", *measure.names])


class _Page:
    """The lookup tables for one shard and order, which may be empty."""

    def __init__(self, discounts: list[float], measure: Metric):
        self._discounts = discounts
        self._measure = measure
        self.contexts = np.zeros((3, 0), np.int64)
        self._keys = self._values = np.zeros(0, np.int64)

    def load(self, ngrams: np.ndarray) -> None:
        """Index unigram counts or higher-order n-gram probabilities."""
        keys = _hash_ngrams(ngrams[:-1])
        values = ngrams[-1]
        if len(ngrams) > 2:
            totals = self.contexts[
                1, np.searchsorted(self.contexts[0], _hash_ngrams(ngrams[:-2]))
            ]
            values = (values - np.take(self._discounts, values, mode="clip")) / totals
        order = np.argsort(keys)
        self._keys, self._values = keys[order], values[order]

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's metric values and the indices of the n-grams that back off.

        For n-grams that back off, the values are computed from the backoff weight.
        """
        keys = _hash_ngrams(ngrams)
        order = np.argsort(keys)
        seen, indices = find_sorted_keys(self._keys, keys[order])
        if len(ngrams) == 1:
            counts = np.zeros_like(keys)
            counts[order[seen]] = self._values[indices]
            return np.atleast_2d(self._measure.of_count(counts)), order[:0]
        factors, unseen = np.ones(len(keys)), order[~seen]
        factors[order[seen]] = self._values[indices]
        has_weight, indices = find_sorted_keys(
            self.contexts[0], _hash_ngrams(ngrams[:-1].take(unseen, axis=1))
        )
        factors[unseen[has_weight]] = self.contexts[2, indices].view(float)
        return self._measure.of_probability(factors)[None], unseen


def _route_lookups(sharding: Sharding, measure: Metric, lookups: np.ndarray) -> Batches:
    """Resolve frequent unigrams locally and route the rest, combining duplicates per owner."""
    if len(lookups) == 3:
        is_frequent = lookups[0] >= 0
        ranks, owners, counts = lookups.compress(is_frequent, axis=1)
        metric_values = np.atleast_2d(measure.of_count(sharding.lexicon.counts[ranks]))
        yield sharding.sums(owners, metric_values * counts)
        lookups = lookups.compress(~is_frequent, axis=1)
    if lookups.size:
        lookups = lookups.take(_compressible_order(lookups[:-1]), axis=1)
        starts, _ = find_runs(*lookups[:-1])
        counts = np.add.reduceat(lookups[-1], starts)
        lookups = lookups.take(starts, axis=1)
        yield sharding.packets(LOOKUPS, lookups[:-2], lookups[-2], counts)


def _hash_ngrams(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram."""
    key = np.uint64(1)
    for column in columns:
        key = (key + column.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _grams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token as a column, left-padding texts with end tokens."""
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    lagged = [
        np.where(positions < lag, tokens[-1], np.roll(tokens, lag))
        for lag in range(order)
    ]
    return np.stack(lagged[::-1])


def _sum_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams with their summed counts in the last row."""
    indices, sums = sum_by_key(_hash_ngrams(ngrams), counts)
    ngram_counts = np.vstack([ngrams.take(indices, axis=1), sums])
    return ngram_counts.take(_compressible_order(ngram_counts[:-1]), axis=1)


def _compressible_order(records: np.ndarray) -> np.ndarray:
    """Return sort indices that cluster similar records by the low bits of the first three rows."""
    sort_key = records[0] & 0x7FFFFF
    for row in records[1:3]:
        sort_key = sort_key << 20 | row & 0xFFFFF
    return np.argsort(sort_key)


def _unpack_pages(batches: Batches) -> Iterator[np.ndarray]:
    return (unpack(packet.as_py()) for batch in batches for packet in batch["packet"])
