"""The unigram level of an n-gram model: counts for all words and compact codes for frequent ones.

Each word is identified by a 63-bit hash stored as a negative long. The empty string is the
end-of-text token, and also serves as the context for a text's first word.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from subledger.llm.arrays import find_sorted_keys
from subledger.llm.texts import bounded_batches, split_words

# Following Katz, counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5

TOKENIZE_BATCH_BYTES = 4 << 20


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the Katz discounts to subtract, indexed by count; higher counts use the last entry.

    `counts_of_counts` gives the number of n-grams occurring 1 to `MAX_DISCOUNTED + 1` times. If it
    is too irregular to yield valid discounts, the cutoff is lowered. The final fallback is an
    absolute discount of 0.5 for each count up to `MAX_DISCOUNTED`.
    """
    n = [0, *counts_of_counts]
    for cutoff in range(MAX_DISCOUNTED, 1, -1):
        if (
            not all(n[1 : cutoff + 2])
            or (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) >= 1
        ):
            continue
        discounts = [
            (r - (r + 1) * n[r + 1] / n[r]) / (1 - correction)
            for r in range(1, cutoff + 1)
        ]
        if all(0 < discount < r for r, discount in enumerate(discounts, start=1)):
            return [0.0, *discounts, 0.0]
    return [0.0, *[0.5] * MAX_DISCOUNTED, 0.0]


def count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each `word` in `texts`, including the end token."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, TOKENIZE_BATCH_BYTES):
            hashes, ids, _ = _tokenize(batch["text"])
            yield pa.record_batch({"word": hashes, "count": np.bincount(ids)})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


class Lexicon:
    """Summary statistics for a word count table, plus up to `max_words` of its most frequent words.

    Every task gets a copy. Frequent words are encoded by rank to keep packets small, and are
    resolved locally to avoid skewing the load across shards.
    """

    def __init__(self, words: DataFrame, max_words: int):
        # The log-scale buckets are narrow enough that each small count gets its own bucket.
        buckets = words.groupBy(F.floor(16 * F.log2("count")))
        buckets = buckets.agg(F.min("count"), F.count("*"), F.sum("count")).collect()
        _, min_counts, sizes, tokens = (
            np.array(sorted(buckets, reverse=True), np.int64).reshape(-1, 4).T
        )
        self.tokens = int(tokens.sum())
        self.distinct = int(sizes.sum())
        self.discounts = good_turing_discounts(
            [
                int(sizes[min_counts == count].sum())
                for count in range(1, MAX_DISCOUNTED + 2)
            ]
        )
        total_discount = float(sizes @ np.take(self.discounts, min_counts, mode="clip"))
        self._total = self.tokens + (total_discount == 0)
        self._spared = total_discount or 1.0

        rare_cutoff = int(min_counts[sizes.cumsum() > max_words].max(initial=0))
        min_frequency = int(
            min_counts[min_counts > rare_cutoff].min(initial=self.tokens + 1)
        )
        frequent = words.where(F.col("count") >= min_frequency).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        self.counts = frequent["count"].to_numpy()
        hashes = frequent["word"].to_numpy()
        self._hashes = np.sort(hashes)
        self._ranks = np.argsort(hashes)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Map the hashes of frequent words to their ranks, leaving other hashes unchanged."""
        is_frequent, indices = find_sorted_keys(self._hashes, hashes)
        codes = hashes.copy()
        codes[is_frequent] = self._ranks[indices]
        return codes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token `codes` of all texts and the token count of each text."""
        hashes, ids, lengths = _tokenize(texts)
        return self.codes(hashes).take(ids), lengths

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Convert word counts to probabilities. An unseen word gets all of the reserved mass."""
        discounted_counts = counts - np.take(self.discounts, counts, mode="clip")
        return np.where(counts > 0, discounted_counts, self._spared) / self._total


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(texts)
    vocabulary = [*words.vocabulary.to_numpy(zero_copy_only=False), b""]
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64) | np.uint64(
        1 << 63
    )
    ids = np.insert(words.ids, words.offsets[1:], len(vocabulary) - 1)
    return hashes.view(np.int64), ids, np.diff(words.offsets) + 1
