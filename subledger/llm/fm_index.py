"""An FM-index over one shard's sequence of word IDs (Ferragina and Manzini, 2000).

The index stores the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array.
All operations are vectorized to process a batch of queries at once.
"""

import numpy as np

from subledger.llm.arrays import lengths_to_offsets, find_runs


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in the wavelet matrix layout, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, RankBitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = symbols & 1 << shift != 0
            self._levels.append((shift, RankBitVector(bits)))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))
        leaf_starts, _ = find_runs(symbols)
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, level in self._levels:
            positions = _descend(level, positions, symbols & 1 << shift != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level.at(positions)
            symbols = 2 * symbols + bits
            positions = _descend(level, positions, bits)
        return symbols, positions - self._leaf_start[symbols]


class FmIndex:
    """An index for phrase search over a sequence of positive integers."""

    def __init__(self, sequence: np.ndarray, sample_interval: int = 16):
        text = np.append(sequence, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._counts = np.bincount(text)
        self._first_row = lengths_to_offsets(self._counts)
        self._preceding = WaveletTree(text[suffix_array - 1], len(self._counts))
        is_sampled = suffix_array % sample_interval == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for the phrases `symbols[end - length : end]`.

        Returns the first matching suffix array row and the number of matches for each phrase.
        """
        is_indexed = (symbols > 0) & (symbols < len(self._counts))
        is_indexed[is_indexed] = self._counts[symbols[is_indexed]] > 0
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._first_row[-1])
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((low < high) & (lengths >= step))
            can_match = is_indexed[ends[active] - step]
            high[active[~can_match]] = low[active[~can_match]]
            active = active[can_match]
            step_symbols = symbols[ends[active] - step]
            for bound in (low, high):
                bound[active] = self._first_row[step_symbols] + self._preceding.rank(
                    step_symbols, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            samples = self._samples[self._sampled.ones_before(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique 0 sentinel.

    The first pass sorts by as many symbols as fit in one integer. Each later pass doubles the
    prefix length and sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + size]
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        reordered = suffix_array[tied] = suffix_array[tied][order]
        starts, lengths = find_runs(keys[order])
        ranks[reordered] = np.repeat(tied[starts], lengths)
        still_tied = np.repeat(lengths > 1, lengths)
        tied = tied[still_tied]
        reordered = reordered[still_tied]
        keys = ranks[reordered] * size + ranks[reordered + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array


def _descend(
    level: RankBitVector, positions: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    ones = level.ones_before(positions)
    return np.where(bits, level.zeros + ones, positions - ones)
