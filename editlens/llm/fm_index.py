"""An FM-index over one shard's word ids, with batched phrase search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

import numpy as np

# Suffix array sampling interval, in words. Locating a match takes fewer steps than this.
SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        by_key = np.argsort(keys)
        keys, suffixes = keys[by_key], suffixes[by_key]
        is_first = np.append(True, keys[1:] != keys[:-1])
        order[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_first)
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A wavelet tree in the pointerless matrix layout, with one bit vector for each level.

    Levels split on the least significant bit first, so the leaves are sorted by symbol. A traversal
    for a symbol therefore ends at its rank plus the total count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (the LF mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            goes_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level)
            )
            ones = bits.rank(positions)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, stops: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each phrase's first suffix array row and match count, using backward search.

        Phrase ``i`` is the ``lengths[i]`` symbols before ``stops[i]``. Negative values represent
        symbols that are not in the index.
        """
        rows = np.stack(
            [np.zeros(len(stops), np.int64), np.full(len(stops), self._size)]
        )
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((rows[0] < rows[1]) & (lengths >= step))
            current = symbols[stops[active] - step]
            rows[:, active] = self._transform.sorted_rank(rows[:, active], current) * (
                current > 0
            )
        return np.stack([rows[0], rows[1] - rows[0]])

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            sampled = self._sampled.at(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._transform.sorted_rank(rows[~sampled])
            steps += 1
        return positions
