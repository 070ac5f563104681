"""An FM-index over a sequence of word ids. All query methods are vectorized."""

from __future__ import annotations

import numpy as np

from issueclock.llm.arrays import lengths_to_offsets, run_offsets

# Suffix array sampling interval, which also bounds the number of steps needed to locate a match.
SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = max(63 // symbol_bits, 1)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: max(size - shift, 0)] |= symbols[shift:]

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while True:
        # Re-sorting only the tied suffixes keeps each within the rows of its previous group.
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_rows][sort_order]
        suffix_array[tied_rows] = suffixes
        group_offsets = run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(tied_rows[group_offsets[:-1]], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        tied_rows = tied_rows[is_tied]
        suffixes = suffixes[is_tied]
        if not len(tied_rows):
            return suffix_array
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first.

    Each level stably partitions the symbols by one bit, zeros first. The symbols are sorted after
    the last level, so tracing a position through all levels gives the number of smaller symbols
    plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(max(int(symbols.max()).bit_length(), 1)):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus the rank at each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            is_one = (
                bits.get(positions)
                if symbols is None
                else ((symbols >> level) & 1) == 1
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_one, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A substring index over a sequence of positive integers. The sequence itself isn't stored."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._largest = int(text.max())
        self._transform = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search.

        Each pattern is ``symbols[start : start + length]``.
        """
        lows = np.zeros(len(starts), np.int64)
        highs = np.full(len(starts), self._size)
        active, step = np.flatnonzero(lengths > 0), 0
        while len(active):
            step += 1
            step_symbols = symbols[starts[active] + lengths[active] - step]
            rows = self._transform.sorted_place(
                np.stack([lows[active], highs[active]]), step_symbols
            )
            lows[active], highs[active] = rows * (
                (step_symbols > 0) & (step_symbols <= self._largest)
            )
            active = active[(lows[active] < highs[active]) & (lengths[active] > step)]
        return lows, highs - lows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps += 1
        return positions
