"""An FM-index over one shard's words, using a wavelet tree and a sampled suffix array."""

from __future__ import annotations

import numpy as np

from roadrisk.llm.arrays import run_start_mask


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Each key and index are packed into one integer when they fit, which is faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The last symbol must be unique.
    """
    size = len(symbols)
    rank_bits = max(size, int(symbols.max())).bit_length()
    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    rank, prefix_len = symbols.astype(np.int64), 1
    while len(tied_rows):
        tied_suffixes = suffixes[tied_rows]
        keys = rank[tied_suffixes] << rank_bits | rank.take(
            tied_suffixes + prefix_len, mode="clip"
        )
        keys, order = _sort_with_indices(keys, 2 * rank_bits)
        suffixes[tied_rows] = tied_suffixes = tied_suffixes[order]
        is_run_start = run_start_mask(keys)
        rank[tied_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_len *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = popcounts.cumsum() - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        words = self._words[positions >> 6]
        shifts = (positions & 63).astype(np.uint64)
        shifted = words >> shifts
        ranks = self._before[positions >> 6] + np.bitwise_count(
            words ^ shifted << shifts
        )
        return (shifted & 1).astype(bool), ranks


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first.

    Each level stably partitions zeros before ones, so the leaves are in symbol order. Descending
    from a position along a symbol's bits therefore gives the count of smaller symbols plus that
    symbol's rank at the position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaf level along ``symbols``, defaulting to the stored symbols."""
        for bit, level in enumerate(self._levels):
            stored_bits, ranks = level.read(positions)
            go_right = stored_bits if symbols is None else symbols >> bit & 1
            positions = np.where(go_right, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """An index for phrase search over a symbol sequence whose last symbol is unique.

    Only the Burrows-Wheeler transform and every ``sample_rate``-th suffix position are stored.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized backward search for the phrases ``symbols[start:start + size]``.

        Returns each phrase's first suffix array row and match count. Negative symbols never match.
        """
        row_ranges = np.tile([[0], [self._size]], len(starts))
        remaining = sizes.copy()
        active = np.arange(len(starts))
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            row_ranges[:, active] = self._transform.descend(
                row_ranges[:, active], symbol
            ) * (symbol >= 0)
            active = active[
                (remaining[active] > 0)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps += 1
        return positions
