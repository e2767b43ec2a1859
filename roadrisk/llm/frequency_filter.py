"""A log-frequency Bloom filter for approximate counts of 64-bit keys, sharded by key range.

Counts are quantised to logarithmic levels, and each key is inserted once per level up to its own.
A lookup probes successive levels until the first miss, so it may overestimate a level but never
underestimates it. All bits set by one insertion fall within a single 64-bit word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from roadrisk.llm.arrays import GOLDEN_RATIO_64, distinct, mix64

_BITS_PER_KEY = 5


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each key. Sorted keys produce sorted shard IDs."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def _probe(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask at ``level`` in a filter of ``n_words`` words."""
    hashes = mix64(keys + level * GOLDEN_RATIO_64 % (1 << 64))
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _BITS_PER_KEY, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def might_contain(
    bitset: np.ndarray, offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Check with one probe per key whether `FilterConfig.read` would return a level above 0."""
    shard_ids = assign_shards(keys, len(offsets) - 1)
    word_idx, masks = _probe(keys, 1, np.diff(offsets).view(np.uint64)[shard_ids])
    return bitset[offsets[shard_ids] + word_idx] & masks == masks


@dataclass(frozen=True)
class FilterConfig:
    """Quantisation and sizing parameters for the filter.

    ``base`` is the ratio between successive level thresholds. At 12 bits per insertion, the false
    positive rate is about 1% per probe.
    """

    base: float = 1.5
    bits_per_insertion: int = 12

    @cached_property
    def _level_starts(self) -> np.ndarray:
        powers = self.base ** np.arange(math.floor(math.log(2**62, self.base)))
        return distinct(np.ceil(powers).astype(np.int64))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return self._level_starts.searchsorted(counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range, or 0 for level 0."""
        starts = self._level_starts
        return np.append(0.0, (starts[:-1] + starts[1:] - 1) / 2).take(
            levels, mode="clip"
        )

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build one shard's bitset, sized by insertion count for a constant false positive rate."""
        levels = self.levels(counts)
        bitset = np.zeros(
            1 + int(levels.sum()) * self.bits_per_insertion // 64, np.uint64
        )
        for level in range(1, levels.max(initial=0) + 1):
            np.bitwise_or.at(bitset, *_probe(keys, level, len(bitset)))
            keys = keys[levels > level]
            levels = levels[levels > level]
        return bitset

    def read(
        self, bitset: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Look up the level of each key. Shard ``s`` is ``bitset[offsets[s]:offsets[s + 1]]``."""
        shard_ids = assign_shards(keys, len(offsets) - 1)
        starts = offsets[shard_ids]
        sizes = np.diff(offsets).view(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.int16)
        active = np.arange(len(keys))
        for level in range(1, len(self._level_starts)):
            if not len(active):
                break
            word_idx, masks = _probe(keys[active], level, sizes[active])
            active = active[bitset[starts[active] + word_idx] & masks == masks]
            levels[active] = level
        return levels
