"""Weighted shingles, ProbMinHash signatures and exact probability Jaccard similarity."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from roadrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from roadrisk.llm.words import Words, hash_spans

# When few shingles remain active, each samples several arrivals per step, up to these limits.
_ARRIVALS_PER_STEP, _LONGEST_BURST = 1 << 16, 64

# One text's sorted distinct shingle hashes and their counts.
Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shingles:
    """Shingle multisets (bags) for a batch of texts, as ragged arrays. No bag is empty."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], size: int) -> Shingles:
        """Hash ``size``-word shingles. A shorter text yields one, from its bytes if it has no words."""
        words = Words.of(texts)
        sizes = np.minimum(words.counts, size)
        n_shingles = words.counts - sizes + 1
        offsets = sizes_to_offsets(n_shingles)
        starts = concat_ranges(words.bounds[:-1], n_shingles)
        hashes = hash_spans(words.hashes, starts, np.repeat(sizes, n_shingles))
        for text in np.flatnonzero(sizes == 0).tolist():
            hashes[offsets[text]] = int(
                hashlib.blake2b(texts[text], digest_size=8).hexdigest(), 16
            )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_run_start = run_start_mask(hashes)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            run_starts.searchsorted(offsets),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> Bag:
        text_slice = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[text_slice], self.counts[text_slice]

    @property
    def shares(self) -> np.ndarray:
        """The relative frequency of each shingle within its text."""
        totals = np.add.reduceat(self.counts, self.bounds[:-1])
        return self.counts / np.repeat(totals, np.diff(self.bounds))


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute one signature per text, holding the earliest-arriving shingle in each register.

    Each shingle is a Poisson process seeded by its hash, with its count as the rate. Every arrival
    is assigned to a random register. Sampling stops for a shingle once its time reaches the maximum
    over its text's registers. The collision probability per register for two texts equals their
    probability Jaccard similarity.
    """
    min_times = np.full((len(shingles), n_registers), np.inf)
    signatures = np.zeros((len(shingles), n_registers), np.uint64)
    hashes = shingles.hashes
    rates = shingles.counts
    text_ids = parent_indices(shingles.bounds)
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = min(max(_ARRIVALS_PER_STEP // len(hashes), 1), _LONGEST_BURST)
        draws = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
        random_bits = mix64(hashes + draws[:, None] * GOLDEN_RATIO_64)
        times = np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / -rates
        times[0] += last_times
        for arrival in range(1, batch_size):
            times[arrival] += times[arrival - 1]
        slots = (
            ((random_bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
            + text_ids * n_registers
        ).ravel()
        np.minimum.at(min_times.ravel(), slots, times.ravel())
        updates = np.flatnonzero(min_times.ravel()[slots] == times.ravel())
        signatures.ravel()[slots[updates]] = hashes[updates % len(hashes)]
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
        hashes = hashes[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = times[-1][active]
        n_drawn += batch_size
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted so that different bands do not share keys."""
    salted = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return salted.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)


def probability_jaccard(left: Bag, right: Bag, threshold: float = 0.0) -> float:
    """Return the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    Returns 0 early if the upper bound from the shared weight is below ``threshold``.
    """
    indices = np.minimum(right[0].searchsorted(left[0]), len(right[0]) - 1)
    is_shared = right[0][indices] == left[0]
    x, y = left[1][is_shared], right[1][indices[is_shared]]
    x_total, y_total, x_shared, y_shared = (
        int(w.sum()) for w in (left[1], right[1], x, y)
    )
    if (
        not x_shared
        or jaccard_upper_bound(x_shared / x_total, y_shared / y_total) < threshold
    ):
        return 0.0
    # After sorting by x / y, the maximum is y_j / y_i up to shingle i and x_j / x_i after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        (1 / ((x_total - x.cumsum()) / x + (y_total - y_shared + y.cumsum()) / y)).sum()
    )


def jaccard_upper_bound(
    left_fraction: float | np.ndarray, right_fraction: float | np.ndarray
):
    """Return the maximum similarity given the fraction of each bag's weight on shared shingles."""
    return 1 / (1 / left_fraction + 1 / right_fraction - 1)
