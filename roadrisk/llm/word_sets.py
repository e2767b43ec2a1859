"""Word bitsets for text spans, used to prune candidate pairs in a similarity join.

Each word occurrence is hashed to a bit. A bit set in only one of two spans implies an occurrence
missing from the other, which costs an edit in any alignment. Hash collisions can only lower the
count, so the filter has no false negatives.

Repeats of a span's boundary n-grams may be trimmed before comparison, so boundary words are
excluded. Spans are also extended over matching context words. Extension never removes an edit, but
a longer pair is allowed more edits. Each side therefore has bitsets of its boundary n-gram and
adjacent context, which give an upper bound on the extension.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, greatest, struct

from roadrisk.llm.arrays import concat_ranges, run_start_mask, slice_by_size
from roadrisk.llm.batches import ID, Batches, map_batches
from roadrisk.llm.hashed_texts import iter_hashed_blocks
from roadrisk.runtime import broadcast_if_small

_INTERIOR_COLUMNS = [f"inside{part}" for part in range(8)]
_SIDES = "lead", "trail"
_MARGINS = 4, 16
_WORDS_PER_BATCH = 1 << 17
WORD_SET_COLUMNS = [
    *_INTERIOR_COLUMNS,
    "bits",
    *(f"{side}{margin}" for margin in _MARGINS for side in _SIDES),
]


def _build_bitsets(
    num_rows: int, num_longs: int, row_ids: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Build one bitset per row from bit positions, packed into ``num_longs`` int64 columns."""
    mask = np.zeros((num_rows, 64 * num_longs), bool)
    mask[row_ids, bits] = True
    return np.packbits(mask, axis=1, bitorder="little").view("<i8").T.copy()


def _interior_bitsets(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Build each span's occurrence bitset, excluding words found in its first or last ``size``."""
    span_ids = np.arange(len(starts)).repeat(ends - starts)
    positions = concat_ranges(starts, ends - starts)
    is_interior = (positions >= starts[span_ids] + size) & (
        positions < ends[span_ids] - size
    )
    sorted_keys = np.sort(
        span_ids << 33 | word_hashes[positions].astype(np.int64) << 1 | is_interior
    )
    indices = np.arange(len(sorted_keys))
    run_starts = np.maximum.accumulate(indices * run_start_mask(sorted_keys >> 1))
    # An odd stride maps repeated occurrences of a word to distinct bits until all bits are used.
    bits = ((sorted_keys >> 1) + (indices - run_starts) * (sorted_keys >> 17 | 1)) % (
        64 * len(_INTERIOR_COLUMNS)
    )
    interior_only = sorted_keys[run_starts] & 1 == 1
    return _build_bitsets(
        len(starts),
        len(_INTERIOR_COLUMNS),
        span_ids[interior_only],
        bits[interior_only],
    )


def _context_bitsets(
    bits: np.ndarray,
    starts: np.ndarray,
    size: int,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Build a bitset per window, setting the sign bit if the window extends outside its text."""
    clipped_starts = np.maximum(starts, text_starts)
    clipped_sizes = np.minimum(starts + size, text_ends) - clipped_starts
    span_ids = np.arange(len(starts)).repeat(clipped_sizes)
    [bitsets] = _build_bitsets(
        len(starts), 1, span_ids, bits[concat_ranges(clipped_starts, clipped_sizes)]
    )
    return np.where(clipped_sizes < size, bitsets | -1 << 63, bitsets)


def _compute_word_sets(size: int, batches: Batches) -> Iterator[list]:
    for block, word_hashes, offsets in iter_hashed_blocks(batches):
        spans = block["stretches"].flatten()
        text_indices = np.arange(len(block)).repeat(
            block["stretches"].value_lengths().to_numpy()
        )
        positions, lengths = (
            spans.field(name).to_numpy() for name in ("place", "words")
        )
        # Use a different hash per margin so that two words rarely collide in both.
        margin_bits = [(margin, (word_hashes >> margin) % 63) for margin in _MARGINS]
        for chunk in slice_by_size(lengths, _WORDS_PER_BATCH):
            text_starts, text_ends = (
                offsets[text_indices[chunk]],
                offsets[text_indices[chunk] + 1],
            )
            starts = text_starts + positions[chunk]
            ends = starts + lengths[chunk]
            context_bitsets = [
                _context_bitsets(
                    bits, window_starts, margin + size, text_starts, text_ends
                )
                for margin, bits in margin_bits
                for window_starts in (starts - margin, ends - size)
            ]
            interior_bitsets = _interior_bitsets(word_hashes, starts, ends, size)
            bit_counts = np.bitwise_count(interior_bitsets.view(np.uint64)).sum(
                axis=0, dtype=np.int64
            )
            yield [
                *spans[chunk].flatten(),
                *interior_bitsets,
                bit_counts,
                *context_bitsets,
            ]


def with_word_sets(hashed_df: DataFrame, spans_df: DataFrame, size: int) -> DataFrame:
    """Add ``WORD_SET_COLUMNS`` to spans given by start (``place``) and length (``words``).

    ``size`` is the number of words in each boundary n-gram.
    """
    matched_texts_df = hashed_df.join(
        broadcast_if_small(spans_df.select(ID).distinct()), ID, "left_semi"
    )
    spans_by_text_df = spans_df.groupBy(ID).agg(
        collect_list(struct("*")).alias("stretches")
    )
    schema = spans_df.schema.toDDL() + "".join(
        f", {name} bigint NOT NULL" for name in WORD_SET_COLUMNS
    )
    return map_batches(
        matched_texts_df.join(spans_by_text_df, ID),
        partial(_compute_word_sets, size),
        schema,
    )


def edit_distance_lower_bound() -> Column:
    """Return a lower bound on the edit distance between a span and its ``source_`` span."""
    # Sum as doubles: Spark's integer overflow checks would cost more than the bit counts.
    shared_bits_sql = " + ".join(
        f"double(bit_count({column} & source_{column}))" for column in _INTERIOR_COLUMNS
    )
    return greatest("bits", "source_bits") - expr(shared_bits_sql)


def extension_upper_bound() -> Column:
    """Return an upper bound on matching context words for two spans with equal boundary n-grams."""

    def is_subset_sql(left: str, right: str) -> str:
        return f"({left} >= 0 AND ({left} & ~{right}) = 0)"

    def max_extension(side: str) -> Column:
        bound_sql = "double('infinity')"
        for margin in reversed(_MARGINS):
            columns = f"{side}{margin}", f"source_{side}{margin}"
            bound_sql = f"IF({is_subset_sql(*columns)} OR {is_subset_sql(*columns[::-1])}, {bound_sql}, {margin - 1})"
        return expr(bound_sql)

    return sum(map(max_extension, _SIDES))
