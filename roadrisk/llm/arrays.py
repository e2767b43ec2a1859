"""Array helpers for work inside tasks.

A ragged array is one flat array with ``bounds``: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:], dtype=np.int64)
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flat position, the item that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def parent_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; on hashes, several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def slice_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of the items, each of total size ``limit`` plus one item at most."""
    firsts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*firsts, len(sizes)]))


def coalesce_arrays(arrays: Iterable[np.ndarray], least: int) -> Iterator[np.ndarray]:
    """The arrays end to end, in pieces of which all but the last have ``least`` items or more."""
    waiting, count = [], 0
    for items in arrays:
        waiting.append(items)
        count += len(items)
        if count >= least:
            yield np.concatenate(waiting)
            waiting, count = [], 0
    if count:
        yield np.concatenate(waiting)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that only touch stay apart."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] >= reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_binary(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Each item of a ragged array as one binary cell."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack_by_bucket(items: np.ndarray, bucket: np.ndarray) -> list:
    """The buckets that get any of the items, and the packed items of each."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    firsts = np.flatnonzero(run_start_mask(bucket[order]))
    cells = pack_binary(np.append(firsts, len(order)), items.take(order))
    return [bucket[order[firsts]].astype(np.int32), cells]


def unpack_binary(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """The arrays in some binary cells, end to end."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if not len(cells):
        return np.empty(0, dtype)
    _, offsets, data = cells.buffers()
    first, end = np.frombuffer(offsets, np.int64)[
        [cells.offset, cells.offset + len(cells)]
    ]
    return np.frombuffer(memoryview(data or b"")[first:end], dtype)


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
