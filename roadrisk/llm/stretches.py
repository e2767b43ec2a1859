"""Find text segments that start and end with word n-grams shared with another document.

Every word n-gram is a seed. Where two texts start to match, occurrences of the seed differ in the
preceding word, and where the match ends, in the following word. Only these seeds are segment
boundaries, so a line is a single segment no matter how many documents contain it. A segment is
keyed by both boundaries, which is far more selective than either one alone.

Most segments pair seeds that never co-occur in another document, and are pruned during generation
if a document bitmask rules them out. A Bloom filter also prunes segments whose key is not pending
in any document, which removes nearly all segments in a near-duplicate cluster. The rest are
grouped by key in multiple passes, and only the shared ones are stored.

Grouping runs twice: first to find the earliest document for each key, then to find later documents
for only the keys that remain unresolved. The earliest document resolves a near-duplicate cluster,
whose members would otherwise each emit a segment for every pair of their boundaries.

When a document repeats itself, only the first repetition emits source candidates. Otherwise two
such documents would produce the Cartesian product of their repetitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    pack_by_bucket,
    distinct,
    coalesce_arrays,
    mix64,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    unpack_binary,
)
from roadrisk.llm.batches import ID, Batches, map_batches
from roadrisk.llm.frequency_filter import FilterConfig, might_contain, assign_shards
from roadrisk.llm.hashed_texts import total_text_bytes, iter_hashed_blocks
from roadrisk.llm.words import hash_spans, hash_windows
from roadrisk.runtime import BROADCAST_BYTES, materialize, temporary_tables, union_all

_SEED_DTYPE = np.dtype(
    [("seed", "u8"), (ID, "i8"), ("place", "i4"), ("before", "u4"), ("after", "u4")]
)
_BOUNDARY_DTYPE = np.dtype(
    [(ID, "i8"), ("seed", "u8"), ("others", "u8")]
    + [(name, "i4") for name in ("place", "before", "after")]
    + [(name, "?") for name in ("opens", "closes", "later", "goes_on")]
)
_SPAN_DTYPE = np.dtype([(ID, "i8"), ("place", "i4"), ("end", "i4"), ("is_repeat", "?")])
_SEGMENT_DTYPE = np.dtype(
    [(name, "i8") for name in ("key", "opener", "content", ID)]
    + [(name, "i4") for name in ("place", "words", "before", "after")]
    + [(name, "?") for name in ("elastic", "novel", "pending")]
)
_SHARED_SEGMENT_SCHEMA = (
    f"key bigint, opener bigint, content bigint, {ID} bigint, place int, words int, before int, "
    "after int, elastic boolean, novel boolean, pending boolean, first bigint"
)
# With Parquet's defaults, writers and readers would buffer a hundred or more packed values at once.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size": str(1 << 17),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_BUCKET_STRETCHES = 1 << 18
_TEXT_BYTES_PER_SEGMENT_PER_PASS = 48
_BUCKET_TEXT_BYTES = 4 << 20
_NUM_PASSES = 4
_BOUNDARY_BATCH_SIZE = 1 << 13
_UNBOUNDED_END = np.iinfo(np.int32).max
_FILTER_TEXT_BYTES = 4 << 30
_MOST_FILTERS = 32
_FILTER_SHARDS = 64


@dataclass(frozen=True)
class _PendingBloomFilter:
    """Bloom filter over the keys and boundary seeds of pending segments (no false negatives)."""

    words: np.ndarray
    bounds: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return might_contain(self.words, self.bounds, hashes)


def _bucket_by_document(records: np.ndarray, num_buckets: int) -> list:
    return pack_by_bucket(records, mix64(records[ID].view(np.uint64)) % num_buckets)


def _bucketed_seeds(size: int, pass_buckets: range, batches: Batches) -> Iterator[list]:
    """Yield packed seeds for each of ``pass_buckets``. Neighboring words outside the text are 0."""
    is_in_pass = np.arange(pass_buckets.stop) % pass_buckets.step == pass_buckets.start
    for block, words, offsets in iter_hashed_blocks(batches):
        hashes = hash_windows(words * np.uint64(GOLDEN_RATIO_64), size)
        buckets = ((hashes >> 32) * pass_buckets.stop >> 32).view(np.int64)
        starts = np.flatnonzero(is_in_pass[buckets])
        doc_idx = parent_indices(starts.searchsorted(offsets))
        in_bounds = starts + size <= offsets[doc_idx + 1]
        starts = starts[in_bounds]
        doc_idx = doc_idx[in_bounds]
        seeds = np.empty(len(starts), _SEED_DTYPE)
        words = np.pad(words, (0, 1))
        seeds["seed"], seeds[ID] = mix64(hashes[starts]), block[ID].to_numpy()[doc_idx]
        seeds["place"] = starts - offsets[doc_idx]
        seeds["before"] = words[starts - 1] * (starts > offsets[doc_idx])
        seeds["after"] = words[starts + size] * (starts + size < offsets[doc_idx + 1])
        yield pack_by_bucket(seeds, buckets[starts])


def _find_self_repeats(size: int, batches: Batches) -> Iterator[list]:
    """Yield spans of at least ``size`` words that appear verbatim earlier in the same text.

    A span at the end of its text gets an unbounded end, since no later word can distinguish it.
    """
    for block, words, offsets in iter_hashed_blocks(batches):
        hashes = hash_windows(words * np.uint64(GOLDEN_RATIO_64), size)
        sorted_keys = np.sort(
            hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        )
        repeat_idx = np.flatnonzero(~run_start_mask(sorted_keys >> 32))
        prev_starts, starts = (
            (sorted_keys[repeat_idx - lag] & 0xFFFFFFFF).view(np.int64)
            for lag in (1, 0)
        )
        order = np.argsort(starts)
        prev_starts = prev_starts[order]
        starts = starts[order]
        doc_idx = parent_indices(starts.searchsorted(offsets))
        is_valid = (prev_starts >= offsets[doc_idx]) & (
            starts + size <= offsets[doc_idx + 1]
        )
        is_valid &= hashes[prev_starts] == hashes[starts]
        prev_starts = prev_starts[is_valid]
        starts = starts[is_valid]
        doc_idx = doc_idx[is_valid]
        is_span_start = run_start_mask(starts - prev_starts) | run_start_mask(
            starts - np.arange(len(starts))
        )
        starts = starts - offsets[doc_idx]
        doc_idx = doc_idx[is_span_start]
        ends = starts[np.roll(is_span_start, -1)] + size
        ends[ends == np.diff(offsets)[doc_idx]] = _UNBOUNDED_END
        yield [
            block[ID].take(doc_idx),
            starts[is_span_start],
            ends,
            np.ones(len(doc_idx), bool),
        ]


def _reduce_per_run(
    ufunc: np.ufunc, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    run_starts = np.flatnonzero(run_start_mask(keys))
    return ufunc.reduceat(values, run_starts).repeat(
        np.diff(run_starts, append=len(keys))
    )


def _is_shared(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that also occur in another document."""
    order = np.argsort(hashes)
    shared = np.empty(len(hashes), bool)
    sorted_columns = ids[order], hashes[order]
    shared[order] = _reduce_per_run(np.minimum, *sorted_columns) < _reduce_per_run(
        np.maximum, *sorted_columns
    )
    return shared


def _other_document_masks(ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
    """For each seed occurrence, return a bitmask of the other documents that contain the seed.

    ``bit_positions`` must be sorted and encoded as ``64 * seed_index + document_bit``.
    """
    bits = np.uint64(1) << (bit_positions & 63)
    is_single_doc = _reduce_per_run(np.minimum, ids, bit_positions) == _reduce_per_run(
        np.maximum, ids, bit_positions
    )
    return (
        _reduce_per_run(np.bitwise_or, bits, bit_positions >> 6) ^ bits * is_single_doc
    )


def _find_bucket_boundaries(bucket: pa.Table) -> np.ndarray:
    seeds = unpack_binary(bucket["seeds"], _SEED_DTYPE)
    hashes = seeds["seed"].copy()
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    seeds = seeds.take(order[~(is_run_start & np.roll(is_run_start, -1))])
    run_starts = np.flatnonzero(run_start_mask(seeds["seed"]))
    counts = np.diff(run_starts, append=len(seeds))

    def get_min_max(field: str) -> list[np.ndarray]:
        return [
            f.reduceat(seeds[field], run_starts).repeat(counts)
            for f in (np.minimum, np.maximum)
        ]

    is_start, is_end = (
        (low == 0) | (low < high) for low, high in map(get_min_max, ("before", "after"))
    )
    min_id, max_id = get_min_max(ID)
    selected = np.flatnonzero((min_id < max_id) & (is_start | is_end))
    doc_bits = mix64(seeds[ID][selected].view("u8")) >> 58
    bit_positions = (
        run_start_mask(seeds["seed"][selected]).cumsum(dtype="u8") << 6 | doc_bits
    )
    order = np.argsort(bit_positions)
    selected = selected[order]
    bit_positions = bit_positions[order]
    seeds = seeds.take(selected)
    columns = [
        seeds[ID],
        seeds["seed"],
        _other_document_masks(seeds[ID], bit_positions),
        seeds["place"],
    ]
    columns += [seeds[side].view(np.int32) for side in ("before", "after")]
    columns += [is_start[selected], is_end[selected], seeds[ID] > min_id[selected]]
    extends_right = (seeds["after"] != 0) & _is_shared(
        seeds[ID], seeds["seed"] + seeds["after"]
    )
    return np.rec.fromarrays([*columns, extends_right], _BOUNDARY_DTYPE)


def _find_boundaries(
    docs: DataFrame, size: int, num_buckets: int, write_table: Callable
) -> DataFrame:
    """Return the seeds that can start or end a segment.

    ``later`` is set if an earlier document contains the seed, and ``goes_on`` if the seed is
    followed by the same word in another document.
    """

    def emit_boundaries(bucket: pa.Table) -> pa.Table:
        return pa.table(
            _bucket_by_document(_find_bucket_boundaries(bucket), num_buckets),
            ["bucket", "bounds"],
        )

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    # Seeds are several times larger than their text, so shuffle the buckets in multiple passes.
    num_passes = min(_NUM_PASSES, -(-num_buckets // parallelism))
    boundary_dfs = []
    for pass_buckets in (
        range(pass_idx, num_buckets, num_passes) for pass_idx in range(num_passes)
    ):
        seeds = map_batches(
            docs,
            partial(_bucketed_seeds, size, pass_buckets),
            "bucket int, seeds binary",
        )
        grouped = seeds.repartition(len(pass_buckets), "bucket").groupBy("bucket")
        boundary_dfs.append(
            write_table(
                grouped.applyInArrow(emit_boundaries, "bucket int, bounds binary"),
                _PARQUET_OPTIONS,
            )
        )
    return union_all(boundary_dfs)


def _bucketed_spans(
    docs: DataFrame, covered: DataFrame, context: int, num_buckets: int
) -> DataFrame:
    """Bucket ``covered`` spans and self-repeats by document to co-locate them with boundaries."""

    def bucket_spans(batches: Batches) -> Iterator[list]:
        for batch in batches:
            spans = np.rec.fromarrays(list(map(np.asarray, batch.columns)), _SPAN_DTYPE)
            yield _bucket_by_document(spans, num_buckets)

    schema = f"{ID} bigint, first_word int, end_word int, is_repeat boolean"
    spans = map_batches(docs, partial(_find_self_repeats, context), schema)
    spans = spans.union(covered.select(ID, "first_word", "end_word", lit(False)))
    return map_batches(spans.repartition(ID), bucket_spans, "bucket int, spans binary")


def _split_bucket_into_blocks(bucket: pa.Table) -> pa.Table:
    """Sort boundaries and spans by document and position, and pack a few whole documents per row."""
    unpacked = unpack_binary(bucket["bounds"], _BOUNDARY_DTYPE), unpack_binary(
        bucket["spans"], _SPAN_DTYPE
    )
    ids, counts = np.unique(unpacked[0][ID], return_counts=True)
    block_start_ids = ids[
        run_start_mask(sizes_to_offsets(counts)[:-1] // _BOUNDARY_BATCH_SIZE)
    ]

    def pack_blocks(records: np.ndarray) -> pa.Array:
        records = records.take(
            np.argsort((ids.searchsorted(records[ID]) << 32) + records["place"])
        )
        return pack_binary(
            np.append(records[ID].searchsorted(block_start_ids), len(records)), records
        )

    return pa.table(
        {
            "bounds": pack_blocks(unpacked[0]),
            "spans": pack_blocks(unpacked[1][np.isin(unpacked[1][ID], ids)]),
        }
    )


def _max_span_ends(
    starts: np.ndarray, ends: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the maximum end among the sorted spans that start at or before each position."""
    return np.maximum.accumulate(np.append(-1, ends))[
        starts.searchsorted(positions, "right")
    ]


def _flag_representative_segments(
    group_keys: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag each group's first segment, and its first and last segments within each position bin.

    A bin is as long as the segment, so in periodic text those two cover the ones in between.
    """
    order = np.argsort(group_keys, kind="stable")
    is_first, is_bin_edge = np.empty((2, len(group_keys)), bool)
    is_first[order] = run_start_mask(group_keys[order])
    is_bin_start = is_first[order] | run_start_mask(bins[order])
    is_bin_edge[order] = is_bin_start | np.roll(is_bin_start, -1)
    return is_first, is_bin_edge


def _pair_boundaries(
    size: int,
    max_gap: int,
    context: int,
    min_seeds: np.ndarray,
    pass_idx: int,
    num_passes: int,
    bloom_filter: _PendingBloomFilter | None,
    block: pa.RecordBatch,
) -> Iterator[np.ndarray]:
    """Yield the segments that match ``bloom_filter`` and whose start seed belongs to this pass.

    If ``bloom_filter`` is None, yield the hashes needed to build it instead.
    """
    boundaries = unpack_binary(block["bounds"], _BOUNDARY_DTYPE)
    spans = unpack_binary(block["spans"], _SPAN_DTYPE)
    fields = (boundaries[name].copy() for name in _BOUNDARY_DTYPE.names)
    (
        ids,
        seed,
        doc_masks,
        word_offset,
        before,
        after,
        is_start,
        is_end,
        seen_earlier,
        extends_right,
    ) = fields
    doc_idx = ids.searchsorted(ids)
    pos = (doc_idx << 32) + word_offset
    # Treat a short tandem repeat as one run, since its repeat count may differ in the source.
    repeats_prev, repeats_next = np.zeros((2, len(pos)), bool)
    for step in range(1, size + 1):
        is_nearby_repeat = (seed[step:] == seed[:-step]) & (
            pos[step:] - pos[:-step] <= size
        )
        repeats_prev[step:] |= is_nearby_repeat
        repeats_next[:-step] |= is_nearby_repeat
    is_start = is_start & ~repeats_prev
    is_end = is_end & ~repeats_next
    # Shared seeds are contiguous until the next end boundary.
    cum_shared = sizes_to_offsets(np.where(is_end[:-1], 1, np.diff(pos)))
    intervals = np.stack([spans["place"], spans["end"]]) + (
        ids.searchsorted(spans[ID]) << 32
    )
    self_repeats, (starts, ends) = (
        intervals[:, spans["is_repeat"]],
        intervals[:, ~spans["is_repeat"]],
    )
    ends = np.maximum.accumulate(ends)
    is_disjoint = starts > np.append(-1, ends)[:-1]
    covered_until = _max_span_ends(
        starts[is_disjoint], ends[np.roll(is_disjoint, -1)], pos
    )

    # Boundaries identify shared text. Salt the unshared gaps between them so they hash uniquely.
    deltas = np.diff(pos, append=0).view(np.uint64)
    salt = mix64(mix64(ids.view(np.uint64)) + pos.view(np.uint64))
    boundary_hashes = mix64(seed + deltas + salt * (is_end & (deltas > 1)))

    # The shared runs at either end of a segment do not count towards max_gap.
    start_idx = np.flatnonzero(is_start)
    end_idx = np.flatnonzero(is_end)
    run_starts = pos[np.append(0, end_idx[:-1] + 1)]
    nearest_end = end_idx.searchsorted(start_idx)
    run_ends = pos[end_idx[nearest_end]]
    counts = run_starts.searchsorted(run_ends + len(min_seeds) - size) - nearest_end
    # Matching reads the shared text on both sides of a segment, and its context if it is short.
    breaks = ~extends_right & (deltas > 1)
    breaks[-1] = True
    run_idx = sizes_to_offsets(breaks)[:-1]
    shared_from = pos[np.roll(breaks, 1)][run_idx]
    shared_until = pos[breaks][run_idx]

    def is_repeat(
        left: np.ndarray, right: np.ndarray, margin: np.ndarray | int
    ) -> np.ndarray:
        low = np.minimum(shared_from[left], pos[left] - margin)
        high = np.maximum(shared_until[right], pos[right] + margin) + size
        return _max_span_ends(*self_repeats, low) >= high

    last_end = end_idx[nearest_end + counts - 1]
    may_be_pending = seen_earlier[start_idx] & (
        covered_until[start_idx] < pos[last_end] + size
    )
    counts *= (seed[start_idx] >> 32) % num_passes == pass_idx
    is_candidate = bloom_filter.holds(seed) if bloom_filter else seen_earlier
    counts *= is_candidate[start_idx] & (
        may_be_pending | bool(bloom_filter) & ~is_repeat(start_idx, last_end, context)
    )
    mixed_seed = mix64(seed)
    for chunk in slice_by_size(counts, 32 * _BOUNDARY_BATCH_SIZE):
        pair_ends = concat_ranges(nearest_end[chunk], counts[chunk])
        pair_starts = np.arange(chunk.start, chunk.stop).repeat(counts[chunk])
        selected = np.flatnonzero(is_candidate[end_idx][pair_ends])
        pair_starts, pair_ends = pair_starts[selected], pair_ends[selected]
        left, right = start_idx[pair_starts], end_idx[pair_ends]
        n_words = word_offset[right] + size - word_offset[left]
        selected = cum_shared[right] - cum_shared[left] + 1 >= min_seeds.take(
            n_words, mode="clip"
        )
        selected = np.flatnonzero(selected & (doc_masks[left] & doc_masks[right] != 0))
        if bloom_filter:
            selected = selected[
                bloom_filter.holds(mixed_seed[left[selected]] + seed[right[selected]])
            ]
        left, right, n_words, pair_starts, pair_ends = (
            a[selected] for a in (left, right, n_words, pair_starts, pair_ends)
        )
        has_tandem_repeat = repeats_next[left] | repeats_prev[right]
        pending = (
            seen_earlier[left]
            & seen_earlier[right]
            & (covered_until[left] < pos[right] + size)
        )
        is_original = ~is_repeat(
            left, right, np.maximum(context - n_words * ~has_tandem_repeat, size)
        )
        selected = np.flatnonzero(pending | bool(bloom_filter) & is_original)
        left, right, n_words, pair_starts, pair_ends = (
            a[selected] for a in (left, right, n_words, pair_starts, pair_ends)
        )
        within_max_gap, can_extend_left, can_extend_right = (
            run_starts.take(pair_ends + lead, mode="clip")
            - run_ends.take(pair_starts - lag, mode="clip")
            <= max_gap - size
            for lag, lead in ((0, 0), (1, 0), (0, 1))
        )
        pending = within_max_gap & pending[selected]
        keys = mixed_seed[left] + seed[right]
        if not bloom_filter:
            yield distinct(
                np.stack([keys, seed[left], seed[right]])[:, pending].ravel()
            )
            continue
        content_hashes = hash_spans(boundary_hashes, left, right - left) + keys
        group_keys = content_hashes + mix64(
            (2 * doc_idx[left] + pending).view(np.uint64)
        )
        novel, is_representative = _flag_representative_segments(
            group_keys, word_offset[left] // n_words
        )
        novel, pending = novel & is_original[selected], pending & is_representative
        hashes = (
            values.view(np.int64) for values in (keys, seed[left], content_hashes)
        )
        neighbors = before[left] * can_extend_left, after[right] * can_extend_right
        columns = (
            *hashes,
            ids[left],
            word_offset[left],
            n_words,
            *neighbors,
            has_tandem_repeat[selected],
            novel,
            pending,
        )
        yield np.rec.fromarrays(
            [values[novel | pending] for values in columns], _SEGMENT_DTYPE
        )


def _build_bloom_filter(
    rows: DataFrame, extract_hashes: Callable[[Batches], Iterator[np.ndarray]]
) -> _PendingBloomFilter:
    """Build a Bloom filter small enough to broadcast. Excess hashes raise the false positive rate."""

    def shard_hashes(batches: Batches) -> Iterator[list]:
        for hashes in coalesce_arrays(extract_hashes(batches), _BUCKET_STRETCHES):
            yield pack_by_bucket(hashes, assign_shards(hashes, _FILTER_SHARDS))

    def build_shard(shard: pa.Table) -> pa.Table:
        hashes = distinct(unpack_binary(shard["hashes"], np.uint64))
        bits = min(FilterConfig.bits_per_insertion, max_shard_bits // len(hashes))
        words = FilterConfig(bits_per_insertion=bits).build(
            hashes, np.ones(len(hashes), np.int64)
        )
        return pa.table({"shard": shard["shard"][:1], "words": [words.tobytes()]})

    max_shard_bits = 8 * BROADCAST_BYTES // _FILTER_SHARDS
    shards = map_batches(rows, shard_hashes, "shard int, hashes binary").groupBy(
        "shard"
    )
    shard_bitsets = dict(
        shards.applyInArrow(build_shard, "shard int, words binary").collect()
    )
    words = [
        np.frombuffer(shard_bitsets.get(shard, bytes(8)), "u8")
        for shard in range(_FILTER_SHARDS)
    ]
    return _PendingBloomFilter(
        np.concatenate(words), sizes_to_offsets(list(map(len, words)))
    )


def _filter_pending_or_first(records: np.ndarray) -> np.ndarray:
    """Keep segments that are pending or come from their key's earliest document in ``records``."""
    order = np.argsort(records["key"])
    ids, keys, pending = (records[name][order] for name in (ID, "key", "pending"))
    return records.take(
        order[pending | (ids == _reduce_per_run(np.minimum, ids, keys))]
    )


def _as_source_candidates(records: np.ndarray) -> np.ndarray:
    records["pending"] = False
    return records


def _read_pending_segments(
    pass_idx: int, num_passes: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield one pass's stored pending segments, clearing ``novel`` to exclude them as sources."""
    for batch in batches:
        records = np.rec.fromarrays(
            [np.asarray(batch[name]) for name in _SEGMENT_DTYPE.names], _SEGMENT_DTYPE
        )
        records["novel"] = False
        yield records.compress(
            (records["opener"].view(np.uint64) >> 32) % num_passes == pass_idx
        )


def _pending_filter_hashes(
    pass_idx: int, num_passes: int, batches: Batches
) -> Iterator[np.ndarray]:
    for records in _read_pending_segments(pass_idx, num_passes, batches):
        keys, start_seeds = (
            records[name].view(np.uint64) for name in ("key", "opener")
        )
        yield distinct(np.concatenate([keys, start_seeds, keys - mix64(start_seeds)]))


def _group_by_key(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's segments up to its last pending document, and its earliest document id."""
    records = unpack_binary(bucket["stretches"], _SEGMENT_DTYPE)
    order = np.argsort(records["key"])
    ids, keys, pending = (records[name][order] for name in (ID, "key", "pending"))
    first = _reduce_per_run(np.minimum, ids, keys)
    last = _reduce_per_run(np.maximum, np.where(pending, ids, first), keys)
    mask = (first < last) & (ids <= last)
    return records.take(order[mask]), first[mask]


def _to_segment_table(
    records: np.ndarray, first: np.ndarray, selected: np.ndarray
) -> pa.Table:
    return pa.table(
        {name: records[name][selected] for name in _SEGMENT_DTYPE.names}
        | {"first": first[selected]}
    )


def _shared_in(bucket: pa.Table) -> pa.Table:
    records, first = _group_by_key(bucket)
    mask = np.where(records[ID] == first, records["novel"], records["pending"])
    return _to_segment_table(records, first, mask)


def _select_source_candidates(bucket: pa.Table) -> pa.Table:
    records, first = _group_by_key(bucket)
    # Skip a source if all pending segments share its adjacent word: longer segments match them.
    is_subsumed = np.zeros(len(records), bool)
    for side in "before", "after":
        low, high = (
            _reduce_per_run(
                ufunc,
                np.where(records["pending"], records[side], identity),
                records["key"],
            )
            for ufunc, identity in (
                (np.minimum, _UNBOUNDED_END),
                (np.maximum, -_UNBOUNDED_END - 1),
            )
        )
        is_subsumed |= (low == high) & (low == records[side]) & (low != 0)
    candidates = np.flatnonzero(records["novel"] & (records[ID] > first))
    candidates = candidates[
        np.lexsort([records[name][candidates] for name in ("place", ID, "content")])
    ]
    selected = candidates[
        run_start_mask(records["content"][candidates]) & ~is_subsumed[candidates]
    ]
    return _to_segment_table(records, first, selected)


@dataclass(frozen=True)
class SegmentFinder:
    """Finds candidate segments with their ``key``, ``content`` hash, ``place`` and ``words``."""

    _blocks: DataFrame
    _pair: Callable[..., Iterator[np.ndarray]]
    _text_bytes: int

    def first_holders(self) -> tuple[DataFrame, DataFrame]:
        """Return pending segments whose key occurs in an earlier document, and their sources.

        The sources are the novel segments of the earliest document for each key.
        """
        segments = self._met(None, _filter_pending_or_first, _shared_in)
        return segments.filter(f"{ID} > first"), segments.filter(f"{ID} = first")

    def later_holders(self, pending_df: DataFrame) -> DataFrame:
        """Return novel segments between a key's earliest document and its last in ``pending_df``.

        Segments are deduplicated by content, keeping the earliest. That one is also dropped if
        its preceding or following word matches that of every pending segment for the key.
        """
        return self._met(pending_df, _as_source_candidates, _select_source_candidates)

    def _met(
        self,
        pending_df: DataFrame | None,
        preprocess: Callable,
        reduce_bucket: Callable,
    ) -> DataFrame:
        def generate_pairs(
            pass_idx: int,
            num_passes: int,
            bloom_filter: _PendingBloomFilter | None,
            batches: Batches,
        ) -> Iterator:
            for batch in batches:
                for block in (batch.slice(row, 1) for row in range(batch.num_rows)):
                    yield from pair_fn(pass_idx, num_passes, bloom_filter, block)

        def estimate_count(batches: Batches) -> Iterator[list]:
            sample = generate_pairs(
                0, 32 * num_filters, broadcast_filter.value, batches
            )
            yield [
                [
                    32
                    * sum(
                        map(
                            len,
                            map(
                                preprocess,
                                coalesce_arrays(sample, _BUCKET_STRETCHES // 32),
                            ),
                        )
                    )
                ]
            ]

        def generate_candidates(
            pass_idx: int, num_passes: int, batches: Batches
        ) -> Iterator[np.ndarray]:
            records = generate_pairs(
                pass_idx, num_passes, broadcast_filter.value, batches
            )
            return map(preprocess, coalesce_arrays(records, _BUCKET_STRETCHES))

        def bucket_by_key(
            rows: DataFrame, extract_records: Callable, pass_idx: int
        ) -> DataFrame:
            def pack_records(batches: Batches) -> Iterator[list]:
                pass_records = extract_records(
                    pass_idx, num_passes * num_filters, batches
                )
                for records in coalesce_arrays(pass_records, _BUCKET_STRETCHES):
                    yield pack_by_bucket(records, records["key"] % num_buckets)

            return map_batches(rows, pack_records, "bucket int, stretches binary")

        blocks = self._blocks
        pair_fn = self._pair
        text_bytes = self._text_bytes
        sc = blocks.sparkSession.sparkContext
        result_dfs = []
        parallelism = sc.defaultParallelism
        segments_per_pass = max(
            text_bytes // _TEXT_BYTES_PER_SEGMENT_PER_PASS,
            parallelism * _BUCKET_STRETCHES,
        )
        num_filters = min(1 + text_bytes // _FILTER_TEXT_BYTES, _MOST_FILTERS)
        sides = (
            [(blocks, generate_candidates)]
            if pending_df is None
            else [(blocks, generate_candidates), (pending_df, _read_pending_segments)]
        )
        for filter_idx in range(num_filters):
            if pending_df is None:
                pending_filter = _build_bloom_filter(
                    blocks, partial(generate_pairs, filter_idx, num_filters, None)
                )
            else:
                pending_filter = _build_bloom_filter(
                    pending_df, partial(_pending_filter_hashes, filter_idx, num_filters)
                )
            broadcast_filter = sc.broadcast(pending_filter)
            if not filter_idx:
                estimated_count = (
                    map_batches(blocks, estimate_count, "n bigint")
                    .agg(F.sum("n"))
                    .first()[0]
                    or 0
                )
                num_passes = 1 + estimated_count // segments_per_pass
                num_buckets = 1 + estimated_count // num_passes // _BUCKET_STRETCHES
            for pass_idx in range(filter_idx, num_passes * num_filters, num_filters):
                records = union_all(bucket_by_key(*side, pass_idx) for side in sides)
                grouped = records.repartition(num_buckets, "bucket").groupBy("bucket")
                result_dfs.append(
                    materialize(
                        grouped.applyInArrow(reduce_bucket, _SHARED_SEGMENT_SCHEMA)
                    )
                )
            broadcast_filter.destroy()
        return union_all(result_dfs)


@contextmanager
def shared_segments(
    docs: DataFrame,
    covered: DataFrame,
    size: int,
    max_gap: int,
    context: int,
    min_seeds: np.ndarray,
) -> Iterator[SegmentFinder]:
    """Yield a ``SegmentFinder`` over hashed texts, valid only inside the ``with`` block.

    Seeds have ``size`` words, and a segment of n words needs ``min_seeds[n]`` shared seeds. It is
    ``pending`` if the shared runs at its ends are within ``max_gap`` words, earlier documents
    contain its boundaries, and the spans from ``first_word`` to ``end_word`` in ``covered`` leave
    at least one of its words uncovered.
    It is ``elastic`` if it starts or ends with a short tandem repeat. The adjacent word hashes
    ``before`` and ``after`` are 0 where no longer segment within ``max_gap`` can include them.

    A segment is ``novel`` unless it repeats one in the same document. A segment with unshared
    words is a repeat only if the adjacent shared text and every surrounding window of ``context``
    words are repeated too.
    """
    spark = docs.sparkSession
    text_bytes = total_text_bytes(docs)
    num_buckets = 1 + text_bytes // _BUCKET_TEXT_BYTES
    with temporary_tables(spark) as write_table:
        with temporary_tables(spark) as write_staging_table:
            sides = _find_boundaries(
                docs, size, num_buckets, write_staging_table
            ), _bucketed_spans(docs, covered, context, num_buckets)
            grouped = (
                union_all(sides)
                .repartition(-(-num_buckets // _NUM_PASSES), "bucket")
                .groupBy("bucket")
            )
            blocks = grouped.applyInArrow(
                _split_bucket_into_blocks, "bounds binary, spans binary"
            )
            blocks = write_table(blocks, _PARQUET_OPTIONS)
        pair_fn = partial(_pair_boundaries, size, max_gap, context, min_seeds)
        yield SegmentFinder(blocks, pair_fn, text_bytes)
