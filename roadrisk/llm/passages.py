"""Substring deduplication by collinear chaining: find passages repeated from earlier documents.

1. Seeds are word k-mers, subsampled by winnowing so that any shared run of ``seed_words +
   seed_window - 1`` words has a seed in common.
2. Seeds are bucketed by hash, and each is matched to its first occurrence in the corpus. A passage
   in a million documents therefore produces a million matches per seed rather than all pairs.
3. A document's matches with each source are chained using a Fenwick tree.
4. The words around each chain are fetched in tiles (fixed-size blocks of word hashes) and aligned.
5. Every seed of a repeated passage may first occur elsewhere, in fragments below the minimum
   length. Windows of ``min_words`` whose seeds all matched, but which do not occur in their
   sources, are therefore compared with each other. This recovers exact duplicates missed by step 2.
6. Segments that still have a word not covered by any passage are compared with all earlier segments
   that start and end with the same ``bound_words`` words, without winnowing. This recovers near
   duplicates missed by steps 1 and 2. A segment below the minimum length is extended to the
   matching words around it, but only against the first document containing it, because any common
   line is such a segment. Later documents are compared only if their word sets do not rule out a
   passage.

"Earlier" means a smaller ``doc_id``, and that occurrence is kept. Repeats within one document are
not removed. Words are runs of letters and digits, with A-Z lowercased. Null text has no words, rows
with a null id are ignored, and only one row per id is used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce
from itertools import product, takewhile
from operator import and_, or_, sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    struct,
    when,
)

from roadrisk.llm.arrays import (
    pack_by_bucket,
    coalesce_arrays,
    parent_indices_at,
    concat_ranges,
    run_start_mask,
    unpack_binary,
)
from roadrisk.llm.batches import (
    ID,
    TEXT,
    Batches,
    annotate,
    map_batches,
    map_rows,
    deduplicate_by_id,
    iter_text_blocks,
)
from roadrisk.llm.chaining import (
    Anchor,
    align,
    chain_anchors,
    align_global,
    merge_overlaps,
    extend_alignment,
)
from roadrisk.llm.hashed_texts import total_text_bytes, hash_texts, iter_hashed_blocks
from roadrisk.llm.stretches import shared_segments
from roadrisk.llm.word_sets import (
    WORD_SET_COLUMNS,
    edit_distance_lower_bound,
    extension_upper_bound,
    with_word_sets,
)
from roadrisk.llm.words import Words, hash_spans, remove_word_spans
from roadrisk.runtime import (
    SHUFFLE_CLEANUP_CONF,
    broadcast_if_small,
    materialize,
    session_settings,
    create_small_df,
    temporary_tables,
)

_EPSILON = 1e-9
_TILE_WORDS = 64
_BLANK_TILE = bytes(4 * _TILE_WORDS)
_OCCURRENCE_DTYPE = np.dtype([("seed", "i8"), (ID, "i8"), ("place", "i4")])
_BUCKET_TEXT_BYTES = 4 << 20
_SEED_BATCH_SIZE = 1 << 18
_PASSAGE_SCHEMA = (
    "first_word int, end_word int, source_doc_id bigint, source_first_word int, "
    "source_end_word int, edits int"
)


@dataclass(frozen=True)
class PassageConfig:
    """Matching settings. A passage needs at least ``min_words`` words and ``min_identity`` identity."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    seed_window: int = 15
    gap_cost: float = 0.04
    max_gap: int = 30

    def tiles(self, first: int, last: int) -> range:
        """Return the tile indices covering every ``min_words`` window around a chain's seeds."""
        margin = self.min_words + self.seed_window
        return range(
            max(first - margin, 0) // _TILE_WORDS, (last + margin) // _TILE_WORDS + 1
        )

    @property
    def piece_words(self) -> int:
        """Maximum piece length; longer passages are detected in pieces.

        A piece can span two matches that are each just below the minimum length.
        """
        return int(2 * self.min_words / self.min_identity)

    @cached_property
    def bound_words(self) -> int:
        """Length of the exact match every passage must contain, however its edits are distributed."""
        lengths = np.arange(self.min_words, self.piece_words + 1)
        max_edits = np.floor(lengths * (1 - self.min_identity) + _EPSILON)
        return int(
            min(self.seed_words, *np.ceil((lengths - max_edits) / (max_edits + 1)))
        )

    @property
    def widened_words(self) -> range:
        """Lengths at which a short segment can first qualify as a passage when extended."""
        max_length = int((self.min_words + self.bound_words) / self.min_identity)
        return range(self.min_words, max_length + 1)

    @property
    def least_seeds(self) -> np.ndarray:
        """Minimum count of shared ``bound_words``-grams, indexed by piece or source length."""
        size = self.bound_words
        lengths = np.arange(int(self.piece_words / self.min_identity) + 1).clip(
            self.min_words
        )
        return np.ceil(
            lengths * (1 - size * (1 - self.min_identity)) - size + 1 - _EPSILON
        )


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_seeds(config: PassageConfig, batches: Batches) -> Iterator[list]:
    for block, texts in iter_text_blocks(batches):
        words = Words.of(texts)
        kmer_starts = np.arange(max(len(words) - config.seed_words + 1, 0))
        hashes = hash_spans(words.hashes, kmer_starts, config.seed_words)
        windows, _ = words.window_starts(config.seed_words + config.seed_window - 1)
        positions = _minimizers(hashes, config.seed_window)[windows]
        positions = positions[run_start_mask(positions)]
        seeds = hashes[positions].view(np.int64)
        doc_indices = parent_indices_at(words.bounds, positions)
        positions = positions - words.bounds[doc_indices]
        # In long repeats of one or two words, one seed per half window is enough.
        half_window = max(config.seed_window // 2, 1)
        is_run_start = (
            run_start_mask(seeds)
            | run_start_mask(doc_indices)
            | (np.diff(positions, prepend=0) > half_window)
        )
        keep_mask = (
            is_run_start
            | np.roll(is_run_start, -1)
            | run_start_mask(positions // half_window)
        )
        yield [
            seeds[keep_mask],
            block[ID].to_numpy()[doc_indices[keep_mask]],
            positions[keep_mask],
        ]


def _match_bucket_seeds(bucket: pa.Table) -> pa.Table:
    """Match each seed to its first occurrence, skipping seeds that occur in only one document."""
    occurrences = unpack_binary(bucket["seeds"], _OCCURRENCE_DTYPE)
    order = np.argsort(occurrences["seed"])
    is_run_start = run_start_mask(occurrences["seed"][order])
    occurrences = occurrences.take(order[~(is_run_start & np.roll(is_run_start, -1))])
    occurrences = occurrences.take(
        np.lexsort([occurrences[name] for name in reversed(_OCCURRENCE_DTYPE.names)])
    )
    run_starts = np.flatnonzero(run_start_mask(occurrences["seed"]))
    counts = np.diff(run_starts, append=len(occurrences)) - 1
    counts *= occurrences[ID][run_starts] < occurrences[ID][run_starts + counts]
    sides = occurrences.take(concat_ranges(run_starts + 1, counts)), occurrences.take(
        run_starts.repeat(counts)
    )
    columns = [side[name] for side in sides for name in (ID, "place")]
    return pa.table(columns, [ID, "place", "source", "origin"])


def _match_first_occurrences(
    rows: DataFrame, extract_seeds: Callable, num_buckets: int
) -> DataFrame:
    """Match each later occurrence of a seed (``place``) to its first (``source``, ``origin``).

    ``extract_seeds`` maps batches of ``rows`` to arrays of seeds, document ids and positions.
    """

    def pack_seeds(batches: Batches) -> Iterator[list]:
        records = (
            np.rec.fromarrays(columns, _OCCURRENCE_DTYPE)
            for columns in extract_seeds(batches)
        )
        for seeds in coalesce_arrays(records, _SEED_BATCH_SIZE):
            yield pack_by_bucket(seeds, seeds["seed"] % num_buckets)

    grouped = map_batches(rows, pack_seeds, "bucket int, seeds binary").groupBy(
        "bucket"
    )
    return grouped.applyInArrow(
        _match_bucket_seeds, f"{ID} bigint, place int, source bigint, origin int"
    )


def _chain_matches(config: PassageConfig, rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        anchors_by_source: dict[int, set[Anchor]] = defaultdict(set)
        for source, pos, source_pos in row["matches"]:
            anchors_by_source[source].add((pos, source_pos))
        chains, tiles = [], set()
        for source, anchors in sorted(anchors_by_source.items()):
            for chain in chain_anchors(
                list(anchors), config.seed_words, config.gap_cost
            ):
                chains.append((source, np.array(chain, np.int32).tobytes()))
                for doc_id, first, last in zip((row[ID], source), chain[0], chain[-1]):
                    tiles.update((doc_id, tile) for tile in config.tiles(first, last))
        yield row[ID], chains, sorted(tiles)


def _extract_tiles(batches: Batches) -> Iterator[list]:
    """Yield tiles of 32-bit word hashes whose index modulo 64 is set in the ``wanted`` bitmask."""
    for block, hashes, bounds in iter_hashed_blocks(batches):
        counts = -(-np.diff(bounds) // _TILE_WORDS)
        doc_indices = np.repeat(np.arange(len(block)), counts)
        tile_indices = concat_ranges(np.zeros_like(counts), counts)
        is_requested = (
            block["wanted"].to_numpy()[doc_indices] >> tile_indices % 64 & 1 == 1
        )
        doc_indices = doc_indices[is_requested]
        tile_indices = tile_indices[is_requested]
        starts = bounds[doc_indices] + tile_indices * _TILE_WORDS
        spans = zip(starts, np.minimum(starts + _TILE_WORDS, bounds[doc_indices + 1]))
        yield [
            block[ID].take(doc_indices),
            tile_indices,
            [hashes[first:end].tobytes() for first, end in spans],
        ]


def _find_uncovered_windows(
    text: np.ndarray,
    sources: np.ndarray,
    positions: np.ndarray,
    passages: list,
    config: PassageConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start of each window with a matched seed in every ``seed_window`` k-mers.

    Windows that both lie within one of the ``passages`` and occur in ``sources`` are excluded.
    ``positions`` holds the sorted positions of the matched seeds.
    """
    size = config.min_words
    margin = config.seed_window - 1
    gap_indices = np.flatnonzero(np.diff(positions) > config.seed_window)
    run_starts = np.maximum(positions[[0, *gap_indices + 1]] - margin, 0)
    run_ends = np.minimum(
        positions[[*gap_indices, -1]] + margin + config.seed_words, len(text)
    )
    starts = concat_ranges(run_starts, np.maximum(run_ends - run_starts - size + 1, 0))
    if not len(starts):
        return starts, starts.astype(np.int32)
    hashes = hash_spans(text, starts, size)
    source_hashes = np.sort(
        hash_spans(sources, np.arange(len(sources) - size + 1), size)
    )
    is_uncovered = source_hashes.searchsorted(hashes) == source_hashes.searchsorted(
        hashes, "right"
    )
    passage_ends = np.zeros(len(text), np.int64)
    for first, end, *_ in sorted(passages):
        passage_ends[first] = end
    is_uncovered |= np.maximum.accumulate(passage_ends)[starts] < starts + size
    return hashes[is_uncovered].view(np.int64), starts[is_uncovered].astype(np.int32)


def _align_documents(config: PassageConfig, rows: Iterator[dict]) -> Iterator[tuple]:
    """Align each document's chains and yield its passages and uncovered windows."""
    for row in rows:
        tiles = {(tile["holder"], tile["tile"]): tile["words"] for tile in row["tiles"]}
        last_tile = max(tile for doc_id, tile in tiles if doc_id == row[ID])
        doc_buffer = b"".join(
            tiles.get((row[ID], tile), _BLANK_TILE) for tile in range(last_tile + 1)
        )
        words, passages, sources, seed_positions = (
            memoryview(doc_buffer).cast("I"),
            [],
            set(),
            [],
        )
        for chain in row["chains"]:
            anchors = memoryview(chain["anchors"]).cast("i").tolist()
            positions, source_positions = anchors[0::2], anchors[1::2]
            seed_positions += positions
            if chain["source"] == row[ID]:
                continue
            span, source_span = (
                config.tiles(side[0], side[-1])
                for side in (positions, source_positions)
            )
            offset, source_offset = (
                span.start * _TILE_WORDS,
                source_span.start * _TILE_WORDS,
            )
            source = b"".join(
                [tiles.get((chain["source"], tile), b"") for tile in source_span]
            )
            sources.add(source)
            for first, end, source_first, source_end, edits in align(
                words[offset : span.stop * _TILE_WORDS],
                memoryview(source).cast("I"),
                [
                    (pos - offset, source_pos - source_offset)
                    for pos, source_pos in zip(positions, source_positions)
                ],
                config.min_identity,
                config.max_gap,
            ):
                if end - first >= config.min_words:
                    source_bounds = (
                        source_first + source_offset,
                        source_end + source_offset,
                    )
                    passages.append(
                        (
                            first + offset,
                            end + offset,
                            chain["source"],
                            *source_bounds,
                            edits,
                        )
                    )
        texts = (
            np.frombuffer(hashes, np.uint32)
            for hashes in (doc_buffer, bytes(4).join(sources))
        )
        yield row[ID], passages, *_find_uncovered_windows(
            *texts, np.sort(seed_positions), passages, config
        )


def _explode_windows(batches: Batches) -> Iterator[list]:
    for batch in batches:
        seeds, positions = (
            batch[name].flatten().to_numpy() for name in ("seed", "place")
        )
        yield [
            seeds,
            batch[ID].to_numpy().repeat(batch["seed"].value_lengths().to_numpy()),
            positions,
        ]


def _find_exact_passages(aligned: DataFrame, size: int, num_buckets: int) -> DataFrame:
    """Match identical uncovered windows and merge those that overlap on the same diagonal."""
    matches = _match_first_occurrences(
        aligned.drop("passages"), _explode_windows, num_buckets
    ).filter(f"{ID} > source")
    matches = matches.withColumn("shift", expr("origin - place"))
    diagonal_window = Window.partitionBy(ID, "source", "shift").orderBy("place")
    is_run_start = col("place") - lag("place").over(diagonal_window) > size
    return (
        matches.withColumn("run", count_if(is_run_start).over(diagonal_window))
        .groupBy(ID, "source", "shift", "run")
        .agg(
            F.min("place").alias("first_word"),
            (F.max("place") + size).alias("end_word"),
        )
        .selectExpr(
            ID,
            "first_word",
            "end_word",
            "source",
            "first_word + shift",
            "end_word + shift",
            "0",
        )
    )


def _select_minimum_cover(rows: Iterator[dict]) -> Iterator[tuple]:
    """Yield the smallest subset of each document's passages that covers the same words."""
    for row in rows:
        cover = []
        for first, end, *source in sorted(
            row["passages"], key=lambda p: (p[0], -p[1], p[-1], p)
        ):
            if not cover or end > cover[-1][1]:
                if len(cover) > 1 and first <= cover[-2][1]:
                    cover.pop()
                cover.append((first, end, *source))
        yield from ((row[ID], *passage) for passage in cover)


def _build_chains(
    docs: DataFrame, config: PassageConfig, num_buckets: int
) -> DataFrame:
    """Return each matched document's ``chains`` and the ``tiles`` needed to align them."""
    # A document has fewer matches than words, so group size is bounded by document length.
    matches = _match_first_occurrences(
        docs, partial(_extract_seeds, config), num_buckets
    ).groupBy(ID)
    return map_rows(
        matches.agg(collect_list(array("source", "place", "origin")).alias("matches")),
        partial(_chain_matches, config),
        f"{ID} bigint, chains array<struct<source: bigint, anchors: binary>>, "
        "tiles array<struct<holder: bigint, tile: int>>",
    )


def _join_tile_words(hashed_docs: DataFrame, df: DataFrame, *keys: str) -> DataFrame:
    """Add the word hashes (``words``) to each entry of the ``tiles`` column of ``df``."""
    tile_requests = df.select(*keys, inline("tiles"))
    bitmask = expr("bit_or(shiftleft(1L, tile % 64)) AS wanted")
    tile_masks = broadcast_if_small(
        tile_requests.groupBy(col("holder").alias(ID)).agg(bitmask)
    )
    requested_docs = hashed_docs.join(tile_masks, ID)
    tiles = map_batches(
        requested_docs, _extract_tiles, "holder bigint, tile int, words binary"
    )
    fetched = tile_requests.join(tiles, ["holder", "tile"]).groupBy(*keys)
    fetched = fetched.agg(
        collect_list(struct("holder", "tile", "words")).alias("tiles")
    )
    return df.drop("tiles").join(fetched, list(keys))


def _align_chains(
    hashed_docs: DataFrame, chains: DataFrame, config: PassageConfig
) -> DataFrame:
    return map_rows(
        _join_tile_words(hashed_docs, chains, ID),
        partial(_align_documents, config),
        f"{ID} bigint, passages array<struct<{_PASSAGE_SCHEMA}>>, seed array<bigint>, place array<int>",
    )


def _assemble_tiles(tiles: list[dict], doc_id: int) -> memoryview:
    """Assemble a document's word hashes at their original positions, zero-filling unfetched tiles."""
    doc_tiles = {
        tile["tile"]: tile["words"] for tile in tiles if tile["holder"] == doc_id
    }
    words = b"".join(
        doc_tiles.get(tile, _BLANK_TILE) for tile in range(max(doc_tiles) + 1)
    )
    return memoryview(words).cast("I")


def _repeat_length(words: memoryview, size: int) -> int:
    """Return the offset of the last contiguous repeat of the first ``size`` words, or 0 if none."""
    if words[0] not in words[1 : size + 1]:
        return 0
    last_repeat, pos = 0, 1
    while pos <= last_repeat + size:
        if words[pos : pos + size] == words[:size]:
            last_repeat = pos
        pos += 1
    return last_repeat


def _candidate_spans(
    text: memoryview, source: memoryview, pairs: list, config: PassageConfig
) -> set:
    """Extend span pairs over adjacent matching words and drop those that share too few seeds.

    Each pair is also tried after trimming leading or trailing repeats that only one side has.
    """
    size, sides = config.bound_words, (text, source)

    @cache
    def get_repeat_lengths(side: int, first: int, end: int) -> list[int]:
        return [
            _repeat_length(sides[side][first:end][::direction], size)
            for direction in (1, -1)
        ]

    @cache
    def count_matching_words(pos: int, source_pos: int, direction: int) -> int:
        word_pairs = (
            zip(text[pos::direction], source[source_pos::direction])
            if min(pos, source_pos) >= 0
            else ()
        )
        return sum(
            1 for _ in takewhile(lambda words: words[0] == words[1] != 0, word_pairs)
        )

    @cache
    def get_seed_mask(diagonal: int) -> int:
        low = max(-diagonal, 0)
        high = max(min(len(text), len(source) - diagonal), -diagonal, 0)
        is_match = np.equal(text[low:high], source[low + diagonal : high + diagonal])
        bits = (
            int.from_bytes(np.packbits(is_match, bitorder="little").tobytes(), "little")
            << low
        )
        return reduce(and_, [bits >> step for step in range(size)])

    def passes_prefilter(
        first: int, end: int, source_first: int, source_end: int
    ) -> bool:
        length = max(end - first, source_end - source_first)
        max_edits = int(length * (1 - config.min_identity) + _EPSILON)
        low, high = sorted((source_first - first, source_end - end))
        band_margin = (max_edits - high + low) // 2
        if end - first < config.min_words or band_margin < 0:
            return end - first < config.min_words
        if (
            len(set(text[first:end]).difference(source[source_first:source_end]))
            > max_edits
        ):
            return False
        seed_mask = (
            reduce(
                or_,
                map(get_seed_mask, range(low - band_margin, high + band_margin + 1)),
            )
            >> first
        )
        return (seed_mask & (1 << end - first) - 1).bit_count() > length - size * (
            max_edits + 1
        )

    extended_spans = set()
    for first, end, source_first, source_end in pairs:
        repeat_diffs = map(
            sub,
            get_repeat_lengths(0, first, end),
            get_repeat_lengths(1, source_first, source_end),
        )
        for left_trim, right_trim in product(
            *[{(0, 0), (max(n, 0), max(-n, 0))} for n in repeat_diffs]
        ):
            i = first + left_trim[0]
            x = end - right_trim[0]
            j = source_first + left_trim[1]
            y = source_end - right_trim[1]
            if min(x - i, y - j) >= size:
                left = count_matching_words(i - 1, j - 1, -1)
                right = count_matching_words(x, y, 1)
                extended_spans.add((i - left, x + right, j - left, y + right))
    return {spans for spans in extended_spans if passes_prefilter(*spans)}


def _verify_candidates(config: PassageConfig, rows: Iterator[dict]) -> Iterator[tuple]:
    """Align the candidate ``spans`` of each document-source pair and yield qualifying passages."""
    extension_lengths = config.widened_words
    for row in rows:
        text, source = (
            _assemble_tiles(row["tiles"], row[id_column])
            for id_column in (ID, "source")
        )
        alignments = []
        candidates = _candidate_spans(text, source, row["spans"], config)
        for spans in sorted(candidates, key=lambda spans: (spans[0], -spans[1], spans)):
            if alignments and spans[1] <= alignments[-1].end:
                continue
            alignment = align_global(text, source, spans)
            if alignment.end - alignment.first < config.min_words:
                extensions = extend_alignment(
                    text, source, alignment, extension_lengths, config.min_identity
                )
                alignment = max(
                    extensions,
                    key=lambda ext: (ext.end - ext.first, -ext.edits),
                    default=None,
                )
            if alignment and alignment.identity >= config.min_identity:
                while alignments and alignment.first <= alignments[-1].first:
                    alignments.pop()
                alignments.append(alignment)
        for first, end, *rest in merge_overlaps(
            text, source, alignments, config.min_identity
        ):
            yield row[ID], first, end, row["source"], *rest


def _verified(
    hashed_docs: DataFrame, pairs: DataFrame, config: PassageConfig
) -> DataFrame:
    def build_tiles_expr(id_column: str, first: str, words: str) -> str:
        margin = f"greatest({config.widened_words.stop} - IF({is_variable_length}, 0, {words}), 0)"
        low = f"greatest({first} - {margin}, 0)"
        high = f"({first} + {words} + {margin})"
        tile_indices = (
            f"sequence(int({low} DIV {_TILE_WORDS}), int({high} DIV {_TILE_WORDS}))"
        )
        return (
            f"transform({tile_indices}, n -> struct({id_column} AS holder, n AS tile))"
        )

    is_variable_length = "elastic OR source_elastic"
    required_tiles = f"{build_tiles_expr(ID, 'place', 'words')} || {build_tiles_expr('source', 'origin', 'source_words')}"
    max_edits = greatest("words", "source_words") * (1 - config.min_identity)
    filtered_pairs = pairs.filter(
        expr(f"IF({is_variable_length}, 0, abs(words - source_words))")
        <= max_edits + _EPSILON
    )
    # If the adjacent word also matches, a longer segment pair already contains this one.
    for side in "before", "after":
        filtered_pairs = filtered_pairs.filter(f"{side} = 0 OR {side} <> source_{side}")
    candidates = filtered_pairs.groupBy(ID, "source").agg(
        expr(
            "collect_list(array(place, place + words, origin, origin + source_words)) AS spans"
        ),
        expr(f"array_distinct(flatten(collect_set({required_tiles}))) AS tiles"),
    )
    candidates = materialize(candidates)
    schema = f"{ID} bigint, {_PASSAGE_SCHEMA}"
    if candidates.isEmpty():
        return create_small_df(hashed_docs.sparkSession, [], schema)
    # These rows are small but expensive to process, so Spark would use too few partitions.
    num_partitions = max(
        candidates.rdd.getNumPartitions(),
        hashed_docs.sparkSession.sparkContext.defaultParallelism,
    )
    candidates = _join_tile_words(hashed_docs, candidates, ID, "source").repartition(
        num_partitions, "source", ID
    )
    return materialize(
        map_rows(candidates, partial(_verify_candidates, config), schema)
    )


def _collect_covered_spans(passages: DataFrame) -> DataFrame:
    spans = expr("sort_array(collect_set(struct(first_word, end_word))) AS covered")
    return passages.groupBy(ID).agg(spans)


def _alias_as_source(segments: DataFrame, *extra_columns: str) -> DataFrame:
    names = "words", "elastic", "before", "after", *extra_columns
    renamed = (f"{name} AS source_{name}" for name in names)
    return segments.selectExpr("key", f"{ID} AS source", "place AS origin", *renamed)


def _find_candidate_pairs(
    hashed_docs: DataFrame,
    query_segments: DataFrame,
    source_segments: DataFrame,
    config: PassageConfig,
) -> DataFrame:
    """Join query segments to earlier source segments on ``key``, pruning by an edit distance bound."""
    queries, sources = (
        with_word_sets(hashed_docs, side, config.bound_words)
        for side in (query_segments, source_segments)
    )
    # After its repeats are trimmed, a segment may be short enough to be extended.
    extended_length = when(
        col("elastic"), config.widened_words.stop / config.min_identity
    )
    max_length = greatest(
        greatest("words", "source_words") + extension_upper_bound(), extended_length
    )
    within_edit_limit = edit_distance_lower_bound() <= max_length * (
        1 - config.min_identity + _EPSILON
    )
    pairs = queries.join(_alias_as_source(sources, *WORD_SET_COLUMNS), "key")
    return pairs.filter(expr(f"source < {ID}") & within_edit_limit)


def _find_missed_passages(
    hashed_docs: DataFrame, found: DataFrame, config: PassageConfig
) -> DataFrame:
    """Find passages containing words not covered by the passages in ``found``."""
    segment_params = (
        config.bound_words,
        config.piece_words,
        config.widened_words.stop,
        config.least_seeds,
    )
    is_covered = "exists(covered, span -> span.first_word <= place AND place + words <= span.end_word)"
    with shared_segments(hashed_docs, found, *segment_params) as segments:
        pending, first_occurrences = segments.first_holders()
        # Matching the first occurrence resolves a near-duplicate group without pairwise comparison.
        verified = _verified(
            hashed_docs,
            pending.join(_alias_as_source(first_occurrences), "key"),
            config,
        )
        unresolved = pending.filter(f"words >= {config.min_words}").join(
            _collect_covered_spans(verified), ID, "left"
        )
        unresolved = materialize(
            unresolved.filter(f"{is_covered} IS NOT TRUE").drop("covered")
        )
        if unresolved.isEmpty():
            return verified
        later_occurrences = segments.later_holders(unresolved)
    return verified.union(
        _verified(
            hashed_docs,
            _find_candidate_pairs(hashed_docs, unresolved, later_occurrences, config),
            config,
        )
    )


def find_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that exactly or nearly duplicates part of an earlier document.

    Columns: ``doc_id``, ``first_word``, ``end_word``, the same three prefixed with ``source_``, and
    ``edits``. End offsets are exclusive. A passage is omitted if other passages in the same
    document cover it.
    """
    docs = deduplicate_by_id(docs.select(col(ID).cast("bigint"), TEXT)).dropna()
    spark = docs.sparkSession
    with session_settings(spark, SHUFFLE_CLEANUP_CONF), temporary_tables(
        spark
    ) as store_hashes:
        hashed_docs = hash_texts(docs, store_hashes)
        num_buckets = 1 + total_text_bytes(hashed_docs) // _BUCKET_TEXT_BYTES
        with temporary_tables(spark) as store:
            aligned = store(
                _align_chains(
                    hashed_docs, store(_build_chains(docs, config, num_buckets)), config
                )
            )
            exact_passages = _find_exact_passages(
                aligned, config.min_words, num_buckets
            )
            passages = materialize(
                aligned.select(ID, inline("passages")).union(exact_passages)
            )
        passages = passages.union(_find_missed_passages(hashed_docs, passages, config))
    passages_by_doc = passages.groupBy(ID).agg(
        collect_list(array(passages.columns[1:])).alias("passages")
    )
    return map_rows(
        passages_by_doc, _select_minimum_cover, f"{ID} bigint, {_PASSAGE_SCHEMA}"
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for every row, with passages from ``find_passages`` removed."""

    def remove_spans(texts: list[bytes], spans: pa.Array) -> Sequence:
        return [
            [
                remove_word_spans(t, row) if row else t
                for t, row in zip(texts, spans.to_pylist())
            ]
        ]

    spans = passages.groupBy(ID).agg(
        expr("collect_list(array(first_word, end_word)) AS spans")
    )
    docs_with_spans = docs.select(ID, TEXT).join(broadcast_if_small(spans), ID, "left")
    return annotate(docs_with_spans, remove_spans, f"{TEXT} string", reads=("spans",))
