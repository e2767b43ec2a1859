"""Benchmark decontamination: find test phrases in training text with an FM-index per shard.

Each task splits its documents into shards, indexes each shard's words and searches the index for
every benchmark n-gram. The corpus is never shuffled. Words are runs of letters, digits and
non-ASCII characters, with A-Z lowercased, and are compared by 64-bit hash.

Null document or item text is treated as empty. Each input row produces one result row, including
duplicates. Items that share an id count as one, and a null id is reported as the empty string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from roadrisk.llm.arrays import (
    distinct,
    to_list_array,
    merge_spans,
    parent_indices_at,
    concat_ranges,
    to_struct_array,
)
from roadrisk.llm.batches import ID, TEXT, annotate, as_bytes, column
from roadrisk.llm.fm_index import FMIndex
from roadrisk.llm.words import Words, remove_word_spans
from roadrisk.runtime import materialize

FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word: int, end_word: int>>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the contamination search.

    ``window`` is the phrase length in words. A shorter, non-empty item is a single phrase.

    The benchmark is broadcast in blocks of about ``benchmark_bytes``, with one pass over the corpus
    per block. Neither ``benchmark_bytes`` nor ``shard_bytes`` affects the result.
    """

    window: int = 10
    shard_bytes: int = 2 << 20
    benchmark_bytes: int = 8 << 20


@dataclass(frozen=True)
class _BenchmarkPhrases:
    """The n-grams of a block of benchmark items, encoded as indices into ``vocabulary``."""

    item_ids: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkPhrases:
        words = Words.of(as_bytes(items[TEXT]))
        sizes = np.minimum(words.counts, window)
        phrase_counts = (words.counts - sizes + 1) * (sizes > 0)
        word_ids, vocabulary = pd.factorize(words.hashes)
        item_indices = np.repeat(np.arange(len(items)), phrase_counts)
        starts = concat_ranges(words.bounds[:-1], phrase_counts)
        return cls(
            items["item_id"].to_pylist(),
            vocabulary,
            word_ids,
            starts,
            sizes[item_indices],
            item_indices,
        )


def _benchmark_blocks(
    benchmark_df: DataFrame, config: SearchConfig
) -> Iterator[_BenchmarkPhrases]:
    items_df = benchmark_df.select(col("item_id").cast("string"), TEXT).fillna("")
    total_bytes = (
        items_df.agg(F.sum(octet_length(TEXT) + octet_length("item_id") + 8)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / config.benchmark_bytes)
    for block_id in range(num_blocks):
        block_df = items_df.where(
            pmod(xxhash64("item_id", TEXT), lit(num_blocks)) == block_id
        )
        yield _BenchmarkPhrases.of(block_df.distinct().toArrow(), config.window)


def _index(words: Words) -> tuple[FMIndex, pd.Index]:
    """Index a shard. Each text ends with a unique separator, so no match spans two texts."""
    word_ids, vocabulary = pd.factorize(words.hashes)
    separators = len(vocabulary) + np.arange(len(words.counts))
    symbols = np.insert(word_ids.astype(np.int32), words.bounds[1:], separators)
    return FMIndex(symbols), pd.Index(vocabulary)


def _search_shard(
    phrases_bc: Broadcast,
    texts: list[bytes],
    prev_item_ids: pa.Array | None = None,
    prev_spans: pa.Array | None = None,
) -> list:
    phrases: _BenchmarkPhrases = phrases_bc.value
    words = Words.of(texts)
    index, vocabulary = _index(words)
    doc_offsets = words.bounds + np.arange(len(words.bounds))

    symbols = vocabulary.get_indexer(phrases.vocabulary)[phrases.words]
    first_rows, counts = index.search(symbols, phrases.starts, phrases.sizes)
    matched_phrases = np.flatnonzero(counts)
    # Identical phrases share a suffix array range, so deduplicate them to locate each only once.
    matches = np.stack([first_rows, counts, phrases.sizes], axis=1)[matched_phrases]
    matches, phrase_to_match = np.unique(matches, axis=0, return_inverse=True)
    first_rows, counts, sizes = matches.T
    match_indices = np.repeat(np.arange(len(matches)), counts)
    starts = index.locate(concat_ranges(first_rows, counts))
    ends = starts + sizes[match_indices]

    items_by_match = [set() for _ in matches]
    for match_idx, item_idx in zip(
        phrase_to_match.ravel().tolist(), phrases.items[matched_phrases].tolist()
    ):
        items_by_match[match_idx].add(phrases.item_ids[item_idx])
    items_by_doc = [set() for _ in texts]
    for pair_key in distinct(
        match_indices * len(texts) + parent_indices_at(doc_offsets, starts)
    ).tolist():
        items_by_doc[pair_key % len(texts)] |= items_by_match[pair_key // len(texts)]

    if prev_spans is not None:
        items_by_doc = [
            new.union(prev)
            for new, prev in zip(items_by_doc, prev_item_ids.to_pylist())
        ]
        span_offsets = np.repeat(
            doc_offsets[:-1], prev_spans.value_lengths().to_numpy()
        )
        prev_starts, prev_ends = (
            f.to_numpy() + span_offsets for f in prev_spans.flatten().flatten()
        )
        starts = np.append(starts, prev_starts)
        ends = np.append(ends, prev_ends)

    starts, ends = merge_spans(starts, ends)
    doc_indices = parent_indices_at(doc_offsets, starts)
    spans = to_struct_array(
        first_word=starts - doc_offsets[doc_indices],
        end_word=ends - doc_offsets[doc_indices],
    )
    n_hit = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
    item_ids = [sorted(items) for items in items_by_doc]
    return [
        words.counts,
        n_hit,
        item_ids,
        to_list_array(starts.searchsorted(doc_offsets), spans),
    ]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    keep: Sequence[str] = (ID,),
) -> DataFrame:
    """Find each document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    Returns the ``keep`` columns, followed by ``n_words``, ``n_hit`` (words covered by any phrase
    match), ``item_ids`` (sorted as strings) and the merged removal ``spans`` as word offsets.
    """
    sc = docs_df.sparkSession.sparkContext
    annotate_shards = partial(
        annotate, added=FINDINGS_SCHEMA, block_bytes=config.shard_bytes
    )
    blocks = _benchmark_blocks(benchmark_df, config)
    phrases_bc = sc.broadcast(next(blocks))
    prev_cols = ()
    for next_block in blocks:
        search_fn = partial(_search_shard, phrases_bc)
        docs_df = materialize(
            annotate_shards(
                docs_df,
                search_fn,
                keep=[*dict.fromkeys([*keep, TEXT])],
                reads=prev_cols,
            )
        )
        phrases_bc.unpersist()
        phrases_bc = sc.broadcast(next_block)
        prev_cols = ("item_ids", "spans")
    return annotate_shards(
        docs_df, partial(_search_shard, phrases_bc), keep=keep, reads=prev_cols
    )


def _with_findings(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Add findings, packing non-text columns into a ``rest`` struct to avoid name collisions."""
    other_cols = [column(name) for name in docs_df.columns if name != TEXT]
    packed_df = docs_df.select(struct(*other_cols).alias("rest"), TEXT)
    return find_contamination(packed_df, benchmark_df, config, keep=("rest", TEXT))


def _restore_columns(packed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return packed_df.select(
        *(n if n == TEXT else col("rest")[n].alias(n) for n in columns)
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the documents that contain no benchmark phrase, unchanged."""
    return _restore_columns(
        _with_findings(docs_df, benchmark_df, config).where("n_hit = 0"),
        docs_df.columns,
    )


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_hit`` and ``text`` with contaminated spans removed."""

    def remove_spans(texts: list[bytes], spans: pa.Array) -> list:
        doc_spans = (
            [tuple(span.values()) for span in row] for row in spans.to_pylist()
        )
        return [
            [
                remove_word_spans(text, row) if row else text
                for text, row in zip(texts, doc_spans)
            ]
        ]

    findings_df = find_contamination(docs_df, benchmark_df, config, keep=(ID, TEXT))
    return annotate(
        findings_df, remove_spans, f"{TEXT} string", (ID, "n_hit"), reads=("spans",)
    )
