"""An n-gram language model backed by a log-frequency Bloom filter of all training n-grams.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text ends with an end-of-sequence
(EOS) token, which also serves as the context for its first word. Tokens are identified by a 64-bit
hash. A null text is treated as empty and contains only EOS. Duplicate rows are counted and scored
individually.

Tasks pre-aggregate their n-gram counts before shuffling them to shards by hash, so a frequent
n-gram costs one entry per block. The shard count scales with the corpus. A model that fits within
``broadcast_bytes`` is broadcast; a larger one stays sharded and lookups are shuffled to the shards,
with identical results. Each shard serves lookups from many blocks at once and preserves request
order, so responses do not need to include the keys.

Probabilities use Witten-Bell interpolation. The number of distinct words following a context seen
``c`` times is estimated with Heaps' law, which avoids storing a second set of counts::

    P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a),   a = novelty * c(h) ** growth

Unigrams use add-one smoothing: ``(c + 1) / (N + V + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    distinct,
    mix64,
    pack_binary,
    concat_ranges,
    run_start_mask,
    unpack_binary,
)
from roadrisk.llm.batches import (
    ID,
    TEXT,
    Batches,
    annotate,
    as_batch,
    as_bytes,
    column,
    map_batches,
    iter_text_blocks,
)
from roadrisk.llm.frequency_filter import FilterConfig, assign_shards
from roadrisk.llm.words import NOT_WHITE_SPACE, Words
from roadrisk.runtime import (
    SHUFFLE_CLEANUP_CONF,
    materialize,
    session_settings,
    union_all,
)

SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_EOS_HASH = np.uint64(GOLDEN_RATIO_64)
_COUNTING_BLOCK_BYTES = 4 << 20
_SCORING_BLOCK_BYTES = 1 << 19
_TASK_TEXT_BYTES = 32 << 20
# Values can be several megabytes, so skip statistics and avoid reading hundreds of rows at once.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class NgramConfig:
    """Model parameters. The filter has one shard per ``shard_bytes`` of text per n-gram order."""

    order: int = 2
    novelty: float = 8.0
    growth: float = 0.75
    shape: FilterConfig = FilterConfig()
    shard_bytes: int = 16 << 20


class _Ngrams:
    """The end token positions and hash keys of the n-grams of each order."""

    def __init__(self, texts: list[bytes], order: int):
        words = Words.of(texts, NOT_WHITE_SPACE)
        tokens = np.insert(words.hashes, words.bounds[1:], _EOS_HASH)
        self.sizes = words.counts + 1
        positions = concat_ranges(np.zeros_like(self.sizes), self.sizes)
        self.ends = [np.arange(len(tokens))]
        self.keys = [tokens]
        keys = tokens
        for size in range(2, order + 1):
            keys = mix64(np.roll(keys, 1) * GOLDEN_RATIO_64 + tokens)
            self.ends.append(np.flatnonzero(positions >= size - 2))
            self.keys.append(keys[self.ends[-1]])


def _partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty shards and their offsets into the sorted ``keys``."""
    shard_ids = assign_shards(keys, n_shards)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    return shard_ids[starts], np.append(starts, len(keys))


def _count(order: int, n_shards: int, batches: Batches) -> Iterator[Iterable]:
    for _, texts in iter_text_blocks(batches, _COUNTING_BLOCK_BYTES):
        for size, keys in enumerate(_Ngrams(texts, order).keys, 1):
            keys, counts = np.unique(keys, return_counts=True)
            shard_ids, offsets = _partition_by_shard(keys, n_shards)
            packed = pack_binary(offsets, keys), pack_binary(
                offsets, counts.astype(np.uint32)
            )
            yield shard_ids, np.full(len(shard_ids), size == 1), *packed


def _merge_counts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = unpack_binary(partials["keys"], np.uint64)
    counts = unpack_binary(partials["counts"], np.uint32)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.diff(
        sizes_to_offsets(counts[order])[np.append(starts, len(keys))]
    )


def _build_shard(shape: FilterConfig, partials: pa.Table) -> pa.Table:
    is_word = partials["is_word"].to_numpy()
    words, word_counts = _merge_counts(partials.filter(is_word))
    ngrams, ngram_counts = _merge_counts(partials.filter(~is_word))
    bitset = shape.build(np.append(words, ngrams), np.append(word_counts, ngram_counts))
    row = {
        "shard": partials["shard"][0].as_py(),
        "n_tokens": int(word_counts.sum()),
        "n_words": len(words),
        "filter_size": len(bitset),
        "filter": bitset.tobytes(),
        "words": words.tobytes(),
        "word_counts": word_counts.tobytes(),
    }
    return pa.Table.from_pylist([row])


@dataclass(frozen=True)
class _InMemoryShards:
    """The Bloom filter and exact unigram counts for consecutive shards, held in memory."""

    shape: FilterConfig
    filter: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    def levels(self, keys: np.ndarray, size: int) -> np.ndarray:
        return self.shape.read(self.filter, self.bounds, keys)

    def exact(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        idx = np.minimum(self.words.searchsorted(keys), len(self.words) - 1)
        return self.word_counts[idx] * (self.words[idx] == keys)


class _LookupResponses:
    """Shard lookup responses for one block of documents.

    Responses are matched to sorted keys by position, so each lookup must pass all of the block's
    n-grams of a given size.
    """

    def __init__(self, responses: pa.Table):
        self._replies = responses.sort_by("shard")

    def _read(self, name: str, dtype: type, keys: np.ndarray, size: int) -> np.ndarray:
        packed = self._replies[name].filter(pc.equal(self._replies["size"], size))
        return unpack_binary(packed, dtype)[np.unique(keys, return_inverse=True)[1]]

    def levels(self, keys: np.ndarray, size: int) -> np.ndarray:
        return self._read("levels", np.int16, keys, size)

    def exact(self, keys: np.ndarray) -> np.ndarray:
        return self._read("exact", np.int64, keys, 1)


@dataclass(frozen=True)
class _Scorer:
    settings: NgramConfig
    denominator: int

    def __call__(
        self, source: _InMemoryShards | _LookupResponses, texts: list[bytes]
    ) -> list[np.ndarray]:
        config = self.settings
        ngrams = _Ngrams(texts, self.settings.order)
        codes, words = pd.factorize(ngrams.keys[0])
        exact_counts = source.exact(words)[codes]
        counts = config.shape.counts(source.levels(words, 1))[codes]
        probs = np.minimum((counts + 1) / self.denominator, 1.0)
        for size, (ends, keys) in enumerate(zip(ngrams.ends[1:], ngrams.keys[1:]), 2):
            context_counts = counts[ends - 1]
            ngram_counts = config.shape.counts(source.levels(keys, size))
            # An n-gram's count cannot exceed its prefix's or suffix's; capping removes many false positives.
            counts[ends] = ngram_counts = np.minimum(
                ngram_counts, np.minimum(context_counts, counts[ends])
            )
            weight = config.novelty * np.maximum(context_counts, 1) ** config.growth
            probs[ends] = (ngram_counts + weight * probs[ends]) / (
                context_counts + weight
            )
        sum_per_text = partial(
            np.add.reduceat, indices=sizes_to_offsets(ngrams.sizes)[:-1]
        )
        baseline = np.log10((exact_counts + 1) / self.denominator)
        in_vocab = np.minimum(exact_counts, 1)
        return [
            ngrams.sizes,
            sum_per_text(in_vocab),
            sum_per_text(baseline),
            sum_per_text(np.log10(probs)),
        ]


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(coalesce(octet_length(TEXT), lit(0)) + 1)).first()[0] or 1


def _num_tasks(docs: DataFrame, text_bytes: int) -> int:
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(text_bytes / _TASK_TEXT_BYTES))


def _serialize_blocks(batches: Batches) -> Iterator[Iterable]:
    """Serialize each document block to one compressed value so it cannot span file splits."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for rows, _ in iter_text_blocks(batches, _COUNTING_BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield [rows.nbytes], [sink.getvalue().to_pybytes()]


def _deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def _build_lookup_requests(
    order: int, n_shards: int, batches: Batches
) -> Iterator[Iterable]:
    """Yield the distinct n-gram keys of each document block, partitioned by shard."""
    for batch in batches:
        for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
            for size, keys in enumerate(
                _Ngrams(as_bytes(_deserialize_block(payload)[TEXT]), order).keys, 1
            ):
                keys = distinct(keys)
                shard_ids, offsets = _partition_by_shard(keys, n_shards)
                metadata = np.full(len(shard_ids), block_id), np.full(
                    len(shard_ids), size
                )
                yield shard_ids, *metadata, pack_binary(offsets, keys)


def _serve_lookup_requests(shape: FilterConfig, batches: Batches) -> Iterator[Iterable]:
    """Serve requests sorted by shard and n-gram size. Rows with size 0 hold the shard data."""
    zeros = np.zeros(1, np.uint64)
    empty_shard = _InMemoryShards(
        shape, zeros, sizes_to_offsets([1]), zeros[:0], zeros[:0]
    )
    loaded_shard, loaded_id = empty_shard, None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        sizes = batch["size"].to_numpy()
        starts = np.flatnonzero(
            run_start_mask(shard_ids) | run_start_mask(sizes)
        ).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            rows, shard_id, size = batch[start:end], shard_ids[start], sizes[start]
            if size == 0:
                bitset, words = (
                    unpack_binary(rows[name], np.uint64) for name in ("filter", "words")
                )
                counts = unpack_binary(rows["word_counts"], np.int64)
                loaded_shard = _InMemoryShards(
                    shape, bitset, sizes_to_offsets([len(bitset)]), words, counts
                )
                loaded_id = shard_id
                continue
            source = loaded_shard if loaded_id == shard_id else empty_shard
            keys = unpack_binary(rows["keys"], np.uint64)
            offsets = sizes_to_offsets(
                pc.binary_length(rows["keys"]).to_numpy() // keys.itemsize
            )
            exact_counts = (
                pack_binary(offsets, source.exact(keys))
                if size == 1
                else [b""] * len(rows)
            )
            levels = pack_binary(offsets, source.levels(keys, size))
            yield rows["shard"], rows["block"], rows["size"], levels, exact_counts


@dataclass(frozen=True)
class NgramModel:
    """A fitted model over ``n_shards`` key ranges. ``shards`` has one row per non-empty range."""

    settings: NgramConfig
    shards: DataFrame
    n_shards: int
    n_tokens: int
    n_words: int
    n_bytes: int

    @classmethod
    def fit(cls, docs: DataFrame, config: NgramConfig = NgramConfig()) -> NgramModel:
        """Fit on all n-grams in ``docs``. An empty corpus gives every token probability 1."""
        text_bytes = _text_bytes(docs)
        n_shards = math.ceil(text_bytes * config.order / config.shard_bytes)
        partials = map_batches(
            docs.select(TEXT),
            partial(_count, config.order, n_shards),
            "shard bigint, is_word boolean, keys binary, counts binary",
        )
        by_shard = partials.repartition(_num_tasks(docs, text_bytes), "shard").groupBy(
            "shard"
        )
        shard_rows = by_shard.applyInArrow(
            lambda table: _build_shard(config.shape, table),
            "shard bigint, n_tokens bigint, n_words bigint, filter_size bigint, "
            "filter binary, words binary, word_counts binary",
        )
        with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
            shards = materialize(shard_rows, _PARQUET_OPTIONS)
        totals = shards.agg(*map(F.sum, ("n_tokens", "n_words", "filter_size"))).first()
        n_tokens, n_words, filter_size = (total or 0 for total in totals)
        n_bytes = 8 * filter_size + 16 * (n_words + n_shards)
        return cls(config, shards, n_shards, n_tokens, n_words, n_bytes)

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = (ID,),
        broadcast_bytes: int = 192 << 20,
    ) -> DataFrame:
        """Return the ``keep`` columns, ``n_tokens``, ``n_known`` and two log10 probabilities.

        ``score`` comes from the n-gram model using the filter's approximate counts. ``base_score``
        is a unigram baseline using exact counts with add-one smoothing.
        """
        scorer = _Scorer(self.settings, self.n_tokens + self.n_words + 1)
        if self.n_bytes > broadcast_bytes:
            return self._score_at_shards(docs, keep, scorer)
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(self._load())

        def score_texts(texts: list[bytes]) -> list[np.ndarray]:
            return scorer(broadcast_shards.value, texts)

        return annotate(
            docs, score_texts, SCORES_SCHEMA, keep, block_bytes=_SCORING_BLOCK_BYTES
        )

    def _load(self) -> _InMemoryShards:
        """Load shards one at a time into preallocated arrays to avoid a second copy of the model."""
        filter_sizes = [1] * self.n_shards
        vocab_sizes = [0] * self.n_shards
        for row in self.shards.select("shard", "filter_size", "n_words").collect():
            filter_sizes[row.shard], vocab_sizes[row.shard] = (
                row.filter_size,
                row.n_words,
            )
        filter_offsets = sizes_to_offsets(filter_sizes)
        word_offsets = sizes_to_offsets(vocab_sizes)
        bitset = np.zeros(filter_offsets[-1], np.uint64)
        words = np.zeros(self.n_words, np.uint64)
        counts = np.zeros(self.n_words, np.int64)
        targets = (
            (bitset, filter_offsets),
            (words, word_offsets),
            (counts, word_offsets),
        )
        shard_rows = self.shards.select("shard", "filter", "words", "word_counts")
        for shard_id, *values in shard_rows.toLocalIterator():
            for (target, offsets), value in zip(targets, values):
                target[offsets[shard_id] : offsets[shard_id + 1]] = np.frombuffer(
                    value, target.dtype
                )
        return _InMemoryShards(
            self.settings.shape, bitset, filter_offsets, words, counts
        )

    def _score_at_shards(
        self, docs: DataFrame, keep: Sequence[str], scorer: _Scorer
    ) -> DataFrame:
        score_schema = StructType.fromDDL(SCORES_SCHEMA)
        passthrough_cols = [
            name for name in keep if name.lower() not in score_schema.names
        ]
        aliases = [f"c{i}" for i in range(len(passthrough_cols))]
        docs = docs.select(*map(column, passthrough_cols), TEXT).toDF(*aliases, TEXT)
        schema = StructType([*docs.schema.fields[:-1], *score_schema.fields])
        arrow_schema = to_arrow_schema(schema)

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            rows = _deserialize_block(block["rows"][0])
            scores = scorer(_LookupResponses(responses), as_bytes(rows[TEXT]))
            return pa.Table.from_batches(
                [as_batch([*rows.columns[:-1], *scores], arrow_schema)]
            )

        blocks = map_batches(docs, _serialize_blocks, "bytes bigint, rows binary")
        blocks = blocks.withColumn("block", monotonically_increasing_id())
        blocks = materialize(blocks, _PARQUET_OPTIONS)
        n_tasks = _num_tasks(docs, blocks.agg(F.sum("bytes")).first()[0] or 0)
        requests = map_batches(
            blocks,
            partial(_build_lookup_requests, self.settings.order, self.n_shards),
            "shard bigint, block bigint, size int, keys binary",
        )
        shards_and_requests = union_all(
            [self.shards.withColumn("size", lit(0)), requests]
        )
        responses = map_batches(
            shards_and_requests.repartition(n_tasks, "shard").sortWithinPartitions(
                "shard", "size"
            ),
            partial(_serve_lookup_requests, self.settings.shape),
            "shard bigint, block bigint, size int, levels binary, exact binary",
        )
        with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
            responses = materialize(responses, _PARQUET_OPTIONS)
        block_groups, response_groups = (
            df.repartition(n_tasks, "block").groupBy("block")
            for df in (blocks, responses)
        )
        return (
            block_groups.cogroup(response_groups)
            .applyInArrow(score_block, schema)
            .toDF(*passthrough_cols, *score_schema.names)
        )
