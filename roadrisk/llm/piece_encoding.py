"""SentencePiece encoding, implemented as a max-plus scan over chunks, and decoding.

Large documents are split into chunks that Spark distributes across tasks. Each chunk yields a
transfer matrix between its entry and exit states. A document's matrices, a few numbers per chunk,
are combined to find the boundary states on the best path; each chunk is then backtraced
independently between its two states. Smaller documents are a single chunk with known states, and
are encoded without a shuffle.

Token ids match those of the SentencePiece library, although under a unigram model ties between
equal-scoring paths may be broken differently. Control strings such as ``<s>`` are treated as
ordinary text. Null or empty text produces no ids. Every row gets a result, including duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from roadrisk.llm.arrays import to_list_array, slice_by_size
from roadrisk.llm.batches import (
    ID,
    TEXT,
    Batches,
    annotate,
    map_batches,
    map_rows,
    iter_text_blocks,
)
from roadrisk.llm.piece_lattice import (
    best_paths,
    find_boundary_states,
    overhang,
    decode_ids,
    transfer_matrices,
)
from roadrisk.llm.piece_model import PieceModel
from roadrisk.runtime import materialize

_ENCODED_SCHEMA = "ids array<int>, round_trip boolean"
_ENCODING_BLOCK_BYTES = 2 << 20
_DECODING_BATCH_SIZE = 1 << 20
_CHUNK_BATCH_SIZE = 256


def _encode_texts(broadcast_model: Broadcast, texts: list[bytes]) -> list:
    model: PieceModel = broadcast_model.value
    ids = best_paths(model, [model.normalize(text) for text in texts])
    return [
        ids,
        [text == decoded for text, decoded in zip(texts, decode_ids(model, ids))],
    ]


def _split_into_chunks(
    broadcast_model: Broadcast, size: int, batches: Batches
) -> Iterator[Iterable]:
    model: PieceModel = broadcast_model.value
    max_piece_chars = model.longest
    for block, texts in iter_text_blocks(batches):
        for row_id, doc_id, text in zip(
            block["row"].to_pylist(), block[ID].to_pylist(), texts
        ):
            normalized = model.normalize(text).decode()
            digest = hashlib.sha256(text).digest()
            chunks = []
            for start in range(0, max(len(normalized), 1), size):
                end = start + size
                context = (
                    normalized[max(start - max_piece_chars, 0) : start],
                    normalized[end : end + max_piece_chars - 1],
                )
                chunks.append(
                    (
                        row_id,
                        start // size,
                        doc_id,
                        digest,
                        normalized[start:end],
                        *context,
                    )
                )
            yield zip(*chunks)


def _compute_chunk_matrices(
    broadcast_model: Broadcast, chunks: Iterator[dict]
) -> Iterator[tuple]:
    while batch := list(islice(chunks, _CHUNK_BATCH_SIZE)):
        texts = list(map(itemgetter("before", TEXT, "after"), batch))
        for chunk, matrix in zip(
            batch, transfer_matrices(broadcast_model.value, texts)
        ):
            yield chunk["row"], chunk["chunk"], [
                (*states, score) for states, score in matrix.items()
            ]


def _resolve_chunk_boundaries(
    broadcast_model: Broadcast, chunks: Iterator[dict]
) -> Iterator[tuple]:
    for row_id, doc_chunks in groupby(chunks, itemgetter("row")):
        matrices = [
            {(c["entry"], c["exit"]): c["score"] for c in chunk["matrix"]}
            for chunk in doc_chunks
        ]
        for chunk_index, states in enumerate(find_boundary_states(matrices)):
            yield row_id, chunk_index, *(
                overhang(broadcast_model.value, state) for state in states
            )


def _backtrace(broadcast_model: Broadcast, texts: list[bytes]) -> list:
    return [
        [
            ids.values.to_numpy().tobytes()
            for ids in best_paths(broadcast_model.value, texts)
        ]
    ]


def _merge_chunks(
    broadcast_model: Broadcast, chunks: Iterator[dict]
) -> Iterator[tuple]:
    for (_, doc_id, digest), doc_chunks in groupby(
        chunks, itemgetter("row", ID, "digest")
    ):
        ids = np.frombuffer(b"".join(chunk["ids"] for chunk in doc_chunks), np.int32)
        (decoded,) = decode_ids(
            broadcast_model.value, to_list_array(np.array([0, len(ids)]), ids)
        )
        yield doc_id, ids, hashlib.sha256(decoded).digest() == digest


def _encode_large_documents(
    docs: DataFrame, broadcast_model: Broadcast, chunk_chars: int
) -> DataFrame:
    def partition_by_document(chunks: DataFrame) -> DataFrame:
        return chunks.repartition("row").sortWithinPartitions("row", "chunk")

    key_schema = "row bigint, chunk int"
    chunks = map_batches(
        docs.withColumn("row", monotonically_increasing_id()),
        partial(_split_into_chunks, broadcast_model, chunk_chars),
        f"{key_schema}, {ID} bigint, digest binary, {TEXT} string, before string, after string",
    )
    # Materialize to keep row ids stable. Small row groups let several tasks process one document.
    chunks = materialize(chunks, {"parquet.block.size": str(4 << 20)})
    matrix_schema = "matrix array<struct<entry: bigint, exit: bigint, score: double>>"
    matrices = map_rows(
        chunks,
        partial(_compute_chunk_matrices, broadcast_model),
        f"{key_schema}, {matrix_schema}",
    )
    boundaries = map_rows(
        partition_by_document(matrices),
        partial(_resolve_chunk_boundaries, broadcast_model),
        f"{key_schema}, skip int, extra int",
    )
    token_aligned_text = expr(f"substring({TEXT} || left(after, extra), skip + 1)")
    encoded_chunks = annotate(
        chunks.join(boundaries, ["row", "chunk"]).withColumn(TEXT, token_aligned_text),
        partial(_backtrace, broadcast_model),
        "ids binary",
        ("row", "chunk", ID, "digest"),
        block_bytes=_ENCODING_BLOCK_BYTES,
    )
    return map_rows(
        partition_by_document(encoded_chunks),
        partial(_merge_chunks, broadcast_model),
        f"{ID} bigint, {_ENCODED_SCHEMA}",
    )


def encode(
    docs: DataFrame,
    model: PieceModel,
    giant_bytes: int = 1 << 16,
    chunk_chars: int = 1 << 13,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. It is false only where the model
    is lossy, as with its own whitespace marker U+2581. Texts larger than ``giant_bytes`` are split
    into chunks of ``chunk_chars`` characters.
    """
    if chunk_chars < model.longest:
        raise ValueError(
            f"A chunk must hold the longest piece, {model.longest} characters"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(col(ID).cast("bigint"), TEXT)
    is_large = coalesce(octet_length(TEXT), lit(0)) > giant_bytes
    encode_batch = partial(_encode_texts, broadcast_model)
    encoded_small_docs = annotate(
        docs.filter(~is_large),
        encode_batch,
        _ENCODED_SCHEMA,
        block_bytes=_ENCODING_BLOCK_BYTES,
    )
    encoded = encoded_small_docs.unionByName(
        _encode_large_documents(docs.filter(is_large), broadcast_model, chunk_chars)
    )
    return encoded.select(
        ID, F.size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column, returning ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string, and control ids are skipped. Null ids, unknown
    ids and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            token_counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(token_counts + 1, _DECODING_BATCH_SIZE):
                texts = decode_ids(broadcast_model.value, batch["ids"][row_slice])
                yield [
                    batch[ID][row_slice],
                    [text.decode(errors="replace") for text in texts],
                ]

    return map_batches(
        encoded.select(ID, "ids"), decode_batches, f"{ID} bigint, {TEXT} string"
    )
