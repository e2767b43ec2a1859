"""Encode texts as 32-bit word hashes for jobs that make multiple passes over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.arrays import sizes_to_offsets, pack_binary
from roadrisk.llm.batches import TEXT, Batches, annotate, iter_text_blocks
from roadrisk.llm.words import Words

_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def hash_texts(docs: DataFrame, store: Callable) -> DataFrame:
    """Store each ``doc_id`` with its word hashes (``text``) and original size (``text_bytes``)."""

    def hash_block(texts: list[bytes]) -> list:
        words = Words.of(texts)
        return [
            pack_binary(words.bounds, (words.hashes >> 32).astype(np.uint32)),
            list(map(len, texts)),
        ]

    return store(
        annotate(docs, hash_block, f"{TEXT} binary, text_bytes bigint"),
        _PARQUET_OPTIONS,
    )


def total_text_bytes(hashed_docs: DataFrame) -> int:
    return hashed_docs.agg(F.sum("text_bytes")).first()[0] or 0


def iter_hashed_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block of rows with its concatenated word hashes and per-text offsets."""
    for block, texts in iter_text_blocks(batches):
        yield block, np.frombuffer(b"".join(texts), np.uint32), sizes_to_offsets(
            [*map(len, texts)]
        ) // 4
