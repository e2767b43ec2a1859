"""Apply vectorized functions to document text in size-bounded blocks, without a shuffle.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. Functions receive each
text in full as UTF-8 bytes, with nulls replaced by empty bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.llm.arrays import sizes_to_offsets, slice_by_size
from roadrisk.runtime import broadcast_if_small, materialize, ship_library

ID, TEXT = "doc_id", "text"
BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256
_TRANSFER_SETTING, _TRANSFER_BYTES = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    7 << 19,
)

Batches = Iterator[pa.RecordBatch]


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's vectorized functions on executors.

    Limits Arrow batches to a few megabytes unless the session already sets a limit. Each batch has
    several off-heap copies, and by default a batch can be an entire partition.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    ship_library(spark)


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Iterable]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields each output batch as array-like columns."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    input_cols = df.columns

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batch.rename_columns(input_cols) for batch in batches):
            yield as_batch(columns, arrow_schema)
        # Python workers are reused, so release this memory for later stages.
        pa.default_memory_pool().release_unused()

    # Use positional names, as Spark would parse a dot in a column name as nested field access.
    return df.toDF(*(f"c{i}" for i in range(len(input_cols)))).mapInArrow(
        map_partition, spark_schema
    )


def _to_pylist(values: pa.Array) -> list:
    """Like ``to_pylist``, but converts by column, which is several times faster on nested types."""
    dtype = values.type
    if values.null_count:
        return values.to_pylist()
    if pa.types.is_list(dtype):
        items = _to_pylist(values.flatten())
        offsets = sizes_to_offsets(values.value_lengths().to_numpy())
        return [items[start:end] for start, end in pairwise(offsets.tolist())]
    if pa.types.is_struct(dtype) and (names := [field.name for field in dtype]):
        return [
            dict(zip(names, row)) for row in zip(*map(_to_pylist, values.flatten()))
        ]
    if pa.types.is_integer(dtype) or pa.types.is_binary(dtype):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, buffering about one block at a time."""

    def map_partition(batches: Batches) -> Iterator[Iterable]:
        blocks_read = 0

        def iter_rows() -> Iterator[dict]:
            nonlocal blocks_read
            for batch in batches:
                step = 1 + batch.num_rows * BLOCK_BYTES // (1 + batch.nbytes)
                for start in range(0, batch.num_rows, step):
                    yield from _to_pylist(batch.slice(start, step).to_struct_array())
                    blocks_read += 1

        results, blocks_flushed = [], 0
        for result in func(iter_rows()):
            results.append(result)
            if blocks_read > blocks_flushed:
                yield zip(*results)
                results, blocks_flushed = [], blocks_read
        if results:
            yield zip(*results)

    return map_batches(df, map_partition, schema)


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(b.nbytes for b in pending) >= min_bytes:
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield blocks of rows with their texts, each holding at most ``block_bytes`` plus one text."""
    for batch in _coalesce_batches(batches, block_bytes):
        sizes = pc.binary_length(batch[TEXT]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes + _ROW_BYTES, block_bytes):
            block = batch[row_slice]
            yield block, as_bytes(block[TEXT])


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence],
    added: str,
    keep: Sequence[str] = (ID,),
    *,
    reads: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by new columns with the DDL schema ``added``.

    ``func`` receives a block's texts followed by its ``reads`` columns, and returns the new
    columns. A new column replaces a ``keep`` column of the same name.
    """
    added_schema = StructType.fromDDL(added)
    keep_cols = [name for name in keep if name.lower() not in added_schema.names]
    input_df = docs.select(*map(column, dict.fromkeys([*keep_cols, *reads, TEXT])))

    def map_partition(batches: Batches) -> Iterator[list]:
        for block, texts in iter_text_blocks(batches, block_bytes):
            yield [
                *map(block.column, keep_cols),
                *func(texts, *map(block.column, reads)),
            ]

    return map_batches(
        input_df,
        map_partition,
        StructType([*input_df.schema.fields[: len(keep_cols)], *added_schema.fields]),
    )


def filter_by_text(
    docs: DataFrame,
    predicate: Callable[[list[bytes]], np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns."""

    def filter_partition(batches: Batches) -> Iterator[list]:
        for block, texts in iter_text_blocks(batches, block_bytes):
            yield block.filter(predicate(texts)).columns

    return map_batches(docs, filter_partition, docs.schema)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text column and recompute ``n_chars`` if that column exists."""
    docs = docs.withColumn(TEXT, text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length(TEXT).cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per id, and all rows with a null id. Text is shuffled only for duplicate ids."""
    duplicate_ids = broadcast_if_small(
        docs.groupBy(ID).count().where("count > 1").select(ID)
    )
    if duplicate_ids.isEmpty():
        return docs
    deduplicated_df = materialize(
        docs.join(duplicate_ids, ID, "left_semi").dropDuplicates([ID])
    )
    return (
        docs.join(duplicate_ids, ID, "left_anti")
        .union(deduplicated_df)
        .select(*map(column, docs.columns))
    )
