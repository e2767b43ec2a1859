"""Exact top-k inner-product search using dual cover trees over a grid of bounded-size blocks.

Queries and vectors are each hash-partitioned into blocks by id, so duplicate vectors do not cause
skew. Each task indexes one query block and one data block and keeps ``k`` results per query. A
final ranking merges the partial results. The cost is proportional to the number of query blocks
times the number of data blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from roadrisk.llm.batches import prepare_session
from roadrisk.llm.cover_tree import CoverTree, DualTreeSearch

_QUERY_LEAF, _DATA_LEAF = 128, 256
_RESULT_COLUMNS = ("query_id", "vec_id", "score")


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing ``embedding`` values as ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale))
    valid_df = embeddings.filter(is_finite & col("vec_id").isNotNull())
    return valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def _search_cell(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    if not (len(queries) and len(data)):
        return pa.table([np.empty(0, np.int64)] * 3, names=_RESULT_COLUMNS)
    vectors = [side["vector"].combine_chunks() for side in (queries, data)]
    lengths = [side.value_lengths().to_numpy() for side in vectors]
    num_dims = max(side.max() for side in lengths)

    def build_tree(side: int, ids: pa.ChunkedArray, leaf_size: int) -> CoverTree:
        points = np.zeros((len(ids), num_dims))
        points[np.arange(num_dims) < lengths[side][:, None]] = (
            vectors[side].flatten().to_numpy()
        )
        return CoverTree(ids.to_numpy(), points, leaf_size)

    trees = build_tree(0, queries["vec_id"], _QUERY_LEAF), build_tree(
        1, data["vec_id"], _DATA_LEAF
    )
    return pa.table(list(DualTreeSearch(*trees, k).results()), names=_RESULT_COLUMNS)


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize``. Self-matches by id are excluded,
    and ties are broken by the smaller ``vec_id``. If there are fewer than ``k`` candidates, all
    are returned. Input rows are deduplicated, shorter vectors are zero-padded, and scores that
    overflow 64 bits saturate.
    """
    prepare_session(vectors.sparkSession)

    def get_block_columns(df: DataFrame) -> tuple[Column, Column]:
        """Return a column with each row's block id and one that explodes to all block ids."""
        num_blocks = max(1, math.ceil(df.count() / block_rows))
        all_block_ids = explode(sequence(lit(0).cast("bigint"), lit(num_blocks - 1)))
        return pmod(xxhash64("vec_id"), lit(num_blocks)), all_block_ids

    def group_by_cell(df: DataFrame, query_block: Column, data_block: Column):
        cell_columns = query_block.alias("query_block"), data_block.alias("data_block")
        replicated = df.select("vec_id", "vector").distinct().select("*", *cell_columns)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keys = "query_block", "data_block"
        # Cells are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
        return replicated.repartition(num_partitions, *keys).groupBy(*keys)

    query_block_id, all_query_blocks = get_block_columns(queries)
    data_block_id, all_data_blocks = get_block_columns(vectors)
    candidates = (
        group_by_cell(queries, query_block_id, all_data_blocks)
        .cogroup(group_by_cell(vectors, all_query_blocks, data_block_id))
        .applyInArrow(
            lambda query_table, data_table: _search_cell(query_table, data_table, k),
            ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS),
        )
    )
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)
