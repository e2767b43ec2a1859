"""Exact similarity join for documents that share a bucket but are still in different clusters.

Candidates are generated by prefix filtering. With shingles ordered from rarest to most frequent,
all weight before a pair's first shared shingle is unshared in both documents, so the threshold
bounds how late that shingle can appear. Only documents that share a prefix shingle need to be
compared; boilerplate is frequent and therefore falls outside the prefix.

Each connected group of candidates is compared in tiles, which are pairs of size-bounded blocks.
A tile emits only the edges that merge clusters, rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadrisk.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from roadrisk.llm.batches import (
    ID,
    TEXT,
    Batches,
    as_bytes,
    map_batches,
    iter_text_blocks,
)
from roadrisk.llm.components import connected_components
from roadrisk.llm.probminhash import Shingles, jaccard_upper_bound, probability_jaccard
from roadrisk.llm.scratch import ScratchStore

# Target text size per block, and the minimum size counted for each document.
BLOCK_BYTES, _LEAST_BYTES = 2 << 20, 8 << 10


def _weighted_shingles(size: int, batches: Batches) -> Iterator[list]:
    for block, texts in iter_text_blocks(batches):
        shingles = Shingles.of(texts, size)
        parent_docs = block.select([ID, "class_id"]).take(
            parent_indices(shingles.bounds)
        )
        yield [shingles.hashes.view(np.int64), *parent_docs.columns, shingles.shares]


def _find_candidate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, scratch: ScratchStore
) -> DataFrame:
    """Return ``doc_id`` and group ID (``place``) for documents that may match another cluster."""
    schema = f"shingle bigint, {ID} bigint, class_id bigint, share double"
    shingles = map_batches(docs, partial(_weighted_shingles, shingle_words), schema)
    doc_freq = shingles.groupBy("shingle").agg(count("*").alias("holders"))
    shared = shingles.join(scratch.join_side(doc_freq.where("holders > 1")), "shingle")
    frequency_window = Window.partitionBy(ID).orderBy(desc("holders"), desc("shingle"))
    # Upper bound on the weight a document shares with another if this is their first shared shingle.
    prefixes = shared.withColumn("rest", F.sum("share").over(frequency_window))
    prefixes = scratch.table(
        prefixes.where(col("rest") >= threshold).drop("share", "holders")
    )
    candidates = (
        prefixes.groupBy("shingle")
        .agg(
            F.min(ID).alias("first"),
            expr("min(class_id) < max(class_id)").alias("mixed"),
            F.max("rest").alias("rest"),
        )
        .where(
            col("mixed") & (jaccard_upper_bound(col("rest"), col("rest")) >= threshold)
        )
    )
    edges = prefixes.join(
        scratch.join_side(candidates.select("shingle", "first")), "shingle"
    )
    roots = connected_components(edges.select(ID, "first"), scratch)
    members = explode(array("node", "root")).alias(ID)
    return roots.select(members, col("root").alias("place")).distinct()


def _assign_tiles(members: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Replicate each member to every tile (``place``, ``left``, ``right``) containing its block.

    A group's largest cluster gets negative block IDs and is never compared with itself, so a huge
    cluster of near-duplicates costs only its size times the number of blocks from other clusters.
    """
    doc_bytes = greatest(octet_length(TEXT), lit(_LEAST_BYTES))
    cluster_sizes = members.groupBy("place", "class_id").agg(
        F.sum(doc_bytes).alias("bytes")
    )
    layout = cluster_sizes.groupBy("place").agg(
        F.max(struct("bytes", "class_id"))["class_id"].alias("main"),
        ceil(F.max("bytes") / BLOCK_BYTES).alias("inner"),
        ceil((F.sum("bytes") - F.max("bytes")) / BLOCK_BYTES).alias("outer"),
    )
    id_hash = xxhash64(ID)
    block_id = when(expr("class_id = main"), -1 - pmod(id_hash, "inner"))
    paired_blocks = sequence(expr("if(block < 0, 0, -`inner`)"), col("outer") - 1)
    return (
        members.join(scratch.join_side(layout), "place")
        .withColumn("block", block_id.otherwise(pmod(id_hash, "outer")))
        .withColumn("partner", explode(paired_blocks))
        .withColumns(
            {"left": greatest("block", "partner"), "right": least("block", "partner")}
        )
        .select("place", "left", "right", "block", ID, "class_id", TEXT)
    )


def _find_tile_edges(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    shingles = Shingles.of(as_bytes(tile[TEXT]), shingle_words)
    ids, clusters, block_ids = (
        tile[name].to_numpy().copy() for name in (ID, "class_id", "block")
    )
    weights = shingles.shares
    doc_idx = parent_indices(shingles.bounds)
    codes, unique_hashes = pd.factorize(shingles.hashes)
    postings = np.flatnonzero(block_ids[doc_idx] == tile["right"][0].as_py())
    postings = postings[np.argsort(codes[postings])]
    lengths = np.bincount(codes[postings], minlength=len(unique_hashes))
    starts, edges = sizes_to_offsets(lengths), []
    for left in np.flatnonzero(block_ids == tile["left"][0].as_py()).tolist():
        span = slice(*shingles.bounds[left : left + 2])
        hits = postings[concat_ranges(starts[codes[span]], lengths[codes[span]])]
        left_overlap = np.bincount(
            doc_idx[hits], np.repeat(weights[span], lengths[codes[span]]), len(ids)
        )
        right_overlap = np.bincount(doc_idx[hits], weights[hits], len(ids))
        candidates = np.flatnonzero(
            (left_overlap >= threshold) & (clusters != clusters[left])
        )
        for right in candidates[
            jaccard_upper_bound(left_overlap[candidates], right_overlap[candidates])
            >= threshold
        ].tolist():
            is_cross_cluster = clusters[right] != clusters[left]
            if (
                is_cross_cluster
                and probability_jaccard(shingles[left], shingles[right]) >= threshold
            ):
                clusters[clusters == clusters[right]] = clusters[left]
                edges.append((ids[left], ids[right]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=[ID, "other"]
    )


def find_cross_cluster_edges(
    docs: DataFrame, shingle_words: int, threshold: float, scratch: ScratchStore
) -> DataFrame:
    """Return edges with similarity of at least ``threshold`` that connect all mergeable clusters.

    ``docs`` must have a unique ``doc_id``, a ``class_id`` (its current cluster) and a ``text``.
    """
    members = scratch.table(
        docs.join(_find_candidate_groups(docs, shingle_words, threshold, scratch), ID)
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = "place", "left", "right"
    return (
        _assign_tiles(members, scratch)
        .repartition(n_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, shingle_words, threshold),
            f"{ID} long, other long",
        )
    )
