"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Two documents share an edge if the probability Jaccard similarity of their count-weighted word
shingles meets the threshold. A cluster (``class_id``) is a connected component of that graph.

1. Documents with identical shingles are deduplicated before any comparison.
2. Signatures are banded into LSH buckets. Each member is verified only against its bucket's pivot
   (the most central member), so candidate pairs grow linearly with bucket size, not quadratically.
3. A bucket is resolved if all its members are now in one cluster. For the remaining buckets,
   ``find_cross_cluster_edges`` finds exactly the edges that step 2 skipped.

Only banding can therefore miss an edge. With the defaults, the false negative rate is three in a
million for pairs exactly at the threshold.

Words are runs of letters and digits, with A-Z lowercased. A text shorter than the shingle size is
a single shingle. Texts without words match only if equal, and null text is treated as empty. Rows
with a null id are ignored, and rows that share an id are treated as one document.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    octet_length,
    struct,
)

from roadrisk.llm.arrays import to_list_array
from roadrisk.llm.batches import ID, TEXT, annotate, column, deduplicate_by_id
from roadrisk.llm.components import connected_components
from roadrisk.llm.hidden_links import find_cross_cluster_edges
from roadrisk.llm.probminhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    compute_signatures,
)
from roadrisk.llm.scratch import ScratchStore
from roadrisk.runtime import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5

    @property
    def least(self) -> float:
        """Minimum accepted similarity: the threshold minus a floating-point tolerance."""
        return self.threshold - 1e-9


def _compute_sketches(config: SimilarityConfig, texts: list[bytes]) -> list:
    shingles = Shingles.of(texts, config.shingle_words)
    bands = config.bands
    bags = (shingles[i] for i in range(len(texts)))
    digests = [
        hashlib.blake2b(b"".join(map(bytes, bag)), digest_size=16).digest()
        for bag in bags
    ]
    keys = band_keys(compute_signatures(shingles, bands * config.band_registers), bands)
    return [digests, to_list_array(bands * np.arange(len(texts) + 1), keys.ravel())]


def _verify_pairs(
    config: SimilarityConfig, pairs: list[bytes], sizes: pa.Array
) -> list:
    """Check whether each pair of texts meets the similarity threshold.

    Each pair is two concatenated texts; ``sizes`` holds the byte length of the first.
    """
    text_to_index: dict[bytes, int] = {}
    text_pairs = (
        (pair[:size], pair[size:]) for pair, size in zip(pairs, sizes.to_pylist())
    )
    index_pairs = [
        [text_to_index.setdefault(text, len(text_to_index)) for text in texts]
        for texts in text_pairs
    ]
    bags = Shingles.of(list(text_to_index), config.shingle_words)
    min_similarity = config.least
    return [
        [
            probability_jaccard(bags[a], bags[b], min_similarity) >= min_similarity
            for a, b in index_pairs
        ]
    ]


def _find_candidate_buckets(
    unique_sketches: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and bucket ``size`` for buckets with at least two members."""
    members = unique_sketches.select(explode("buckets").alias("bucket"), ID)
    sizes = members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    return scratch.table(members.join(scratch.join_side(sizes), "bucket"))


def _find_pivot_edges(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchStore,
) -> DataFrame:
    """Return the verified edges between each bucket's members and its pivot.

    The pivot is the member with the largest total bucket size, usually the original document.
    """
    total_bucket_size = F.sum("size").over(Window.partitionBy(ID))
    ranked = members.select("bucket", struct(-total_bucket_size, ID).alias("rank"))
    pivots = ranked.groupBy("bucket").agg(F.min("rank")[ID].alias("pivot"))
    pairs = members.join(scratch.join_side(pivots), "bucket").filter(f"{ID} != pivot")
    pairs = (
        pairs.select(ID, "pivot").distinct().join(texts.toDF("pivot", "first"), "pivot")
    )
    pair_columns = concat("first", TEXT).alias(TEXT), octet_length("first").alias(
        "size"
    )
    pairs = pairs.join(texts, ID).select(ID, "pivot", *pair_columns)
    verify = partial(_verify_pairs, config)
    verified = annotate(pairs, verify, "linked boolean", (ID, "pivot"), reads=("size",))
    return verified.filter("linked").drop("linked")


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF(ID, "class_id"), ID, "left")
    return joined.withColumn("class_id", coalesce("class_id", ID))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id`` and ``class_id``, the smallest id in its cluster."""
    docs = docs.select(col(ID).cast("bigint"), TEXT).dropna(subset=ID).fillna("")
    sketches = annotate(
        docs, partial(_compute_sketches, config), "digest binary, buckets array<bigint>"
    )
    sketches = materialize(sketches)
    scratch = ScratchStore.sized_for(sketches)
    dedup_aggs = F.min(ID).alias(ID), any_value("buckets").alias("buckets")
    unique_sketches = scratch.table(sketches.groupBy("digest").agg(*dedup_aggs))

    members = _find_candidate_buckets(unique_sketches, scratch)
    texts = docs.join(scratch.join_side(members.select(ID).distinct()), ID, "left_semi")
    texts = scratch.table(texts.groupBy(ID).agg(F.max(TEXT).alias(TEXT)))
    components = connected_components(
        _find_pivot_edges(members, texts, config, scratch), scratch
    )

    large_bucket_members = _with_class_id(members.filter("size > 2"), components)
    mixed_buckets = large_bucket_members.groupBy("bucket").agg(
        expr("min(class_id) < max(class_id) AS mixed")
    )
    mixed_buckets = scratch.join_side(mixed_buckets.filter("mixed").select("bucket"))
    unresolved_docs = texts.join(
        members.join(mixed_buckets, "bucket", "left_semi"), ID, "left_semi"
    )
    unresolved_docs = scratch.table(_with_class_id(unresolved_docs, components))
    if not unresolved_docs.isEmpty():
        missed_edges = find_cross_cluster_edges(
            unresolved_docs, config.shingle_words, config.least, scratch
        )
        components = connected_components(components.union(missed_edges), scratch)

    class_by_digest = scratch.join_side(
        _with_class_id(unique_sketches, components).select("digest", "class_id")
    )
    return (
        sketches.join(class_by_digest, "digest")
        .groupBy(ID)
        .agg(F.min("class_id").alias("class_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, with the smallest id. All columns and null-id rows are preserved."""
    duplicate_ids = (
        cluster_near_duplicates(docs, config).filter(f"{ID} != class_id").select(ID)
    )
    deduplicated = deduplicate_by_id(docs).join(
        ScratchStore.sized_for(docs).join_side(duplicate_ids), ID, "left_anti"
    )
    return deduplicated.select(*map(column, docs.columns))
