import math

import numpy as np
import pytest

from roadrisk.llm.cover_tree import CoverTree, DualTreeSearch
from roadrisk.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from roadrisk.llm.top_k import quantize, top_k
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(points: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-score, vec_id) for vec_id, score in enumerate(points @ points[query_id])
        )
        ranked = [(vec_id, -score) for score, vec_id in ranked if vec_id != query_id]
        rows += [
            (query_id, rank, *neighbor) for rank, neighbor in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_top_k_matches_brute_force_with_ties_and_duplicates(spark, block_rows):
    points = np.random.default_rng(9).integers(-3, 4, (900, 6))
    points[::3] = points[0]
    vectors = quantize(
        table(spark, enumerate((points / 256).tolist()), EMBEDDINGS_SCHEMA)
    )
    neighbors = top_k(
        vectors.filter("vec_id % 10 = 0"), vectors.union(vectors), 5, block_rows
    )
    assert collect_sorted_rows(neighbors) == brute_force_top_k(
        points, range(0, 900, 10), 5
    )


def test_dual_tree_search_is_exact_and_prunes_most_clustered_points():
    rng = np.random.default_rng(10)
    centers = rng.integers(-500, 500, (30, 8))
    points = centers[rng.integers(30, size=3000)] + rng.integers(-9, 9, (3000, 8))
    ids = np.arange(3000)
    trees = CoverTree(ids[:300], points[:300] * 1.0, 8), CoverTree(
        ids, points * 1.0, 16
    )
    search = DualTreeSearch(*trees, k=3)
    expected = [
        (query_id, *neighbor)
        for query_id, _, *neighbor in brute_force_top_k(points, range(300), 3)
    ]
    assert list(zip(*search.results())) == expected
    assert search.products < 0.2 * 300 * 3000


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
        (5, []),
        (6, [0.0, 1.0, 7.0]),
        (7, [2.0**40, 1 / 256]),
        (8, [1e30]),
    ]
    vectors = quantize(
        with_conflicting_columns(
            table(spark, rows, EMBEDDINGS_SCHEMA), "vector", "score"
        )
    )
    assert collect_sorted_rows(top_k(vectors.filter("vec_id < 5"), vectors)) == [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 7, 2**56 - 1),
        (0, 3, 5, 0),
        (0, 4, 6, -256),
    ]
    empty_df = quantize(table(spark, [], EMBEDDINGS_SCHEMA))
    assert top_k(empty_df, vectors).count() == top_k(vectors, empty_df).count() == 0


def test_nearest_vectors_matches_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(
        nearest_vectors(spark, medium_dir), NEAREST_VECTORS_SQL, medium_dir
    )
