"""Check that approximate results stay within their stated error bounds of the exact results."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from roadrisk.functions.text import MISSING_TOKENS
from roadrisk.operators.estimates import frequent_categories, estimate_ranking_metrics
from roadrisk.plans import evaluation, evaluation_sql, exploration, scoring
from roadrisk.plans.inputs_sql import as_timestamp, null_if_missing, each
from roadrisk.runtime import create_small_df
from roadrisk.schema import DATASETS, FEATURES
from tests.support import (
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    brute_force_average_precision,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    requests_pdf = pd.read_parquet(
        f"{data_dir}/scoring_requests.parquet"
    ).drop_duplicates("request_id")
    actual = scoring.approx_numeric_ranges(spark, data_dir).collect()
    assert [row.feature for row in actual] == list(FEATURES.numeric)
    for feature, n, *estimates in actual:
        values = requests_pdf[feature].dropna()
        assert n == len(values)
        for q, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert (values < estimate).sum() <= (q + 0.001) * n + 1
            assert (values <= estimate).sum() >= (q - 0.001) * n - 1


def test_approx_categories_include_frequent_and_exclude_rare_values(spark, data_dir):
    crashes_pdf = pd.read_parquet(f"{data_dir}/crashes_raw.parquet")
    exact_counts = Counter(
        (feature, "UNKNOWN" if value is None or value in MISSING_TOKENS else value)
        for feature in FEATURES.categorical
        for value in crashes_pdf[feature]
    )
    n = len(crashes_pdf)
    actual = {
        row[:2]: row
        for row in exploration.approx_category_options(spark, data_dir).collect()
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * n
    } <= actual.keys()
    for value, row in actual.items():
        assert exact_counts[value] >= 0.005 * n
        assert abs(row.estimated_count - exact_counts[value]) <= 0.005 * n
        assert row.total_rows == n


def test_frequent_categories_are_detected_in_long_tailed_data(spark):
    category_expr = (
        "IF(id % 100 = 0, 'just enough', IF(id % 250 = 1, 'rare', string(id)))"
    )
    actual = frequent_categories(
        spark.range(300_000).selectExpr(f"{category_expr} AS x"), ["x"]
    ).collect()
    assert [row.category for row in actual] == ["just enough"]
    assert actual[0].estimated_count == pytest.approx(3_000, abs=0.005 * 300_000)


def test_approx_distinct_crashes_per_year_are_within_tolerance(spark, data_dir):
    counts_sql = f"""
        SELECT '@_raw', year({as_timestamp("crash_date")}) AS y,
            count(*), count(DISTINCT crash_record_id)
        FROM @_raw WHERE {null_if_missing("crash_record_id")} IS NOT NULL AND y IS NOT NULL GROUP BY y"""
    exact_counts = sorted(
        run_sql(each(counts_sql, DATASETS, " UNION ALL "), data_dir)[1]
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=3)) for row in exact_counts
    ]
    assert (
        collect_sorted_rows(exploration.approx_key_counts(spark, data_dir)) == expected
    )


def test_approx_ranking_metrics_are_within_tolerance(spark, data_dir):
    exact_metrics = sorted(
        run_sql(f"WITH {evaluation_sql.MEASURED} FROM areas", data_dir)[1]
    )
    actual = collect_sorted_rows(evaluation.approx_ranking_metrics(spark, data_dir))
    assert actual == [pytest.approx(row, abs=0.005) for row in exact_metrics]


def test_tightly_clustered_scores_fall_back_to_exact_metrics(spark):
    rng = random.Random(5)
    labels = [rng.randrange(2) for _ in range(400)]
    scores = [0.3 + 1e-9 * (rng.random() + label / 2) for label in labels]
    rows = [(1, *pair) for pair in zip(labels, scores)]
    scores_df = create_small_df(spark, rows, "g int, label int, probability double")
    (actual,) = estimate_ranking_metrics(scores_df, ["g"]).collect()
    assert actual.roc_auc == pytest.approx(pairwise_auc(labels, scores))
    assert actual.pr_auc == pytest.approx(brute_force_average_precision(labels, scores))
