from __future__ import annotations

import random

import pytest

from roadrisk.functions.scores import risk_band
from roadrisk.operators import evaluation
from roadrisk.runtime import create_small_df
from roadrisk.sources.tables import read_table
from tests.support import (
    pairwise_auc,
    get_physical_plan,
    collect_sorted_rows,
    brute_force_average_precision,
)

SCORES_SCHEMA = "model int, label int, probability double"


def test_threshold_grid_contains_stored_threshold():
    assert len(evaluation.THRESHOLDS) == 16
    assert evaluation.THRESHOLDS[12] == 0.7000000000000002


def test_metrics_match_known_confusion_matrix(spark):
    rows = [(0, 0.7, 50_600), (0, 0.8, 5_872), (1, 0.7, 317), (1, 0.8, 563)]
    scores_df = create_small_df(spark, rows, "label int, probability double, n int")
    scores_df = scores_df.selectExpr("*", "explode(sequence(1, n))")
    metrics = evaluation.confusion_metrics(
        scores_df, [], evaluation.THRESHOLDS[12]
    ).first()
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (50_600, 5_872, 317, 563)
    rates = metrics.precision_severe, metrics.recall_severe, metrics.f1, metrics.f2
    assert rates == pytest.approx((0.087490, 0.639773, 0.153930, 0.282772), abs=1e-6)


def test_evaluate_computes_threshold_and_metrics_per_model(spark):
    labeled_scores = zip(
        [1, 0, 1, 0, 1, 0, 0, 0], [0.9, 0.8, 0.7, 0.7, 0.5, 0.3, 0.2, 0.1]
    )
    scores_df = create_small_df(
        spark, [(1, *pair) for pair in labeled_scores] + [(2, 0, 0.6)], SCORES_SCHEMA
    )
    both_classes, no_positives = sorted(
        evaluation.evaluate(scores_df, ["model"]).collect()
    )
    assert both_classes.threshold == 0.30000000000000004
    assert (
        both_classes.roc_auc,
        both_classes.pr_auc,
        both_classes.f2,
    ) == pytest.approx((23 / 30, 0.7, 15 / 17))
    assert (no_positives.threshold, no_positives.roc_auc, no_positives.pr_auc) == (
        0.1,
        None,
        0,
    )


def test_ranking_metrics_match_brute_force(spark):
    rng = random.Random(4)
    labels = [int(rng.random() < 0.2) for _ in range(900)]
    scores = [
        rng.choice([0.5, round(rng.random(), 1), rng.random() ** (2 - y)])
        for y in labels
    ]
    scores_df = create_small_df(
        spark, [(1, *pair) for pair in zip(labels, scores)], SCORES_SCHEMA
    ).repartition(4)
    metrics = evaluation.ranking_metrics(scores_df, ["model"]).first()
    assert metrics.roc_auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)
    assert metrics.pr_auc == pytest.approx(
        brute_force_average_precision(labels, scores), abs=1e-12
    )


@pytest.mark.parametrize("metric", ["roc_auc", "pr_auc"])
def test_ranking_metrics_reuse_exchange_across_passes(spark, small_dir, metric):
    scores_df = read_table(spark, small_dir, "candidate_scores")
    metrics_df = evaluation.ranking_metrics(scores_df, ["candidate_id"]).select(metric)
    metrics_df.collect()
    assert "ReusedExchange" in get_physical_plan(metrics_df)


def test_select_best_ranks_by_recall_and_breaks_ties_by_candidate_order(spark):
    rows = [(1, 0.6, 0.9, 0.9), (2, 0.7, 0.1, 0.1), (3, 0.7, 0.1 + 1e-15, 0.1)]
    leaderboard_df = create_small_df(
        spark, rows, "no int, recall_severe double, pr_auc double, f2 double"
    )
    assert collect_sorted_rows(evaluation.select_best(leaderboard_df, "no"), "no") == [
        (2,)
    ]


def test_risk_band_upper_bounds_are_inclusive(spark):
    scores_df = create_small_df(
        spark, [(0.2,), (0.2001,), (0.5,), (0.5001,), (None,)], "p double"
    )
    bands = [row[0] for row in scores_df.selectExpr(risk_band("p")).collect()]
    assert bands == ["Low", "Medium", "Medium", "High", None]
