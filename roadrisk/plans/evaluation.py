"""Evaluation of model search candidates on their held-out scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs.workspace import Workspace
from roadrisk.ml.stored import STORED_THRESHOLD
from roadrisk.operators import estimates, evaluation
from roadrisk.operators.evaluation import METRICS, OUTCOMES
from roadrisk.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

_GROUP_KEYS = ["candidate_id"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_scores")


def _leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, candidates = read_tables(
        spark, data_dir, "candidate_scores", "model_candidates"
    )
    return evaluation.evaluate(scores, _GROUP_KEYS).join(candidates, _GROUP_KEYS)


def confusion_metrics(
    spark: SparkSession, data_dir: str, threshold: float = STORED_THRESHOLD
) -> DataFrame:
    """Compute each candidate's confusion matrix, precision, recall, F1 and F2 at ``threshold``."""
    metrics_df = evaluation.confusion_metrics(
        _scores(spark, data_dir), _GROUP_KEYS, threshold
    )
    return metrics_df.drop("mean_probability")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact area under the ROC curve."""
    return evaluation.ranking_metrics(_scores(spark, data_dir), _GROUP_KEYS).drop(
        "pr_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact step-wise area under the precision-recall curve."""
    return evaluation.ranking_metrics(_scores(spark, data_dir), _GROUP_KEYS).drop(
        "negatives", "roc_auc"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and PR AUC to within 0.005 without sorting the scores."""
    return estimates.estimate_ranking_metrics(_scores(spark, data_dir), _GROUP_KEYS)


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each candidate's ROC and precision-recall curves."""
    return evaluation.score_curves(_scores(spark, data_dir), _GROUP_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's recall and F2 at all 16 thresholds."""
    sweep_df = evaluation.threshold_sweep(
        evaluation.threshold_counts(_scores(spark, data_dir), _GROUP_KEYS)
    )
    return sweep_df.select(
        *_GROUP_KEYS,
        "threshold_no",
        "threshold",
        "tp",
        "fp",
        "fn",
        "recall_severe",
        "f2",
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest F2 for each candidate."""
    best_df = evaluation.best_threshold(
        evaluation.threshold_counts(_scores(spark, data_dir), _GROUP_KEYS)
    )
    return best_df.select(
        *_GROUP_KEYS, "threshold_no", "threshold", "f2", "recall_severe"
    )


def evaluate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for each candidate at its best threshold."""
    metrics_df = _leaderboard(spark, data_dir)
    return metrics_df.select(
        *_GROUP_KEYS, "model_name", "threshold", *METRICS, *OUTCOMES
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best candidate to a JSON report and return the record."""
    best_df = evaluation.select_best(
        _leaderboard(spark, data_dir), "candidate_id"
    ).select(
        *_GROUP_KEYS,
        "model_name",
        "hyperparameters",
        "threshold",
        "recall_severe",
        "pr_auc",
        "f2",
    )
    report_df = (
        Workspace.new(spark, "selection").report("selection", "json").replace(best_df)
    )
    if report_df.isEmpty():
        log.warning("No candidate has any scores, so none was selected")
    return report_df


def risk_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed severe rates per candidate and risk band."""
    return evaluation.band_calibration(_scores(spark, data_dir), _GROUP_KEYS)
