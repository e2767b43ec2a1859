"""Classification metrics for a DataFrame with ``label`` and ``probability`` columns.

Metrics are computed at once for all groups defined by the ``by`` columns. Rows with a null
probability are skipped, and rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, desc, expr

from roadrisk.functions.scores import f_score, precision, ratio, recall, risk_band
from roadrisk.functions.sql import constant_array, literal
from roadrisk.operators.ordering import sample_range_boundaries, with_running_totals

# 0.10 to 0.85. The step's floating-point error is intentional, so that stored thresholds such as
# 0.7000000000000002 lie exactly on the grid.
THRESHOLDS = tuple(0.1 + i * ((0.1 + 0.05) - 0.1) for i in range(16))

OUTCOMES = ("tn", "fp", "fn", "tp")
METRICS = ("roc_auc", "pr_auc", "f1", "f2", "precision_severe", "recall_severe")

_OUTCOME_RATES = (
    f"{precision()} AS precision_severe",
    f"{recall()} AS recall_severe",
    f"{f_score(1)} AS f1",
    f"{f_score(2)} AS f2",
)


def drop_null_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter("probability IS NOT NULL")


def class_counts() -> list[Column]:
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label <> 1) AS negatives"),
    ]


def confusion_metrics(
    scores_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the confusion matrix, mean score, precision, recall, F1 and F2.

    Scores at or above ``threshold`` are predicted positive.
    """
    predicted_positive = f"probability >= {literal(threshold)}"
    confusion_df = scores_df.groupBy(*by).agg(
        expr(f"count_if(label <> 1 AND NOT {predicted_positive}) AS tn"),
        expr(f"count_if(label <> 1 AND {predicted_positive}) AS fp"),
        expr(f"count_if(label = 1 AND NOT {predicted_positive}) AS fn"),
        expr(f"count_if(label = 1 AND {predicted_positive}) AS tp"),
        expr("avg(probability) AS mean_probability"),
    )
    # Filter after aggregating to avoid evaluating an unmaterialized probability column twice.
    return confusion_df.filter("mean_probability IS NOT NULL").selectExpr(
        "*", *_OUTCOME_RATES
    )


def threshold_counts(
    scores_df: DataFrame, by: Sequence[str], thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Return one row per group, with the confusion matrix at each threshold in a ``sweep`` array.

    This is a single aggregation of sums, so it also works on streaming DataFrames.
    """

    def count_per_threshold(condition: str) -> str:
        count_exprs = (
            f"count_if({condition} AND probability >= {literal(t)})" for t in thresholds
        )
        return f"array({', '.join(count_exprs)})"

    grouped = drop_null_scores(scores_df).groupBy(*by)
    counts_df = grouped.agg(
        *class_counts(),
        expr(f"{count_per_threshold('label = 1')} AS hits"),
        expr(f"{count_per_threshold('label <> 1')} AS alarms"),
    )
    return counts_df.selectExpr(
        *by,
        f"""transform({constant_array(thresholds, "double")}, (cut, i) -> struct(
            i AS threshold_no, cut AS threshold, negatives - alarms[i] AS tn, alarms[i] AS fp,
            positives - hits[i] AS fn, hits[i] AS tp)) AS sweep""",
    )


def threshold_sweep(counts_df: DataFrame) -> DataFrame:
    """Explode `threshold_counts` to one row per group and threshold, adding the derived metrics."""
    return counts_df.selectExpr("* EXCEPT (sweep)", "inline(sweep)").selectExpr(
        "*", *_OUTCOME_RATES
    )


def best_threshold(counts_df: DataFrame) -> DataFrame:
    """Select each group's best sweep row by highest F2, then recall, then lowest threshold."""
    sort_keys = (
        f"{f_score(2, 's.tp', 's.fp', 's.fn')}, {recall('s.tp', 's.fn')}, -s.threshold"
    )
    best_expr = (
        f"array_max(transform(sweep, s -> struct({sort_keys}, s AS outcome))).outcome"
    )
    return threshold_sweep(counts_df.withColumn("sweep", expr(f"array({best_expr})")))


def _ranked_scores(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts per distinct score, with running totals in descending score order.

    Tied scores are aggregated before the shuffle.
    """
    non_null_df = drop_null_scores(scores_df)
    return with_running_totals(
        non_null_df.groupBy(*by, "probability").agg(*class_counts()),
        "probability",
        ["positives", "negatives"],
        by,
        descending=True,
        edges=sample_range_boundaries(non_null_df, "probability"),
    )


def score_curves(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return _ranked_scores(scores_df, by).selectExpr(
        *by,
        "probability AS cutoff",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        f"{precision('positives_so_far', 'negatives_so_far')} AS precision_severe",
        f"{ratio('positives_so_far', 'positives_total')} AS recall_severe",
        f"{ratio('negatives_so_far', 'negatives_total')} AS false_positive_rate",
    )


def ranking_metrics(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC (ties count as half) and step-wise average precision (``pr_auc``).

    ROC AUC is null if either class is absent; average precision is 0 if there are no positives.
    """
    total_pairs = "double(max(positives_total)) * max(negatives_total)"
    concordant_pairs = "sum(negatives * (positives_so_far - positives / 2D))"
    precision_sum = (
        "sum(positives * (positives_so_far / (positives_so_far + negatives_so_far)))"
    )
    grouped = _ranked_scores(scores_df, by).groupBy(*by)
    return grouped.agg(
        expr("sum(positives) AS positives"),
        expr("sum(negatives) AS negatives"),
        expr(f"try_divide({concordant_pairs}, {total_pairs}) AS roc_auc"),
        expr(f"{ratio(precision_sum, 'sum(positives)')} AS pr_auc"),
    )


def evaluate(
    scores_df: DataFrame, by: Sequence[str], thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute all metrics for each group, using the best of ``thresholds`` for that group."""
    tuned_df = best_threshold(threshold_counts(scores_df, by, thresholds))
    metrics_df = tuned_df.join(ranking_metrics(scores_df, by), list(by))
    return metrics_df.select(*by, "threshold", *METRICS, *OUTCOMES)


def select_best(leaderboard_df: DataFrame, trial_order_column: str) -> DataFrame:
    """Select the best row by recall, then average precision, then F2, then earliest trial.

    Average precision is rounded to nine decimal places so that summation order cannot break a tie.
    """
    sort_keys = [
        desc("recall_severe"),
        bround("pr_auc", 9).desc(),
        desc("f2"),
        trial_order_column,
    ]
    return leaderboard_df.orderBy(*sort_keys).limit(1)


def band_calibration(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the predicted and observed severe rates in each risk band."""
    banded_df = drop_null_scores(scores_df).withColumn(
        "risk_band", expr(risk_band("probability"))
    )
    band_stats_df = banded_df.groupBy(*by, "risk_band").agg(
        expr("count(*) AS case_count"),
        expr("count_if(label = 1) AS severe_count"),
        expr("avg(probability) AS mean_probability"),
    )
    total_severe = f"sum(severe_count) OVER (PARTITION BY {', '.join(by)})"
    return band_stats_df.selectExpr(
        "*",
        "severe_count / case_count AS severe_rate",
        f"try_divide(severe_count, {total_severe}) AS severe_share",
    )
