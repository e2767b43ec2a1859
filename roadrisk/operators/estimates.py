"""Approximate aggregations with error bounds, whose shuffle size does not grow with the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, floor, spark_partition_id

from roadrisk.functions import text
from roadrisk.functions.scores import ratio
from roadrisk.functions.sql import literal
from roadrisk.operators.evaluation import (
    class_counts,
    ranking_metrics,
    drop_null_scores,
)
from roadrisk.operators.frequencies import melt
from roadrisk.operators.profile import compute_column_stats
from roadrisk.runtime import broadcast_if_small, materialize, union_all
from roadrisk.schema import KEY, TIME, UNKNOWN

# Scores are binned evenly in log-odds for finer resolution near 0 and 1, where they cluster.
_BINS_PER_LOGIT = 256
_MIN_SCORE = 1e-9

_SKETCHES_PER_MERGE = 1000


def numeric_ranges(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2_500
) -> DataFrame:
    """Estimate each column's p1, p50 and p99, with a rank error of at most n / ``accuracy``."""
    stats_df = compute_column_stats(
        df,
        columns,
        value_count="count(nanvl({c}, NULL))",
        found=f"percentile_approx(nanvl({{c}}, NULL), array(0.01, 0.5, 0.99), {accuracy})",
    )
    return stats_df.selectExpr(
        "column_name AS feature",
        "value_count",
        "found[0] p01",
        "found[1] p50",
        "found[2] p99",
    )


def frequent_categories(
    raw_df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return every raw value with frequency at least ``support``, and none below half of that.

    The count error of each column's frequent-items sketch is well under a quarter of the support,
    so filtering at three quarters of the support satisfies both guarantees.
    """
    # At most 2 / support values can reach half the support. Count error is under 4n / max_tracked.
    top_k = round(2 / support)
    max_tracked = round(40 / support)
    sketches_df = (
        melt(raw_df, columns)
        .selectExpr(
            "feature",
            f"IF({text.is_present('category')}, category, '{UNKNOWN}') category",
        )
        .groupBy("feature")
        .agg(
            expr(f"approx_top_k(category, {top_k}, {max_tracked}) AS leaders"),
            expr("count(*) AS total_rows"),
        )
    )
    return sketches_df.selectExpr(
        "feature", "inline(leaders) AS (category, estimated_count)", "total_rows"
    ).filter(f"estimated_count >= {literal(0.75 * support)} * total_rows")


def crashes_per_year(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct crash ids (within about 1%) per raw table and year.

    Each input partition emits one HyperLogLog sketch per year, so they are merged in two stages.
    """
    dated_dfs = (
        df.filter(text.is_present(KEY)).selectExpr(
            f"{literal(name)} AS table_name",
            f"year({text.parse_date(TIME)}) AS crash_year",
            KEY,
        )
        for name, df in tables.items()
    )
    return (
        union_all(dated_dfs)
        .withColumn("branch", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("table_name", "crash_year", "branch")
        .agg(
            expr("count(crash_year) AS n"), expr(f"hll_sketch_agg({KEY}, 15) AS sketch")
        )
        .groupBy("table_name", "crash_year")
        .agg(
            expr("sum(n) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimated_crashes"),
        )
        .filter("row_count > 0")
    )


def estimate_ranking_metrics(
    scores_df: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC and average precision within ``tolerance`` in one pass over binned scores.

    The bins also give an error bound. Groups whose bound exceeds ``tolerance`` fall back to the
    exact computation.
    """
    columns = [*by, "positives", "negatives", "roc_auc", "pr_auc"]
    estimates_df = materialize(_binned_metrics(scores_df, by))
    over_tolerance_df = estimates_df.filter(f"error > {literal(tolerance)}")
    within_tolerance_df = estimates_df.filter(f"error <= {literal(tolerance)}").select(
        *columns
    )
    if over_tolerance_df.isEmpty():
        return within_tolerance_df
    fallback_df = scores_df.join(
        broadcast_if_small(over_tolerance_df), list(by), "left_semi"
    )
    return within_tolerance_df.unionByName(ranking_metrics(fallback_df, by))


def _binned_metrics(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC and average precision, bounding the error from unknown order within bins."""
    clipped = f"least(greatest(probability, {_MIN_SCORE}D), {1 - _MIN_SCORE}D)"
    bins_df = (
        drop_null_scores(scores_df)
        .selectExpr(
            "*", f"floor(ln({clipped} / (1 - {clipped})) * {_BINS_PER_LOGIT}) AS bin"
        )
        .groupBy(*by, "bin")
        .agg(*class_counts(), expr("min(probability) = max(probability) AS is_tie"))
    )
    window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY bin DESC)"
    bounds_df = bins_df.selectExpr(
        "*", f"sum(positives) {window} AS tp", f"sum(negatives) {window} AS fp"
    ).selectExpr(
        "*",
        "IF(is_tie, tp / (tp + fp), (tp - positives + 1) / (tp - positives + 1 + fp)) AS worst",
        f"IF(is_tie, tp / (tp + fp), {ratio('tp', 'tp + fp - negatives')}) AS best",
    )
    total_pairs = "double(sum(positives)) * sum(negatives)"
    roc_error = ratio("sum(IF(is_tie, 0D, positives / 2D * negatives))", total_pairs)
    pr_error = ratio("sum(positives * (best - worst) / 2)", "sum(positives)")
    return bounds_df.groupBy(*by).agg(
        expr("sum(positives) AS positives"),
        expr("sum(negatives) AS negatives"),
        expr(
            f"try_divide(sum(negatives * (tp - positives / 2D)), {total_pairs}) AS roc_auc"
        ),
        expr(
            f"{ratio('sum(positives * (best + worst) / 2)', 'sum(positives)')} AS pr_auc"
        ),
        expr(f"greatest({roc_error}, {pr_error}) AS error"),
    )
