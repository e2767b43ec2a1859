"""Measure feature drift between the training split and the holdout splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roadrisk.functions.sql import literal
from roadrisk.operators.frequencies import melt
from roadrisk.operators.split import TEST, TRAIN, VALIDATION, TimeSplit
from roadrisk.schema import FEATURES, TIME, FeatureSpec

_HOLDOUT_SPLITS = (VALIDATION, TEST)


def _count_per_split() -> list[Column]:
    return [
        expr(f"count_if(split = '{name}') AS in_{name}")
        for name in (TRAIN, *_HOLDOUT_SPLITS)
    ]


def unseen_levels(split: TimeSplit, columns: Sequence[str]) -> DataFrame:
    """Return each holdout split's categories not seen in training, which the model ignores."""
    levels_df = (
        melt(split.labelled, columns, keep=["split", TIME])
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(
            *_count_per_split(),
            *(
                expr(f"min({TIME}) FILTER (WHERE split = '{s}') AS first_{s}")
                for s in _HOLDOUT_SPLITS
            ),
        )
    )
    stack_args = ", ".join(f"'{s}', in_{s}, first_{s}" for s in _HOLDOUT_SPLITS)
    return (
        levels_df.filter(f"in_{TRAIN} = 0")
        .selectExpr(
            "*",
            f"stack({len(_HOLDOUT_SPLITS)}, {stack_args}) AS (split, crash_count, first_date)",
        )
        .filter("crash_count > 0")
        .select("split", "feature", "category", "crash_count", "first_date")
    )


def split_drift(split: TimeSplit, features: FeatureSpec = FEATURES) -> DataFrame:
    """Compute each feature's total variation distance between training and each holdout split.

    Values are compared without binning, and null is treated as a distinct value.
    """
    stack_args = [f"{literal(c)}, {c}, string(NULL)" for c in features.numeric]
    stack_args += [f"{literal(c)}, double(NULL), {c}" for c in features.categorical]
    counts_df = (
        split.labelled.selectExpr(
            "split",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, number, category)",
        )
        .groupBy("feature", "number", "category")
        .agg(*_count_per_split())
    )
    proportions = {
        name: f"try_divide(in_{name}, {size})" for name, size in split.sizes.items()
    }
    is_null = "number IS NULL AND category IS NULL"
    comparisons = ", ".join(
        f"""struct(
            '{name}' AS split,
            sum(abs({proportions[TRAIN]} - {proportions[name]})) / 2 AS distance,
            sum(IF({is_null}, {proportions[TRAIN]}, 0D)) AS train_null_share,
            sum(IF({is_null}, {proportions[name]}, 0D)) AS split_null_share)"""
        for name in _HOLDOUT_SPLITS
    )
    return (
        counts_df.groupBy("feature")
        .agg(expr(f"array({comparisons}) AS comparisons"))
        .selectExpr("feature", "inline(comparisons)")
        .filter("distance IS NOT NULL")
        .withColumn("distance", expr("least(distance, 1D)"))
    )
