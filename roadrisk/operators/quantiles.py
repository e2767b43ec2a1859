"""Exact, interpolated quantiles computed without collecting a column's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadrisk.functions.sql import literal
from roadrisk.operators.frequencies import value_counts
from roadrisk.operators.ordering import with_running_totals
from roadrisk.runtime import checkpoint, create_small_df


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per numeric column (``feature``) with its ``value_count`` and named quantiles.

    Quantile q is at zero-based sorted position q(n-1), and is null if the column has no values.
    This uses cumulative value counts because Spark's `percentile` holds all distinct values in one
    buffer. ``weight`` is an optional frequency weight for each row.
    """
    observed_df = value_counts(df, columns, ("feature", "value"), weight).filter(
        "NOT isnan(value)"
    )
    # Zero-count placeholder rows keep empty columns in the result without affecting the totals.
    placeholders = [(name, 0.0, 0) for name in columns]
    counts_df = create_small_df(
        df.sparkSession, placeholders, "feature string, value double, n int"
    ).union(observed_df)
    cumulative_df = with_running_totals(
        checkpoint(counts_df), "value", ["n"], by=["feature"]
    )
    return (
        cumulative_df.groupBy("feature", "n_total")
        .agg(
            *(
                expr(f"{_interpolate_quantile(q)} AS {name}")
                for name, q in quantiles.items()
            )
        )
        .withColumnRenamed("n_total", "value_count")
    )


def _interpolate_quantile(quantile: float) -> str:
    position = f"({literal(float(quantile))} * (n_total - 1))"
    lower, upper = (
        f"min(value) FILTER (WHERE n > 0 AND n_so_far > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def numeric_ranges(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each column's 1st to 99th percentile range, with its median as the default value."""
    quantiles_df = exact_quantiles(
        df, columns, {"low": 0.01, "middle": 0.5, "high": 0.99}, weight
    )
    return quantiles_df.selectExpr(
        "feature",
        "value_count",
        "coalesce(low, 0D) AS range_min",
        "coalesce(middle, 0D) AS default_value",
        "coalesce(high, 1D) AS range_max",
    )
