"""SQL expressions for model scores and evaluation metrics."""

from __future__ import annotations

from dataclasses import dataclass

from roadrisk.functions.sql import literal


@dataclass(frozen=True)
class RiskBands:
    """Inclusive upper bounds of the Low and Medium bands; anything above is High."""

    low_max: float = 0.2
    medium_max: float = 0.5


DEFAULT_RISK_BANDS = RiskBands()


def risk_band(probability: str, bands: RiskBands = DEFAULT_RISK_BANDS) -> str:
    return (
        f"CASE WHEN {probability} <= {literal(bands.low_max)} THEN 'Low' "
        f"WHEN {probability} <= {literal(bands.medium_max)} THEN 'Medium' "
        f"WHEN nanvl({probability}, NULL) IS NOT NULL THEN 'High' END"
    )


def decision(probability: str, threshold: float) -> str:
    """Return 1 if the probability is at or above the threshold, or 0 if it is below."""
    return f"CAST(nanvl({probability}, NULL) >= {literal(threshold)} AS INT)"


def sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def precision(tp: str = "tp", fp: str = "fp") -> str:
    return ratio(tp, f"({tp}) + ({fp})")


def recall(tp: str = "tp", fn: str = "fn") -> str:
    return ratio(tp, f"({tp}) + ({fn})")


def f_score(beta: int, tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    """Compute F-beta as a single ratio of integers, so rounding error cannot break ties."""
    weighted_tp = f"{1 + beta**2} * ({tp})"
    return ratio(weighted_tp, f"{weighted_tp} + {beta**2} * ({fn}) + ({fp})")


def chi_square_p_value(statistic: str, degrees_of_freedom: str) -> str:
    """Compute the upper-tail chi-square probability using Spark's bundled Commons Math."""
    return (
        "CAST(java_method('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', "
        f"({degrees_of_freedom}) / 2D, ({statistic}) / 2D) AS DOUBLE)"
    )
