"""Convert probabilities to risk bands and binary predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadrisk.functions.scores import DEFAULT_RISK_BANDS, RiskBands, decision, risk_band
from roadrisk.functions.sql import literal


def with_prediction(
    scored_df: DataFrame, threshold: float, bands: RiskBands = DEFAULT_RISK_BANDS
) -> DataFrame:
    """Add ``risk_band``, ``threshold`` and 0/1 ``predicted``. The band ignores the threshold."""
    return scored_df.selectExpr(
        "*",
        f"{risk_band('probability', bands)} AS risk_band",
        f"{literal(threshold)} AS threshold",
        f"{decision('probability', threshold)} AS predicted",
    )
