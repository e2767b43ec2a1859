"""Per-feature score contributions, computed as slot value times slot weight.

A row has at most one active slot per feature, so cost scales with the number of features rather
than slots. Weights are embedded in the query plan as literals. All transformations avoid shuffles
and support streaming DataFrames.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadrisk.functions.sql import constant_array, literal, quote_identifier
from roadrisk.ml.slots import SlotLayout

# Maximum number of factors reported per score, and the minimum absolute contribution to report.
TOP_FACTOR_COUNT = 5
CONTRIBUTION_EPSILON = 1e-9

_MAX_DOUBLE = literal(sys.float_info.max)
# A power of two, so that scaling by it is exact.
_DOWNSCALE_FACTOR = literal(2.0**-512)


def direction(contribution: str) -> str:
    return f"IF({contribution} > 0, 'Risk Up', 'Risk Down')"


def _safe_multiply(value: str, weight: str) -> str:
    """Return SQL for ``value * weight``, yielding 0 for a zero weight even if the value overflowed."""
    return f"IF({weight} <> 0, {value} * {weight}, 0D)"


@dataclass(frozen=True)
class Contributions:
    """Per-slot weights for a layout. Call `attach` before evaluating the generated SQL."""

    layout: SlotLayout
    weights: Sequence[float]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the `SlotLayout.locate` arrays and a parallel contributions array, ``slot_shares``."""
        weight_sql = f"{constant_array(self.weights, 'double')}[place]"
        contributions_sql = f"zip_with(slot_places, slot_values, (place, x) -> {_safe_multiply('x', weight_sql)})"
        return self.layout.locate(df).withColumn("slot_shares", expr(contributions_sql))

    def of_number(self, feature: str, value_sql: str) -> str:
        """Return SQL for a numeric feature's contribution when set to ``value_sql``."""
        weight = self.weights[self.layout.numeric[feature]]
        return _safe_multiply(self.layout.scaled(feature, value_sql), literal(weight))

    def total(self, without: str | None = None) -> str:
        """Return SQL that sums the attached contributions, optionally excluding one feature.

        If the sum overflows, it is recomputed from downscaled numeric contributions. Overflows with
        opposite signs then take the sign of the larger term instead of producing NaN.
        """
        contributions_sql = "slot_shares"
        if without is not None:
            index = self.layout.features.columns.index(without)
            contributions_sql = (
                f"filter({contributions_sql}, (share, i) -> i <> {index})"
            )
        downscaled_terms = (
            self._shrunk(feature)
            for feature in self.layout.numeric
            if feature != without
        )
        finish_sql = f"IF(abs(total) <= {_MAX_DOUBLE}, total, ({' + '.join(['0D', *downscaled_terms])}) / {_DOWNSCALE_FACTOR})"
        return f"aggregate({contributions_sql}, 0D, (total, share) -> total + share, total -> {finish_sql})"

    def _shrunk(self, feature: str) -> str:
        slot_index = self.layout.numeric[feature]
        slot = self.layout.slots[slot_index]
        imputed_sql = (
            f"coalesce(nanvl({quote_identifier(feature)}, NULL), {literal(slot.fill)})"
        )
        clamped_sql = f"greatest(least({imputed_sql} - {literal(slot.center)}, {_MAX_DOUBLE}), -{_MAX_DOUBLE})"
        return f"{clamped_sql} * {_DOWNSCALE_FACTOR} * {literal(self.weights[slot_index] / slot.spread)}"

    def leading(self, top_n: int = TOP_FACTOR_COUNT) -> str:
        """Return SQL for an array of the top contributions by magnitude. Later slots win ties."""
        factors_sql = """zip_with(slot_places, slot_shares,
            (place, share) -> struct(abs(share) AS size, place AS place, share AS contribution))"""
        top_factors_sql = f"slice(sort_array({factors_sql}, false), 1, {top_n})"
        return f"filter({top_factors_sql}, factor -> factor.size >= {literal(CONTRIBUTION_EPSILON)})"

    def slot_name(self, index_sql: str) -> str:
        return f"{constant_array((s.slot_name for s in self.layout.slots), 'string')}[{index_sql}]"

    def display_name(self, index_sql: str) -> str:
        return f"{constant_array((s.display_name for s in self.layout.slots), 'string')}[{index_sql}]"


def feature_contributions(
    df: DataFrame,
    keep_columns: Sequence[str],
    features: Sequence[str],
    contributions: Contributions,
) -> DataFrame:
    """Return one row per input row and feature.

    Features with no active slot get a null slot name and a value and contribution of 0.
    """
    feature_indices = {
        name: index for index, name in enumerate(contributions.layout.features.columns)
    }
    feature_entries = (
        {"feature": name, "i": feature_indices.get(name)} for name in features
    )
    exploded_df = contributions.attach(df).selectExpr(
        "*",
        f"inline({constant_array(feature_entries, 'struct<feature:string,i:int>')})",
    )
    return exploded_df.selectExpr(
        *keep_columns,
        "feature",
        f"{contributions.slot_name('slot_places[i]')} AS slot_name",
        "IF(slot_places[i] IS NULL, 0D, slot_values[i]) AS slot_value",
        "coalesce(slot_shares[i], 0D) AS contribution",
    )


def slot_contributions(
    df: DataFrame, key: str, contributions: Contributions
) -> DataFrame:
    """Return one row per input row and active slot."""
    contributions_df = feature_contributions(
        df, [key], contributions.layout.features.columns, contributions
    )
    return contributions_df.filter("slot_name IS NOT NULL").drop("feature")


def top_factors(
    df: DataFrame, keep_columns: Sequence[str], contributions: Contributions
) -> DataFrame:
    """Explode each row into its top factors. Requires the columns from `Contributions.attach`."""
    factors_df = df.selectExpr(
        *keep_columns, f"posexplode({contributions.leading()}) AS (before, factor)"
    )
    return factors_df.selectExpr(
        *keep_columns,
        "before + 1 AS rank_no",
        f"{contributions.slot_name('factor.place')} AS slot_name",
        f"{contributions.display_name('factor.place')} AS display_name",
        "factor.contribution AS contribution",
        "bround(factor.contribution, 5) AS impact_score",
        f"{direction('factor.contribution')} AS direction",
    )


def with_factor_lists(df: DataFrame, contributions: Contributions) -> DataFrame:
    """Add ``top_features`` and ``top_directions`` arrays to the output of `Contributions.attach`."""
    return df.selectExpr("*", f"{contributions.leading()} AS _leading").selectExpr(
        "* EXCEPT (_leading)",
        f"transform(_leading, factor -> {contributions.display_name('factor.place')}) AS top_features",
        f"transform(_leading, factor -> {direction('factor.contribution')}) AS top_directions",
    )
