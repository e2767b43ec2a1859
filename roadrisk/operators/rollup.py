"""Counts of child rows per crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadrisk.functions import text
from roadrisk.functions.sql import literal, quote_identifier
from roadrisk.operators.cleaning import require_columns
from roadrisk.runtime import union_all
from roadrisk.schema import COUNT_COLUMNS, KEY, PEOPLE, VEHICLES, ChildRollup


def _increments(child_df: DataFrame, rollup: ChildRollup) -> DataFrame:
    """Map each child row that has a crash id to its total and flagged count increments."""
    require_columns(child_df, (KEY, rollup.flag_column), rollup.dataset)
    is_flagged = (
        f"{quote_identifier(rollup.flag_column)} = {literal(rollup.flag_value)}"
    )
    return child_df.filter(text.is_present(KEY)).selectExpr(
        KEY, f"1D AS {rollup.total}", f"IF({is_flagged}, 1D, 0D) AS {rollup.flagged}"
    )


def _add_up(increments_df: DataFrame, count_columns: tuple[str, ...]) -> DataFrame:
    return increments_df.groupBy(KEY).agg(
        *(expr(f"coalesce(sum({c}), 0D) AS {c}") for c in count_columns)
    )


def roll_up(child_df: DataFrame, rollup: ChildRollup) -> DataFrame:
    """Count the total and flagged child rows per crash id, including duplicates.

    Partial aggregation before the shuffle reduces a hot key to one row per input partition.
    """
    return _add_up(_increments(child_df, rollup), rollup.counts)


def child_increments(vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """Union the per-row count increments of the vehicles and people tables."""
    return union_all([_increments(vehicles, VEHICLES), _increments(people, PEOPLE)])


def child_counts(vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """Compute all four counts per crash id in either table, in one shuffle. Supports streaming."""
    return _add_up(child_increments(vehicles, people), COUNT_COLUMNS)


def attach_rollup(
    crashes: DataFrame, child_df: DataFrame, rollup: ChildRollup
) -> DataFrame:
    """Left join child counts onto crashes, defaulting to 0. Aggregating first prevents fan-out."""
    joined_df = crashes.join(roll_up(child_df, rollup), KEY, "left")
    return joined_df.withColumns({c: expr(f"coalesce({c}, 0D)") for c in rollup.counts})
