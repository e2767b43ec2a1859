"""Compare and merge successive snapshots of the crash reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadrisk.functions import text
from roadrisk.functions.sql import literal
from roadrisk.operators.cleaning import add_missing_columns
from roadrisk.operators.curation import VERSION_HASH
from roadrisk.schema import KEY, SOURCE_COLUMNS, VALUE_COLUMNS


def get_consistent_records(snapshot: DataFrame) -> DataFrame:
    """Deduplicate a snapshot by id, dropping ids with conflicting versions.

    Values remain strings, and missing columns are added as nulls.
    """
    records_df = add_missing_columns(snapshot, SOURCE_COLUMNS)
    value_exprs = ", ".join(
        f"{text.null_if_missing(name)} AS {name}" for name in VALUE_COLUMNS
    )
    return (
        records_df.filter(text.is_present(KEY))
        .selectExpr(
            KEY, f"{VERSION_HASH} AS version", f"struct({value_exprs}) AS cells"
        )
        .groupBy(KEY)
        .agg(
            expr("min(version) = max(version) AS agrees"), expr("first(cells) AS cells")
        )
        .filter("agrees")
        .select(KEY, "cells.*")
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed between two `get_consistent_records` results."""
    before_df, after_df = (
        df.selectExpr(KEY, f"struct({', '.join(VALUE_COLUMNS)}) AS {alias}")
        for alias, df in (("old", old_df), ("new", new_df))
    )
    diff_exprs = ", ".join(
        f"IF(old.{c} <=> new.{c}, NULL, '{c}')" for c in sorted(VALUE_COLUMNS)
    )
    return (
        before_df.join(after_df, KEY, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' "
            "ELSE 'changed' END AS change_type",
            f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({diff_exprs}))) "
            "AS changed_columns",
        )
    )


def with_history(
    df: DataFrame, snapshot_name: str, known: DataFrame | None
) -> DataFrame:
    """Add the first and last snapshot each record appeared in, and its snapshot count."""
    snapshot_literal = literal(snapshot_name)
    if known is None:
        history_df = df.selectExpr(
            "*", "string(NULL) first_snapshot", "int(NULL) snapshot_count"
        )
    else:
        history_df = df.join(
            known.select(KEY, "first_snapshot", "snapshot_count"), KEY, "left"
        )
    return history_df.selectExpr(
        *SOURCE_COLUMNS,
        f"coalesce(first_snapshot, {snapshot_literal}) AS first_snapshot",
        f"{snapshot_literal} AS last_snapshot",
        "coalesce(snapshot_count, 0) + 1 AS snapshot_count",
    )
