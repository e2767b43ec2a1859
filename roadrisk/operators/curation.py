"""Build the curated table: one typed row per crash, with vehicle and people counts.

Identical reports are deduplicated. A report is rejected if it has no id, conflicts with another
report for the same id, or contains a malformed number. Any ``date_formats`` are accepted in
addition to ISO dates, but deduplication still compares the raw strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import text
from roadrisk.operators.cleaning import filter_by_start_date, require_columns
from roadrisk.operators.rollup import attach_rollup
from roadrisk.runtime import broadcast_if_small
from roadrisk.schema import (
    DATASETS,
    KEY,
    NUMBER_COLUMNS,
    PEOPLE,
    SOURCE_COLUMNS,
    START_DATE,
    TIME,
    VALUE_COLUMNS,
    VEHICLES,
    get_curated_type,
)

# Predicates on `aggregate_reports_by_id` rows. A valid id has one version, which is well formed.
IS_VALID = (
    "coalesce(lowest_version = highest_version AND NOT has_malformed_number, false)"
)
HAS_CONFLICT = "coalesce(lowest_version <> highest_version, false)"
CONFLICT_REASON = "conflicting_versions"

# Expressions on raw rows. Reports with the same id are compared by hash instead of by 24 columns,
# so only the hash and the columns used downstream are shuffled.
VERSION_HASH = text.digest(SOURCE_COLUMNS)
HAS_MALFORMED_NUMBER = text.any_malformed_number(NUMBER_COLUMNS)


@dataclass(frozen=True)
class RawTables:
    """The three source datasets as all-string DataFrames."""

    crashes: DataFrame
    vehicles: DataFrame
    people: DataFrame

    def by_dataset(self) -> dict[str, DataFrame]:
        return {dataset: getattr(self, dataset) for dataset in DATASETS}

    def by_table_name(self) -> dict[str, DataFrame]:
        return {f"{dataset}_raw": df for dataset, df in self.by_dataset().items()}


def version_aggregates() -> list[Column]:
    """Return the per-id aggregates used by `IS_VALID`. They can also merge partial aggregates."""
    return [
        F.expr("min(lowest_version) AS lowest_version"),
        F.expr("max(highest_version) AS highest_version"),
        F.expr("max(has_malformed_number) AS has_malformed_number"),
    ]


def parse_reports(
    crashes_df: DataFrame,
    start_date: str = START_DATE,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast the reports from ``start_date`` onward that have an id, and add their version hashes."""
    require_columns(crashes_df, SOURCE_COLUMNS, "crashes")
    in_scope_df = filter_by_start_date(crashes_df, start_date, date_formats).filter(
        text.is_present(KEY)
    )
    cast_exprs = {
        c: f"try_cast({text.null_if_missing(c)} AS {get_curated_type(c)})"
        for c in VALUE_COLUMNS
    }
    cast_exprs[TIME] = text.parse_date(TIME, date_formats)
    typed_df = in_scope_df.selectExpr(
        KEY,
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"{HAS_MALFORMED_NUMBER} AS has_malformed_number",
        f"{VERSION_HASH} AS lowest_version",
    )
    return typed_df.selectExpr("*", "lowest_version AS highest_version")


def aggregate_reports_by_id(
    crashes_df: DataFrame,
    start_date: str = START_DATE,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Aggregate reports to one row per id. Map-side aggregation avoids skew from frequent ids.

    The value columns use `max` and are only meaningful when all versions of an id match.
    """
    value_aggs = (F.expr(f"max({name}) AS {name}") for name in VALUE_COLUMNS)
    reports_df = parse_reports(crashes_df, start_date, date_formats)
    return reports_df.groupBy(KEY).agg(*version_aggregates(), *value_aggs)


def get_valid_crashes(crashes_df: DataFrame, start_date: str = START_DATE) -> DataFrame:
    """Return the valid, deduplicated crashes without their child counts."""
    return (
        aggregate_reports_by_id(crashes_df, start_date)
        .filter(IS_VALID)
        .selectExpr(*SOURCE_COLUMNS)
    )


def with_child_counts(crashes_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add the four vehicle and people counts to a DataFrame with one row per crash id."""
    return attach_rollup(
        attach_rollup(crashes_df, raw.vehicles, VEHICLES), raw.people, PEOPLE
    )


def curate(raw: RawTables, start_date: str = START_DATE) -> DataFrame:
    """Build the 28-column curated table. Each input is shuffled once, on the crash id."""
    return with_child_counts(get_valid_crashes(raw.crashes, start_date), raw)


def row_reject_reason(
    start_date: str = START_DATE, date_formats: Sequence[str] = ()
) -> str:
    """Return SQL for a raw row's first row-level reject reason, which is null if it has none."""
    date_expr = text.parse_date(TIME, date_formats)
    return f"""CASE
        WHEN ({date_expr} >= {text.timestamp_literal(start_date)}) IS NOT TRUE
            THEN IF({text.is_malformed(TIME, date_expr)}, 'malformed_date', NULL)
        WHEN NOT {text.is_present(KEY)} THEN 'missing_id'
        WHEN {HAS_MALFORMED_NUMBER} THEN 'malformed_number' END"""


def get_rejected_reports(
    crashes_df: DataFrame,
    start_date: str = START_DATE,
    conflicts_df: DataFrame | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return the raw rows rejected by curation, unmodified, with their first ``reject_reason``.

    Rows without a date, or dated before ``start_date``, are out of scope rather than rejected.
    Pass the conflicting ids as ``conflicts_df`` when ``crashes_df`` is a subset of the reports.
    """
    if conflicts_df is None:
        conflicts_df = aggregate_reports_by_id(
            crashes_df, start_date, date_formats
        ).filter(HAS_CONFLICT)
    flags_df = broadcast_if_small(
        conflicts_df.selectExpr(KEY, "0 AS _salt", "true AS _in_conflict")
    )
    in_scope = (
        f"{text.parse_date(TIME, date_formats)} >= {text.timestamp_literal(start_date)}"
    )
    # Rows that cannot conflict get a salt that never matches, which also avoids missing-id skew.
    salt = f"IF({in_scope} AND {text.is_present(KEY)}, 0, 1 + pmod(hash({TIME}), 1024))"
    conflict_expr = f"IF(_in_conflict, '{CONFLICT_REASON}', NULL)"
    reason_expr = (
        f"coalesce({row_reject_reason(start_date, date_formats)}, {conflict_expr})"
    )
    return (
        crashes_df.withColumn("_salt", F.expr(salt))
        .join(flags_df, [KEY, "_salt"], "left")
        .withColumn("reject_reason", F.expr(reason_expr))
        .filter("reject_reason IS NOT NULL")
        .drop("_salt", "_in_conflict")
    )
