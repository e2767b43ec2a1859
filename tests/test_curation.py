from __future__ import annotations

from datetime import datetime

import pytest
from roadrisk.functions.sql import literal
from roadrisk.operators import cleaning
from roadrisk.operators.curation import curate, get_rejected_reports, get_valid_crashes
from roadrisk.runtime import create_small_df
from roadrisk.schema import COUNT_COLUMNS, KEY, LABEL, TIME, FeatureSpec
from roadrisk.sources.tables import read_table
from tests.odd_tables import BAD_DATES, BAD_NUMBERS, CATEGORIES
from tests.support import (
    get_physical_plan,
    make_raw_tables,
    report,
    collect_sorted_rows,
)


def cast_values(spark, column, values):
    df = cleaning.lenient_cast(create_small_df(spark, zip(values), f"{column} string"))
    return [row[0] for row in df.collect()]


def test_only_missing_value_tokens_become_null(spark):
    values = ["", "nan", "NaN", "NULL", "null", "NA", " "]
    assert cast_values(spark, "note", values) == [
        None,
        None,
        None,
        None,
        "null",
        "NA",
        " ",
    ]


def test_casts_valid_numbers_and_nulls_malformed_ones(spark):
    assert cast_values(spark, "num_units", ["30", " 30.0 ", "-3e1", ".5"]) == [
        30,
        30,
        -30,
        0.5,
    ]
    assert set(cast_values(spark, "num_units", BAD_NUMBERS)) == {None}


def test_casts_valid_dates_and_nulls_malformed_ones(spark):
    assert cast_values(spark, TIME, [" 2024-02-29 ", "2021-03-04 05:06:07.000008"]) == [
        datetime(2024, 2, 29),
        datetime(2021, 3, 4, 5, 6, 7, 8),
    ]
    assert set(cast_values(spark, TIME, BAD_DATES)) == {None}


def test_sql_literals_preserve_special_characters(spark):
    assert (
        list(spark.range(1).selectExpr(*map(literal, CATEGORIES)).first()) == CATEGORIES
    )


def test_colliding_column_names_are_suffixed():
    assert cleaning.normalize_column_names([" Id ", "ID", ""]) == [
        "id",
        "id__2",
        "unnamed",
    ]


def test_label_flags_fatal_or_incapacitating_injuries(spark):
    injuries = [(1, 0), (None, 2), (0, 0), (None, None)]
    crashes_df = create_small_df(
        spark, injuries, "injuries_fatal double, injuries_incapacitating double"
    )
    assert [row[LABEL] for row in cleaning.with_label(crashes_df).collect()] == [
        1,
        1,
        0,
        0,
    ]


def test_injury_columns_cannot_be_features():
    with pytest.raises(ValueError, match="injuries_total"):
        FeatureSpec(numeric=("crash_hour", "injuries_total"))


def test_child_records_are_counted_without_join_fan_out(spark):
    raw_tables = make_raw_tables(
        spark,
        [report("a"), report("b")],
        vehicles=[("a", "Y"), ("a", "y"), ("a", None), ("A", "Y"), (None, "Y")],
        people=[("a", "DRIVER"), ("a", "PASSENGER")],
    )
    assert collect_sorted_rows(curate(raw_tables), KEY, *COUNT_COLUMNS) == [
        ("a", 3, 1, 2, 1),
        ("b", 0, 0, 0, 0),
    ]


def test_in_scope_rows_are_curated_or_rejected_with_reason(spark):
    crashes = [
        report("copy", alignment="NULL"),
        report("copy", report_note="differs outside the source columns"),
        report("shifted", alignment="X"),
        report("shifted", roadway_surface_cond="X"),
        report("spelled", num_units="2"),
        report("spelled", num_units="2.0"),
        report("first instant", "2021-01-01"),
        report("first instant", "2020-12-31T23:59:59"),
        report("bad number", num_units="two"),
        report("bad date", "2023-02-30"),
        report("no date", None),
        report("nan"),
    ]
    raw_tables = make_raw_tables(spark, crashes)
    assert collect_sorted_rows(curate(raw_tables), KEY) == [
        ("copy",),
        ("first instant",),
    ]
    assert collect_sorted_rows(
        get_rejected_reports(raw_tables.crashes), KEY, "reject_reason"
    ) == [
        ("bad date", "malformed_date"),
        ("bad number", "malformed_number"),
        ("nan", "missing_id"),
        *[("shifted", "conflicting_versions")] * 2,
        *[("spelled", "conflicting_versions")] * 2,
    ]


def test_unused_columns_are_pruned_from_scan_and_shuffle(spark, small_dir):
    plan = get_physical_plan(
        get_valid_crashes(read_table(spark, small_dir, "crashes_raw")).select(TIME)
    )
    assert "report_note" not in plan
    assert "max(weather_condition" not in plan
    assert plan.count("hashpartitioning(") == 1


def test_version_conflict_rejects_only_in_scope_rows(spark):
    days = ["2022-01-01", "2022-01-02", None, "2020-01-01"]
    rejected_df = get_rejected_reports(
        make_raw_tables(spark, [report("a", day) for day in days]).crashes
    )
    assert collect_sorted_rows(rejected_df, TIME, "reject_reason") == [
        (day, "conflicting_versions") for day in days[:2]
    ]
