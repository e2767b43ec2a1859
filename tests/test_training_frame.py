from __future__ import annotations

import re

from roadrisk.operators import split
from roadrisk.plans import preparation
from roadrisk.runtime import materialize_bucketed, create_small_df
from roadrisk.schema import KEY, LABEL, TIME
from tests.support import (
    get_physical_plan,
    make_raw_tables,
    report,
    collect_sorted_rows,
)


def test_row_numbering_does_not_reshuffle_features(spark, small_dir, monkeypatch):
    captured_columns = []
    number_rows = split.number_rows

    def spy_number_rows(df, order):
        captured_columns.append(df.columns)
        return number_rows(df, order)

    monkeypatch.setattr(split, "number_rows", spy_number_rows)
    plan = get_physical_plan(preparation.training_frame(spark, small_dir))
    assert captured_columns == [[KEY, TIME]]
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert [re.findall(r"(\w+)#", columns) for columns in shuffle_inputs] == [
        [KEY, "row_no"]
    ]
    assert "Broadcast" not in plan


def test_row_numbers_are_contiguous_with_duplicate_and_invalid_reports(
    spark, monkeypatch
):
    # Synthetic reports with deliberate data quality issues.
    crashes = [
        report("b", injuries_fatal="1"),
        report("b", injuries_fatal="1"),
        report("B", alignment="nan"),
        report("a ", alignment="X"),
        report("z", "2021-01-01"),
        report("conflict", "2021-02-01"),
        report("conflict", "2023-02-01"),
        report("undated", None),
        report(None),
    ]
    raw = make_raw_tables(
        spark, crashes, vehicles=[("b", "Y"), ("b", "Y"), (None, "Y")]
    )
    monkeypatch.setattr(preparation.inputs, "read_raw_tables", lambda *_: raw)
    training_df = preparation.training_frame(spark, "unused")
    assert collect_sorted_rows(
        training_df, "row_no", KEY, LABEL, "alignment", "vehicle_count"
    ) == [
        (0, "z", 0, None, 0),
        (1, "B", 0, None, 0),
        (2, "a ", 0, "X", 0),
        (3, "b", 1, None, 2),
    ]


def test_training_frame_is_empty_for_empty_tables(spark, empty_dir):
    assert preparation.training_frame(spark, empty_dir).collect() == []


def test_materialize_bucketed_preserves_rows_and_leaves_catalog_unchanged(spark):
    rows = [(None, 1), (None, 2), ("a", 3), ("a", 3), ("b", None)]
    tables_before = spark.catalog.listTables()
    bucketed_df = materialize_bucketed(
        create_small_df(spark, rows, "id string, n int"), "id"
    )
    assert spark.catalog.listTables() == tables_before
    assert collect_sorted_rows(bucketed_df) == rows
