"""Incremental batch and stream merges must match a full rebuild despite late or replayed data."""

from __future__ import annotations

import pytest

from roadrisk.jobs.refresh import IncrementalCuratedTable, upsert_snapshot
from roadrisk.plans import inputs
from roadrisk.runtime import create_small_df
from roadrisk.schema import KEY
from roadrisk.sources.published import BatchId, KeyedTable
from tests.support import make_raw_tables, report, collect_sorted_rows


def test_late_arriving_rows_trigger_inserts_updates_and_deletes(spark, tmp_path):
    table = IncrementalCuratedTable(spark, str(tmp_path))
    first_batch = make_raw_tables(
        spark,
        map(report, ["same", "grows", "amended"]),
        vehicles=[("grows", "N"), ("late", "Y")],
    )
    second_batch = make_raw_tables(
        spark,
        [
            report("same"),
            report("late"),
            report("amended", num_units="3"),
            report(None),
        ],
        vehicles=[("grows", "Y")],
    )
    for name, batch in [
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
        ("first", first_batch),
    ]:
        table.merge(batch, BatchId(name))
    assert collect_sorted_rows(
        table.last_changes(), KEY, "change_type", "vehicle_count"
    ) == [
        ("amended", "deleted", None),
        ("grows", "updated", 2),
        ("late", "inserted", 1),
        ("same", "unchanged", 0),
    ]
    assert collect_sorted_rows(table.rejected(), KEY, "num_units", "reject_reason") == [
        (None, None, "missing_id"),
        ("amended", None, "conflicting_versions"),
        ("amended", "3", "conflicting_versions"),
    ]

    table.merge(make_raw_tables(spark, [report("amended")]), BatchId("third"))
    assert collect_sorted_rows(table.curated(), KEY) == [
        ("grows",),
        ("late",),
        ("same",),
    ]


def test_snapshot_upsert_is_idempotent(spark, tmp_path):
    history_table = KeyedTable(spark, str(tmp_path), [KEY])
    schema = f"{KEY} string, alignment string"
    old_df = create_small_df(spark, [("a", "X"), ("b", "X")], schema)
    new_df = create_small_df(spark, [("a", "")], schema)
    for name, snapshot_df in [
        ("old", old_df),
        ("new", new_df),
        ("new", new_df),
        ("old", old_df),
    ]:
        upsert_snapshot(history_table, name, snapshot_df)
    assert collect_sorted_rows(
        history_table.read(), KEY, "alignment", "last_snapshot", "snapshot_count"
    ) == [
        ("a", None, "new", 2),
        ("b", "X", "old", 1),
    ]
